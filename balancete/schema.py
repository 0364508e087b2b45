"""Column names and string constants for the published data."""

from collections.abc import Iterable

# Source columns of a financial statement line.
LEDGER_COLUMNS = (
    "data",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
)

# Source columns of a registry record.
REGISTRY_COLUMNS = (
    "registro_ans",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "modalidade",
    "logradouro",
    "cidade",
    "uf",
    "cep",
    "telefone",
    "fax",
    "endereco_eletronico",
    "regiao_de_comercializacao",
    "data_registro_ans",
)

# The legal name and the trade name.
NAME_COLUMNS = ("razao_social", "nome_fantasia")

# Top-level codes in the chart of accounts. Liabilities include equity.
ASSETS = "1"
LIABILITIES = "2"
REVENUE = "3"
EXPENSES = "4"

# Medical and hospital claims accounts have both phrases in their description.
CLAIMS_PHRASES = ("EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS", "MEDICO HOSPITALAR")

# Premium income accounts have this phrase in their description.
PREMIUMS_PHRASE = "CONTRAPRESTAÇÕES EFETIVAS"

# Placeholder for missing labels in reports.
MISSING_LABEL = "NÃO INFORMADO"

# Folders where ledger archives and registry files are published and stored.
LEDGER_FOLDER = "demonstracoes_contabeis"
REGISTRY_FOLDER = "operadoras_ativas"


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a Spark DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in columns)
