"""DuckDB SQL equivalents of the pipeline steps that do not read files or listing pages."""

from balancete.queries import registry_sql, reports_sql
from balancete.queries.shared_sql import (
    IS_CLAIM,
    MATCHES_SAUDE,
    WITH_LEDGER,
    fill_label_sql,
)

_SOURCE_COLUMNS = (
    "data, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final"
)


def _rows(condition: str) -> str:
    return f"{WITH_LEDGER} SELECT {_SOURCE_COLUMNS}, source_file, loaded_at FROM lines WHERE {condition}"


NORMALIZE_NULLS = """
SELECT id, CASE WHEN COLUMNS(* EXCLUDE (id)) NOT IN (
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A',
    '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', 'None'
) THEN COLUMNS(* EXCLUDE (id)) END
FROM insurer_registry
"""

CREATE_TABLE = f"""
SELECT source_file, NULL::VARCHAR AS member, NULL::BIGINT AS row_no, {_SOURCE_COLUMNS}, loaded_at
FROM ledger_lines
"""

ADD_COLUMNS = "SELECT *, NULL::VARCHAR AS site FROM insurer_registry"

UPSERT = registry_sql.UPSERT_REGISTRY_BY_ID

JDBC_TABLE = "SELECT * FROM registry_updates"

PROJECT_ALIAS = """
SELECT data AS date, reg_ans AS insurer, cd_conta_contabil AS account, descricao AS description,
       vl_saldo_inicial AS opening, vl_saldo_final AS closing
FROM ledger_lines
"""

TRIM_KEY = (
    f"{WITH_LEDGER} SELECT reg_ans, count(*) AS n_rows, insurer FROM lines GROUP BY ALL"
)

PARSE_DECIMAL_COMMA = f"""{WITH_LEDGER}
SELECT vl_saldo_inicial, vl_saldo_final,
       opening::DECIMAL(18, 2) AS opening, closing::DECIMAL(18, 2) AS closing
FROM lines
"""

BALANCE_CHANGE = f"""{WITH_LEDGER}
SELECT reg_ans, cd_conta_contabil, closing - opening AS increase, opening - closing AS decrease
FROM lines WHERE increase IS NOT NULL
"""

PARSE_DATE = (
    f"{WITH_LEDGER} SELECT data, count(*) AS n_rows, date FROM lines GROUP BY ALL"
)

DATE_PARTS = f"SELECT *, year(date)::INT AS year, quarter(date)::INT AS quarter FROM ({PARSE_DATE})"

SHIFT_MONTHS = (
    f"SELECT *, (date - INTERVAL 3 MONTH)::DATE AS shifted FROM ({PARSE_DATE})"
)

QUARTER_BEFORE = f"""
SELECT *, year(date - INTERVAL 3 MONTH)::INT AS previous_year,
       quarter(date - INTERVAL 3 MONTH)::INT AS previous_quarter
FROM ({PARSE_DATE})
"""

CONTAINS_ALL = _rows(IS_CLAIM)

ROLLING_MONTHS = _rows("date >= DATE '2024-11-15'")

PREVIOUS_QUARTER = _rows("year = 2024 AND quarter(date) = 4")

PREVIOUS_YEAR = _rows("year = 2024")

SCALAR_SUBQUERY = _rows(
    "quarter_start = (SELECT max(quarter_start) FROM lines WHERE quarter_start <= loaded_at)"
)

LEFT_JOIN_TRIMMED = """
SELECT reg_ans, count(*) AS n_rows, id, cnpj, razao_social
FROM ledger_lines LEFT JOIN insurer_registry ON trim(reg_ans, ' ') = trim(registro_ans, ' ')
GROUP BY ALL
"""

FILL_LABEL = f"SELECT id, {fill_label_sql('cnpj')}, {fill_label_sql('razao_social')} FROM insurer_registry r"

SUM_BALANCE_CHANGE = f"""{reports_sql.build_report_groups_cte("true", "closing - opening")}
SELECT reg_ans, cnpj, razao_social, total AS despesa FROM groups
"""

TOP_K = reports_sql.build_top_claims_sql("true")

ILIKE_ANY = """
SELECT * FROM insurer_registry
WHERE razao_social ILIKE '%sa_de%ltda%' OR nome_fantasia ILIKE '%sa_de%ltda%'
"""

JSON_RECORDS = f"{registry_sql.REGISTRY_JSON_RECORDS} WHERE {MATCHES_SAUDE}"
