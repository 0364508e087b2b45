"""Shared expressions and CTEs used to build the DuckDB SQL queries."""


def amount(expr: str) -> str:
    """Build SQL to parse a well-formed amount, widened so that subtraction cannot overflow."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *')
        THEN TRY_CAST(replace({expr}, ',', '.') AS DECIMAL(18, 2))::DECIMAL(38, 2) END"""


def parse_grouped_amount_sql(expr: str) -> str:
    """Build SQL to parse an amount that uses dots as thousands separators."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]{{1,3}}([.][0-9]{{3}})+,[0-9]+ *')
        THEN {amount(f"replace({expr}, '.', '')")} END"""


def day(expr: str) -> str:
    """Build SQL to parse a ``YYYY-MM-DD`` date, yielding NULL if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
        AND trim({expr}, ' ') >= '0001' THEN TRY_CAST(trim({expr}, ' ') AS DATE) END"""


def normalize_text_sql(expr: str) -> str:
    return f"regexp_replace(upper(replace(strip_accents({expr}), 'ß', 'ss')), '[^A-Z0-9]', '', 'g')"


def fill_label_sql(column: str) -> str:
    return f"coalesce(r.{column}, 'NÃO INFORMADO') AS {column}"


DAY_FIRST_DATE = day(r"regexp_replace(data, '^ *(..)/(..)/(....) *$', '\3-\2-\1')")

IS_CLAIM = """(contains(descricao, 'EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS')
    AND contains(descricao, 'MEDICO HOSPITALAR'))"""

HAS_BAD_AMOUNT = """(vl_saldo_inicial IS NOT NULL AND opening IS NULL
    OR vl_saldo_final IS NOT NULL AND closing IS NULL)"""

MATCHES_SAUDE = "(razao_social ILIKE '%saúde%' OR nome_fantasia ILIKE '%saúde%')"

# Shared WITH clause; queries append either more CTEs or a final SELECT.
WITH_LEDGER = f"""
WITH lines AS (
    SELECT *,
           nullif(trim(reg_ans, ' '), '') AS insurer,
           nullif(cd_conta_contabil, '') AS account,
           {day("data")} AS date,
           date_trunc('quarter', date)::DATE AS quarter_start,
           year(date)::INT AS year,
           {amount("vl_saldo_inicial")} AS opening,
           {amount("vl_saldo_final")} AS closing
    FROM ledger_lines
),
filed AS (FROM lines WHERE insurer IS NOT NULL AND date IS NOT NULL),
usable AS (FROM filed WHERE opening IS NOT NULL AND closing IS NOT NULL),
claims_rows AS (SELECT *, opening - closing AS claims FROM usable WHERE {IS_CLAIM}),
quarterly AS (
    SELECT insurer, quarter_start, count(*) AS n_rows, sum(claims) AS claims,
           max(loaded_at) AS last_loaded_at
    FROM claims_rows GROUP BY ALL
),
yearly AS (SELECT insurer, year, sum(claims) AS claims FROM claims_rows GROUP BY ALL),
current_rows AS (
    SELECT *, count(*) OVER (PARTITION BY insurer, quarter_start, account) AS n_rows
    FROM usable WHERE account IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY insurer, quarter_start, account
        ORDER BY loaded_at DESC, closing DESC, opening DESC, {IS_CLAIM} DESC) = 1
),
registered AS (
    SELECT trim(registro_ans, ' ') AS insurer, * FROM insurer_registry
    QUALIFY id = max(id) OVER (PARTITION BY trim(registro_ans, ' '))
)"""
