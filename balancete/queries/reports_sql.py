"""DuckDB SQL equivalents of the top-ten reports."""

from balancete.queries.shared_sql import (
    DAY_FIRST_DATE,
    HAS_BAD_AMOUNT,
    IS_CLAIM,
    WITH_LEDGER,
    parse_grouped_amount_sql,
    fill_label_sql,
)

_RANK_ORDER = "total DESC NULLS FIRST, reg_ans NULLS LAST, cnpj, razao_social"


def build_report_groups_cte(
    condition: str, change_expr: str, extra_group_by: str = ""
) -> str:
    """Build a WITH clause ending in ``groups``, which joins ledger to registry, then aggregates."""
    return f"""{WITH_LEDGER},
groups AS (
    SELECT {extra_group_by} reg_ans, {fill_label_sql("cnpj")}, {fill_label_sql("razao_social")}, sum({change_expr}) AS total
    FROM lines LEFT JOIN insurer_registry r ON trim(reg_ans, ' ') = trim(registro_ans, ' ')
    WHERE date IS NOT NULL AND NOT {HAS_BAD_AMOUNT} AND {condition}
    GROUP BY {extra_group_by} reg_ans, r.cnpj, r.razao_social
)"""


def build_top_claims_sql(condition: str) -> str:
    return f"""{build_report_groups_cte(f"{IS_CLAIM} AND {condition}", "opening - closing")}
SELECT reg_ans AS operadora, cnpj, razao_social, total::DOUBLE AS total_despesa
FROM groups ORDER BY {_RANK_ORDER} LIMIT 10
"""


TOP_CLAIMS_ROLLING = build_top_claims_sql(
    "date >= DATE '2025-02-15' - INTERVAL 3 MONTH"
)

TOP_CLAIMS_QUARTER = build_top_claims_sql("year = 2024 AND quarter(date) = 4")

TOP_EXPENSES_YEAR = f"""{build_report_groups_cte("year = 2024", "closing - opening")}
SELECT reg_ans, cnpj, razao_social, total::DOUBLE AS despesa
FROM groups ORDER BY {_RANK_ORDER} LIMIT 10
"""

TOP_CLAIMS_EVERY_QUARTER = f"""{build_report_groups_cte(IS_CLAIM, "opening - closing", "quarter_start,")}
SELECT quarter_start,
       (row_number() OVER (PARTITION BY quarter_start ORDER BY {_RANK_ORDER}))::INT AS position,
       reg_ans AS operadora, cnpj, razao_social, total::DOUBLE AS total_despesa
FROM groups QUALIFY position <= 10
"""

TOP_CLAIMS_LATEST_PUBLISHED = f"""
SELECT position, * EXCLUDE (position) FROM ({TOP_CLAIMS_EVERY_QUARTER})
WHERE quarter_start < DATE '2025-07-01' QUALIFY quarter_start = max(quarter_start) OVER ()
"""

TOP_CLAIMS_ROLLING_HISTORY = f"""{WITH_LEDGER},
totals AS (
    SELECT as_of::DATE AS as_of, insurer, sum(claims) AS claims
    FROM generate_series(DATE '2022-01-15', DATE '2025-06-15', INTERVAL 1 MONTH) days(as_of)
    JOIN claims_rows ON date BETWEEN as_of - INTERVAL 3 MONTH AND as_of
    GROUP BY ALL
)
SELECT as_of,
       (row_number() OVER (PARTITION BY as_of ORDER BY claims DESC, insurer))::INT AS position,
       insurer, claims
FROM totals QUALIFY position <= 10
"""

TOP_CLAIMS_CORRECTED = f"""{WITH_LEDGER},
kept AS (FROM current_rows WHERE quarter_start = DATE '2024-10-01' AND {IS_CLAIM}),
totals AS (
    SELECT insurer, sum(opening - closing) AS claims FROM kept k
    WHERE NOT EXISTS (
        FROM kept below WHERE below.insurer = k.insurer
        AND below.account <> k.account AND starts_with(below.account, k.account))
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY claims DESC, insurer))::INT AS position,
       insurer, {fill_label_sql("cnpj")}, {fill_label_sql("razao_social")}, claims
FROM totals LEFT JOIN registered r USING (insurer) QUALIFY position <= 10
"""

RESTATE_WITH_RECOVERED_ROWS = f"""{WITH_LEDGER},
lenient AS (
    SELECT coalesce(insurer, '') AS insurer, descricao, vl_saldo_inicial, vl_saldo_final,
           date IS NULL OR {HAS_BAD_AMOUNT} AS moved,
           date_trunc('quarter', coalesce(date, {DAY_FIRST_DATE}))::DATE AS quarter_start,
           coalesce(opening, {parse_grouped_amount_sql("vl_saldo_inicial")}) AS opening,
           coalesce(closing, {parse_grouped_amount_sql("vl_saldo_final")}) AS closing
    FROM lines
)
SELECT insurer, quarter_start, count(*) AS n_rows, count(*) FILTER (moved) AS n_recovered,
       sum(opening - closing) FILTER ({IS_CLAIM} AND NOT moved) AS claims_before,
       sum(opening - closing) FILTER ({IS_CLAIM}) AS claims_after
FROM lenient WHERE quarter_start IS NOT NULL AND NOT {HAS_BAD_AMOUNT} GROUP BY ALL
"""
