"""DuckDB SQL queries for the expected final output of each streaming job."""

from balancete.queries import ledger_sql, registry_sql, reports_sql
from balancete.queries.shared_sql import HAS_BAD_AMOUNT, WITH_LEDGER

STREAM_TYPED_LEDGER = f"""{WITH_LEDGER},
sorted AS (
    SELECT *, CASE WHEN data IS NULL THEN 'missing_date' WHEN date IS NULL THEN 'bad_date'
                   WHEN {HAS_BAD_AMOUNT} THEN 'bad_amount' ELSE 'accepted' END AS outcome
    FROM lines
)
SELECT loaded_at::DATE AS load_day, outcome, count(*) AS n_rows,
       sum(closing) FILTER (outcome = 'accepted') AS closing_total
FROM sorted GROUP BY ALL
"""

STREAM_CLAIMS_BY_QUARTER = f"{WITH_LEDGER} SELECT * FROM quarterly"

STREAM_TOP_CLAIMS = reports_sql.TOP_CLAIMS_QUARTER

STREAM_LATEST_BALANCES = (
    f"SELECT * EXCLUDE (n_rows) FROM ({ledger_sql.LATEST_BALANCES})"
)

STREAM_REGISTRY_UPSERT = f"""
SELECT id, registro_ans, cnpj, razao_social, nome_fantasia, uf, telefone, site, seq, changed_at
FROM ({registry_sql.build_upsert_sql("changed_at DESC NULLS LAST, seq DESC")})
"""

STREAM_SEARCH_TRAFFIC = """
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (coalesce(filtro, '') = '') AS n_unfiltered,
       count(*) FILTER (regexp_matches(filtro, '[%_]')) AS n_patterns
FROM (SELECT DISTINCT * FROM search_requests) GROUP BY 1
"""
