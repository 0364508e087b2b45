"""DuckDB SQL equivalents of the name search queries."""

from balancete.queries.shared_sql import MATCHES_SAUDE, WITH_LEDGER

SEARCH_REGISTRY = f"SELECT * FROM insurer_registry WHERE {MATCHES_SAUDE}"

SEARCH_WITH_CLAIMS = f"""{WITH_LEDGER}
SELECT id, registro_ans, razao_social, nome_fantasia, sum(claims) AS claims,
       count(DISTINCT quarter_start)::INT AS n_quarters
FROM insurer_registry LEFT JOIN claims_rows ON insurer = trim(registro_ans, ' ') AND year = 2024
WHERE {MATCHES_SAUDE} GROUP BY ALL
"""

ANSWER_SEARCH_REQUESTS = r"""
WITH answers AS (
    SELECT term, count(id) AS n_matches, min(id) AS first_id
    FROM (SELECT DISTINCT coalesce(filtro, '') AS term FROM search_requests)
    LEFT JOIN insurer_registry ON term = ''
        OR lower(razao_social) LIKE '%' || lower(term) || '%' ESCAPE '\'
        OR lower(nome_fantasia) LIKE '%' || lower(term) || '%' ESCAPE '\'
    GROUP BY term
)
SELECT DISTINCT request_id, filtro, n_matches, first_id
FROM search_requests JOIN answers ON term = coalesce(filtro, '')
"""

APPROX_TOP_SEARCH_TERMS = """
SELECT lower(filtro) AS term, count(DISTINCT request_id) AS n_requests
FROM search_requests WHERE filtro <> '' GROUP BY 1
QUALIFY 100 * n_requests >= sum(n_requests) OVER ()
"""
