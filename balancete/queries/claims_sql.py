"""DuckDB reference SQL for the claims queries."""

from balancete.queries.shared_sql import IS_CLAIM, WITH_LEDGER, fill_label_sql

CLAIMS_BY_QUARTER = f"""{WITH_LEDGER}
SELECT insurer, quarter_start, {fill_label_sql("cnpj")}, {fill_label_sql("razao_social")}, n_rows, claims
FROM quarterly LEFT JOIN registered r USING (insurer)
"""

CLAIMS_WITH_NAME_AS_OF = f"""{WITH_LEDGER}
SELECT insurer, quarter_start, claims, seq, razao_social, uf
FROM quarterly LEFT JOIN registry_updates
    ON insurer = trim(registro_ans, ' ') AND changed_at < quarter_start + INTERVAL 3 MONTH
QUALIFY row_number() OVER (
    PARTITION BY insurer, quarter_start ORDER BY changed_at DESC, seq DESC) = 1
"""

CLAIMS_RANKING = f"""{WITH_LEDGER},
ranked AS (
    SELECT year, insurer, claims, rank() OVER down AS claims_rank,
           sum(claims) OVER down AS cumulative_claims,
           sum(claims) OVER down / nullif(sum(claims) OVER (PARTITION BY year), 0)
               AS cumulative_share
    FROM yearly WINDOW down AS (PARTITION BY year ORDER BY claims DESC)
)
SELECT now.*, before.claims_rank AS previous_rank
FROM ranked now LEFT JOIN ranked before
    ON before.insurer = now.insurer AND before.year = now.year - 1
"""

CLAIMS_GROWTH = f"""{WITH_LEDGER},
compared AS (
    SELECT now.insurer, now.quarter_start, now.claims,
           date_diff('quarter', past.quarter_start, now.quarter_start) AS age, past.claims AS past
    FROM quarterly now JOIN quarterly past USING (insurer)
)
SELECT insurer, quarter_start, claims,
       sum(past) FILTER (age = 1) AS previous_claims,
       sum(past) FILTER (age = 4) AS year_ago_claims,
       (claims - year_ago_claims) / nullif(abs(year_ago_claims), 0) AS yearly_growth,
       sum(past) FILTER (age BETWEEN 0 AND 3) AS trailing_claims
FROM compared GROUP BY insurer, quarter_start, claims
"""

CLAIMS_DEVELOPMENT = f"""{WITH_LEDGER},
arrivals AS (
    SELECT quarter_start, (date_diff('month', quarter_start, loaded_at) - 2)::INT AS month_no,
           count(*) AS n_rows, sum(claims) AS claims
    FROM claims_rows GROUP BY ALL
)
SELECT *, sum(claims) OVER (PARTITION BY quarter_start ORDER BY month_no) AS known_claims,
       known_claims / nullif(sum(claims) OVER (PARTITION BY quarter_start), 0) AS known_share
FROM arrivals
"""

LOSS_RATIO = f"""{WITH_LEDGER}
SELECT insurer, year,
       sum(opening - closing) FILTER ({IS_CLAIM}) AS claims,
       sum(closing - opening) FILTER (contains(descricao, 'CONTRAPRESTAÇÕES EFETIVAS')) AS premiums,
       CASE WHEN premiums > 0 THEN claims / premiums END AS loss_ratio
FROM usable GROUP BY insurer, year HAVING claims IS NOT NULL OR premiums IS NOT NULL
"""

CLAIMS_CUBE = f"""{WITH_LEDGER},
labelled AS (
    SELECT year, {fill_label_sql("uf")}, {fill_label_sql("modalidade")}, insurer, claims
    FROM claims_rows LEFT JOIN registered r USING (insurer)
)
SELECT year, uf, modalidade, sum(claims) AS claims, count(*) AS n_rows,
       count(DISTINCT insurer) AS n_insurers
FROM labelled GROUP BY CUBE (year, uf, modalidade) HAVING count(*) > 0
"""

MARKET_CONCENTRATION = f"""{WITH_LEDGER},
labelled AS (
    SELECT year, {fill_label_sql("uf")}, insurer, claims
    FROM yearly LEFT JOIN registered r USING (insurer) WHERE claims > 0
),
shares AS (
    SELECT *, claims / sum(claims) OVER (PARTITION BY year, uf) AS share,
           row_number() OVER (PARTITION BY year, uf ORDER BY claims DESC, insurer) AS place
    FROM labelled
)
SELECT year, uf, count(*) AS n_insurers, sum(claims) AS claims, arg_min(insurer, place) AS leader,
       sum(share) FILTER (place <= 4) AS top4_share, sum(share * share) AS hhi
FROM shares GROUP BY year, uf
"""

AUDIT_SAMPLE = f"""{WITH_LEDGER},
units AS (
    SELECT insurer, quarter_start, cd_conta_contabil AS account, sum(claims) AS claims
    FROM claims_rows WHERE year = 2024 AND cd_conta_contabil IS NOT NULL GROUP BY 1, 2, 3
),
laid_out AS (
    SELECT *, sum(abs(claims)) OVER (ORDER BY insurer, quarter_start, account) AS finish,
           sum(abs(claims)) OVER () AS whole
    FROM units
)
SELECT insurer, quarter_start, account, claims, count(*)::INT AS n_hits
FROM laid_out JOIN generate_series(1, 200) points(k)
    ON (2 * k - 1) * whole >= 400 * (finish - abs(claims)) AND (2 * k - 1) * whole < 400 * finish
GROUP BY ALL
"""

CLAIMS_TREND = f"""{WITH_LEDGER},
points AS (SELECT *, date_diff('quarter', DATE '2022-01-01', quarter_start) AS x FROM quarterly)
SELECT insurer, count(*)::INT AS n_quarters,
       regr_slope(claims, x) AS slope, regr_intercept(claims, x) AS intercept
FROM points WHERE x BETWEEN 0 AND 11 GROUP BY insurer HAVING count(*) >= 4
"""

CLAIMS_OUTLIERS = f"""{WITH_LEDGER},
centred AS (
    SELECT *, median(claims::DECIMAL(38, 4)) OVER (PARTITION BY insurer) AS middle FROM quarterly
    QUALIFY count(*) OVER (PARTITION BY insurer) >= 6
),
spread AS (
    SELECT *, median(abs(claims - middle)) OVER (PARTITION BY insurer) AS deviation FROM centred
)
SELECT insurer, quarter_start, claims, middle::DOUBLE AS median_claims, deviation::DOUBLE AS mad
FROM spread WHERE abs(claims - middle) > 5 * deviation
"""
