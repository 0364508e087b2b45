"""DuckDB SQL equivalents of the ledger data quality checks."""

from balancete.queries.shared_sql import (
    DAY_FIRST_DATE,
    HAS_BAD_AMOUNT,
    IS_CLAIM,
    WITH_LEDGER,
    normalize_text_sql,
    parse_grouped_amount_sql,
)

_SOURCE_COLUMNS = (
    "data, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final"
)

LEDGER_QUALITY_PROFILE = f"""{WITH_LEDGER}
SELECT source_file, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       count(*) FILTER (insurer IS NULL) AS missing_keys,
       count(*) FILTER (insurer <> reg_ans) AS padded_keys,
       count(*) FILTER (date IS NULL) AS bad_dates,
       count(*) FILTER (date > loaded_at::DATE) AS future_dates,
       count(*) FILTER (vl_saldo_inicial IS NULL OR vl_saldo_final IS NULL) AS null_balances,
       count(*) FILTER ({HAS_BAD_AMOUNT}) AS bad_amounts,
       count(*) - count(DISTINCT ({_SOURCE_COLUMNS})) AS surplus_rows
FROM lines GROUP BY source_file
"""

REPLAY_QUARANTINE = f"""{WITH_LEDGER},
retried AS (
    SELECT source_file, reg_ans, cd_conta_contabil, data, vl_saldo_inicial, vl_saldo_final,
           coalesce(date, {DAY_FIRST_DATE}) AS parsed_date,
           coalesce(opening, {parse_grouped_amount_sql("vl_saldo_inicial")})::DECIMAL(18, 2) AS opening,
           coalesce(closing, {parse_grouped_amount_sql("vl_saldo_final")})::DECIMAL(18, 2) AS closing
    FROM lines WHERE date IS NULL OR {HAS_BAD_AMOUNT}
)
SELECT *, parsed_date IS NOT NULL AND NOT {HAS_BAD_AMOUNT} AS recovered FROM retried
"""

DUPLICATE_LEDGER_ROWS = f"""
SELECT {_SOURCE_COLUMNS}, count(*) AS n_copies, count(DISTINCT source_file) AS n_files,
       count(DISTINCT (source_file, loaded_at)) AS n_loads, min(loaded_at) AS first_loaded_at
FROM ledger_lines GROUP BY ALL HAVING count(*) > 1
"""

JOIN_COVERAGE = """
WITH filed AS (
    SELECT trim(reg_ans, ' ') AS insurer, count(*) AS n_lines, count(DISTINCT reg_ans) AS spellings
    FROM ledger_lines WHERE reg_ans IS NOT NULL GROUP BY 1
),
registered AS (
    SELECT trim(registro_ans, ' ') AS insurer, count(*) AS n_entries,
           count(DISTINCT (cnpj, razao_social)) AS pairs
    FROM insurer_registry WHERE registro_ans IS NOT NULL GROUP BY 1
)
SELECT insurer, coalesce(n_lines, 0) AS ledger_rows, coalesce(n_entries, 0) AS registry_rows,
       coalesce(spellings, 0) AS ledger_spellings, coalesce(pairs, 0) AS label_pairs,
       ledger_rows * greatest(registry_rows, 1) AS joined_rows,
       CASE WHEN n_entries IS NULL THEN 'unregistered' WHEN n_lines IS NULL THEN 'no_statements'
            WHEN n_entries > 1 THEN 'multiplied' ELSE 'ok' END AS status
FROM filed FULL JOIN registered USING (insurer)
"""

MISSED_CLAIMS_DESCRIPTIONS = f"""{WITH_LEDGER}
SELECT descricao, count(*) AS n_rows, count(DISTINCT insurer) AS n_insurers,
       sum(opening - closing) AS missed_amount
FROM lines
WHERE NOT {IS_CLAIM} AND contains({normalize_text_sql("descricao")}, 'MEDICOHOSPITALAR')
    AND contains({normalize_text_sql("descricao")}, 'EVENTOSSINISTROSCONHECIDOSOUAVISADOS')
GROUP BY descricao
"""

FILING_GAPS = f"""{WITH_LEDGER},
due AS (
    SELECT insurer,
           unnest(generate_series(min(quarter_start), DATE '2024-10-01', INTERVAL 3 MONTH))::DATE
               AS quarter_start
    FROM filed WHERE year <= 2024 GROUP BY insurer
),
unfiled AS (
    SELECT *, 4 * year(quarter_start) + quarter(quarter_start)
              - row_number() OVER (PARTITION BY insurer ORDER BY quarter_start) AS run
    FROM due ANTI JOIN filed USING (insurer, quarter_start)
)
SELECT insurer, min(quarter_start) AS gap_start, max(quarter_start) AS gap_end,
       count(*)::INT AS n_quarters, gap_end = DATE '2024-10-01' AS is_open
FROM unfiled GROUP BY insurer, run
"""

FILING_DELAYS = f"""{WITH_LEDGER},
delays AS (
    SELECT quarter_start,
           (min(loaded_at)::DATE - (quarter_start + INTERVAL 3 MONTH)::DATE + 1)::INT AS days
    FROM filed GROUP BY insurer, quarter_start
)
SELECT quarter_start, count(*) AS n_insurers, quantile_disc(days, 0.5) AS median_days,
       quantile_disc(days, 0.95) AS p95_days, max(days) AS max_days
FROM delays GROUP BY quarter_start
"""

ARCHIVE_RECONCILIATION = """
WITH held AS (SELECT file_name FROM held_files WHERE folder = 'demonstracoes_contabeis'),
in_folder AS (SELECT path FROM ledger_archives WHERE NOT contains(path, '/')),
loaded AS (SELECT source_file FROM ledger_lines),
archives AS (
    SELECT file_name, file_name IN (FROM held) AS is_held,
           file_name IN (FROM in_folder) AS is_in_folder, file_name IN (FROM loaded) AS is_loaded
    FROM (FROM held UNION FROM in_folder UNION FROM loaded) WHERE file_name LIKE '%.zip'
)
SELECT *, if(is_loaded, 'loaded', if(is_in_folder, 'waiting', 'lost')) AS status FROM archives
"""

BALANCE_SHEET_CHECK = f"""{WITH_LEDGER}
SELECT insurer, quarter_start, a.closing::DECIMAL(18, 2) AS assets,
       l.closing::DECIMAL(18, 2) AS liabilities, a.closing - l.closing AS difference
FROM (FROM current_rows WHERE account = '1') a
FULL JOIN (FROM current_rows WHERE account = '2') l USING (insurer, quarter_start)
WHERE a.closing IS DISTINCT FROM l.closing
"""

EXPENSE_SIGN_CONVENTIONS = f"""{WITH_LEDGER}
SELECT insurer, count(*) FILTER (closing < 0) AS n_negative,
       count(*) FILTER (closing > 0) AS n_positive,
       CASE WHEN max(closing) < 0 THEN 'negative' WHEN min(closing) > 0 THEN 'positive'
            ELSE 'mixed' END AS convention
FROM current_rows WHERE account = '4' AND closing <> 0 GROUP BY insurer
"""
