"""DuckDB reference SQL for the queries on ledger rows, balances and accounts."""

from balancete.queries.shared_sql import HAS_BAD_AMOUNT, WITH_LEDGER, fill_label_sql

BUILD_TYPED_LEDGER = f"""{WITH_LEDGER}
SELECT quarter_start, date AS data, reg_ans, cd_conta_contabil, descricao,
       opening::DECIMAL(18, 2) AS vl_saldo_inicial, closing::DECIMAL(18, 2) AS vl_saldo_final,
       source_file, loaded_at
FROM lines WHERE date IS NOT NULL AND NOT {HAS_BAD_AMOUNT}
"""

LABEL_LEDGER = f"""{WITH_LEDGER}
SELECT source_file, insurer, id AS registry_id, {fill_label_sql("cnpj")}, {fill_label_sql("razao_social")},
       year, quarter(date)::INT AS quarter, cd_conta_contabil, closing - opening AS balance_change
FROM lines LEFT JOIN registered r USING (insurer)
"""

EXPENSES_PIVOT = f"""{WITH_LEDGER}
SELECT insurer, year,
       sum(closing - opening) FILTER (quarter(date) = 1) AS q1,
       sum(closing - opening) FILTER (quarter(date) = 2) AS q2,
       sum(closing - opening) FILTER (quarter(date) = 3) AS q3,
       sum(closing - opening) FILTER (quarter(date) = 4) AS q4,
       sum(closing - opening) AS despesa
FROM usable GROUP BY insurer, year
"""

LATEST_BALANCES = f"""{WITH_LEDGER}
SELECT insurer, quarter_start, account, opening::DECIMAL(18, 2) AS opening,
       closing::DECIMAL(18, 2) AS closing, loaded_at, n_rows
FROM current_rows
"""

RESTATED_BALANCES = f"""{WITH_LEDGER},
versions AS (
    SELECT insurer, quarter_start, account, loaded_at, max(closing) AS new,
           lag(max(closing)) OVER (
               PARTITION BY insurer, quarter_start, account ORDER BY loaded_at) AS old
    FROM filed WHERE account IS NOT NULL AND closing IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT insurer, quarter_start, account, loaded_at, old::DECIMAL(18, 2) AS previous_closing,
       new::DECIMAL(18, 2) AS closing, new - old AS difference
FROM versions WHERE new <> old
"""

BALANCE_CONTINUITY_BREAKS = f"""{WITH_LEDGER}
SELECT insurer, now.quarter_start, account, now.opening::DECIMAL(18, 2) AS opening,
       before.closing::DECIMAL(18, 2) AS previous_closing,
       now.opening - before.closing AS difference
FROM current_rows now JOIN current_rows before USING (insurer, account, year)
WHERE quarter(now.date) = quarter(before.date) + 1 AND now.opening <> before.closing
"""

_WITH_PREFIXES = f"""{WITH_LEDGER},
prefixes AS (
    SELECT insurer, quarter_start, account AS child, closing AS child_closing,
           left(account, unnest(range(1, length(account)))) AS account
    FROM current_rows
)"""

ACCOUNT_SUM_CHECK = f"""{_WITH_PREFIXES},
children AS (
    FROM prefixes JOIN current_rows USING (insurer, quarter_start, account)
    QUALIFY length(account) = max(length(account)) OVER (PARTITION BY insurer, quarter_start, child)
)
SELECT insurer, quarter_start, account, min(closing)::DECIMAL(18, 2) AS closing,
       sum(child_closing) AS children_closing, count(*) AS n_children,
       min(closing) - sum(child_closing) AS difference
FROM children GROUP BY insurer, quarter_start, account HAVING difference <> 0
"""

ACCOUNT_ROLLUP = f"""{_WITH_PREFIXES},
counted AS (
    SELECT *, left(account, unnest(generate_series(1, least(length(account), 4)))) AS account_prefix
    FROM current_rows ANTI JOIN prefixes USING (insurer, quarter_start, account)
)
SELECT quarter_start, account_prefix, count(DISTINCT insurer) AS n_insurers, count(*) AS n_leaves,
       sum(opening) AS opening, sum(closing) AS closing
FROM counted GROUP BY quarter_start, account_prefix
"""

ACCOUNT_CATALOG = f"""{WITH_LEDGER},
spelled AS (
    SELECT *, count(descricao) OVER (PARTITION BY account, descricao) AS uses
    FROM lines WHERE account IS NOT NULL
),
chart AS (
    SELECT account, first(descricao ORDER BY uses DESC, descricao) AS descricao,
           count(DISTINCT descricao) AS n_spellings, count(*) AS n_rows,
           count(DISTINCT insurer) AS n_insurers
    FROM spelled GROUP BY account
),
ancestors AS (
    FROM (SELECT account, left(account, unnest(range(1, length(account)))) AS ancestor FROM chart)
    WHERE ancestor IN (SELECT account FROM chart)
)
SELECT chart.*, max(ancestor) AS parent_account, (count(ancestor) + 1)::INT AS depth
FROM chart LEFT JOIN ancestors USING (account) GROUP BY ALL
"""
