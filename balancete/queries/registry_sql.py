"""DuckDB SQL equivalents of the registry maintenance queries."""

from balancete.queries.shared_sql import normalize_text_sql

_UPDATE_COLUMNS = "registro_ans, razao_social, nome_fantasia, uf, telefone"


def build_upsert_sql(order: str) -> str:
    """Build SQL to upsert each id's first update by ``order``, keeping ``seq`` and ``changed_at``."""
    return f"""
WITH winners AS (
    FROM registry_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1
)
FROM insurer_registry ANTI JOIN winners USING (id)
UNION ALL BY NAME
FROM winners LEFT JOIN (SELECT * EXCLUDE ({_UPDATE_COLUMNS}) FROM insurer_registry) USING (id)
"""


def _repair_identifier_sql(column: str, pad_length: int = 0) -> str:
    cleaned = f"nullif(nullif(nullif(trim({column}, ' '), ''), 'nan'), 'None')"
    unpadded = rf"regexp_replace({cleaned}, '^([0-9]+)[.]0$', '\1')"
    return f"""CASE WHEN regexp_full_match({unpadded}, '[0-9]+') AND length({unpadded}) < {pad_length}
        THEN lpad({unpadded}, {pad_length}, '0') ELSE {unpadded} END AS {column}"""


UPSERT_REGISTRY_BY_ID = (
    f"SELECT * EXCLUDE (seq, changed_at) FROM ({build_upsert_sql('seq DESC')})"
)

INSERT_IF_ABSENT = """
SELECT id, registro_ans, cnpj, razao_social, nome_fantasia, uf, telefone,
       NULL::VARCHAR AS site, false AS inserted
FROM insurer_registry
UNION ALL
SELECT id, registro_ans, NULL, razao_social, nome_fantasia, uf, telefone, site, true
FROM registry_updates ANTI JOIN insurer_registry USING (id)
WHERE id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY id)
"""

APPEND_WITH_SERIAL_IDS = """
SELECT (SELECT coalesce(max(id), 0) FROM insurer_registry) + row_number() OVER (ORDER BY seq) AS id,
       seq, registro_ans, razao_social
FROM registry_updates
"""

REGISTRY_HISTORY = """
WITH events AS (
    FROM registry_updates WHERE id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id, changed_at)
),
starts AS (
    FROM events
    QUALIFY [razao_social, nome_fantasia, uf] IS DISTINCT FROM
        lag([razao_social, nome_fantasia, uf]) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id, (row_number() OVER in_time)::INT AS version_no, razao_social, nome_fantasia, uf,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY changed_at)
"""

REPAIR_REGISTRY_IDENTIFIERS = f"""
WITH repaired AS (
    SELECT id, [registro_ans, cnpj, cep, telefone, fax] AS before,
           {_repair_identifier_sql("registro_ans")}, {_repair_identifier_sql("cnpj", 14)}, {_repair_identifier_sql("cep", 8)},
           {_repair_identifier_sql("telefone")}, {_repair_identifier_sql("fax")}
    FROM insurer_registry
)
SELECT * EXCLUDE (before),
       [registro_ans, cnpj, cep, telefone, fax] IS DISTINCT FROM before AS changed
FROM repaired
"""

INVALID_TAX_NUMBERS = f"""
WITH numbers AS (
    SELECT id, regexp_replace(cnpj, '[./-]', '', 'g') AS number,
           [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2] AS weights,
           [TRY_CAST(number[n] AS INT) FOR n IN range(1, 15)] AS digits,
           list_sum([digits[n] * weights[n + 1] FOR n IN range(1, 13)]) % 11 AS first_rest,
           list_sum([digits[n] * weights[n] FOR n IN range(1, 14)]) % 11 AS second_rest
    FROM ({REPAIR_REGISTRY_IDENTIFIERS})
)
SELECT id, registro_ans, cnpj,
       CASE WHEN number IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(number, '[0-9]{{14}}') THEN 'malformed'
            WHEN number = repeat(number[1], 14) THEN 'placeholder'
            WHEN digits[13] <> if(first_rest < 2, 0, 11 - first_rest)
              OR digits[14] <> if(second_rest < 2, 0, 11 - second_rest) THEN 'wrong_check_digits'
       END AS fault
FROM insurer_registry JOIN numbers USING (id) WHERE fault IS NOT NULL
"""

REGISTRY_JSON_RECORDS = (
    "SELECT id, to_json(r)::VARCHAR AS record FROM insurer_registry r"
)

SQL_STORE_ROUND_TRIP = "SELECT * FROM insurer_registry"

SIMILAR_INSURER_NAMES = f"""
WITH names AS (
    SELECT {normalize_text_sql("razao_social")} AS name, min(id) AS id FROM insurer_registry
    GROUP BY 1 HAVING name <> ''
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name)::INT AS distance,
       a.id AS id_a, b.id AS id_b
FROM names a JOIN names b ON a.name < b.name AND levenshtein(a.name, b.name) <= 2
"""

INSURER_GROUPS = """
WITH RECURSIVE shared AS (
    SELECT id, unnest([1, 2, 3]) AS kind,
           nullif(trim(unnest([registro_ans, cnpj, lower(endereco_eletronico)]), ' '), '') AS value
    FROM insurer_registry
),
reached(id, other) AS (
    SELECT id, id FROM insurer_registry
    UNION
    SELECT reached.id, b.id
    FROM reached JOIN shared a ON a.id = reached.other JOIN shared b USING (kind, value)
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""

SQL_STORE_SYNC_REGISTRY = UPSERT_REGISTRY_BY_ID
