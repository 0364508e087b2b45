"""Entity resolution for the registry: fuzzy name matching, business groups and golden records."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    reverse,
    struct,
    trim,
    when,
    xxhash64,
)

from balancete.functions.columns import all_of
from balancete.functions.text import fold
from balancete.functions.values import parse_whole_part, trimmed_key
from balancete.operators.edit_distance import fuzzy_self_join
from balancete.operators.graph import connected_components, link_by_shared_value
from balancete.operators.lookup import LookupTable
from balancete.operators.ordered import with_serial_ids
from balancete.plans.registry import (
    FILE_ORDER,
    IDENTIFIER_LENGTHS,
    SALES_REGION,
    repair_identifier,
)
from balancete.schema import REGISTRY_COLUMNS
from balancete.scratch import stage

MAX_EDIT_DISTANCE = 2

# Two records are the same company if the weights of their matching fields reach the threshold.
# Related companies share tax numbers and addresses, so neither is sufficient alone.
MATCH_WEIGHTS = {
    "registration": 4,
    "name": 4,
    "tax_number": 3,
    "street": 2,
    "phone": 2,
    "postcode": 1,
    "mailbox": 1,
}
MATCH_THRESHOLD = 7


def find_similar_names(
    registry: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find all pairs of normalized legal names within ``max_edits``, with each name's lowest id."""
    by_name = registry.groupBy(fold(col("razao_social")).alias("text"))
    names = stage(by_name.agg(F.min("id").alias("id"))).where(col("text") != "")
    pairs = fuzzy_self_join(names, max_edits).toDF("name_a", "name_b", "distance")
    return (
        pairs.join(names.toDF("name_a", "id_a"), "name_a")
        .join(names.toDF("name_b", "id_b"), "name_b")
        .select("name_a", "name_b", "distance", "id_a", "id_b")
    )


def find_business_groups(registry: DataFrame) -> DataFrame:
    """Group rows transitively linked by a shared registration number, tax number or email."""
    identifiers = array("registro_ans", "cnpj", lower("endereco_eletronico"))
    members = (
        registry.select(
            col("id").alias("node"), posexplode(identifiers).alias("kind", "text")
        )
        .where(trim("text") != "")
        .select("node", concat("kind", trim("text")).alias("value"))
    )
    groups = connected_components(link_by_shared_value(members)).withColumnRenamed(
        "node", "id"
    )
    return registry.join(groups, "id", "left").select(
        "id",
        coalesce("component", "id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def resolve_companies(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming records into one golden record per company.

    Each field takes its most frequent non-null value, with ties broken by the latest record.
    ``registry_id`` is the company's lowest stored id, or null if it has only incoming records.
    """
    records = stage(assign_companies(registry, incoming))
    value_counts = (
        records.unpivot(
            ["company_no", "record_no"], list(REGISTRY_COLUMNS), "field", "value"
        )
        .dropna(subset="value")
        .groupBy("company_no", "field", "value")
        .agg(struct(count("*"), F.max("record_no")).alias("support"))
    )
    golden_records = value_counts.groupBy("company_no").agg(
        *(
            max_by("value", when(col("field") == name, col("support"))).alias(name)
            for name in REGISTRY_COLUMNS
        )
    )
    provenance = records.groupBy("company_no").agg(
        F.min("id").alias("registry_id"),
        count("id").alias("n_stored"),
        count("source_file").alias("n_delivered"),
    )
    return provenance.join(golden_records, "company_no", "left")


def assign_companies(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Repair all stored and incoming records and assign each a ``record_no`` and ``company_no``.

    Each minimal field set that reaches the match threshold becomes a match key, and records that
    share a key are linked. This yields the same companies as pairwise scoring, without its cost.
    """
    stored = registry.select("id", *_repaired_fields())
    combined = stored.unionByName(
        incoming.select(*FILE_ORDER, *_repaired_fields()), allowMissingColumns=True
    )
    records = stage(
        with_serial_ids(stage(combined), [*FILE_ORDER, "id"], name="record_no")
    )
    match_df = stage(records.select(col("record_no").alias("node"), *_match_columns()))
    field_sets = get_minimal_match_field_sets()
    exact_keys = _explode_match_keys(match_df, field_sets)
    fuzzy_keys = _explode_match_keys(
        _expand_similar_names(match_df), [s for s in field_sets if "name" in s]
    )
    companies = connected_components(
        link_by_shared_value(exact_keys, guests=fuzzy_keys)
    )
    return records.join(companies, col("record_no") == col("node"), "left").select(
        coalesce("component", "record_no").alias("company_no"), *records.columns
    )


def get_minimal_match_field_sets() -> list[tuple[str, ...]]:
    """Return the field sets whose weights reach ``MATCH_THRESHOLD`` with no redundant field."""
    minimal_sets = []
    for size in range(1, len(MATCH_WEIGHTS) + 1):
        for fields in combinations(MATCH_WEIGHTS, size):
            weights = [MATCH_WEIGHTS[name] for name in fields]
            if sum(weights) >= MATCH_THRESHOLD > sum(weights) - min(weights):
                minimal_sets.append(fields)
    return minimal_sets


def _repaired_fields() -> list[Column]:
    fields = {name: trimmed_key(col(name)) for name in REGISTRY_COLUMNS}
    fields |= {name: repair_identifier(name) for name in IDENTIFIER_LENGTHS}
    fields[SALES_REGION] = parse_whole_part(col(SALES_REGION).cast("string")).cast(
        "string"
    )
    return [value.alias(name) for name, value in fields.items()]


def _match_columns() -> list[Column]:
    def extract_significant_digits(name: str) -> Column:
        return regexp_replace(name, r"\A[\D0]+|\D+", "")

    normalized = {
        "registration": extract_significant_digits("registro_ans"),
        "name": fold(col("razao_social")),
        "tax_number": extract_significant_digits("cnpj"),
        "street": fold(col("logradouro")),
        "phone": extract_significant_digits("telefone"),
        "postcode": extract_significant_digits("cep"),
        "mailbox": lower("endereco_eletronico"),
    }
    return [nullif(value, lit("")).alias(name) for name, value in normalized.items()]


def _expand_similar_names(match_df: DataFrame) -> DataFrame:
    """Copy each record under every more frequent name within ``MAX_EDIT_DISTANCE`` of its own.

    Expanding one side is enough to link a pair, which avoids fan-out on high-frequency names.
    """
    name_counts = stage(match_df.groupBy(col("name").alias("text")).count().dropna())
    pairs = (
        fuzzy_self_join(name_counts, MAX_EDIT_DISTANCE)
        .join(name_counts.toDF("text_a", "count_a"), "text_a")
        .join(name_counts.toDF("text_b", "count_b"), "text_b")
    )
    pair = array("text_a", "text_b")
    rarer_first = when(col("count_a") <= col("count_b"), pair).otherwise(reverse(pair))
    similar_names = LookupTable(
        pairs.select(rarer_first[0], rarer_first[1]).toDF("name", "near_name"), "name"
    )
    return similar_names.attach(match_df, "inner").withColumn("name", col("near_name"))


def _explode_match_keys(
    match_df: DataFrame, field_sets: list[tuple[str, ...]]
) -> DataFrame:
    keys = array(*map(_match_key, field_sets))
    return match_df.select("node", explode(keys).alias("value")).dropna()


def _match_key(fields: tuple[str, ...]) -> Column:
    """Return a 128-bit hash of the field names and values, or null if any value is null."""
    hash_parts = (
        xxhash64(lit(f"{part} {fields}"), *fields).alias(part)
        for part in ("high", "low")
    )
    return when(all_of(col(name).isNotNull() for name in fields), struct(*hash_parts))
