"""Lookups, cleaning and change detection for the insurer registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    lit,
    lpad,
    regexp_replace,
    struct,
    substring,
    to_json,
    translate,
    trim,
    when,
)

from balancete.functions.columns import any_of, column, with_computed_columns
from balancete.functions.tax_numbers import tax_number_fault
from balancete.functions.values import fill_missing_label, parse_whole_part
from balancete.operators.ordered import OrderedRows
from balancete.operators.ranking import first_per_group

# Maximum field lengths in characters; longer values are truncated.
FIELD_WIDTHS = {"telefone": 15, "fax": 15, "cep": 10}

SALES_REGION = "regiao_de_comercializacao"

# Records from a folder's files are applied in this order.
FILE_ORDER = ("source_file", "row_no")

# Numeric identifiers and their fixed lengths, or None if the length varies.
IDENTIFIER_LENGTHS = {
    "registro_ans": None,
    "cnpj": 14,
    "cep": 8,
    "telefone": None,
    "fax": None,
}

_COMPARED_COLUMNS = ("cnpj", "razao_social", "modalidade", "uf")
_VERSIONED_COLUMNS = ("razao_social", "nome_fantasia", "uf")


def get_latest_records(registry: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest registry record for each ``insurer``."""
    return _get_latest_per_insurer(registry, ("id",)).select("insurer", *columns)


def with_labels(totals: DataFrame, registry: DataFrame, *columns: str) -> DataFrame:
    """Join registry columns as report labels onto totals that have few rows per ``insurer``."""
    joined = totals.join(get_latest_records(registry, *columns), "insurer", "left")
    return joined.withColumns({name: fill_missing_label(col(name)) for name in columns})


def clean_records(records: DataFrame) -> DataFrame:
    """Truncate overlong phone numbers and postcodes, and parse the sales region as an integer."""
    cleaned = {name: substring(name, 1, width) for name, width in FIELD_WIDTHS.items()}
    cleaned[SALES_REGION] = parse_whole_part(col(SALES_REGION))
    return records.withColumns(
        {name: cleaned[name] for name in cleaned if name in records.columns}
    )


def repair_identifier(name: str) -> Column:
    """Undo numeric coercion of an identifier: null placeholders, ``.0`` and lost leading zeros."""
    trimmed = trim(name)
    non_missing = when(~trimmed.isin("", "nan", "None"), trimmed)
    value = regexp_replace(non_missing, r"\A(\d+)\.0\z", "$1")
    if length := IDENTIFIER_LENGTHS[name]:
        needs_padding = value.rlike(rf"\A\d{{1,{length - 1}}}\z")
        return when(needs_padding, lpad(value, length, "0")).otherwise(value)
    return value


def repair_identifiers(registry: DataFrame) -> DataFrame:
    """Return each row's repaired identifiers and a flag for whether any of them ``changed``."""
    repaired = {name: repair_identifier(name) for name in IDENTIFIER_LENGTHS}
    changed = any_of(~value.eqNullSafe(col(name)) for name, value in repaired.items())
    return registry.select(
        "id",
        *(value.alias(name) for name, value in repaired.items()),
        changed.alias("changed"),
    )


def find_invalid_tax_numbers(registry: DataFrame) -> DataFrame:
    """Find tax numbers still invalid after repair and punctuation removal, with their ``fault``."""
    normalized = with_computed_columns(
        registry, number=translate(repair_identifier("cnpj"), "./-", "")
    )
    validated = with_computed_columns(normalized, fault=tax_number_fault(col("number")))
    return validated.dropna(subset="fault").select(
        "id", "registro_ans", "cnpj", "fault"
    )


def to_json_records(registry: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``record`` with all columns, including nulls."""
    record = to_json(
        struct(*map(column, registry.columns)), {"ignoreNullFields": "false"}
    )
    return registry.select("id", record.alias("record"))


def detect_pending_changes(registry: DataFrame, records: DataFrame) -> DataFrame:
    """Diff incoming records against the registry to find new, missing and changed insurers."""
    fields = struct(*_COMPARED_COLUMNS)
    stored = _get_latest_per_insurer(registry, ("id",)).select(
        "insurer", fields.alias("stored")
    )
    incoming = _get_latest_per_insurer(records, FILE_ORDER).select(
        "insurer", fields.alias("file")
    )
    old, new = col("stored"), col("file")

    def build_change(
        name: str, change_type: str, stored_value: Column, file_value: Column
    ) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(change_type).alias("change"),
            stored_value.alias("stored_value"),
            file_value.alias("file_value"),
        )

    null_value = lit(None).cast("string")
    field_changes = (
        when(
            ~old[name].eqNullSafe(new[name]),
            build_change(name, "changed", old[name], new[name]),
        )
        for name in _COMPARED_COLUMNS
    )
    changes = (
        when(
            old.isNull(),
            array(build_change("registro_ans", "new", null_value, null_value)),
        )
        .when(
            new.isNull(),
            array(build_change("registro_ans", "missing", null_value, null_value)),
        )
        .otherwise(array_compact(array(*field_changes)))
    )
    return stored.join(incoming, "insurer", "full").select("insurer", inline(changes))


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each registry row's names and state (``uf``)."""
    valid_updates = updates.dropna(subset=["id", "changed_at"])
    events = first_per_group(valid_updates, ["id", "changed_at"], [desc("seq")]).select(
        "id",
        col("changed_at").alias("valid_from"),
        struct(*_VERSIONED_COLUMNS).alias("state"),
    )
    versions = (
        OrderedRows.of(events, order=["valid_from"], keys=["id"])
        .with_previous("state_before", col("state"))
        .where(~col("state").eqNullSafe(col("state_before")))
        .with_running_sums(version_no=lit(1))
        .with_next("valid_to", col("valid_from"))
    )
    version_no = col("version_no").cast("int")
    return versions.rows.select("id", version_no, "state.*", "valid_from", "valid_to")


def _get_latest_per_insurer(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    keyed = df.withColumn("insurer", trim("registro_ans")).where(col("insurer") != "")
    return first_per_group(keyed, ["insurer"], [desc(name) for name in order])
