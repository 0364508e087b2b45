"""Audits of the files in the download folders and their ingestion outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    posexplode,
    when,
)

from balancete.functions.columns import any_of
from balancete.functions.values import trimmed_key
from balancete.plans.registry import FIELD_WIDTHS, clean_records
from balancete.schema import LEDGER_FOLDER, REGISTRY_COLUMNS
from balancete.sources.delimited import DELIMITER, DelimitedFiles
from balancete.sources.folders import (
    ARCHIVE_SUFFIX,
    DELIMITED_SUFFIX,
    is_top_level_with_suffix,
)


def read_registry_records(files: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Return the cleaned records that a registry load would store, with the standard columns."""
    return clean_records(
        DelimitedFiles.plain(files, delimiter).staged().records(REGISTRY_COLUMNS)
    )


def audit_registry_files(files: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Report the ``status``, encoding and record counts of every file in the registry folder."""
    staged_files = DelimitedFiles.plain(files, delimiter).staged()
    exceeds_width = any_of(length(name) > width for name, width in FIELD_WIDTHS.items())
    accepted = staged_files.records(["registro_ans", *FIELD_WIDTHS]).select(
        "source_file",
        lit(True).alias("n_accepted"),
        lit(False).alias("n_rejected"),
        col("origin.is_short").alias("n_short"),
        exceeds_width.alias("n_cut"),
        trimmed_key(col("registro_ans")).isNull().alias("n_keyless"),
    )
    rejected = staged_files.rejects().select(
        "source_file", lit(True).alias("n_rejected")
    )
    count_cols = accepted.columns[1:]
    counts = (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(*(count_if(name).alias(name) for name in count_cols))
    )

    is_loaded = col("fault").isNull()
    file_stats = (
        staged_files.members().join(counts, "source_file", "left").fillna(0, count_cols)
    )
    audited = file_stats.select(
        col("source_file").alias("path"),
        coalesce("fault", lit("loaded")).alias("status"),
        *(when(is_loaded, col(name)).alias(name) for name in ("encoding", *count_cols)),
    )
    ignored = files.where(~is_top_level_with_suffix(DELIMITED_SUFFIX)).select(
        "path", lit("ignored").alias("status")
    )
    return audited.unionByName(ignored, allowMissingColumns=True)


def audit_archives(files: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Report the ``status``, member counts and record counts of every file in the archive folder.

    The status is ``no_rows`` if an archive can be extracted but contains no loadable records.
    """
    counts = DelimitedFiles.zipped(files, delimiter).counts()
    status = (
        when(~is_top_level_with_suffix(ARCHIVE_SUFFIX), "ignored")
        .when(col("is_corrupt"), "bad_archive")
        .when(col("n_accepted") > 0, "loaded")
        .otherwise("no_rows")
    )
    count_cols = ["n_members", "n_bad_members", "n_accepted", "n_rejected"]
    audited = files.join(counts, col("path") == col("source_file"), "left")
    return audited.select("path", status.alias("status"), *count_cols).fillna(
        0, count_cols
    )


def reconcile_archives(
    manifest: DataFrame, files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Reconcile archive names across the manifest, the download folder and the ledger.

    ``status`` is ``loaded`` if the archive is in the ledger, otherwise ``waiting`` if it is in the
    folder, otherwise ``lost``. A lost archive needs attention: as long as the manifest lists it,
    no download plan fetches it again.
    """
    sources = {
        "is_held": manifest.where(col("folder") == LEDGER_FOLDER).select("file_name"),
        "is_in_folder": files.where(is_top_level_with_suffix(ARCHIVE_SUFFIX)).select(
            "path"
        ),
        "is_loaded": ledger.select("source_file"),
    }
    occurrences = reduce(
        DataFrame.union,
        (df.withColumn("place", lit(flag_col)) for flag_col, df in sources.items()),
    )
    archives = (
        occurrences.where(col("file_name").endswith(ARCHIVE_SUFFIX))
        .groupBy("file_name")
        .agg(
            *(bool_or(col("place") == flag_col).alias(flag_col) for flag_col in sources)
        )
    )
    status = when(col("is_loaded"), "loaded").when(col("is_in_folder"), "waiting")
    return archives.withColumn("status", status.otherwise("lost"))


def profile_headers(
    archives: DataFrame, registry_files: DataFrame, delimiter: str = DELIMITER
) -> DataFrame:
    """Report file counts, spelling variants and position range per source and header column."""
    ledger = DelimitedFiles.zipped(archives, delimiter, headers_only=True).members()
    registry = DelimitedFiles.plain(
        registry_files, delimiter, headers_only=True
    ).members()
    headers = ledger.withColumn("source", lit("ledger")).union(
        registry.withColumn("source", lit("registry"))
    )
    header_fields = headers.select(
        "source", "modified_at", posexplode(arrays_zip("header", "spellings"))
    )
    column_stats = header_fields.groupBy(
        "source", col("col.header").alias("column_name")
    ).agg(
        count("*").alias("n_files"),
        count_if(col("pos") == 0).alias("n_first"),
        count_distinct("col.spellings").alias("n_spellings"),
        (F.min("pos") + 1).alias("min_position"),
        (F.max("pos") + 1).alias("max_position"),
        F.min("modified_at").alias("first_seen"),
    )
    # Every file has exactly one first column, so n_first sums to the source's file count.
    total_files = F.sum("n_first").over(Window.partitionBy("source"))
    return column_stats.select(
        "source",
        "column_name",
        "n_files",
        (total_files - col("n_files")).alias("n_lacking"),
        "n_spellings",
        "min_position",
        "max_position",
        "first_seen",
    )
