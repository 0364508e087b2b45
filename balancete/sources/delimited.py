"""Reader for plain or zipped delimited files with per-file headers and encodings.

Spark's CSV reader does not open ZIP archives, applies one header to all files by position and
silently replaces undecodable bytes. Instead, a small Python step splits each file into blocks of
complete records, and Spark parses the fields and maps them to columns using that file's header.
Each archive is decompressed by a single task, but its blocks can be processed in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.functions.fields import split_fields
from balancete.functions.values import null_if_marker
from balancete.operators.ordered import get_slice_value
from balancete.scratch import stage
from balancete.session import get_shuffle_partitions
from balancete.sources.file_tasks import for_each_file, record_blocks
from balancete.sources.folders import (
    ARCHIVE_SUFFIX,
    DELIMITED_SUFFIX,
    is_top_level_with_suffix,
)

DELIMITER = ";"

# Column names reserved for internal use. Conflicting header names are prefixed with "file_".
_RESERVED_COLUMNS = (
    "id",
    "source_file",
    "member",
    "row_no",
    "loaded_at",
    "origin",
    "quarter_start",
    "reason",
)

_BLOCK_SCHEMA = """
    member string, encoding string, spellings array<string>, header array<string>,
    first_row_no bigint, accepted_before bigint, piece int, records array<string>
"""


def map_files(
    files_df: DataFrame,
    read: Callable[[dict], Iterable[dict]],
    columns_ddl: str,
    in_order: bool = False,
) -> DataFrame:
    """Distribute files across partitions and return the rows that ``read`` yields for each.

    With ``in_order``, files are range-partitioned by path and sorted within each partition.
    """
    schema = StructType.fromDDL(
        f"source_file string, modified_at timestamp_ntz, fault string, detail string, {columns_ddl}"
    )
    n_partitions = get_shuffle_partitions(files_df.sparkSession)
    if in_order:
        partitioned_df = files_df.repartitionByRange(
            n_partitions, "path"
        ).sortWithinPartitions("path")
    else:
        partitioned_df = files_df.repartition(n_partitions, "path")
    return partitioned_df.mapInArrow(
        partial(for_each_file, read, to_arrow_schema(schema)), schema
    )


def to_column_name(header_name: str) -> str:
    """Map a header name to its column name, prefixing reserved names with ``file_``."""
    is_reserved = re.fullmatch(
        rf"(file_)*(|_.*|{'|'.join(_RESERVED_COLUMNS)})", header_name, re.DOTALL
    )
    return f"file_{header_name}" if is_reserved else header_name


@dataclass(frozen=True)
class DelimitedFiles:
    """The contents of a folder's delimited files.

    Each file is decoded as UTF-8 if it is entirely valid UTF-8, and as Latin-1 otherwise. The
    first record is the header, whose names are stripped and lowercased.
    """

    blocks: DataFrame
    delimiter: str

    @classmethod
    def plain(
        cls, files_df: DataFrame, delimiter: str = DELIMITER, headers_only: bool = False
    ) -> DelimitedFiles:
        """Read the folder's top-level ``.csv`` files."""
        return cls._read(
            files_df.where(is_top_level_with_suffix(DELIMITED_SUFFIX)),
            None,
            delimiter,
            headers_only,
        )

    @classmethod
    def numbered(
        cls, files_df: DataFrame, delimiter: str = DELIMITER
    ) -> tuple[DelimitedFiles, Column]:
        """Read and stage ``.csv`` files, also returning a 1-based row number for ``records``.

        Numbering follows path, then position in the file. Tasks count records as they read, so
        no records need to be shuffled.
        """
        csv_files_df = files_df.where(is_top_level_with_suffix(DELIMITED_SUFFIX))
        staged_files = cls._read(
            csv_files_df, None, delimiter, False, in_order=True
        ).staged()
        accepted_df = staged_files.blocks.where(col("fault").isNull()).dropna(
            subset="records"
        )
        # Collects only one row per partition.
        partition_sizes = dict(
            accepted_df.groupBy("slice").agg(F.sum(size("records"))).collect()
        )
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
        return staged_files, get_slice_value(list(offsets), col("origin.slice")) + col(
            "origin.place"
        )

    @classmethod
    def zipped(
        cls, files_df: DataFrame, delimiter: str = DELIMITER, headers_only: bool = False
    ) -> DelimitedFiles:
        """Read all ``.csv`` members of the folder's top-level ``.zip`` files."""
        archives_df = files_df.where(is_top_level_with_suffix(ARCHIVE_SUFFIX))
        return cls._read(archives_df, DELIMITED_SUFFIX, delimiter, headers_only)

    @classmethod
    def _read(
        cls,
        files_df: DataFrame,
        member_suffix: str | None,
        delimiter: str,
        headers_only: bool,
        in_order: bool = False,
    ) -> DelimitedFiles:
        if len(delimiter) != 1 or delimiter in '"\r\n':
            raise ValueError(
                f"{delimiter!r} is not one character that can separate fields"
            )
        read_blocks = partial(
            record_blocks,
            member_suffix=member_suffix,
            delimiter=delimiter,
            headers_only=headers_only,
        )
        blocks_df = map_files(files_df, read_blocks, _BLOCK_SCHEMA, in_order)
        return cls(blocks_df.withColumn("slice", spark_partition_id()), delimiter)

    def staged(self) -> DelimitedFiles:
        """Materialize the blocks so that multiple queries do not re-read the source files."""
        return replace(self, blocks=stage(self.blocks))

    def members(self) -> DataFrame:
        """Return one row per file or archive member, with its header or, if rejected, ``fault``."""
        record_columns = (
            "first_row_no",
            "accepted_before",
            "piece",
            "records",
            "slice",
        )
        return self.blocks.where(col("first_row_no").isNull()).drop(*record_columns)

    def records(self, header_names: Sequence[str]) -> DataFrame:
        """Return the accepted records with one string column per header name.

        Null markers, missing columns and missing trailing fields become null. Rows also include
        ``source_file``, ``member``, ``row_no`` and an ``origin`` struct with the file's ``header``
        and ``modified_at`` and the record's ``is_short`` flag.
        """
        positions = transform(
            lit(list(header_names)), lambda name: array_position("header", name)
        )
        parsed_records = transform(
            "records", lambda record: split_fields(record, self.delimiter)
        )
        exploded_df = (
            self.blocks.where(col("fault").isNull() & col("first_row_no").isNotNull())
            .withColumns({"positions": positions, "records": parsed_records})
            # With an inner explode, Spark would parse each block again to check if it is empty.
            .select("*", posexplode_outer("records").alias("offset", "fields"))
            .dropna(subset="offset")
        )
        values = [
            null_if_marker(get("fields", (col("positions")[i] - 1).cast("int")))
            for i in range(len(header_names))
        ]
        is_short = (size("fields") < size("header")).alias("is_short")
        index_in_partition = (col("accepted_before") + col("offset")).alias("place")
        return exploded_df.select(
            "source_file",
            "member",
            _row_no(),
            struct(
                "header", "modified_at", is_short, "slice", index_in_partition
            ).alias("origin"),
            *(
                value.alias(to_column_name(name))
                for name, value in zip(header_names, values)
            ),
        )

    def all_records(self, expected_names: Sequence[str]) -> tuple[DataFrame, list[str]]:
        """Return the accepted records with all expected and extra columns, and the header names."""
        names_df = self.members().select(explode("header").alias("name"))
        extra_name_rows = (
            names_df.where(~col("name").isin(*expected_names)).distinct().collect()
        )
        header_names = [*expected_names, *sorted(row.name for row in extra_name_rows)]
        return self.records(header_names), header_names

    def rejects(self) -> DataFrame:
        """Return the rejected archives, members and records, each with its ``reason``.

        Each reject has one row with ``piece`` 0. Very long ``raw`` text continues in further rows.
        """
        rejected_df = self.blocks.dropna(subset="fault")
        return rejected_df.select(
            "*", posexplode_outer("records").alias("offset", "raw")
        ).select(
            "source_file",
            "member",
            _row_no(),
            col("fault").alias("reason"),
            "detail",
            "raw",
            "modified_at",
            _piece_index().alias("piece"),
        )

    def counts(self) -> DataFrame:
        """Return member counts, record counts and an ``is_corrupt`` flag per ``source_file``."""
        is_member = col("encoding").isNotNull() & col("first_row_no").isNull()
        is_rejected = col("fault").isNotNull()
        n_records = array_size("records")
        return self.blocks.groupBy("source_file").agg(
            bool_or(col("fault").eqNullSafe("bad_archive")).alias("is_corrupt"),
            count_if(is_member).alias("n_members"),
            count_if(is_member & is_rejected).alias("n_bad_members"),
            F.sum(n_records * (~is_rejected).cast("int")).alias("n_accepted"),
            F.sum(n_records * (is_rejected & (_piece_index() == 0)).cast("int")).alias(
                "n_rejected"
            ),
        )


def _row_no() -> Column:
    """Return a record's 1-based number in its file, excluding the header and including rejects."""
    return (col("first_row_no") + col("offset")).alias("row_no")


def _piece_index() -> Column:
    return coalesce("piece", lit(0))
