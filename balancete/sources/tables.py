"""Parquet tables with atomic writes.

A plain Parquet directory exposes partial appends, and an overwrite deletes the old rows before the
new ones exist. Each write therefore goes to a new directory under ``data/`` and becomes visible
only once a numbered manifest under ``versions/`` lists it. Files are never modified or deleted.

Each manifest stores the delta from a base version: its own number with the lowest set bit cleared.
Opening version n thus reads at most log2(n) manifests, and no commit has to repeat the full history.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructField, StructType

from balancete.filesystem import HadoopPath, normalize_uri
from balancete.functions.columns import column
from balancete.operators.lookup import LookupTable

Offsets = Mapping[str, int]
QuarantineHandler = Callable[[DataFrame], object]

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableChanges(NamedTuple):
    """The rows appended to a table, or a full snapshot if the changes were not append-only."""

    rows: DataFrame
    are_all: bool


class Table:
    """A versioned table at ``path``, opened at its latest version by default.

    A table supports one writer at a time. Writing from a stale version raises ``FileExistsError``
    and leaves the table unchanged; on object stores, two simultaneous commits may both succeed.
    A write can include offsets (exposed as ``marks``), which are committed atomically with its
    rows so that a restarted job knows where to resume.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = HadoopPath(spark, path).absolute().rstrip("/")
        self.version = self._latest_version() if version is None else version
        manifest = self._state(self.version) if self.version else {}
        self.schema = (
            StructType.fromJson(manifest["schema"]) if manifest else StructType()
        )
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._partition_by: list[str] = manifest.get("partition_by", [])
        self._parts = self._parts_at(self.version)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def has_files(self) -> bool:
        return bool(self._parts)

    def companion(self, name: str) -> Table:
        """Open an auxiliary table nested in this table's directory, such as its quarantine."""
        return Table(self.spark, f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """Return a snapshot of this version. Later writes do not affect the DataFrame."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._read(self._parts)

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Return the rows whose first partition column, cast to string, is in ``values``.

        Other partitions are pruned without listing their directories.
        """
        partition_col = self._partition_by[0]
        partition_values = set(values)

        def may_match(part: str) -> bool:
            _, is_partition, suffix = part.partition(f"/{partition_col}=")
            return not is_partition or unquote(suffix.split("/")[0]) in partition_values

        df = self._read([part for part in self._parts if may_match(part)])
        return df.where(
            col(partition_col).cast("string").isin(sorted(partition_values))
        )

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._partition_by = list(partition_by)
            self._commit([], self._widened(schema))
        return self

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> Table:
        """Create the table, if it does not exist, by registering Parquet data in place."""
        if not self.exists:
            schema = schema or self.spark.read.parquet(parquet_path).schema
            self._commit(
                [HadoopPath(self.spark, parquet_path).absolute()], self._widened(schema)
            )
        return self

    def add_columns(self, schema: StructType) -> None:
        """Add missing columns without rewriting data. They read as null for existing rows."""
        self._commit(self._parts, self._widened(schema))

    def append(
        self,
        df: DataFrame,
        offsets: Offsets | None = None,
        quarantine_fn: QuarantineHandler | None = None,
    ) -> int:
        """Append rows by column name, adding new columns to the schema, and return the row count.

        With ``quarantine_fn``, rows are split in a single pass. Rows with a null partition value go
        to it before the rest are committed. Columns prefixed with ``_`` are exposed only to it.
        """
        return self._write(self._parts, df, offsets, quarantine_fn)

    def replace(
        self,
        df: DataFrame,
        offsets: Offsets | None = None,
        quarantine_fn: QuarantineHandler | None = None,
    ) -> int:
        """Like ``append``, but overwrite all existing rows."""
        return self._write([], df, offsets, quarantine_fn)

    def rewrite(
        self,
        key_lookup: LookupTable,
        transform: Callable[[DataFrame], DataFrame],
        offsets: Offsets | None = None,
        quarantine_fn: QuarantineHandler | None = None,
    ) -> None:
        """Rewrite the files containing a key in ``key_lookup``, applying ``transform`` to their rows.

        Other files are left untouched, so a small update to a large table writes little data.
        """
        if (
            self._partition_by
            and (partition_col := self._partition_by[0]) in key_lookup.keys
        ):
            (values,) = key_lookup.table.agg(
                collect_set(col(partition_col).cast("string"))
            ).first()
            candidates_df = self.read_partitions(values)
        else:
            candidates_df = self.read()
        file_keys_df = candidates_df.select(
            *key_lookup.keys, col("_metadata.file_path").alias("_file")
        )
        matched_files_df = (
            key_lookup.attach(file_keys_df, "left_semi").select("_file").distinct()
        )
        affected_files = {
            self._part_name(row["_file"]) for row in matched_files_df.collect()
        }
        updated_df = transform(self._read(sorted(affected_files)))
        self._write(
            self._parts_without(affected_files), updated_df, offsets, quarantine_fn
        )

    def changes_since(self, version: int) -> TableChanges | None:
        """Return the changes since ``version``, or ``None`` if it is already up to date."""
        if version >= self.version:
            return None
        previous_parts = set(self._parts_at(version))
        if version and previous_parts.issubset(self._parts):
            return TableChanges(
                self._read(sorted(set(self._parts) - previous_parts)), are_all=False
            )
        return TableChanges(self.read(), are_all=True)

    def rows_touched_since(self, version: int) -> DataFrame:
        """Return the rows of files present in ``version`` or this version, but not both."""
        before = set(self._parts_at(version))
        after = set(self._parts)
        removed_df, added_df = (
            self._read(sorted(parts)) for parts in (before - after, after - before)
        )
        changed_files = set(removed_df.inputFiles()) ^ set(added_df.inputFiles())
        return self._read(sorted(map(self._part_name, changed_files)))

    def catch_up(
        self, source: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally refresh this table by applying ``transform`` to the rows of ``source``.

        Only rows appended since the last call are read, unless earlier ones were replaced.
        """
        if changes := source.changes_since(self.marks.get(source.path, 0)):
            write = self.replace if changes.are_all else self.append
            write(transform(changes.rows), {source.path: source.version})

    def _parts_without(self, files: set[str]) -> list[str]:
        """Return the parts excluding ``files``. Only affected directories are expanded into files."""
        paths = {
            path
            for file in files
            for path in accumulate(file.split("/"), "{}/{}".format)
        }
        affected_df = self._read([part for part in self._parts if part in paths])
        remaining_files = {
            self._part_name(uri) for uri in affected_df.inputFiles()
        } - files
        return [part for part in self._parts if part not in paths] + sorted(
            remaining_files
        )

    def _read(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if self._partition_by and parts:
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.parquet(
            *(part if "://" in part else f"{self.path}/{part}" for part in parts)
        )
        return df.select(*map(column, self.schema.names)) if self._partition_by else df

    def _write(
        self,
        retained_parts: Sequence[str],
        df: DataFrame,
        offsets: Offsets | None = None,
        quarantine_fn: QuarantineHandler | None = None,
    ) -> int:
        data_fields = [
            field
            for field in df.schema
            if not (quarantine_fn and field.name.startswith("_"))
        ]
        schema = self._widened(StructType(data_fields))
        casts = {
            field.name: column(field.name).cast(schema[field.name].dataType)
            for field in data_fields
            if field.dataType != schema[field.name].dataType
        }
        if self._partition_by:
            # Rebalance so tasks don't each write a file to every partition. Spark splits skewed ones.
            df = df.hint("rebalance", *self._partition_by)
        part = f"data/_write=w{uuid.uuid4().hex}"
        output_dir = f"{self.path}/{part}"
        observation = Observation()
        observed_df = df.withColumns(casts).observe(
            observation, count(lit(1)).alias("n_rows")
        )
        observed_df.write.partitionBy(*self._partition_by).parquet(output_dir)
        n_rows = observation.get["n_rows"]
        new_parts = [part] if n_rows else []
        if self._partition_by:
            partitions = [
                name
                for name in HadoopPath(self.spark, output_dir).names()
                if "=" in name
            ]
            null_partitions = [
                name
                for name in partitions
                if quarantine_fn and name.endswith(_NULL_PARTITION)
            ]
            new_parts = [
                f"{part}/{name}"
                for name in sorted(partitions)
                if name not in null_partitions
            ]
            if quarantine_fn:
                reader = self.spark.read.schema(observed_df.schema)
                quarantine_fn(
                    reader.parquet(
                        *(f"{output_dir}/{name}" for name in null_partitions)
                    )
                )
        self._commit([*retained_parts, *new_parts], schema, offsets)
        return n_rows

    def _widened(self, incoming_schema: StructType) -> StructType:
        new_fields = [
            field for field in incoming_schema if field.name not in self.schema.names
        ]
        return StructType(
            [*self.schema, *(StructField(f.name, f.dataType) for f in new_fields)]
        )

    def _commit(
        self, parts: list[str], schema: StructType, offsets: Offsets | None = None
    ) -> None:
        offsets = {**self.marks, **(offsets or {})}
        if self.exists and (parts, schema, offsets) == (
            self._parts,
            self.schema,
            self.marks,
        ):
            return
        version = self.version + 1
        base_version = version & (version - 1)
        base_parts = set(self._parts_at(base_version))
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": self._partition_by,
            "base": base_version,
            "dropped": sorted(base_parts.difference(parts)),
            "parts": [part for part in parts if part not in base_parts],
            "marks": offsets,
        }
        self._version_file(version).create_text(json.dumps(manifest))
        self.version, self.schema, self._parts, self.marks = (
            version,
            schema,
            parts,
            offsets,
        )

    def _parts_at(self, version: int) -> list[str]:
        if not version:
            return []
        manifest = self._state(version)
        dropped = set(manifest.get("dropped", ()))
        base_parts = self._parts_at(manifest.get("base", 0))
        return [part for part in base_parts if part not in dropped] + manifest["parts"]

    def _state(self, version: int) -> dict:
        return json.loads(self._version_file(version).read_text())

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _version_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/versions/{version:010d}.json")

    def _part_name(self, uri: str) -> str:
        return normalize_uri(uri).removeprefix(f"{self.path}/")


def overwrite_table(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with ``df`` and return the stored rows."""
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the versioned table at ``path``, falling back to plain Parquet."""
    table = Table(spark, path)
    return table.read() if table.exists else spark.read.parquet(path)
