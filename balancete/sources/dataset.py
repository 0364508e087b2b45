"""Access to the project's tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from balancete.filesystem import HadoopPath
from balancete.schema import LEDGER_COLUMNS, REGISTRY_COLUMNS, build_string_schema
from balancete.scratch import new_scratch_path
from balancete.sources.folders import file_stream_options
from balancete.sources.tables import Table

_FILES_SCHEMA = "path string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    "ledger_lines": f"{build_string_schema(LEDGER_COLUMNS)}, source_file string, loaded_at timestamp_ntz",
    "insurer_registry": f"id bigint, {build_string_schema(REGISTRY_COLUMNS)}",
    "registry_updates": """
        seq bigint, changed_at timestamp_ntz, id bigint, registro_ans string,
        razao_social string, nome_fantasia string, uf string, telefone string, site string
    """,
    "ledger_archives": _FILES_SCHEMA,
    "registry_files": _FILES_SCHEMA,
    "listing_pages": """
        fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string
    """,
    "held_files": "file_name string, folder string, size_bytes bigint, saved_at timestamp_ntz",
    "search_requests": "request_id bigint, requested_at timestamp_ntz, filtro string",
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def ledger(self) -> DataFrame:
        return self.read("ledger_lines")

    @property
    def registry(self) -> DataFrame:
        return self.read("insurer_registry")

    @property
    def updates(self) -> DataFrame:
        return self.read("registry_updates")

    @property
    def archives(self) -> DataFrame:
        return self.read("ledger_archives")

    @property
    def registry_files(self) -> DataFrame:
        return self.read("registry_files")

    @property
    def pages(self) -> DataFrame:
        return self.read("listing_pages")

    @property
    def held_files(self) -> DataFrame:
        return self.read("held_files")

    @property
    def requests(self) -> DataFrame:
        return self.read("search_requests")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self._path(name)
        if not HadoopPath(self.spark, path).is_folder():
            # The streaming file source accepts a folder or a glob, but not a single file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.options(**file_stream_options(max_files_per_trigger)).parquet(
            path
        )

    def working_copy(self, name: str, path: str | None = None) -> Table:
        """Return a ``target`` table initialized from the named table without copying its data."""
        schema = StructType.fromDDL(SCHEMAS[name])
        return self.target(name, path).adopt(self._path(name), schema)

    def target(self, prefix: str, path: str | None = None) -> Table:
        """Return the output table at ``path``, defaulting to a new one in the shared folder."""
        return Table(self.spark, path or new_scratch_path(self.spark, prefix))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
