"""JDBC access to tables in an external SQL database."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from balancete.scratch import stage, temporary_stages
from balancete.session import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.balancete.jdbc.url"

_MAX_WRITE_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "5000"
_STAGING_KEY = "_row"


@dataclass(frozen=True)
class SqlTable:
    """A table with an optional unique integer ``key``, accessed over parallel ``connections``.

    ``properties``, such as ``user`` and ``password``, are passed through to the JDBC source.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: str | None = "id"
    connections: int = 8

    def read(self) -> DataFrame:
        """Read the table in parallel, with one partition per connection."""
        if self.key is None:
            return self._read_without_key()
        key = self._quoted(self.key)
        bounds_query = (
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {self.name}) bounds"
        )
        low, high = self.spark.read.jdbc(
            self.url, bounds_query, properties=self._options()
        ).first()
        return self.spark.read.jdbc(
            self.url,
            self.name,
            column=self.key,
            lowerBound=low or 0,
            upperBound=high or 0,
            numPartitions=self.connections,
            properties=self._options(),
        )

    def insert(self, df: DataFrame) -> None:
        """Insert rows with new keys, matching columns by name and creating the table if needed.

        Each task is one transaction. If an executor is lost just after committing, the key's
        unique index makes the retried task fail instead of inserting duplicates, and the next
        attempt writes only the rows that are still missing.
        """
        if is_empty := not self.exists():
            self._create(df)
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            missing_df = (
                df if is_empty else stage(df.join(self.read(), self.key, "left_anti"))
            )
            writer = missing_df.repartition(self.connections, self.key).write
            try:
                writer.jdbc(self.url, self.name, "append", self._options())
                return
            except Py4JJavaError:
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "inserting into %s failed; sending the missing rows", self.name
                )
                is_empty = False

    def upsert(self, df: DataFrame) -> None:
        """Atomically update rows with matching keys and insert the rest.

        ``df`` must have one row per key. Rows and columns not in ``df`` are left unchanged.
        """
        key = self._quoted(self.key)
        columns = [self._quoted(name) for name in df.columns]
        with self._delivery(df, self.key) as staging:
            source_clause = f"FROM {staging} WHERE {staging}.{key} = {self.name}.{key}"
            set_clause = ", ".join(
                f"{name} = (SELECT {name} {source_clause})"
                for name in columns
                if name != key
            )
            match_query = (
                f"SELECT 1 FROM {self.name} WHERE {self.name}.{key} = {staging}.{key}"
            )
            self._execute(
                f"UPDATE {self.name} SET {set_clause} WHERE {key} IN (SELECT {key} FROM {staging})",
                f"{self._copying(df, staging)} WHERE NOT EXISTS ({match_query})",
            )

    @temporary_stages()
    def append(self, df: DataFrame) -> None:
        """Atomically append all rows, including duplicates, matching columns by name."""
        keyed_df = stage(df.withColumn(_STAGING_KEY, monotonically_increasing_id()))
        with self._delivery(keyed_df, _STAGING_KEY) as staging:
            self._execute(self._copying(df, staging))

    def add_columns(self, df: DataFrame) -> None:
        """Add any columns of ``df`` that are missing from the table, creating it if needed."""
        if not self.exists():
            self._create(df)
        existing_columns = self._whole().columns
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        for new_field in (
            f for f in df._jdf.schema().fields() if f.name() not in existing_columns
        ):
            sql_type = jdbc_utils.getJdbcType(
                new_field.dataType(), self._dialect()
            ).databaseTypeDefinition()
            self._execute(
                f"ALTER TABLE {self.name} ADD {self._quoted(new_field.name())} {sql_type}"
            )

    def exists(self) -> bool:
        """Return whether the table exists. Other errors, such as a failed login, are raised."""
        with self._connection() as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {self.name} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if not self._dialect().isObjectNotFoundException(error.java_exception):
                    raise
                return False
        return True

    @contextmanager
    def _delivery(self, df: DataFrame, key: str) -> Iterator[str]:
        """Load a temporary staging table and yield its name; tasks cannot share a transaction."""
        self.add_columns(df.drop(_STAGING_KEY))
        staging = replace(self, name=generate_unique_name("staging"), key=key)
        try:
            staging.insert(df)
            yield staging.name
        finally:
            if staging.exists():
                self._execute(f"DROP TABLE {staging.name}")

    def _copying(self, df: DataFrame, staging: str) -> str:
        columns = ", ".join(map(self._quoted, df.columns))
        return f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"

    def _read_without_key(self) -> DataFrame:
        """Partition the read by total string length, since SQL has no portable hash function."""
        string_columns = (
            self._quoted(name)
            for name, dtype in self._whole().dtypes
            if dtype == "string"
        )
        length_expr = " + ".join(
            ["0", *(f"COALESCE({{fn LENGTH({name})}}, 0)" for name in string_columns)]
        )
        partition_expr = f"{{fn MOD({length_expr}, {self.connections})}}"
        predicates = [f"{partition_expr} = {i}" for i in range(self.connections)]
        reader = self.spark.read
        return reader.jdbc(
            self.url, self.name, predicates=predicates, properties=self._options()
        )

    def _whole(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.name, properties=self._options())

    def _create(self, df: DataFrame) -> None:
        empty_df = self.spark.createDataFrame([], df.schema.toNullable()).limit(0)
        empty_df.write.jdbc(self.url, self.name, "errorifexists", self._options())
        if self.key:
            index = generate_unique_name("key")
            self._execute(
                f"CREATE UNIQUE INDEX {index} ON {self.name} ({self._quoted(self.key)})"
            )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _quoted(self, name: str) -> str:
        return self._dialect().quoteIdentifier(name)

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _options(self) -> dict[str, str]:
        return {
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
            **self.properties,
        }


def generate_unique_name(prefix: str) -> str:
    """Generate a unique table or index name that fits database identifier length limits."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured in ``spark.balancete.jdbc.url``.

    If unset in local mode, falls back to the in-memory Derby database bundled with Spark, which
    is visible only to this process.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not is_local(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    return "jdbc:derby:memory:balancete;create=true"
