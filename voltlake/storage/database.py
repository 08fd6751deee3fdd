"""JDBC access to keyed tables in a relational database.

Tasks write rows to a staging table in batches, and a single statement then merges them into the target,
so upserts are atomic. PostgreSQL and embedded Derby are supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, octet_length, zeroifnull

from voltlake.functions.numbers import INTEGER_TYPES
from voltlake.schemas import Table, columns
from voltlake.session import runs_locally
from voltlake.storage.dialects import (
    DIALECTS,
    columns_of_type,
    same_key,
    sql_name,
    sql_names,
    text_keys,
)
from voltlake.storage.filesystem import get_java_class

log = logging.getLogger(__name__)

URL_SETTING = "spark.voltlake.jdbc.url"
_LOGIN_SETTINGS = {
    "user": "spark.voltlake.jdbc.user",
    "password": "spark.voltlake.jdbc.password",
}
BATCH_SIZE = 1000

_ISSUED_SERIALS = Table(
    "issued_serials",
    columns(table_name="string", last_serial="long"),
    key=("table_name",),
)


@dataclass(frozen=True)
class UpsertCounts:
    attempted: int
    affected: int

    @property
    def skipped(self) -> int:
        return self.attempted - self.affected


class Database:
    """Client for the database at a JDBC ``url``, using at most ``n_connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        credentials: Mapping[str, str] | None = None,
        n_connections: int = 8,
    ):
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"unsupported database {dialect_name!r}; supported are {', '.join(DIALECTS)}"
            )
        self.spark = spark
        self.url = url
        self.n_connections = n_connections
        self._dialect = DIALECTS[dialect_name]
        self._properties = {**self._dialect.options, **(credentials or {})}

    def create(
        self, table: Table, rows: DataFrame | None = None, parent: Table | None = None
    ) -> None:
        """Create the keyed table if it does not exist, and seed it with ``rows`` if it is empty.

        With a ``parent``, add a unique constraint on the table's key and a non-null foreign key with cascading deletes.
        """
        if not self._exists(table.name):
            self._execute(
                f"CREATE TABLE {sql_name(table.name)} ({', '.join(self._definitions(table, parent))})"
            )
        if rows is not None and not self._integers(
            f"SELECT 1 FROM {sql_name(table.name)} FETCH FIRST 1 ROWS ONLY"
        ):
            self.upsert(table, rows)

    def _definitions(self, table: Table, parent: Table | None) -> Iterator[str]:
        stored_table = self._dialect.stored_table(table)
        foreign_key = self._dialect.stored_table(parent).key if parent else ()
        for field in stored_table.schema:
            sql_types = (
                self._dialect.key_types
                if field.name in table.key
                else self._dialect.types
            )
            spark_type = field.dataType.simpleString()
            yield f"{sql_name(field.name)} {sql_types.get(spark_type, spark_type.upper())}{' NOT NULL' * (field.name in foreign_key)}"
        yield f"PRIMARY KEY ({sql_names(stored_table.key)})"
        if parent:
            yield f"UNIQUE ({sql_names(self._dialect.stored_table(table, table.key).key)})"
            yield f"FOREIGN KEY ({sql_names(foreign_key)}) REFERENCES {sql_name(parent.name)} ON DELETE CASCADE"

    def fits(self, table: Table) -> Column:
        """Return a predicate that checks whether a row's key is within the database's index key size limit."""
        return (
            sum(map(octet_length, text_keys(table)), lit(0))
            <= self._dialect.max_key_bytes
        )

    def count(self, table: Table) -> int:
        return self._integers(f"SELECT COUNT(*) FROM {sql_name(table.name)}")[0]

    def upsert(
        self,
        table: Table,
        batch: DataFrame,
        batch_size: int = BATCH_SIZE,
        key: Sequence[str] | None = None,
    ) -> UpsertCounts:
        """Insert new rows and update existing ones, skipping rows whose ``payload_hash`` is supplied and unchanged.

        Rows are matched on ``key`` (the table's identity by default), which must be unique within the batch.
        A matched row keeps its serial ID and any columns missing from the batch.
        """
        stored_table = self._dialect.stored_table(table, key)
        rows = self._dialect.encode(batch, table)
        with self._staged(table, rows, batch_size) as staging_table:
            attempted = self._drop_resent_rows(stored_table, staging_table)
            affected = self._execute(
                self._dialect.merge(
                    stored_table, staging_table, rows.columns, table.serial
                )
            )
        log.info(
            "%s: attempted %d, affected %d, skipped %d",
            table.name,
            attempted,
            affected,
            attempted - affected,
        )
        return UpsertCounts(attempted, affected)

    def delete(
        self, table: Table, deletes: DataFrame, batch_size: int = BATCH_SIZE
    ) -> int:
        """Delete rows whose identity appears in ``deletes`` in a single statement, and return the number deleted."""
        candidates = deletes if table.serial else deletes.filter(self.fits(table))
        keys = self._dialect.encode(
            candidates.select(*table.identity).distinct(), table
        )
        with self._staged(table, keys, batch_size) as staging_table:
            self._index(staging_table, keys.columns)
            match_condition = same_key(
                self._dialect.stored_table(table), "s", sql_name(table.name)
            )
            match_query = (
                f"SELECT 1 FROM {sql_name(staging_table)} s WHERE {match_condition}"
            )
            return self._execute(
                f"DELETE FROM {sql_name(table.name)} WHERE EXISTS ({match_query})"
            )

    def last_serial(self, table: Table) -> int | None:
        """Return the highest serial ID recorded for a table by :meth:`reserve_serials`."""
        self.create(_ISSUED_SERIALS)
        name = _quote_sql_literal(table.name)
        serials = self._integers(
            f'SELECT "last_serial" FROM {sql_name(_ISSUED_SERIALS.name)} WHERE "table_name" = {name}'
        )
        return max(serials, default=None)

    def reserve_serials(self, table: Table, rows: DataFrame) -> None:
        """Advance the serial high-water mark so the IDs in ``rows`` stay reserved even after the rows are deleted."""
        max_serial = zeroifnull(
            greatest(F.max(table.serial), lit(self.last_serial(table)))
        )
        self.upsert(
            _ISSUED_SERIALS,
            rows.agg(
                lit(table.name).alias("table_name"), max_serial.alias("last_serial")
            ),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the full table in parallel, in evenly sized range partitions regardless of key distribution."""
        partition_column = sql_name(table.identity[0])
        boundaries = self._cut_points(table)
        lower_bounds = [
            "1 = 1",
            *(f"{partition_column} > {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"{partition_column} <= {boundary}" for boundary in boundaries),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        properties = self._spark_properties() | {
            "fetchsize": "1000",
            "preferTimestampNTZ": "true",
        }
        rows = self.spark.read.jdbc(
            self.url, sql_name(table.name), predicates=predicates, properties=properties
        )
        return self._dialect.decode(rows, table)

    def _cut_points(self, table: Table) -> list[str]:
        """Return fewer than ``n_connections`` evenly spaced boundary keys as SQL literals, in database sort order."""
        partition_column = sql_name(table.identity[0])
        stride = self.count(table) // self.n_connections + 1
        ordered_query = f"SELECT {partition_column} FROM {sql_name(table.name)} ORDER BY {partition_column}"
        numbered_query = f"SELECT {partition_column}, ROW_NUMBER() OVER () AS place FROM ({ordered_query}) ordered"
        boundaries = self._texts(
            f"SELECT {partition_column} FROM ({numbered_query}) numbered WHERE MOD(place, {stride}) = 0 ORDER BY {partition_column}"
        )
        if table.identity[0] in columns_of_type(table.schema, *INTEGER_TYPES):
            return boundaries
        return list(map(_quote_sql_literal, boundaries))

    @contextmanager
    def _staged(self, table: Table, rows: DataFrame, batch_size: int) -> Iterator[str]:
        staging_table = f"staging_{uuid.uuid4().hex}"
        schema_query = f"SELECT {sql_names(rows.columns)} FROM {sql_name(table.name)}"
        self._execute(
            f"CREATE TABLE {sql_name(staging_table)} AS {schema_query} WITH NO DATA"
        )
        try:
            writer = rows.write.options(
                batchsize=batch_size, numPartitions=self.n_connections
            )
            writer.jdbc(
                self.url, sql_name(staging_table), "append", self._spark_properties()
            )
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {sql_name(staging_table)}")

    def _index(self, staging_table: str, column_names: Sequence[str]) -> None:
        self._execute(
            f"CREATE INDEX {sql_name(staging_table + '_key')} ON {sql_name(staging_table)} ({sql_names(column_names)})"
        )

    def _drop_resent_rows(self, table: Table, staging_table: str) -> int:
        """Deduplicate the staging table and return the remaining row count.

        Duplicates occur when a task is lost after committing and its retry writes the same rows again.
        """
        name = sql_name(staging_table)
        key = sql_names(table.identity)
        n_rows = self._integers(f"SELECT COUNT(*) FROM {name}")[0]
        n_keys = self._integers(
            f"SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {name}) sent"
        )[0]
        if n_rows > n_keys:
            self._execute(
                f'ALTER TABLE {name} ADD COLUMN "_sent" BIGINT GENERATED ALWAYS AS IDENTITY'
            )
            self._index(staging_table, table.identity)
            duplicate_query = f'SELECT 1 FROM {name} e WHERE {same_key(table, "e", name)} AND e."_sent" < {name}."_sent"'
            self._execute(f"DELETE FROM {name} WHERE EXISTS ({duplicate_query})")
        return n_keys

    def _spark_properties(self) -> dict[str, str]:
        return {**self._properties, "driver": self._dialect.jdbc_class}

    @contextmanager
    def _connection(self) -> Iterator:
        properties = get_java_class(self.spark, "java.util.Properties")()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        # JARs passed to spark-submit are only visible to the context class loader.
        loader = (
            get_java_class(self.spark, "java.lang.Thread")
            .currentThread()
            .getContextClassLoader()
        )
        connection = (
            loader.loadClass(self._dialect.jdbc_class)
            .newInstance()
            .connect(self.url, properties)
        )
        try:
            yield connection
        finally:
            connection.close()

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            return any(
                tables.getString("TABLE_NAME") == name for _ in iter(tables.next, False)
            )

    def _execute(self, statement: str) -> int:
        with self._connection() as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    def _texts(self, query: str) -> list[str]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def _integers(self, query: str) -> list[int]:
        return [int(text) for text in self._texts(query)]


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.voltlake.jdbc.url``, ``.user`` and ``.password``.

    If no URL is set, a local session falls back to an in-memory Derby database that is dropped on exit.
    That database is not visible to other processes, so the URL is required on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        credentials = {
            name: spark.conf.get(setting, None)
            for name, setting in _LOGIN_SETTINGS.items()
        }
        yield Database(
            spark, url, {name: value for name, value in credentials.items() if value}
        )
        return
    if not runs_locally(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    # Prevent Derby from leaving a log file in the working directory.
    get_java_class(spark, "java.lang.System").setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    derby_url = f"jdbc:derby:memory:voltlake_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{derby_url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            get_java_class(spark, "java.sql.DriverManager").getConnection(
                f"{derby_url};drop=true"
            )
