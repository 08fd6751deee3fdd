"""These tests use an embedded Derby database in the test JVM, so no server is required."""

import math
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from tests.support import session_settings, collect_tuples
from voltlake.ingest.loader import load_documents
from voltlake.schemas import CONNECTIONS, SITES, Table, columns
from voltlake.storage.database import (
    URL_SETTING,
    Database,
    UpsertCounts,
    configured_database,
)

NOTES = Table(
    "notes", columns(name="string", text="string", payload_hash="string"), key=("name",)
)
READINGS = Table(
    "readings", columns(id="long", at="timestamp_ntz", value="double"), key=("id",)
)


@pytest.fixture
def database(spark):
    with configured_database(spark) as embedded_db:
        yield embedded_db


def notes(spark, *rows):
    return spark.createDataFrame(rows, NOTES.schema)


def test_upsert_skips_unchanged_hashes_and_matches_keys_exactly(spark, database):
    database.create(
        NOTES, notes(spark, ("a", "old", "1"), ("b", "old", "1"), ("it's", "old", None))
    )
    batch_df = notes(
        spark,
        ("a", "ignored", "1"),
        ("b", None, "2"),
        ("it's", "ignored", None),
        ("A", "x", "1"),
        ("a ", "y", "1"),
    )
    assert database.upsert(NOTES, batch_df, batch_size=2) == UpsertCounts(
        attempted=5, affected=3
    )
    assert database.upsert(NOTES, batch_df).skipped == 5
    assert database.upsert(NOTES, notes(spark)) == UpsertCounts(0, 0)
    database.create(NOTES, notes(spark, ("not", "loaded", "again")))
    assert collect_tuples(database.read(NOTES), "name", "text") == [
        ("A", "x"),
        ("a", "old"),
        ("a ", "y"),
        ("b", None),
        ("it's", "old"),
    ]


def test_upsert_deduplicates_rows_from_task_retries(spark, database):
    database.create(NOTES)
    batch_df = notes(spark, ("a", "x", "1"), ("b", "y", "1"))
    assert database.upsert(NOTES, batch_df.union(batch_df)) == UpsertCounts(2, 2)
    assert collect_tuples(database.read(NOTES)) == collect_tuples(batch_df)


def test_upsert_without_hash_column_always_overwrites_supplied_columns(spark, database):
    database.create(NOTES, notes(spark, ("a", "old", "1")))
    assert (
        database.upsert(
            NOTES, notes(spark, ("a", "new", None)).drop("payload_hash")
        ).affected
        == 1
    )
    assert collect_tuples(database.read(NOTES)) == [("a", "new", "1")]


def test_read_preserves_rows_and_balances_partitions_with_skewed_ids(spark, database):
    ids = [-(2**63), *range(78), 2**63 - 1]
    # In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 0, 1),
        datetime(2025, 10, 26, 2, 30),
        None,
    ]
    rows = [(key, timestamps[key % 3], 0.1 * key) for key in ids]
    database.create(READINGS, spark.createDataFrame(rows, READINGS.schema))
    readings_df = database.read(READINGS)
    assert collect_tuples(readings_df) == rows
    partition_sizes = [
        row["count"]
        for row in readings_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == database.n_connections and max(partition_sizes) <= 11


def test_doubles_unsupported_by_derby_round_trip(spark, database):
    values = [math.nan, math.inf, -math.inf, -0.0, 0.0, 5e-324, None]
    database.create(
        READINGS,
        spark.createDataFrame(list(enumerate(values)), "id bigint, value double"),
    )
    assert repr(collect_tuples(database.read(READINGS), "id", "value")) == repr(
        list(enumerate(values))
    )


def test_enforces_key_constraints_and_upserts_connections_on_natural_key(
    spark, database
):
    def make_connection_df(*row):
        return spark.createDataFrame(
            [row], "id bigint, poi_uuid string, connection_id bigint, voltage int"
        )

    database.create(SITES, spark.createDataFrame([("a",)], "poi_uuid string"))
    database.create(CONNECTIONS, make_connection_df(1, "a", 5, 230), parent=SITES)
    for invalid_row in ((2, "a", 5, 0), (2, "a ", 6, 0)):
        with pytest.raises(Py4JJavaError, match="SQLIntegrityConstraintViolation"):
            database.upsert(CONNECTIONS, make_connection_df(*invalid_row))
    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        database.upsert(CONNECTIONS, make_connection_df(2, "a", 6, 0).drop("poi_uuid"))
    database.upsert(
        CONNECTIONS, make_connection_df(9, "a", 5, 400), key=CONNECTIONS.key
    )
    assert collect_tuples(database.read(CONNECTIONS), "id", "voltage") == [(1, 400)]


def test_long_hashes_are_compared_without_truncation(spark, database):
    database.create(NOTES, notes(spark, ("a", "old", "0" * 40_000 + "1")))
    assert (
        database.upsert(NOTES, notes(spark, ("a", "new", "0" * 40_000 + "2"))).affected
        == 1
    )


def test_jdbc_url_is_read_from_session_config(spark, database):
    database.create(NOTES, notes(spark, ("a", "x", "1")))
    with session_settings(spark, {URL_SETTING: database.url}), configured_database(
        spark
    ) as configured_db:
        assert configured_db.read(NOTES).count() == 1
    with pytest.raises(ValueError, match="unsupported"):
        Database(spark, "jdbc:unknown:x")
