"""Test helpers for building small input tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

T0 = datetime(2025, 3, 3, 12)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_SITE_COLUMNS = {
    "poi_uuid": _TEXT,
    "country_code": _TEXT,
    "title": _TEXT,
    "latitude": _DOUBLE,
    "longitude": _DOUBLE,
}
_METADATA_COLUMNS = {
    "raw_json": _TEXT,
    "created_at": _TIME,
    "updated_at": _TIME,
    "payload_hash": _TEXT,
}
_CONNECTION_COLUMNS = {
    "poi_uuid": _TEXT,
    "connection_id": _LONG,
    "connection_type": _TEXT,
    "power_kw": _DOUBLE,
    "voltage": _INT,
    "amperage": _INT,
}
INPUT_TABLES = {
    "site_docs": {
        "source_key": _TEXT,
        "source_file": _TEXT,
        "pos": _INT,
        "doc": _TEXT,
        "run_no": _INT,
        "fetched_at": _TIME,
        "landed_at": _TIME,
    },
    "stored_pois": _SITE_COLUMNS | _METADATA_COLUMNS,
    "stored_connections": {"id": _LONG} | _CONNECTION_COLUMNS | _METADATA_COLUMNS,
    "countries": {"iso_code": _TEXT},
    "fetch_requests": {"request_id": _LONG, "country_code": _TEXT, "page_no": _LONG},
    "responses": {
        "response_id": _LONG,
        "source_key": _TEXT,
        "page_no": _LONG,
        "attempt": _INT,
        "fetched_at": _TIME,
        "http_status": _INT,
        "body": _TEXT,
        "error": _TEXT,
    },
    "landing_files": {
        "file_name": _TEXT,
        "page_no": _LONG,
        "content": pa.binary(),
        "modified_at": _TIME,
    },
    "staged_pois": {"row_no": _LONG} | _SITE_COLUMNS | {"payload_hash": _TEXT},
    "staged_connections": {
        "row_no": _LONG,
        **dict.fromkeys([*_CONNECTION_COLUMNS, "raw_json"], _TEXT),
        "quantity": _INT,
        "current_type": pa.struct({"id": _INT, "title": _TEXT}),
        "tags": pa.list_(_TEXT),
        "comments": _TEXT,
    },
    "poi_deletes": {"poi_uuid": _TEXT, "requested_at": _TIME},
    "page_visits": {
        "visit_id": _LONG,
        "visited_at": _TIME,
        **dict.fromkeys(["locale", "search_text", "picked_title", "poi_uuid"], _TEXT),
        "latitude": _DOUBLE,
        "longitude": _DOUBLE,
    },
    "events": {
        "event_id": _LONG,
        "ts": _TIME,
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": _DOUBLE,
    },
}


def write_tables(folder, **rows_by_table):
    """Append one Parquet file of dict rows to each named input table; create any other missing tables empty."""
    for name, column_types in INPUT_TABLES.items():
        table_dir = Path(folder, f"{name}.parquet")
        if name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(
                    rows_by_table.get(name, []), pa.schema(column_types)
                ),
                part_file,
            )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def site(
    uuid,
    title="Depot",
    country="DE",
    connections=(),
    latitude=50.0,
    longitude=8.0,
    **extra_fields,
):
    """Build a site document. An integer in ``connections`` is shorthand for a connection with that ID."""
    address = {
        "Title": title,
        "Country": {"ISOCode": country},
        "Latitude": latitude,
        "Longitude": longitude,
    }
    elements = [
        {"ID": element} if type(element) is int else element for element in connections
    ]
    return {
        "UUID": uuid,
        "AddressInfo": address,
        "Connections": elements,
        **extra_fields,
    }


def doc_rows(*documents, run_no=1, source_key="DE", fetched_at=T0, landed_at=T0):
    """Build the ``site_docs`` rows for one file. Strings and ``None`` pass through without JSON serialization."""
    return [
        {
            "source_key": source_key,
            "source_file": f"run{run_no}/pois_{source_key}.json",
            "pos": pos,
            "doc": (
                document
                if document is None or isinstance(document, str)
                else json.dumps(document)
            ),
            "run_no": run_no,
            "fetched_at": fetched_at,
            "landed_at": landed_at,
        }
        for pos, document in enumerate(documents)
    ]


def file_row(file_name, content, page_no=1, modified_at=T0):
    """Build a ``landing_files`` row, serializing list content as JSON."""
    if isinstance(content, list):
        content = json.dumps(content, ensure_ascii=False, indent=2).encode()
    return {
        "file_name": file_name,
        "page_no": page_no,
        "content": content,
        "modified_at": modified_at,
    }


def add_row_numbers(rows, column_name):
    return [
        {column_name: row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def response_row(
    source_key, body, page_no=1, attempt=1, http_status=200, error=None, fetched_at=T0
):
    """Build a ``responses`` row without ``response_id``, serializing a list body as JSON."""
    text = json.dumps(body, ensure_ascii=False) if isinstance(body, list) else body
    request_fields = {
        "source_key": source_key,
        "page_no": page_no,
        "attempt": attempt,
        "fetched_at": fetched_at,
    }
    return request_fields | {"http_status": http_status, "body": text, "error": error}


def json_value(text):
    """Parse JSON with numbers as exact decimals, so documents can be compared regardless of formatting."""
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def collect_tuples(df, *columns):
    """Collect the DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def collect_dict(df, key, value):
    rows = df.select(key, value).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fail_first_attempt(df):
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row):
    return [
        (value is not None, str(value) if isinstance(value, list | dict) else value)
        for value in row
    ]


def _normalize_value(value):
    """Format doubles to 11 significant digits, since sums are order-dependent. This also makes NaNs compare equal."""
    return f"{value + 0.0:.10e}" if isinstance(value, float) else value


def _rows_close(left, right):
    return all(
        _normalize_value(a) == _normalize_value(b)
        or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
        for a, b in zip(left, right, strict=True)
    )


def normalize_json(text):
    """Return a canonical string so that equivalent JSON values compare equal."""
    return text and json.dumps(
        json_value(text),
        sort_keys=True,
        default=lambda number: [str(number.normalize())],
    )


def assert_matches_sql(df, sql, data_dir, json_columns=()):
    """Assert that columns, types and rows match the DuckDB query result, comparing ``json_columns`` as JSON."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_nested(
            actual_field.type
        ), actual_field.name

    def to_sorted_rows(table):
        records = (
            row | {name: normalize_json(row[name]) for name in json_columns}
            for row in table.to_pylist()
        )
        return sorted(
            (tuple(row.values()) for row in records),
            key=lambda row: _row_sort_key(map(_normalize_value, row)),
        )

    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert (
        next(
            (
                (a, b)
                for a, b in zip(actual_rows, expected_rows)
                if not _rows_close(a, b)
            ),
            None,
        )
        is None
    )
    assert len(actual_rows) == len(expected_rows)
