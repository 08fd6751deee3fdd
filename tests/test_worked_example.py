"""Check job output against hand-computed results for a small synthetic charging network."""

import json
import math
from datetime import datetime

import pytest

from tests.support import (
    T0,
    doc_rows,
    file_row,
    add_row_numbers,
    response_row,
    site,
    collect_tuples,
    write_tables,
)
from voltlake.plans.maintenance import backfill_payload_hashes
from voltlake.sources.tables import read_stored_sites, read_pending_documents
from voltlake.storage.warehouse import Warehouse

JANUARY = datetime(2025, 1, 15)
FETCHED = datetime(2025, 4, 1, 8)
LANDED = datetime(2025, 4, 1, 10)
VOLT = {"OperatorInfo": {"Title": "Volt"}}
ALPHA = site("a", "Alpha", connections=[{"ID": 1, "PowerKW": 22}], **VOLT)
NEW_ALPHA = site("a", "Alpha 2", connections=[{"ID": 1, "PowerKW": 50}, 3], **VOLT)
DELTA = site("d", "Delta", "FR", connections=[1, 0])


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row)) for row in values]


TABLES = {
    "stored_pois": rows(
        "poi_uuid country_code title latitude longitude created_at raw_json payload_hash",
        ("a", "DE", "Alpha", 50.0, 8.0, JANUARY, json.dumps(ALPHA), "x"),
        ("b", "DE", "Beta", 51.0, 8.0, T0),
        ("c", "FR", None, 0.0, 0.0),
    ),
    "stored_connections": rows(
        "id poi_uuid connection_id connection_type power_kw created_at raw_json payload_hash",
        (1, "a", 1, "Plug", 22.0, JANUARY, '{"PowerKW":22.0,"ID":1}', "x"),
        (2, "a", 2, "Plug", math.nan),
        (5, "b", None, "Socket", 11.0),
        (9, "zz", 1, None, 50.0),
    ),
    "site_docs": [
        *doc_rows(ALPHA, DELTA, "{"),
        *doc_rows(
            NEW_ALPHA,
            ALPHA,
            site("e", country="DEU"),
            run_no=2,
            fetched_at=FETCHED,
            landed_at=LANDED,
        ),
    ],
    "poi_deletes": rows("poi_uuid requested_at", ("a", T0), ("b", T0), ("d", LANDED)),
    "page_visits": rows(
        "visit_id visited_at locale picked_title search_text poi_uuid",
        (1, T0, "de_DE", "Beta", "ET", "a"),
        (2, T0, "fr_FR", None, "zz", "unknown"),
        (3, T0, "C", "Delta"),
    ),
    "countries": rows("iso_code", ["DE"], ["FR"], ["NL"]),
    "fetch_requests": add_row_numbers(
        rows("country_code page_no", ("DE", 1), ("fr", 1), ("NL", 1), ("X", 1)),
        "request_id",
    ),
    "responses": add_row_numbers(
        [response_row("FR", [DELTA, 7]), response_row("NL", [], http_status=429)],
        "response_id",
    ),
    "landing_files": [
        file_row("pois_DE.json", [ALPHA | {"country_code": "XX"}, None]),
        file_row("notes", b"{}"),
    ],
    "staged_pois": add_row_numbers(
        rows(
            "poi_uuid payload_hash country_code",
            ("a", "x"),
            ("b", "y"),
            ("n", "y"),
            ("n", "z", "DEU"),
        ),
        "row_no",
    ),
    "staged_connections": add_row_numbers(
        rows(
            "poi_uuid connection_id voltage tags",
            ("a", "17", "22.5", ["é"]),
            ("a", "17.0", "4 V"),
            ("A", "x"),
        ),
        "row_no",
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


def test_first_load_backfills_payload_hash_and_second_skips_unchanged_rows(
    spark, data_dir
):
    legacy_sites_df = read_stored_sites(spark, data_dir).drop("payload_hash")
    assert collect_tuples(
        backfill_payload_hashes(
            Warehouse(spark),
            legacy_sites_df,
            read_pending_documents(spark, data_dir),
            LANDED,
        )
    ) == [
        ("a", "Alpha 2", "updated", "skipped", True),
        ("b", "Beta", "retained", "retained", False),
        ("c", None, "retained", "retained", False),
        ("d", "Delta", "inserted", "skipped", True),
    ]
