"""Synthetic rows for every input table, covering the edge cases the feed can produce.

The truncated, mis-encoded and otherwise malformed strings are intentional.
"""

import json
import math
from datetime import datetime, timedelta

from tests.support import (
    T0,
    doc_rows,
    file_row,
    add_row_numbers,
    response_row,
    site,
    write_tables,
)

LATER = datetime(2025, 3, 30, 2, 30)
LONG_TEXT = "Ladesäule " * 4000


def _documents():
    mixed_type_connections = [
        {"ID": "0", "Voltage": "230", "PowerKW": "NaN", "ConnectionType": None},
        {"ID": -1, "Voltage": 22.5, "Amps": -0.5, "PowerKW": " 7.4 "},
        {
            "ID": 9007199254740993,
            "Voltage": 30000000000,
            "PowerKW": "7,4",
            "ConnectionType": {"Title": 5},
        },
        {"ID": "17.0", "Voltage": "n/a", "Amps": True},
        {"ID": 17, "PowerKW": 11},
    ]
    invalid_connections = [
        None,
        "text",
        [],
        {"ID": 0},
        {"ID": ""},
        {"ID": False},
        {"ID": "abc"},
        {"PowerKW": 22},
    ]
    first_run_rows = doc_rows(
        site(
            "a",
            connections=mixed_type_connections + invalid_connections,
            ID=1,
            OperatorInfo={"Title": "Énergie"},
        ),
        site("a", title="Second copy", connections=[5]),
        site("b", country=None, title=None, connections=[1], Comments=LONG_TEXT),
        site("c", country="DEU", connections=[1]),
        site("0", country="de", title=24, latitude="50.5", longitude="unknown"),
        site(7, country="", ID="7"),
        {"UUID": " ", "AddressInfo": None, "Connections": None},
        {"UUID": "d", "AddressInfo": {"Country": "DE"}, "Connections": {"ID": 1}},
        *(
            {"UUID": falsy_uuid, "Connections": [{"ID": 1}]}
            for falsy_uuid in (None, "", 0, False, [], {})
        ),
        None,
        "",
        '{"UUID": "cut',
        '{"UUID": "e"} trailing',
        "[1]",
        '"deleted"',
        "{}",
    )
    second_run_rows = doc_rows(
        site("a", connections=[{"ID": 17, "PowerKW": 22}]),
        site("same", connections=[1, 2], Access={"Hours": {"Note": "平日"}}),
        run_no=2,
        fetched_at=LATER,
        landed_at=LATER + timedelta(hours=1),
    )
    other_source_rows = doc_rows(
        site("a", country="FR", connections=[6]),
        run_no=2,
        source_key="FR",
        landed_at=LATER,
    )
    reverted_rows = doc_rows(
        site("a", connections=[{"ID": 17, "PowerKW": 11.0}]), run_no=4
    )
    return (
        first_run_rows
        + first_run_rows[:2]
        + second_run_rows
        + other_source_rows
        + reverted_rows
        + doc_rows(None, run_no=5)
    )


def _stored_sites():
    unchanged_site = site(
        "same", connections=[1, 2], Access={"Hours": {"Note": "平日"}}
    )
    valid_date_site = site(
        "old", ID="12", NumberOfPoints="2", DateLastStatusUpdate="2025-03-30T02:30:00Z"
    )
    invalid_date_site = site(
        "A",
        DateLastStatusUpdate="2023-02-29T00:00:00Z",
        StatusType={"IsOperational": "true"},
    )
    common_fields = {
        "country_code": "DE",
        "latitude": 50.0,
        "longitude": 8.0,
        "created_at": T0,
        "updated_at": LATER,
    }
    return [
        {
            "poi_uuid": "a",
            "title": "Depot",
            "raw_json": json.dumps(site("a", Access=5)),
            "payload_hash": "1",
            **common_fields,
        },
        {
            "poi_uuid": "same",
            "title": "By hand",
            "raw_json": json.dumps(unchanged_site, indent=1),
            "payload_hash": "2",
            **common_fields,
        },
        {
            "poi_uuid": "old",
            "title": "",
            "raw_json": json.dumps(json.dumps(valid_date_site)),
            "created_at": datetime(2024, 11, 30),
        },
        {
            "poi_uuid": "A",
            "title": "Depot",
            "country_code": "de",
            "raw_json": json.dumps(invalid_date_site),
            "latitude": 91.0,
        },
        {
            "poi_uuid": "a ",
            "title": LONG_TEXT,
            "country_code": "",
            "latitude": 0.0,
            "longitude": 0.0,
            "payload_hash": "",
        },
        {
            "poi_uuid": "pole",
            "title": "ÉCOLE 100%",
            "latitude": -90.0,
            "longitude": 180.0,
            "created_at": T0,
        },
        {
            "poi_uuid": "😀",
            "title": "école\n_",
            "country_code": "FR",
            "latitude": 0.25,
            "longitude": -179.75,
        },
    ]


def _stored_connections():
    connection_json = json.dumps({"ID": 1})
    rows = [
        {
            "poi_uuid": "a",
            "connection_id": 17,
            "power_kw": math.nan,
            "created_at": LATER,
            "updated_at": LATER,
        },
        {"poi_uuid": "a", "power_kw": math.inf, "connection_type": "Socket"},
        {"poi_uuid": "a", "power_kw": 0.0, "raw_json": LONG_TEXT},
        {
            "poi_uuid": "same",
            "connection_id": 1,
            "raw_json": connection_json,
            "payload_hash": "3",
            "power_kw": 150.0,
        },
        {
            "poi_uuid": "same",
            "connection_id": 1,
            "raw_json": json.dumps(connection_json),
            "payload_hash": "3",
        },
        {"poi_uuid": "same", "connection_id": 2, "raw_json": json.dumps({"ID": 2})},
        {"poi_uuid": "same", "connection_id": 3, "created_at": datetime(2025, 6, 1)},
        {"poi_uuid": "b", "connection_id": 9},
        {"poi_uuid": "nowhere", "connection_id": 1},
    ]
    return add_row_numbers(rows, "id") + [
        {"id": 2**62, "poi_uuid": "😀", "connection_id": -(2**63), "power_kw": 3.7}
    ]


def _files():
    one_microsecond = timedelta(microseconds=1)
    return [
        file_row(
            "pois_DE.json",
            [
                site("a", connections=[17]),
                None,
                site("f", country_code="XX"),
                '{"UUID": "g"}',
            ],
        ),
        file_row(
            "pois_DE.json",
            [site("a", connections=[{"ID": 17, "Amps": 1}])],
            2,
            T0 + one_microsecond,
        ),
        file_row("pois_DE.json", [site("h"), site("c", country="DEU")], 10),
        file_row("pois_ZZ.json", [site("a", title="Größe", connections=[17, 18])], -1),
        file_row("pois_FR.json", None),
        file_row("pois_FR.json", b"", 2),
        file_row("pois_FR.json", '["é"]'.encode("latin-1"), 3),
        file_row("pois_FR.json", b"[1] [2]", 4),
        file_row("pois_FR.json", b"{}", 5),
        file_row("pois_FR.json", b" []\n", 6),
        *(
            file_row(name, [site("i")])
            for name in (
                "pois_all.json",
                "pois_de.json",
                "pois_DE.json\n",
                "../up",
                "",
                "x.gz",
            )
        ),
    ]


def _responses():
    return [
        response_row("DE", [site("ignored")]),
        response_row(
            "FR", [site("j", connections=[1]), 5, *(site(f"k{n}") for n in range(12))]
        ),
        response_row("US", [site("l")], http_status=429, fetched_at=LATER),
        response_row("US", "[", attempt=2),
        response_row("US", [site("m"), None], attempt=3),
        response_row("US", [], page_no=2),
        response_row("US", [site("n")], page_no=2, attempt=4),
        response_row("US", "null", page_no=3),
        response_row("US", None, page_no=4),
        response_row("US", [site("o")], page_no=5, error="connection reset"),
        response_row("XX", [site("p")]),
    ]


def write_edge_case_tables(data_dir):
    country_pages = [
        ("de", 1),
        ("DE", 1),
        ("fr", 1),
        ("FR", 2),
        ("XX", 1),
        (" DE", 1),
        ("", 1),
        (None, 1),
        ("ß", 1),
    ]
    country_pages += [("US", page_no) for page_no in range(1, 7)]
    staged_sites = add_row_numbers(
        [
            {"poi_uuid": "a", "title": "Ignored", "payload_hash": "1"},
            {"poi_uuid": "a", "payload_hash": "9"},
            {"poi_uuid": "a ", "title": "Null digest"},
            {
                "poi_uuid": "a  ",
                "title": LONG_TEXT,
                "latitude": 5e-324,
                "longitude": math.inf,
            },
            {"poi_uuid": "same", "payload_hash": "2 "},
            {"poi_uuid": "old", "title": "Both null"},
            {"poi_uuid": "new", "country_code": "DE "},
            {"poi_uuid": "new", "country_code": "😀😀"},
            {"poi_uuid": ""},
            {"country_code": "DEU"},
        ],
        "row_no",
    )
    staged_connections = add_row_numbers(
        [
            {
                "poi_uuid": "a",
                "connection_id": "17.0",
                "voltage": "22.5",
                "tags": ["屋内", None],
                "current_type": {},
            },
            {
                "poi_uuid": "a",
                "connection_id": "17",
                "power_kw": "1e2",
                "tags": [],
                "raw_json": "{}",
            },
            {
                "poi_uuid": "same",
                "connection_id": " +1 ",
                "power_kw": "Infinity",
                "amperage": "3e10",
                "quantity": 2,
            },
            {
                "poi_uuid": "a",
                "connection_id": "0",
                "power_kw": "1e999",
                "amperage": "-0.5",
                "voltage": "1d",
            },
            {"poi_uuid": "a", "connection_id": "9223372036854775808"},
            {"poi_uuid": "unknown", "connection_id": "1"},
            {"connection_id": "abc"},
        ],
        "row_no",
    )
    visits = [
        {
            "locale": "de_DE",
            "search_text": "DEPOT",
            "poi_uuid": "a",
            "latitude": 50.25,
            "longitude": 7.5,
        },
        {
            "locale": "de_de",
            "search_text": "école",
            "picked_title": "Depot",
            "poi_uuid": "nowhere",
        },
        {
            "locale": "fr_",
            "search_text": "%",
            "picked_title": "",
            "latitude": 0.0,
            "longitude": 179.75,
        },
        {
            "locale": "FR",
            "search_text": "säule ladesäule LADEsäule",
            "latitude": 0.0,
            "longitude": 181.0,
        },
        {
            "locale": "",
            "search_text": "",
            "picked_title": "depot",
            "latitude": math.nan,
            "longitude": 0.0,
        },
        {
            "search_text": "säule ladesäule x",
            "poi_uuid": "old",
            "latitude": 10.0,
            "longitude": 10.0,
        },
    ]
    visits = add_row_numbers(
        [visit | {"visited_at": LATER} for visit in visits], "visit_id"
    )
    events = [
        (1, 0, "view"),
        (1, 0, None),
        (1, 1, None),
        (1, 2, "view"),
        (2, 0, "view"),
        (2, 5, "view"),
        (None, 0, "x"),
    ]
    return write_tables(
        data_dir,
        site_docs=_documents(),
        stored_pois=_stored_sites(),
        stored_connections=_stored_connections(),
        countries=[{"iso_code": code} for code in ("DE", "FR", "SS", "US")],
        fetch_requests=add_row_numbers(
            [
                {"country_code": code, "page_no": page_no}
                for code, page_no in country_pages
            ],
            "request_id",
        ),
        responses=add_row_numbers(_responses(), "response_id"),
        landing_files=_files(),
        staged_pois=staged_sites + staged_sites[:1],
        staged_connections=staged_connections + staged_connections[:1],
        poi_deletes=[
            {"poi_uuid": uuid, "requested_at": T0}
            for uuid in ("a", "a", "same", "nowhere", "😀", "", None)
        ],
        page_visits=visits + visits[:2],
        events=[
            {
                "event_id": 1,
                "user_id": user_id,
                "ts": T0 + timedelta(days=day),
                "event_type": event_type,
                "value": 1.0 * day,
            }
            for user_id, day, event_type in events
        ],
    )
