import json
from pathlib import Path
from urllib.error import URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import collect_dict, site, collect_tuples
from voltlake.ingest.refresh import refresh
from voltlake.operators.arrays import classify_responses
from voltlake.plans import fetching, files
from voltlake.sources.landing import LandingZone
from voltlake.sources.tables import read_table
from voltlake.sources.web import (
    HttpTransport,
    RecordedTransport,
    fetch_pages,
    get_iso_country_codes,
)
from voltlake.storage.warehouse import Warehouse

# Dummy API key and URL; these tests make no network requests.
API_KEY = "made-up key/123"
URL = "https://source.example/sites"


def fake_source():
    """Return an HTTP transport with stubbed success and failure responses."""
    site_payload = json.dumps(
        [site("größe", connections=[1])], ensure_ascii=False
    ).encode()

    def fake_get(url, timeout_s):
        query = dict(parse_qsl(urlsplit(url).query))
        if query["countrycode"] == "GB":
            raise TimeoutError(url)
        if query["countrycode"] == "IT":
            raise URLError(url)
        return {
            "DE": (200, site_payload),
            "NL": (200, json.dumps([query | {"timeout": timeout_s}]).encode()),
            "US": (500, f"cannot serve {url}".encode()),
            "FR": (200, b"<html>"),
            "ES": (200, b'["\xe9"]'),
            "PT": (200, b"{}"),
        }.get(query["countrycode"], (200, b"[]"))

    return HttpTransport(URL, API_KEY, pause_s=0, n_callers=2, get=fake_get)


def pages(spark, *country_codes):
    return spark.createDataFrame(
        [(code, 3) for code in country_codes], "source_key string, page_no bigint"
    )


def read_zone_files(work_dir):
    landing_dir = Path(work_dir, "landing")
    return {
        str(path.relative_to(landing_dir)): path.read_bytes()
        for path in landing_dir.glob("*/*")
    }


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def test_failures_are_classified_without_aborting_other_requests(spark):
    expected = {
        "DE": "ok",
        "AQ": "empty",
        "US": "http_error",
        "FR": "invalid_json",
        "ES": "invalid_json",
        "PT": "not_array",
        "GB": "network_error",
        "IT": "network_error",
    }
    responses_df = fetch_pages(pages(spark, *expected), fake_source())
    assert (
        collect_dict(classify_responses(responses_df), "source_key", "status")
        == expected
    )
    assert "made-up" not in repr(responses_df.collect()) + repr(fake_source())


@pytest.mark.parametrize(("cap", "sent"), [(10, "10"), (0, None), (None, None)])
def test_requests_include_country_page_max_results_and_timeout(spark, cap, sent):
    (query,) = json.loads(
        fetch_pages(pages(spark, "NL"), fake_source(), cap).first().body
    )
    assert (
        query["countrycode"],
        query["page"],
        query.get("maxresults"),
        query["timeout"],
    ) == ("NL", "3", sent, 30)


def test_refresh_reports_countries_that_may_have_more_pages(spark, work_dir, caplog):
    warehouse = Warehouse(spark, work_dir)
    first_pages_df = get_iso_country_codes(spark).selectExpr(
        "iso_code AS country_code", "1L AS page_no"
    )
    refresh(
        warehouse,
        LandingZone(spark, f"{work_dir}/landing"),
        fake_source(),
        first_pages_df,
    )
    assert collect_tuples(warehouse.read("unfinished_countries")) == [
        ("DE", 1),
        ("NL", 1),
    ]
    assert "more pages than were requested for DE NL" in caplog.text
    assert (
        warehouse.read("fetch_report").count()
        == get_iso_country_codes(spark).count()
        == 249
    )
    assert "pages not landed: 2 with status network_error" in caplog.text
    assert sorted(read_zone_files(work_dir)) == ["1/pois_DE.json", "1/pois_NL.json"]
    assert "größe".encode() in read_zone_files(work_dir)["1/pois_DE.json"]
    assert collect_tuples(
        warehouse.read("connections"), "id", "poi_uuid", "connection_id"
    ) == [(1, "größe", 1)]
    assert json.loads(warehouse.read("pois").first().raw_json)["country_code"] == "DE"


def test_refresh_is_idempotent_and_retries_only_missing_pages(spark, odd_dir, work_dir):
    requested_pages = []

    def spy_transport(requests_df):
        requested_pages.append(collect_tuples(requests_df, "source_key", "page_no"))
        return RecordedTransport(read_table(spark, odd_dir, "responses"))(requests_df)

    def snapshot_state():
        warehouse = Warehouse(spark, work_dir)
        return (
            read_zone_files(work_dir),
            repr(collect_tuples(warehouse.read("pois"))),
            repr(collect_tuples(warehouse.read("connections"))),
        )

    fetching.full_refresh(spark, odd_dir, work_dir, spy_transport)
    before = snapshot_state()
    rerun_df = fetching.full_refresh(spark, odd_dir, work_dir, spy_transport)
    failed_pages = [("SS", 1), *(("US", page_no) for page_no in range(1, 7))]
    assert requested_pages == [[("FR", 1), *failed_pages], failed_pages]
    assert {row.action for row in rerun_df.collect()} == {"skipped", "retained"}
    assert snapshot_state() == before


def test_fetch_interrupted_before_landing_resumes_with_same_rows(
    spark, odd_dir, work_dir, monkeypatch
):
    original_write, calls = LandingZone.write, []

    def fail_on_last_attempt(zone, df):
        calls.append(zone)
        if len(calls) == 4:
            # Simulate the partial temp file left by a task that fails mid-write.
            Path(work_dir, "landing/1/.lost.draft").write_text('[{"UUID"')
            raise InterruptedError
        return original_write(zone, df)

    monkeypatch.setattr(LandingZone, "write", fail_on_last_attempt)
    with pytest.raises(InterruptedError):
        fetching.resume_fetch(spark, odd_dir, work_dir)
    resumed_df = fetching.resume_fetch(spark, odd_dir, work_dir)
    assert collect_tuples(resumed_df.groupBy("source_key", "attempt").count()) == [
        ("FR", 1, 14),
        ("US", 3, 2),
    ]


def test_merge_country_files_is_idempotent_and_reports_invalid_files(
    spark, odd_dir, work_dir
):
    first_run_rows = collect_tuples(files.merge_country_files(spark, odd_dir, work_dir))
    merged_df = files.merge_country_files(spark, odd_dir, work_dir)
    assert collect_tuples(merged_df) == first_run_rows

    lines = [
        line
        for file in merged_df.inputFiles()
        for line in Path(urlsplit(file).path).read_text("utf-8").splitlines()
    ]
    assert all(
        json.loads(line)["doc"]["country_code"] == json.loads(line)["tag"]
        for line in lines
    )
    assert any("Größe" in line for line in lines)
    report_df = (
        Warehouse(spark, work_dir)
        .read("file_report")
        .filter("file_name = 'pois_FR.json'")
    )
    expected_statuses = {
        2: "invalid_json",
        3: "unreadable",
        4: "invalid_json",
        5: "not_array",
        6: "empty",
    }
    assert collect_dict(report_df, "page_no", "status") == expected_statuses


def test_landing_zone_prevents_overwrites_and_path_traversal(spark, tmp_path):
    def write_files(*rows):
        return zone.write(
            spark.createDataFrame(
                rows, "file_name string, page_no bigint, content binary"
            )
        )

    zone = LandingZone(spark, str(tmp_path / "a zone" / "landing"))
    assert (
        write_files(
            ("pois_DE.json", 1, b"first"),
            ("../../escape", 1, b"x"),
            ("absent", 1, None),
        )
        == 2
    )
    assert write_files(("pois_DE.json", 1, b"second")) == 0
    assert sorted(read_zone_files(tmp_path / "a zone").values()) == [b"first", b"x"]
    assert collect_tuples(zone.country_files()) == [("pois_DE.json", 1, 5, "DE")]


def test_json_sink_partitions_by_country(spark, odd_dir):
    output_files = files.partitioned_json_sink(spark, odd_dir).inputFiles()
    assert {Path(file).parent.name for file in output_files} == {
        f"country={code}" for code in ("DE", "FR", "US", "XX")
    }


def test_rest_source_reports_failed_requests(spark, odd_dir, work_dir):
    documents_df = fetching.rest_source(spark, odd_dir, work_dir, max_results=None)
    assert collect_tuples(documents_df.groupBy("source_key").count()) == [
        ("DE", 1),
        ("FR", 14),
    ]
    failures = collect_dict(
        Warehouse(spark, work_dir).read("failed_calls"), "page_no", "status"
    )
    assert failures == {
        1: "http_error",
        3: "not_array",
        4: "invalid_json",
        5: "network_error",
    }
