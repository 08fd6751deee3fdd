import json

import pytest

from tests.support import T0, site, collect_tuples, write_tables
from voltlake import cli


def test_jobs_are_listed_with_descriptions(capsys):
    cli.main(["jobs"])
    assert "site_details                   List every site" in capsys.readouterr().out


def test_run_writes_job_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "points")
    cli.main(
        [
            "run",
            "map_points",
            sample_dir,
            "--work-dir",
            str(tmp_path / "work"),
            "--output",
            output,
        ]
    )
    assert (
        spark.read.parquet(output).count()
        == spark.read.parquet(f"{sample_dir}/stored_pois.parquet").count()
    )
    assert (tmp_path / "work" / "map_points").exists()


def test_live_refresh_requires_api_key(monkeypatch, tmp_path):
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_ENV_VAR):
        cli.main(
            [
                "refresh",
                "https://source.example",
                "--pages=1",
                f"--zone={tmp_path}",
                f"--warehouse={tmp_path}",
            ]
        )


def test_sites_loaded_from_file_and_flat_directory_are_queryable(
    spark, tmp_path, work_dir, caplog
):
    def run_job(job, *inputs):
        cli.main(
            [
                "run",
                job,
                *inputs,
                "--warehouse",
                work_dir,
                "--output",
                str(tmp_path / job),
            ]
        )
        return spark.read.parquet(str(tmp_path / job))

    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "pois_all.json").write_text(
        json.dumps([site("a", "Old", connections=[1]), site("b", "Quay")])
    )
    (download_dir / "pois_DE.json").write_text(
        json.dumps([site("a", "New", connections=[2])], indent=2)
    )
    (download_dir / "pois_FR.json").write_text("[")
    cli.main(
        [
            "load",
            str(download_dir / "pois_all.json"),
            str(download_dir / "absent"),
            str(download_dir),
            "--warehouse",
            work_dir,
        ]
    )
    assert (
        "nothing to load at" in caplog.text
        and "1 with status invalid_json" in caplog.text
    )

    assert collect_tuples(
        run_job("site_details"), "poi_uuid", "title", "n_connections"
    ) == [("a", "New", 2), ("b", "Quay", 0)]
    data_dir = write_tables(
        tmp_path / "inputs",
        page_visits=[{"visit_id": 1, "visited_at": T0, "picked_title": "Quay"}],
    )
    assert collect_tuples(run_job("map_page", data_dir), "chosen_by", "poi_uuid") == [
        ("title", "b")
    ]
