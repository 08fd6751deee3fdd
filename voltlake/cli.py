"""The command line: fill a warehouse from the live source or from files, or run any job on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltlake.functions.times import utc_now
from voltlake.ingest.downloads import load_path
from voltlake.ingest.publish import publish
from voltlake.ingest.refresh import refresh
from voltlake.jobs import all_jobs
from voltlake.session import build_session
from voltlake.sources.landing import LandingZone
from voltlake.sources.tables import WarehouseOverlay
from voltlake.sources.web import HttpTransport, get_iso_country_codes
from voltlake.storage.database import URL_SETTING, configured_database
from voltlake.storage.warehouse import Warehouse

API_KEY_ENV_VAR = "VOLTLAKE_API_KEY"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    jobs_parser = subparsers.add_parser("jobs", help="list the jobs")
    jobs_parser.set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run_parser.add_argument(
        "data_dir", nargs="?", help="the folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--warehouse",
        help="read sites and connections from this warehouse instead of the folder",
    )
    run_parser.add_argument(
        "--work-dir", help="where the job keeps its tables; name it again to resume"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    load_parser = subparsers.add_parser(
        "load",
        help="load JSON array files, or flat folders of pois_CC.json files, in turn",
    )
    load_parser.add_argument("paths", nargs="+", metavar="PATH")
    load_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    load_parser.set_defaults(command=_load)

    refresh_parser = subparsers.add_parser(
        "refresh",
        help=f"fetch, land and load; the API key is read from {API_KEY_ENV_VAR}",
    )
    refresh_parser.add_argument("url", help="the address of the source")
    refresh_parser.add_argument(
        "--zone", required=True, help="the landing zone's folder"
    )
    refresh_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    refresh_parser.add_argument(
        "--countries", nargs="+", metavar="CODE", help="default: all"
    )
    refresh_parser.add_argument(
        "--pages", type=int, required=True, help="pages to ask for per country"
    )
    refresh_parser.add_argument(
        "--max-results", type=int, help="cap on documents per call"
    )
    refresh_parser.add_argument(
        "--timeout",
        type=float,
        default=HttpTransport.timeout_s,
        help="seconds per call",
    )
    refresh_parser.add_argument(
        "--pause",
        type=float,
        default=HttpTransport.pause_s,
        help="seconds after each call",
    )
    refresh_parser.add_argument(
        "--callers", type=int, default=HttpTransport.n_callers, help="calls in flight"
    )
    refresh_parser.add_argument(
        "--publish",
        action="store_true",
        help=f"then upsert both tables into {URL_SETTING}",
    )
    refresh_parser.set_defaults(command=_refresh)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    lines = [
        f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(all_jobs().items())
    ]
    print("\n".join(lines).replace("``", ""))


def _run_job(arguments: argparse.Namespace) -> None:
    if not (arguments.data_dir or arguments.warehouse):
        raise SystemExit("name a folder of input tables, a warehouse or both")
    inputs = (
        WarehouseOverlay(arguments.warehouse, arguments.data_dir)
        if arguments.warehouse
        else arguments.data_dir
    )
    job = all_jobs()[arguments.job]
    available_options = {"work_dir": arguments.work_dir, "loaded_at": utc_now()}
    options = {
        name: value
        for name, value in available_options.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(build_session(), inputs, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _load(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse)
    for path in arguments.paths:
        load_path(warehouse, path, utc_now())


def _refresh(arguments: argparse.Namespace) -> None:
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if not api_key:
        raise SystemExit(f"set {API_KEY_ENV_VAR} to the key for the source")
    spark = build_session()
    if arguments.publish and not spark.conf.get(URL_SETTING, None):
        raise SystemExit(f"set {URL_SETTING} to the database to publish to")
    warehouse = Warehouse(spark, arguments.warehouse)
    landing_zone = LandingZone(spark, arguments.zone)
    transport = HttpTransport(
        arguments.url, api_key, arguments.timeout, arguments.pause, arguments.callers
    )
    requests_df = _build_requests(spark, arguments.countries, arguments.pages)
    refresh(
        warehouse,
        landing_zone,
        transport,
        requests_df,
        max_results=arguments.max_results,
    )
    if arguments.publish:
        with configured_database(spark) as database:
            publish(warehouse, database)


def _build_requests(
    spark: SparkSession, country_codes: Sequence[str] | None, n_pages: int
) -> DataFrame:
    countries_df = (
        spark.createDataFrame([(code,) for code in country_codes], "code string")
        if country_codes
        else get_iso_country_codes(spark)
    )
    return countries_df.toDF("country_code").selectExpr(
        "*", f"explode(sequence(1L, {n_pages}L, 1L)) AS page_no"
    )


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltlake").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
