"""Aggregate reports on the charging network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    lead,
    lit,
    months_between,
    percentile_approx,
    posexplode_outer,
    zeroifnull,
)

from voltlake.functions.json_values import parsed
from voltlake.functions.numbers import finite_or_null, is_finite
from voltlake.operators import extract
from voltlake.operators.ranking import top_per_key
from voltlake.operators.versions import get_latest_site_records
from voltlake.sources.tables import (
    stored_connections,
    read_stored_sites,
    read_pending_documents,
)
from voltlake.storage.workspace import materialize

# 2^14 buckets give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def capacity_by_country_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report connections, sites and installed power by country and connection type, with all subtotals."""
    aggregations = [
        expr("sum(n_connections) AS n_connections"),
        expr("sum(total_kw) AS total_kw"),
        expr("max(max_kw) AS max_kw"),
    ]
    power = finite_or_null("power_kw")
    per_site_and_type = (
        stored_connections(spark, data_dir)
        .withColumns({"n_connections": lit(1), "total_kw": power, "max_kw": power})
        .groupBy("poi_uuid", "connection_type")
        .agg(*aggregations)
    )
    level = expr(
        "array('country_type', 'country', 'type', 'total')[int(grouping_id())] AS level"
    )
    return (
        per_site_and_type.join(read_stored_sites(spark, data_dir), "poi_uuid")
        .cube("country_code", "connection_type")
        .agg(level, expr("count(DISTINCT poi_uuid) AS n_sites"), *aggregations)
        .select(
            "level",
            "country_code",
            "connection_type",
            "n_connections",
            "n_sites",
            "total_kw",
            "max_kw",
        )
    )


def top_operators(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Rank the top ``n`` operators in each country by site count, using each site's latest document."""
    operator = parsed().at(*extract.OPERATOR.members).text()
    validated = extract.parse_and_validate(
        read_pending_documents(spark, data_dir), operator=operator
    )
    sites = get_latest_site_records(validated, "country_code", "operator").filter(
        "country_code IS NOT NULL"
    )
    counts = materialize(
        sites.groupBy("country_code", "operator").agg(expr("count(*) AS n_sites"))
    )
    totals = counts.groupBy("country_code").agg(expr("sum(n_sites) AS n_all"))
    top_n = top_per_key(
        counts.filter("operator IS NOT NULL"),
        ["country_code"],
        [desc("n_sites"), "operator"],
        n,
    )
    return top_n.join(totals, "country_code").selectExpr(
        "country_code", "place", "operator", "n_sites", "n_sites / n_all AS share"
    )


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly growth in stored sites and connections per country, including months with no additions."""
    sites = read_stored_sites(spark, data_dir)
    month = expr("trunc(CAST(created_at AS DATE), 'month') AS month")
    n_new = expr("count(*) AS new_connections")
    connections = (
        stored_connections(spark, data_dir).groupBy("poi_uuid", month).agg(n_new)
    )
    additions = sites.select(
        "country_code", month, lit(1).alias("new_sites")
    ).unionByName(
        connections.join(sites.select("poi_uuid", "country_code"), "poi_uuid"),
        allowMissingColumns=True,
    )
    monthly_additions = (
        additions.filter("month IS NOT NULL")
        .groupBy("country_code", "month")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("new_sites", "new_connections")
            )
        )
    )

    # Each window partition has one row per active month. Totals are then forward-filled into the gaps.
    window = Window.partitionBy("country_code").orderBy("month")
    running_totals = monthly_additions.withColumns(
        {
            "total_sites": F.sum("new_sites").over(window),
            "total_connections": F.sum("new_connections").over(window),
            "span": coalesce(
                months_between(lead("month").over(window), "month").cast("int"), lit(1)
            ),
        }
    )
    return running_totals.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS gap"
    ).selectExpr(
        "country_code",
        "add_months(month, gap) AS month",
        "IF(gap = 0, new_sites, 0) AS new_sites",
        "IF(gap = 0, new_connections, 0) AS new_connections",
        "total_sites",
        "total_connections",
    )


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site and connection counts in the pending documents per country, per run and overall.

    Sketches are built once per country and run, then merged for each aggregation level.
    """
    sites = extract.parse_site_documents(read_pending_documents(spark, data_dir))
    keys = sites.select(
        "source_key",
        "run_no",
        "poi_uuid",
        posexplode_outer(extract.connection_ids()).alias("nth", "connection_id"),
    )
    sketches = keys.groupBy("source_key", "run_no").agg(
        expr("count_if(zeroifnull(nth) = 0) AS n_docs"),
        expr(f"hll_sketch_agg(poi_uuid, {_SKETCH_BITS}) AS sites"),
        expr(
            f"hll_sketch_agg(connection_id || ' ' || poi_uuid, {_SKETCH_BITS}) AS connections"
        ),
    )
    return (
        sketches.groupingSets([["source_key"], ["run_no"], []], "source_key", "run_no")
        .agg(
            expr(
                "element_at(array('country', 'run', 'total'), int(grouping_id())) AS level"
            ),
            expr("sum(n_docs) AS n_docs"),
            expr("hll_sketch_estimate(hll_union_agg(sites)) AS approx_sites"),
            expr(
                "hll_sketch_estimate(hll_union_agg(connections)) AS approx_connections"
            ),
        )
        .select(
            "level",
            "source_key",
            "run_no",
            "n_docs",
            "approx_sites",
            "approx_connections",
        )
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of charging power for each connection type."""
    connections = stored_connections(spark, data_dir).filter(is_finite("power_kw"))
    quantiles = percentile_approx(
        "power_kw", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    ).alias("kw")
    return (
        connections.groupBy("connection_type")
        .agg(expr("count(*) AS n_values"), quantiles)
        .selectExpr(
            "connection_type",
            "n_values",
            "kw[0] AS p50_kw",
            "kw[1] AS p90_kw",
            "kw[2] AS p99_kw",
        )
    )
