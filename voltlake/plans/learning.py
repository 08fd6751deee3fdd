"""Jobs that fit models on the stored tables to impute missing values and detect anomalies.

Each prediction job assigns every row a ``role`` of ``train``, ``test`` or ``missing``, fits on the
training split only, and logs an evaluation metric for the test split.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, ln, nvl, when

from voltlake.functions.numbers import finite_or_null, positive_or_null
from voltlake.operators.lookups import CONNECTION_VIEW_COLUMNS
from voltlake.operators.models import BackoffModel, with_anomaly_score
from voltlake.operators.ranking import number_rows
from voltlake.schemas import CONNECTION_VALUE_COLUMNS
from voltlake.sources.tables import (
    read_sites_with_valid_coordinates,
    read_table,
    stored_connections,
)
from voltlake.storage.workspace import materialize

log = logging.getLogger(__name__)

# Fallback prediction for when the table has no power values to train on.
_COMMON_KW = 11.0
_POWER_LEVELS = (
    ("connection_type", "voltage", "amperage"),
    ("voltage", "amperage"),
    ("volt_amp_band",),
    ("connection_type", "amperage"),
    ("connection_type", "voltage"),
    ("connection_type",),
    (),
)
_TYPE_LEVELS = (
    ("power_kw", "voltage", "amperage"),
    ("power_band", "voltage", "amperage"),
    ("voltage", "amperage"),
    ("power_band",),
    (),
)
_MIN_CELL_DEGREES = 0.125
_N_GRIDS = 10


def _dataset_split(is_missing: Column, is_test: Column) -> Column:
    return when(is_missing, "missing").when(is_test, "test").otherwise("train")


def _log_bucket(value: Column) -> Column:
    """Return the value's log-scale bucket (each about 10% wide), or null if the value is not positive."""
    return F.round(ln(value) * 10).cast("int")


def _log_metric_and_select(
    predictions: DataFrame,
    output_columns: Sequence[str],
    metric_name: str,
    score_expr: str,
) -> DataFrame:
    """Log the mean of ``score_expr`` on the test split and return ``output_columns`` from the predictions."""
    scored = materialize(
        predictions.selectExpr(
            *output_columns, f"IF(role = 'test', double({score_expr}), NULL) AS score"
        )
    )
    n_rows, mean = scored.selectExpr("count(score)", "avg(score)").first()
    log.info(
        "%s: %s on %d test rows is %s", output_columns[-1], metric_name, n_rows, mean
    )
    return scored.drop("score")


def impute_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each connection's power as the median of connections with the same type, voltage and amperage."""
    dataset = stored_connections(spark, data_dir).withColumns(
        {
            "role": _dataset_split(
                positive_or_null("power_kw").isNull(), col("id") % 5 == 0
            ),
            "volt_amp_band": _log_bucket(
                col("voltage").cast("double") * col("amperage")
            ),
        }
    )
    model = BackoffModel.of_medians(
        dataset.filter("role = 'train'"), "power_kw", _POWER_LEVELS
    )
    predictions = model.predict(dataset, min_support=3).withColumn(
        "predicted_kw", nvl("prediction", lit(_COMMON_KW))
    )
    return _log_metric_and_select(
        predictions,
        ["id", "role", "predicted_kw"],
        "mean log error",
        "abs(ln(predicted_kw / power_kw))",
    )


def infer_connection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each connection's type by majority vote among connections with the same electrical ratings."""
    power = finite_or_null("power_kw")
    dataset = stored_connections(spark, data_dir).withColumns(
        {
            "role": _dataset_split(
                expr("connection_type IS NULL OR connection_type = 'Unknown'"),
                col("id") % 5 == 0,
            ),
            "power_kw": power,
            "power_band": _log_bucket(power),
        }
    )
    model = BackoffModel.of_majorities(
        dataset.filter("role = 'train'"), "connection_type", _TYPE_LEVELS
    )
    predictions = model.predict(dataset, min_support=3).withColumnRenamed(
        "prediction", "predicted_type"
    )
    return _log_metric_and_select(
        predictions,
        ["id", "role", "predicted_type"],
        "accuracy",
        "predicted_type = connection_type",
    )


def _grid_cell(level: int) -> Column:
    """Return the site's grid cell. Cell size doubles per level, and grids are offset so they share no edges."""
    cell_size = _MIN_CELL_DEGREES * 2**level
    offset = (1 + level % 2) / 3
    return expr(
        f"array(floor(latitude / {cell_size}D + {offset}D), floor(longitude / {cell_size}D + {offset}D))"
    )


def infer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each geolocated site's country by majority vote in the smallest enclosing grid cell with training data."""
    countries = read_table(spark, data_dir, "countries")
    cells = {f"cell_{level}": _grid_cell(level) for level in range(_N_GRIDS)}
    role = _dataset_split(
        isnull("iso_code"), expr("right(poi_uuid, 1) IN ('0', '1', '2')")
    )
    sites = read_sites_with_valid_coordinates(spark, data_dir, "country_code").join(
        countries, expr("country_code = iso_code"), "left"
    )
    dataset = sites.withColumns({"role": role, **cells})
    model = BackoffModel.of_majorities(
        dataset.filter("role = 'train'"),
        "country_code",
        [(name,) for name in cells] + [()],
    )
    predictions = model.predict(dataset, min_support=1).withColumnRenamed(
        "prediction", "predicted_country"
    )
    is_correct = "predicted_country = country_code"
    return _log_metric_and_select(
        predictions, ["poi_uuid", "role", "predicted_country"], "accuracy", is_correct
    )


def flag_implausible_connections(
    spark: SparkSession, data_dir: str, threshold: float = 8.0
) -> DataFrame:
    """Rank connections by the anomaly score of their combination of type, power, voltage and amperage.

    Each row gets a rank (``place``), an anomaly score (``surprise``), the ``suspect`` column and its
    ``usual_value`` in similar rows. ``is_implausible`` is true for scores of at least ``threshold``. The default
    corresponds to a value ten times too large and about thirty times rarer than the usual one.
    """
    connections = (
        stored_connections(spark, data_dir)
        .select(*CONNECTION_VIEW_COLUMNS)
        .withColumn("power_kw", finite_or_null("power_kw"))
    )
    ranked = number_rows(
        with_anomaly_score(connections, CONNECTION_VALUE_COLUMNS),
        [desc("surprise"), "id"],
        "place",
    )
    return ranked.withColumn("is_implausible", col("surprise") >= threshold)
