"""Models that are learned by counting.

Ratings cluster on a few standard values and countries on patches of the map. A table of what
occurs with what predicts such things well, trains in one aggregation and can be read by a person.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    inline,
    least,
    lit,
    posexplode,
    struct,
    to_json,
)
from pyspark.sql.types import NumericType

from voltlake.functions.digests import KEEP_NULLS
from voltlake.operators.joins import skew_join
from voltlake.storage.workspace import materialize

# A number off by this factor is as wrong as one can be, and so is zero or one of the wrong sign.
_MAX_ERROR_FACTOR = 1000
# What is usual is judged among at least this many rows, if there are so many.
_MIN_PEERS = 10


def _context_join_key(names: Sequence[str]) -> Column:
    """A join key that says which columns have which values, nulls included."""
    return to_json(struct(*names), KEEP_NULLS) if names else lit("{}")


def _join_predictions(
    rows: DataFrame, inputs: Sequence[str], answers: DataFrame
) -> DataFrame:
    """Give each row the answer for its ``_input``. Written answers have a known size, and few are broadcast."""
    keyed = rows.withColumn("_input", struct(*inputs))
    return skew_join(keyed, materialize(answers), "_input", "left").drop("_input")


def _input_columns(levels: Sequence[Sequence[str]]) -> list[str]:
    return sorted({name for level in levels for name in level})


@dataclass(frozen=True)
class BackoffModel:
    """Predicts from the most specific set of inputs for which it has seen enough examples.

    Attributes:
        levels: sets of input columns, from the most specific down to the empty one.
        estimates: the ``prediction`` and its ``support`` for every ``context`` seen at any level.
    """

    levels: Sequence[Sequence[str]]
    estimates: DataFrame

    @classmethod
    def of_medians(
        cls, examples: DataFrame, label: str, levels: Sequence[Sequence[str]]
    ) -> BackoffModel:
        """Learn a number. A median is not moved by a few labels in the wrong unit.

        Labels are rounded to four significant digits, which bounds the values that one context can gather.
        """
        rounded = format_string("%.3e", least(label, lit(1e308))).cast("double")
        counted = cls._counted(examples.withColumn(label, rounded), label, levels)
        median = expr("percentile(label, 0.5, n) AS prediction")
        return cls(
            levels, counted.groupBy("context").agg(median, expr("sum(n) AS support"))
        )

    @classmethod
    def of_majorities(
        cls, examples: DataFrame, label: str, levels: Sequence[Sequence[str]]
    ) -> BackoffModel:
        """Learn a class: the commonest label, and of equally common ones the smallest."""
        counted = (
            cls._counted(examples, label, levels)
            .groupBy("context", "label")
            .agg(expr("sum(n) AS n"))
        )
        majority = expr("min_by(label, struct(-n, label)) AS prediction")
        return cls(
            levels, counted.groupBy("context").agg(majority, expr("sum(n) AS support"))
        )

    @staticmethod
    def _counted(
        examples: DataFrame, label: str, levels: Sequence[Sequence[str]]
    ) -> DataFrame:
        counts = examples.groupBy(
            *_input_columns(levels), col(label).alias("label")
        ).agg(expr("count(*) AS n"))
        return counts.select(
            explode(array(*map(_context_join_key, levels))).alias("context"),
            "label",
            "n",
        )

    def predict(self, rows: DataFrame, min_support: int) -> DataFrame:
        """Add ``prediction``, worked out once per distinct input; null only without any examples."""
        inputs = _input_columns(self.levels)
        contexts = (
            rows.select(*inputs)
            .distinct()
            .select(
                struct(*inputs).alias("_input"),
                posexplode(array(*map(_context_join_key, self.levels))).alias(
                    "level", "context"
                ),
            )
        )
        # If no level has enough examples, the most general one has the most.
        preference = (
            f"IF(support >= {min_support}, level, {2 * len(self.levels)} - level)"
        )
        best = expr(f"min_by(prediction, {preference}) AS prediction")
        return _join_predictions(
            rows,
            inputs,
            skew_join(contexts, self.estimates, "context").groupBy("_input").agg(best),
        )


def with_anomaly_score(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add how unusual each row's features are, each given the others.

    A value is judged among its peers: the rows that agree in all other features or, if these are too few,
    in as many as leave enough. So a second fault, or a null, does not hide the first. Among peers the
    commonest value is the usual one. A value's surprise is the logarithm of how much rarer it is than that.
    For numbers this is multiplied by the logarithm of how far off the value is, so a slightly lower rating
    counts for far less than one in the wrong unit. A value is excused by the kindest of equally close peers.

    ``surprise`` adds up those of a row's values, ``suspect`` names the worst and ``usual_value`` is text;
    both are null if nothing is unusual. A null value is never a suspect.
    """
    kinds = materialize(rows.groupBy(*features).agg(expr("count(*) AS n")))
    views = [
        struct(
            lit(name).alias("suspect"),
            lit(isinstance(rows.schema[name].dataType, NumericType)).alias("is_number"),
            lit(size).alias("n_shared"),
            _context_join_key(shared).alias("context"),
            col(name).cast("string").alias("value"),
        )
        for name in features
        for size in range(len(features))
        for shared in combinations([other for other in features if other != name], size)
    ]
    values = kinds.select(struct(*features).alias("_input"), "n", inline(array(*views)))
    values = values.filter("value IS NOT NULL")
    peers = ["suspect", "context"]
    counts = materialize(values.groupBy(*peers, "value").agg(expr("sum(n) AS n")))
    usual = counts.groupBy(*peers).agg(
        expr("sum(n) AS n_peers"),
        expr("max(n) AS n_usual"),
        expr("min_by(value, struct(-n, value)) AS usual_value"),
    )
    off_by = f"IF(is_number, least(abs(ln(try_divide(double(value), double(usual_value)))), ln({_MAX_ERROR_FACTOR})), 1)"
    # Rows with nothing in common differ widely for good reasons, so only what exceeds that counts.
    leeway = f"IF(n_shared = 0, ln({_MAX_ERROR_FACTOR}) / 2, 0)"
    surprise = expr(f"ln((n_usual + 1) / (n + 1)) * greatest({off_by} - {leeway}, 0)")
    counted = skew_join(values.drop("n"), counts, [*peers, "value"])
    judged = skew_join(counted, usual, peers).withColumn("surprise", surprise)
    closest = f"struct(-least(n_peers, {_MIN_PEERS}), -n_shared, surprise, usual_value)"
    by_value = judged.groupBy("_input", "suspect").agg(expr(f"min({closest}) AS view"))
    verdicts = (
        by_value.filter("view.surprise > 0")
        .groupBy("_input")
        .agg(
            expr("round(sum(view.surprise), 9) AS surprise"),
            expr("max(struct(view.surprise, suspect, view.usual_value)) AS worst"),
        )
    )
    answers = verdicts.select(
        "_input", "surprise", "worst.suspect", "worst.usual_value"
    )
    return _join_predictions(rows, features, answers).fillna({"surprise": 0.0})
