"""Forecast each project's edit count one hour ahead.

The model uses the previous hour's count as a baseline and learns how far to adjust it towards other
estimates: the recent mean, the daily mean, the project's typical share of the whole feed, and the
level and slope at the same time yesterday. A single global model covers all projects, so small
projects benefit from the data of large ones.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from editpulse.functions.clock import hour_start
from editpulse.lineage import materialize
from editpulse.models.fitting import feature_vector, with_prior
from editpulse.operators.enrich import filter_not_null
from editpulse.operators.windows import aggregate_per_hour

# Feature lookback windows, as inclusive (first, last) lags in hours.
_LAG_RANGES = {
    "last": (1, 1),
    "recent": (1, 3),
    "day": (1, 24),
    "yesterday": (23, 25),
    "yesterday_recent": (25, 27),
}


def build_hourly_examples(edits: DataFrame, target_hours: range) -> DataFrame:
    """Return ``edits`` and ``features`` per project and epoch ``hour``.

    Features use earlier hours only. Rows extend about a day past each of a project's active hours.
    Projects active before ``target_hours`` also get a row per target hour, flagged as ``wanted``.
    """
    counts = materialize(
        aggregate_per_hour(filter_not_null(edits, "project"), ["project"])
    )
    target_rows = (
        counts.filter(col("hour") < target_hours.start)
        .select("project")
        .distinct()
        .withColumns({"lag": lit(0), "edits": lit(0), "wanted": lit(True)})
        .withColumn("hour", explode(lit(list(target_hours))))
    )
    project_stats = (
        _explode_lags(counts)
        .unionByName(target_rows, allowMissingColumns=True)
        .groupBy("project", "hour")
        .agg(
            (count("wanted") > 0).alias("wanted"),
            _sum_over_lags(col("edits"), 0, 0).alias("edits"),
            *(
                _sum_over_lags(col("edits"), *lag_range).alias(name)
                for name, lag_range in _LAG_RANGES.items()
            ),
        )
    )
    feed_stats = (
        _explode_lags(counts.groupBy("hour").agg(F.sum("edits").alias("edits")))
        .groupBy("hour")
        .agg(
            (_sum_over_lags(lit(1), 0, 1) == 2).alias("feed_was_up"),
            *(
                _sum_over_lags(col("edits"), *_LAG_RANGES[name]).alias(f"feed_{name}")
                for name in ("last", "day")
            ),
            *(
                _sum_over_lags(lit(1), *lag_range).alias(f"{name}_hours")
                for name, lag_range in _LAG_RANGES.items()
            ),
        )
    )
    return project_stats.join(feed_stats, "hour", "left").select(
        "*", feature_vector(_feature_columns())
    )


def train_forecaster(examples: DataFrame) -> LinearRegressionModel:
    """Fit the hour-over-hour change, downweighting larger projects as their variance is higher."""
    training = examples.filter("feed_was_up").select(
        "features",
        (col("edits") - col("last")).cast("double").alias("label"),
        (1 / sqrt(col("day") + 1)).alias("weight"),
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=0.01, solver="normal"
    )
    return regression.fit(with_prior(training, len(_feature_columns()), [0.0]))


def forecast(examples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Return actual ``edits`` and a non-negative ``forecast`` per ``build_hourly_examples`` row."""
    predicted_edits = greatest(col("last") + col("prediction"), lit(0.0))
    return model.transform(examples).select(
        hour_start("hour").alias("hour_start"),
        "project",
        "edits",
        predicted_edits.alias("forecast"),
    )


def _explode_lags(counts: DataFrame) -> DataFrame:
    """Replicate each count to its own hour and every later hour whose lookback includes it."""
    lags = sequence(lit(0), lit(max(last_lag for _, last_lag in _LAG_RANGES.values())))
    exploded = counts.withColumn("lag", explode(lags))
    return exploded.withColumn("hour", col("hour") + col("lag"))


def _sum_over_lags(value: Column, first_lag: int, last_lag: int) -> Column:
    return F.sum(when(col("lag").between(first_lag, last_lag), value).otherwise(0))


def _feature_columns() -> list[Column]:
    """Build the features. Means exclude feed downtime, so a short history does not bias them low."""
    means = {name: try_divide(name, f"{name}_hours") for name in _LAG_RANGES}
    share_estimate = try_divide("day", "feed_day") * col("feed_last")
    estimates = (means["recent"], means["day"], share_estimate, means["yesterday"])
    previous_day_slope = means["yesterday"] - means["yesterday_recent"]
    return [*(estimate - col("last") for estimate in estimates), previous_day_slope]
