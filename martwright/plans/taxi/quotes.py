"""A model that predicts the fare of a taxi trip before it starts."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.learning import AdditiveModel, robust_weight, fit_robust_line
from martwright.scratch import materialize
from martwright.sources.tables import Source, read_table

FLAT_RATE = 2
_PERIODS_PER_DAY = 8


def fare_prediction(
    spark: SparkSession,
    source: Source,
    *,
    from_day: datetime.date = datetime.date(2018, 1, 25),
    model_output: str | None = None,
) -> DataFrame:
    """Predict fares for trips on or after a given day, using a model trained on earlier trips.

    Comparing predictions with actual fares shows how reliable an upfront price is. If
    ``model_output`` is set, the model is saved to that new directory for use with ``quote_fares``.

    Returns the holdout trips that have a positive distance and fare, with ``predicted_fare``, which
    is null if there was no training data.
    """
    trips = (
        read_table(spark, source, "taxi_trips")
        .filter((F.col("distance") > 0) & (F.col("fare") > 0))
        .withColumns(
            {name: F.col(name).cast("double") for name in ("distance", "fare")}
        )
    )
    is_training = F.col("pickup_ts") < F.lit(from_day).cast("timestamp_ntz")
    model = fit_tariff_model(trips.filter(is_training))
    if model and model_output:
        model.save(spark, model_output)
    return quote_fares(model, trips.filter(~is_training)).select(
        "pickup_ts", "pickup_zone", "dropoff_zone", "distance", "fare", "predicted_fare"
    )


def fit_tariff_model(trips: DataFrame) -> AdditiveModel | None:
    """Fit an outlier-robust fare model to trips with a positive distance and fare.

    Flat-rate trips have a single price. Other trips have a base price by zone, plus a per-mile rate
    that varies by time of day to reflect traffic. The model is fitted to averages grouped by route,
    period and log2 buckets of distance and fare, so the number of groups levels off as the data
    grows and outlier fares are isolated in their own groups.
    """
    buckets = [
        F.floor(F.log2(name)).alias(f"{name}_size") for name in ("distance", "fare")
    ]
    grouped = _with_categorical_features(trips).groupBy(
        "is_flat", "period", "origin", "goal", *buckets
    )
    group_averages = grouped.agg(
        F.avg("distance").alias("distance"),
        F.avg("fare").alias("label"),
        F.count("*").alias("weight"),
    )
    training = materialize(group_averages)
    if training.isEmpty():
        return None
    # The +1 regularizes zones with few trips, shrinking them toward the overall price.
    step = F.sum(robust_weight() * (F.col("label") - F.col("score"))) / (
        F.sum(robust_weight()) + 1
    )
    linear_model = fit_robust_line(training, _numeric_features())
    return linear_model.with_effects(
        training, _numeric_features(), ["origin", "goal"], step
    )


def quote_fares(model: AdditiveModel | None, trips: DataFrame) -> DataFrame:
    """Add ``predicted_fare``, which is null without a model. No ``fare`` column is required."""
    if model is None:
        return trips.withColumn("predicted_fare", F.lit(None).cast("double"))
    prediction = F.greatest("score", F.lit(0.0)).alias("predicted_fare")
    return model.score(_with_categorical_features(trips), _numeric_features()).select(
        *trips.columns, prediction
    )


def _with_categorical_features(trips: DataFrame) -> DataFrame:
    is_flat = F.col("rate_code").eqNullSafe(FLAT_RATE)
    return trips.withColumns(
        {
            "is_flat": is_flat,
            "period": F.floor(F.hour("pickup_ts") * _PERIODS_PER_DAY / 24),
            "origin": F.when(~is_flat, F.col("pickup_zone")),
            "goal": F.when(~is_flat, F.col("dropoff_zone")),
        }
    )


def _numeric_features() -> list[Column]:
    miles = F.when(~F.col("is_flat"), F.col("distance"))
    miles_by_period = (
        F.when(F.col("period") == n, miles) for n in range(_PERIODS_PER_DAY)
    )
    return [F.col("is_flat"), miles, *miles_by_period]
