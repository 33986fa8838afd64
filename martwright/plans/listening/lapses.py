"""Listener churn prediction."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.cleaning import drop_nulls
from martwright.operators.learning import AdditiveModel, fit_logistic, sigmoid
from martwright.plans.listening.lookups import dated_plays
from martwright.scratch import checkpoint, materialize
from martwright.sources.tables import Source, read_table

_MONTHS_PER_QUARTER = 3
_ACTIVITY_FEATURES = [
    "days_silent",
    "days_known",
    "active_days",
    "active_in_quarter",
    "active_in_month",
]


def listener_lapse_prediction(
    spark: SparkSession,
    source: Source,
    *,
    from_day: datetime.date = datetime.date(2024, 10, 1),
) -> DataFrame:
    """Predict each recently active listener's probability of no plays in the next three months.

    Use it to target at-risk listeners before they churn. Features and training use only plays dated
    and delivered before ``from_day``. The model is trained on features as of one quarter earlier,
    labeled by who then lapsed. If the training set is empty, every probability is 0.5.

    Returns listeners active in the three months before ``from_day``: ``user_id``,
    ``last_play_day``, the observed ``lapsed`` outcome and the ``lapse_probability``.
    """
    plays = dated_plays(drop_nulls(read_table(spark, source, "play_facts"), "user_id"))
    user_days = materialize(
        plays.groupBy("user_id", "play_day").agg(F.min("loaded_on").alias("known"))
    )
    as_of = F.lit(from_day)
    examples = _build_activity_features(
        user_days.filter(_is_known_as_of(as_of)),
        F.add_months(as_of, -_MONTHS_PER_QUARTER),
    )
    training = checkpoint(
        examples.withColumns(
            {"label": F.col("lapsed").cast("double"), "weight": F.lit(1)}
        )
    )
    feature_cols = [F.log1p(name) for name in _ACTIVITY_FEATURES] + [
        F.col("days_silent")
    ]
    fallback_model = AdditiveModel(0.0, [0.0] * len(feature_cols))
    model = (
        fallback_model if training.isEmpty() else fit_logistic(training, feature_cols)
    )
    return model.score(_build_activity_features(user_days, as_of), feature_cols).select(
        "user_id", "last_play_day", "lapsed", sigmoid().alias("lapse_probability")
    )


def _is_known_as_of(as_of: Column) -> Column:
    return (F.col("play_day") < as_of) & (F.col("known") < as_of)


def _build_activity_features(user_days: DataFrame, as_of: Column) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label for each recently active listener."""
    past_day = F.when(_is_known_as_of(as_of), F.col("play_day"))
    in_label_window = (F.col("play_day") >= as_of) & (
        F.col("play_day") < F.add_months(as_of, _MONTHS_PER_QUARTER)
    )
    features = user_days.groupBy("user_id").agg(
        F.max(past_day).alias("last_play_day"),
        (~F.bool_or(in_label_window)).alias("lapsed"),
        F.datediff(as_of, F.max(past_day)).alias("days_silent"),
        F.datediff(as_of, F.min(past_day)).alias("days_known"),
        F.count(past_day).alias("active_days"),
        F.count_if(past_day >= F.add_months(as_of, -_MONTHS_PER_QUARTER)).alias(
            "active_in_quarter"
        ),
        F.count_if(past_day >= F.add_months(as_of, -1)).alias("active_in_month"),
    )
    return features.filter(F.col("active_in_quarter") > 0)
