"""Forecast subscription cancellations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.learning import AdditiveModel
from martwright.plans.subscriptions.lookups import billing_day
from martwright.scratch import materialize
from martwright.sources.tables import Source, read_table

_IDS = ["offer_id", "region_id", "segment_id"]
# Cap a group's influence once its residual exceeds this multiple of the typical residual.
_OUTLIER_FACTOR = 10
_MIN_RATE = 1e-12


def cancellation_forecast(
    spark: SparkSession,
    source: Source,
    *,
    last_known_day: int = 639,
    model_output: str | None = None,
) -> DataFrame:
    """Train on facts through ``last_known_day`` and predict cancellations for later facts.

    Actuals far above the prediction indicate unusual churn. If ``model_output`` is set, the model
    is saved to that new directory for use with ``predict_cancellations``.

    Returns the later facts with active subscribers and non-negative cancellations, plus
    ``predicted``, which is null if there is no training data.
    """
    facts = (
        read_table(spark, source, "subscription_facts")
        .filter((F.col("active_subs") > 0) & (F.col("cancellations") >= 0))
        .select("day_no", *_IDS, "active_subs", "cancellations")
    )
    model = fit_cancellation_model(facts.filter(F.col("day_no") <= last_known_day))
    if model and model_output:
        model.save(spark, model_output)
    return predict_cancellations(model, facts.filter(F.col("day_no") > last_known_day))


def fit_cancellation_model(facts: DataFrame) -> AdditiveModel | None:
    """Fit a per-subscriber cancellation rate model.

    ``facts`` must have active subscribers and non-negative cancellations. The rate is the product
    of offer, region, segment and month effects. Each effect is scaled in turn until expected
    cancellations match observed ones, using the exact totals for each combination. Groups with
    large residuals are downweighted to make the fit robust to corrupt counts.
    """
    totals_df = materialize(
        facts.groupBy(*_IDS, _month()).agg(
            *(
                F.sum(F.col(name).cast("double")).alias(name)
                for name in ("active_subs", "cancellations")
            )
        )
    )
    observed = F.col("cancellations")
    exposure = F.col("active_subs")
    [median_rate] = totals_df.agg(F.percentile_approx(observed / exposure, 0.5)).first()
    if median_rate is None:
        return None
    [median_abs_residual] = totals_df.agg(
        F.percentile_approx(F.abs(observed - median_rate * exposure), 0.5)
    ).first()

    def robust_sum(value: Column, expected: Column) -> Column:
        scaled_residual = F.abs(observed - expected) / (
            _OUTLIER_FACTOR * (median_abs_residual + 1)
        )
        return F.sum(value / F.greatest(scaled_residual, F.lit(1.0)))

    baseline = median_rate * exposure
    [rate] = totals_df.agg(
        robust_sum(observed, baseline) / robust_sum(exposure, baseline)
    ).first()
    expected = exposure * F.exp("score")
    # Add-one smoothing of observed and expected counts shrinks rare levels toward the overall rate.
    effect_update = F.log1p(robust_sum(observed, expected)) - F.log1p(
        robust_sum(expected, expected)
    )
    intercept_model = AdditiveModel(math.log(max(rate, _MIN_RATE)))
    return intercept_model.with_effects(totals_df, [], [*_IDS, "month"], effect_update)


def predict_cancellations(model: AdditiveModel | None, facts: DataFrame) -> DataFrame:
    """Add a ``predicted`` column to facts with active subscribers; null if ``model`` is None."""
    if model is None:
        return facts.withColumn("predicted", F.lit(None).cast("double"))
    scored_df = model.score(facts.select("*", _month()))
    return scored_df.select(
        *facts.columns, (F.col("active_subs") * F.exp("score")).alias("predicted")
    )


def _month() -> Column:
    return F.month(billing_day()).alias("month")
