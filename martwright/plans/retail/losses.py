"""Predict which retail order lines lose money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_us_day
from martwright.operators.cleaning import compute_once, drop_nulls
from martwright.operators.learning import AdditiveModel, fit_logistic, sigmoid
from martwright.scratch import materialize
from martwright.sources.tables import Source, read_table

_CATEGORIES = ["category", "sub_category"]


def loss_making_rows(
    spark: SparkSession,
    source: Source,
    *,
    from_year: int = 2024,
    model_output: str | None = None,
) -> DataFrame:
    """Predict the loss probability of each order line from ``from_year`` onward.

    Scoring does not use profit, so it can flag a discount before it is granted. With
    ``model_output`` the model is saved to that new directory, for use with ``score_losses``.

    Returns ``row_id``, the true label ``is_loss``, and ``loss_probability``, which is null if there
    are no earlier years to train on.
    """
    rows = drop_nulls(read_table(spark, source, "retail_rows"), "profit")
    rows = compute_once(rows, year=F.year(parse_us_day(F.col("order_date"))))
    model = fit_loss_model(rows.filter(F.col("year") < from_year))
    if model and model_output:
        model.save(spark, model_output)
    return score_losses(model, rows.filter(F.col("year") >= from_year)).select(
        "row_id", (F.col("profit") < 0).alias("is_loss"), "loss_probability"
    )


def fit_loss_model(rows: DataFrame) -> AdditiveModel | None:
    """Fit a logistic regression that predicts a loss from discount and product category.

    ``profit`` must be non-null. A return reverses a sale, so its profit is negated for labeling.
    Rows with identical features and label are aggregated into one weighted row, so the input is
    scanned only once.
    """
    is_sale_loss = F.when(_is_return(), -1).otherwise(1) * F.col("profit") < 0
    grouped = rows.groupBy(
        "discount", *_CATEGORIES, is_sale_loss.cast("double").alias("label")
    )
    training = materialize(grouped.agg(F.count("*").alias("weight")))
    if training.isEmpty():
        return None
    # Damp the Newton step so that it cannot overshoot when probabilities are near 0 or 1.
    gradient = F.sum(F.col("weight") * (F.col("label") - sigmoid()))
    hessian = F.sum(F.col("weight") * sigmoid() * (1 - sigmoid()))
    step = gradient / (hessian + F.abs(gradient) / 3 + 1)
    base_model = fit_logistic(training, _numeric_features())
    return base_model.with_effects(training, _numeric_features(), _CATEGORIES, step)


def score_losses(model: AdditiveModel | None, rows: DataFrame) -> DataFrame:
    """Add ``loss_probability``, which is null without a model. ``profit`` is not required."""
    if model is None:
        return rows.withColumn("loss_probability", F.lit(None).cast("double"))
    probability = F.when(_is_return(), 1 - sigmoid()).otherwise(sigmoid())
    return model.score(rows, _numeric_features()).select(
        *rows.columns, probability.alias("loss_probability")
    )


def _is_return() -> Column:
    return F.coalesce(F.col("sales") < 0, F.col("quantity") < 0, F.lit(False))


def _numeric_features() -> list[Column]:
    return [F.col("discount"), F.col("discount").isNull()]
