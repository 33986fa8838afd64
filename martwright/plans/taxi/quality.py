"""Data quality checks for taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import seconds_between
from martwright.functions.numbers import safe_divide
from martwright.sources.tables import Source, read_table


def trip_quality_audit(
    spark: SparkSession, source: Source, *, max_mph: int = 100
) -> DataFrame:
    """Count the trips that fail each data quality check in a single scan.

    The other taxi reports do not apply these checks; this shows how much of their input is suspect.
    Each check applies only to trips with all the values it needs, counted in ``n_checked``.

    Returns one row per ``fault``: ``n_checked``, ``n_faulty`` and the failure rate ``share``.
    """
    duration_secs = seconds_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    failure_conditions = {
        "ends_before_start": duration_secs < 0,
        "too_fast": F.when(
            duration_secs > 0, F.col("distance") * 3600 > max_mph * duration_secs
        ),
        "no_distance": F.col("distance") <= 0,
        "no_passengers": F.col("passengers") <= 0,
        "negative_fare": F.col("fare") < 0,
        "wrong_total": F.expr("total != fare + extra + tip + tolls"),
    }
    check_metrics = [
        F.struct(
            F.lit(name).alias("fault"),
            F.count(condition).alias("n_checked"),
            F.count_if(condition).alias("n_faulty"),
        )
        for name, condition in failure_conditions.items()
    ]
    return (
        read_table(spark, source, "taxi_trips")
        .agg(F.array(*check_metrics).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("share", safe_divide(F.col("n_faulty"), F.col("n_checked")))
    )
