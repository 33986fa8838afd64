"""Tests for the ML jobs: holdout accuracy, data leakage, and edge-case or missing input."""

import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martwright.operators.learning import AdditiveModel
from martwright.plans.listening.lapses import listener_lapse_prediction
from martwright.plans.listening.lookups import dated_plays, read_genres
from martwright.plans.listening.recommendations import content_recommendations
from martwright.plans.listening.tastes import listener_taste_clusters
from martwright.plans.retail.losses import loss_making_rows, score_losses
from martwright.plans.subscriptions.forecast import (
    cancellation_forecast,
    predict_cancellations,
)
from martwright.plans.taxi.quotes import fare_prediction, quote_fares
from martwright.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted_rows, make_source

MODELS = [
    fare_prediction,
    loss_making_rows,
    cancellation_forecast,
    content_recommendations,
    listener_taste_clusters,
    listener_lapse_prediction,
]
HISTORY_END_DATE = datetime.date(2024, 10, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, data_dir):
    return data_dir / request.param


def test_fare_prediction_beats_median_baseline(spark, sample):
    trips = (
        read_table(spark, sample, "taxi_trips")
        .where("distance > 0 AND fare > 0")
        .toPandas()
    )
    median = trips[trips.pickup_ts < "2018-01-25"].fare.astype(float).median()
    predictions = fare_prediction(spark, sample).toPandas()
    assert len(predictions) == (trips.pickup_ts >= "2018-01-25").sum()
    mae = (predictions.predicted_fare - predictions.fare).abs().mean()
    assert mae <= 0.4 * (median - predictions.fare).abs().mean()


def test_loss_classifier_meets_auc_threshold(spark, sample):
    scored = loss_making_rows(spark, sample).toPandas()
    n_pos = scored.is_loss.sum()
    n_neg = (~scored.is_loss).sum()
    u_statistic = (
        scored.loss_probability.rank()[scored.is_loss].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) >= 0.9


def test_forecast_beats_overall_rate_baseline(spark, sample):
    facts = read_table(spark, sample, "subscription_facts")
    facts = facts.where("active_subs > 0 AND cancellations >= 0").toPandas()
    train = facts[facts.day_no <= 639]
    forecast = cancellation_forecast(spark, sample).toPandas()
    assert len(forecast) == (facts.day_no > 639).sum()
    baseline = (
        forecast.active_subs * train.cancellations.sum() / train.active_subs.sum()
    )
    mae = (forecast.predicted - forecast.cancellations).abs().mean()
    assert mae <= 0.8 * (baseline - forecast.cancellations).abs().mean()


def run_and_check_recommendations(spark, source):
    """Validate the job and return recommended, popularity-baseline and holdout user-item pairs."""
    plays = collect_sorted_rows(
        read_table(spark, source, "play_facts"), "user_id", "content_id", "loaded_on"
    )
    pairs = [
        (play[:2], play[2] < HISTORY_END_DATE) for play in plays if None not in play
    ]
    history = {pair for pair, is_history in pairs if is_history}
    listener_counts = pd.Series([item for _, item in history]).value_counts()
    popular_items = sorted(
        listener_counts.index, key=lambda item: (-listener_counts[item], item)
    )
    recs = (
        content_recommendations(spark, source)
        .toPandas()
        .sort_values(["user_id", "rank"])
    )
    users = {user for user, _ in history}
    assert set(recs.user_id) <= users
    assert np.isfinite(recs.score).all()
    baseline = set()
    for user in users:
        user_recs = recs[recs.user_id == user]
        candidates = [item for item in popular_items if (user, item) not in history]
        assert list(user_recs["rank"]) == list(range(1, min(10, len(candidates)) + 1))
        assert user_recs.content_id.is_unique and set(user_recs.content_id) <= set(
            candidates
        )
        assert user_recs.score.is_monotonic_decreasing
        baseline |= {(user, item) for item in candidates[:10]}
    holdout = {pair for pair, is_history in pairs if not is_history}
    return set(zip(recs.user_id, recs.content_id)), baseline, holdout


def test_recommendations_beat_popularity_baseline(spark, sample):
    recommended, baseline, holdout = run_and_check_recommendations(spark, sample)
    assert len(recommended & holdout) > 2 * len(baseline & holdout)


def test_recommendation_count_is_limited_by_unplayed_items(spark):
    items_by_user = {1: range(30), 2: range(27), 3: [0]}
    plays = [
        {
            "user_id": user,
            "content_id": 2**40 + item,
            "loaded_on": datetime.date(2024, 1, 1),
        }
        for user, items in items_by_user.items()
        for item in items
    ]
    recs = content_recommendations(spark, make_source(spark, play_facts=plays))
    assert collect_sorted_rows(recs.groupBy("user_id").count()) == [(2, 3), (3, 10)]


def run_and_check_clustering(spark, source, output):
    """Validate the job and return the within-cluster and total sums of squares."""
    plays = read_table(spark, source, "play_facts").join(
        read_genres(spark, source), "content_id"
    )
    plays = plays.select("user_id", "genre").dropna().toPandas()
    counts = pd.crosstab(plays.user_id, plays.genre)
    counts = counts[counts.sum(axis=1) >= 10]
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = listener_taste_clusters(spark, source, output=str(output)).toPandas()
    result = result.set_index("user_id").sort_index()
    assert result.n_plays.to_dict() == counts.sum(axis=1).to_dict()
    assert result.cluster.between(0, 11).all()
    residuals = shares - shares.groupby(result.cluster).transform("mean")
    assert np.allclose(result.distance, np.linalg.norm(residuals, axis=1), atol=1e-7)
    saved_clusters = (
        spark.read.parquet(f"{output}/clusters").toPandas().groupby("cluster")
    )
    assert (
        saved_clusters.n_users.first().to_dict()
        == result.cluster.value_counts().to_dict()
    )
    assert np.allclose(saved_clusters.mean_share.sum(), 1)
    return (result.distance**2).sum(), ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_clusters_explain_at_least_half_the_variance(spark, sample, tmp_path):
    within_ss, total_ss = run_and_check_clustering(spark, sample, tmp_path)
    assert within_ss <= total_ss / 2


def test_models_on_edge_case_tables(spark, odd_dir, tmp_path):
    assert np.isfinite(fare_prediction(spark, odd_dir).toPandas().predicted_fare).all()
    assert (
        loss_making_rows(spark, odd_dir).toPandas().loss_probability.between(0, 1).all()
    )
    assert (
        cancellation_forecast(spark, odd_dir)
        .toPandas()
        .predicted.between(0, 1e12)
        .all()
    )
    run_and_check_recommendations(spark, odd_dir)
    run_and_check_clustering(spark, odd_dir, tmp_path)


@pytest.mark.parametrize("model", MODELS)
def test_models_on_empty_tables(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def make_trip(day, fare=9, distance=2):
    pickup = datetime.datetime(2018, 1, day)
    return {"pickup_ts": pickup, "distance": Decimal(distance), "fare": Decimal(fare)}


def make_sale(year, profit=1):
    return {"row_id": 1, "order_date": f"1/1/{year}", "profit": Decimal(profit)}


def make_subscription_fact(day_no, cancellations=0):
    return {"day_no": day_no, "active_subs": 100, "cancellations": cancellations}


@pytest.mark.parametrize(
    "model, table, earlier, later, expected",
    [
        (fare_prediction, "taxi_trips", make_trip(1), make_trip(30), 9),
        (loss_making_rows, "retail_rows", make_sale(2023), make_sale(2024), 0),
        (loss_making_rows, "retail_rows", make_sale(2023, -1), make_sale(2024), 1),
        (
            cancellation_forecast,
            "subscription_facts",
            make_subscription_fact(1),
            make_subscription_fact(700),
            0,
        ),
        (
            cancellation_forecast,
            "subscription_facts",
            make_subscription_fact(1, 5),
            make_subscription_fact(700),
            5,
        ),
    ],
)
def test_models_with_zero_or_one_training_row(
    spark, model, table, earlier, later, expected
):
    [untrained] = model(spark, make_source(spark, **{table: [later]})).collect()
    assert untrained[-1] is None
    [trained] = model(spark, make_source(spark, **{table: [earlier, later]})).collect()
    assert trained[-1] == pytest.approx(expected, abs=0.01)
    assert model(spark, make_source(spark, **{table: [earlier]})).collect() == []


@pytest.mark.parametrize(
    "active_subs, cancellations", [(1, 2**62), (2**62, 0), (2**62, 2**62)]
)
def test_forecast_is_robust_to_outlier_counts(spark, active_subs, cancellations):
    facts = [
        make_subscription_fact(day, 5) | {"offer_id": day % 4}
        for day in [*range(1, 400), 700]
    ]
    outlier = make_subscription_fact(9, cancellations) | {
        "offer_id": 9,
        "active_subs": active_subs,
    }
    source = make_source(spark, subscription_facts=[*facts, outlier])
    assert 1 < cancellation_forecast(spark, source).first().predicted < 25


def test_fare_prediction_is_robust_to_outlier_fare(spark):
    trips = [make_trip(1 + n % 20, 3 + 2 * (1 + n % 9), 1 + n % 9) for n in range(400)]
    source = make_source(
        spark, taxi_trips=[*trips, make_trip(2, 9_999_999), make_trip(30, distance=5)]
    )
    assert fare_prediction(spark, source).first().predicted_fare == pytest.approx(
        13, abs=0.1
    )


@pytest.mark.parametrize(
    "model, table, outcome, is_later, changed",
    [
        (fare_prediction, "taxi_trips", "fare", "pickup_ts >= '2018-01-25'", "{} * 2"),
        (loss_making_rows, "retail_rows", "profit", "order_date LIKE '%2024'", "-{}"),
        (
            cancellation_forecast,
            "subscription_facts",
            "cancellations",
            "day_no > 639",
            "{} * 2",
        ),
        (
            content_recommendations,
            "play_facts",
            "content_id",
            "loaded_on >= '2024-10-01'",
            "1",
        ),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, data_dir, model, table, outcome, is_later, changed
):
    original = read_table(spark, data_dir / "sf0.001", table)
    altered_label = F.expr(f"if({is_later}, {changed.format(outcome)}, {outcome})")
    altered = original.withColumn(outcome, altered_label)
    original_rows, altered_rows = (
        model(spark, {table: df}).collect() for df in (original, altered)
    )
    assert_same_rows(
        [row[-1:] for row in original_rows], [row[-1:] for row in altered_rows]
    )


@pytest.mark.parametrize(
    "job, score, table, outcome, records",
    [
        (
            fare_prediction,
            quote_fares,
            "taxi_trips",
            "fare",
            [make_trip(1), make_trip(2, 30, 8), make_trip(30)],
        ),
        (
            loss_making_rows,
            score_losses,
            "retail_rows",
            "profit",
            [make_sale(2023, -1), make_sale(2024)],
        ),
        (
            cancellation_forecast,
            predict_cancellations,
            "subscription_facts",
            "cancellations",
            [make_subscription_fact(1, 5), make_subscription_fact(700)],
        ),
    ],
)
def test_saved_model_scores_unlabeled_rows(
    spark, tmp_path, job, score, table, outcome, records
):
    model_dir = str(tmp_path / "model")
    expected = job(
        spark, make_source(spark, **{table: records}), model_output=model_dir
    ).first()[-1]
    unlabeled = make_source(spark, **{table: records[-1:]})[table].drop(outcome)
    assert score(AdditiveModel.load(spark, model_dir), unlabeled).first()[
        -1
    ] == pytest.approx(expected)


def test_rare_genre_preferences_form_separate_clusters(spark):
    catalog = [{"content_id": genre, "genre": str(genre)} for genre in range(73)]
    user_genres = (
        (user, genre)
        for user in range(30)
        for genre in [*range(63), *[63 + user % 10] * 60]
    )
    plays = [{"user_id": user, "content_id": genre} for user, genre in user_genres]
    result = listener_taste_clusters(
        spark, make_source(spark, play_facts=plays, content_dim=catalog)
    )
    assert len(set(collect_sorted_rows(result, "cluster"))) == 10 and max(
        collect_sorted_rows(result, "distance")
    ) < (1e-6,)


def test_forecast_learns_per_region_rates_at_high_cardinality(spark):
    facts = spark.range(40_000).selectExpr(
        "int(if(id < 30000, 1 + id % 600, 700)) AS day_no",
        "id % 7 AS offer_id",
        "id % 10000 AS region_id",
        "1L AS segment_id",
        "1000L AS active_subs",
        "10 + pmod(hash(id % 10000), 2) * 100L AS cancellations",
    )
    forecast = cancellation_forecast(spark, {"subscription_facts": facts}).toPandas()
    assert (
        len(forecast) == 10_000
        and (forecast.predicted - forecast.cancellations).abs().max() < 5
    )


def test_forecast_weights_large_fact_by_full_subscriber_count(spark):
    large_fact = make_subscription_fact(1, 10**7) | {"active_subs": 10**9}
    facts = [
        large_fact,
        make_subscription_fact(2, 10**5) | {"active_subs": 10**6},
        make_subscription_fact(700),
    ]
    forecast = cancellation_forecast(
        spark, make_source(spark, subscription_facts=facts)
    )
    assert forecast.first().predicted == pytest.approx(100 * 10.1 / 1001)


def test_fare_prediction_learns_per_zone_base_fares_at_high_cardinality(spark):
    trips = [
        make_trip(day, 10 + 4 * (zone % 2)) | {"pickup_zone": zone}
        for zone in range(1500)
        for day in [*range(1, 9), 30]
    ]
    predictions = fare_prediction(
        spark, make_source(spark, taxi_trips=trips)
    ).toPandas()
    assert (predictions.predicted_fare - predictions.fare).abs().max() < 0.5


def test_lapse_prediction_beats_baseline_using_only_history(spark, sample):
    plays = dated_plays(read_table(spark, sample, "play_facts")).where(
        "user_id IS NOT NULL"
    )
    history = plays.where(F.greatest("play_day", "loaded_on") < HISTORY_END_DATE)
    last_play_days = dict(
        collect_sorted_rows(
            history.where("play_day >= '2024-07-01'"), "user_id", "play_day"
        )
    )
    retained_users = set(
        collect_sorted_rows(
            plays.where(F.trunc("play_day", "quarter") == HISTORY_END_DATE), "user_id"
        )
    )
    expected = [
        (user, day, (user,) not in retained_users)
        for user, day in last_play_days.items()
    ]
    result = collect_sorted_rows(listener_lapse_prediction(spark, sample))
    assert [row[:3] for row in result] == expected
    lapsed, probabilities = np.array([row[2:] for row in result]).T
    assert ((probabilities - lapsed) ** 2).mean() <= 0.9 * lapsed.var()
    history_only_result = listener_lapse_prediction(
        spark, {"play_facts": history.drop("play_day")}
    )
    assert [
        row[3] for row in collect_sorted_rows(history_only_result)
    ] == pytest.approx(probabilities.tolist(), abs=1e-9)


@pytest.mark.parametrize("months, chance", [([8], 0.5), ([5, 8], 0)])
def test_lapse_probability_is_defined_for_short_history(spark, months, chance):
    days = [datetime.date(2024, month, 1) for month in months]
    plays = [{"user_id": 1, "play_date": str(day), "loaded_on": day} for day in days]
    result = listener_lapse_prediction(spark, make_source(spark, play_facts=plays))
    assert collect_sorted_rows(result) == [(1, days[-1], True, chance)]
