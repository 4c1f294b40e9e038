"""Model tests. Predictions are evaluated on held-out data."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from tests.builders import NOON, at, fact, make_df, to_sorted_tuples, write_warehouse
from tests.comparison import assert_same_rows
from trunkline.models.anomalies import unusual_traffic_scores
from trunkline.models.forecast import backtest_last_day
from trunkline.models.profiles import cluster_profiles, daily_profiles
from trunkline.queries import models
from trunkline.sources.warehouse import read_table


@pytest.fixture(scope="module")
def facts(sample_dir):
    facts = pd.read_parquet(f"{sample_dir}/cdr_fact.parquet").set_index("id")
    return facts.assign(
        held_out=facts.call_ts > facts.call_ts.max() - timedelta(hours=72)
    )


def log_loss(answered, probability):
    return -np.mean(np.log(np.where(answered, probability, 1 - probability)))


def test_answer_model_beats_mean_answer_rate_baseline(spark, sample_dir, facts):
    scored = (
        models.answer_probability_model(spark, sample_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert scored.answered.equals(facts[facts.held_out].connected.eq(1).sort_index())
    baseline_rate = facts[~facts.held_out].connected.mean()
    assert log_loss(scored.answered, scored.probability) < 0.92 * log_loss(
        scored.answered, baseline_rate
    )


def test_pdd_model_beats_median_baseline(spark, sample_dir, facts):
    labeled = facts[(facts.early_event == 0) & (facts.e_pdd > 0)]
    scored = models.pdd_model(spark, sample_dir).toPandas().set_index("id").sort_index()
    assert scored.e_pdd.equals(labeled[labeled.held_out].e_pdd.sort_index())
    baseline_pdd = labeled[~labeled.held_out].e_pdd.median()
    assert (scored.e_pdd - scored.predicted_ms).abs().mean() < 0.65 * (
        scored.e_pdd - baseline_pdd
    ).abs().mean()


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_warehouse(tmp_path, {"cdr_fact": [fact(1)]})
    assert to_sorted_tuples(models.answer_probability_model(spark, data_dir)) == [
        (1, True, 0.5)
    ]
    assert to_sorted_tuples(models.pdd_model(spark, data_dir)) == [(1, 800, 0.0)]
    assert to_sorted_tuples(models.traffic_forecast(spark, data_dir)) == []


def test_models_handle_constant_labels_and_unseen_ids(spark, tmp_path):
    unseen_row = fact(
        0,
        call_ts=NOON + timedelta(days=3),
        vend_id=77,
        geo_id=88,
        cust_id=99,
        connected=0,
        e_pdd=5,
    )
    data_dir = write_warehouse(
        tmp_path, {"cdr_fact": [unseen_row, *map(fact, range(1, 50))]}
    )
    assert (
        0.5 < models.answer_probability_model(spark, data_dir).first().probability < 1
    )
    assert to_sorted_tuples(models.pdd_model(spark, data_dir)) == [
        (0, 5, pytest.approx(800))
    ]


@pytest.mark.parametrize("warehouse", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.answer_probability_model, "probability"),
        (models.pdd_model, "predicted_ms"),
        (models.traffic_forecast, "forecast_calls"),
        (models.customer_profile_clusters, "centre_distance"),
        (models.unusual_traffic_scores, "score"),
    ],
)
def test_model_outputs_are_finite_and_non_negative(
    spark, request, warehouse, query, column
):
    values = (
        query(spark, request.getfixturevalue(warehouse))
        .toPandas()[column]
        .astype(float)
    )
    assert values.empty == (warehouse == "empty_dir")
    assert (np.isfinite(values) & (values >= 0)).all()


def test_forecast_beats_constant_rate_baseline_without_data_leakage(
    spark, sample_dir, facts
):
    cutoff = facts.call_ts.max().floor("h") - timedelta(hours=24)
    calls = facts[facts.early_event == 0]
    train_counts = calls[calls.call_ts < cutoff].groupby("cust_id").size()
    forecast_df = models.traffic_forecast(spark, sample_dir)
    hourly = forecast_df.toPandas().set_index(["cust_id", "hour_start"]).sort_index()
    grid = pd.MultiIndex.from_product(
        [train_counts.index, pd.date_range(cutoff, periods=24, freq="h")]
    )
    expected_counts = (
        calls.groupby(["cust_id", calls.call_ts.dt.floor("h")])
        .size()
        .reindex(grid, fill_value=0)
    )
    assert list(hourly.actual_calls.items()) == list(expected_counts.items())
    baseline = np.repeat(train_counts.to_numpy(), 24) / (
        (cutoff - facts.call_ts.min()) / timedelta(hours=1)
    )
    assert ((hourly.actual_calls - hourly.forecast_calls) ** 2).sum() < 0.9 * (
        (hourly.actual_calls - baseline) ** 2
    ).sum()

    facts_df = read_table(spark, sample_dir, "cdr_fact")
    surge_df = facts_df.union(
        facts_df.where(expr(f"call_ts >= timestamp_ntz'{cutoff}'"))
    )
    assert_same_rows(
        backtest_last_day(surge_df).drop("actual_calls"),
        forecast_df.drop("actual_calls"),
    )


def test_each_trunk_is_assigned_to_nearest_centroid(spark, sample_dir, facts):
    calls = facts[(facts.early_event == 0) & (facts.cust_id != 0)]
    counts = pd.crosstab(calls.cust_id, calls.call_ts.dt.hour).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        models.customer_profile_clusters(spark, sample_dir)
        .toPandas()
        .set_index("cust_id")
        .sort_index()
    )
    assert assignments.calls.equals(counts.sum(axis=1))
    centroids = profiles.groupby(assignments.cluster_id).mean()
    assert list(centroids.index) == list(
        assignments.reset_index().groupby("cluster_id").cust_id.min()
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert distances.shape[1] == 4
    assert assignments.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1)
    )
    assert (assignments.centre_distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_identical_profiles_share_a_cluster(spark):
    trunks = {1: (0, 20), 2: (0, 40), 3: (60, 20), 4: (120, 19), 0: (180, 20)}
    rows = [
        fact(0, cust_id=trunk, call_ts=at(minute))
        for trunk, (minute, size) in trunks.items()
        for _ in range(size)
    ]
    clusters_df = cluster_profiles(daily_profiles(make_df(spark, "cdr_fact", rows)))
    assert to_sorted_tuples(clusters_df) == [
        (1, 20, 1, 0.0),
        (2, 40, 1, 0.0),
        (3, 20, 3, 0.0),
    ]


def test_injected_anomalies_get_highest_scores(spark, dimension_dir):
    rng = Random(5)
    baseline = {"calls": 40, "answer_share": 0.5, "delay": 1000, "cause_id": 3}
    anomalies = {
        30: {"calls": 0},
        90: {"answer_share": 0},
        150: {"delay": 3000},
        210: {"cause_id": 4},
    }
    rows = []
    for bucket in range(3 * 96):
        params = baseline | anomalies.get(bucket, {})
        for _ in range(params["calls"]):
            answered = rng.random() < params["answer_share"]
            delay = params["delay"] * rng.lognormvariate(0, 0.4)
            outcome = {
                "connected": int(answered),
                "e_pdd": int(delay),
                "vend_rel_id": params["cause_id"],
            }
            rows.append(fact(0, call_ts=at(15 * bucket), **outcome))
    causes_df = read_table(spark, dimension_dir, "release_code_dim")
    ranked = (
        unusual_traffic_scores(make_df(spark, "cdr_fact", rows), causes_df)
        .orderBy(desc("score"))
        .collect()
    )
    assert len(ranked) == 3 * 96
    assert sorted((row.window_start, row.main_signal) for row in ranked[:4]) == [
        (at(15 * bucket), signal)
        for bucket, signal in zip(anomalies, ("volume", "answer", "delay", "cause"))
    ]
    assert ranked[3].score > 6 > 3 > ranked[20].score


def test_full_day_without_traffic_is_a_volume_anomaly(spark, dimension_dir):
    outage = range(48 + 96, 48 + 2 * 96)
    rows = [
        fact(0, call_ts=at(15 * bucket))
        for bucket in range(4 * 96)
        if bucket not in outage
        for _ in range(20)
    ]
    causes_df = read_table(spark, dimension_dir, "release_code_dim")
    anomalies_df = unusual_traffic_scores(
        make_df(spark, "cdr_fact", rows), causes_df
    ).where("score > 5")
    assert to_sorted_tuples(anomalies_df, "window_start", "main_signal") == [
        (at(15 * bucket), "volume") for bucket in outage
    ]
