"""Tests for model examples and labels, holdout accuracy and temporal data leakage."""

import re
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventpulse.functions.clock import timestamp_literal
from eventpulse.models import outages, propensity, shop_pattern
from eventpulse.models.forecast import order_volume_forecast
from eventpulse.models.logistic import LogisticModel
from eventpulse.models.root_cause import (
    dependency_confidence,
    incident_root_cause,
    learn_dependencies,
)
from eventpulse.models.segments import BEHAVIOUR_FEATURES, visitor_segments
from eventpulse.models.store import load_model, save_model
from eventpulse.models.templates import error_template_mining
from eventpulse.sample_week import LAST_DAY, TRAINING_END
from eventpulse.sources.recorded import read_events
from eventpulse.sources.topics import ERRORS, TOPICS
from tests.support import (
    assert_results_equal,
    utc_time,
    click,
    run_reference_query,
    error,
    order,
    records,
    rows,
    run_sql,
)


def to_pandas(result):
    return pd.DataFrame(records(result))


def roc_auc(scored):
    positives = scored["label"].sum()
    negatives = (~scored["label"]).sum()
    rank_sum = scored["score"].rank()[scored["label"]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def copy_until(source, folder, cutoff):
    """Copy events before ``cutoff`` and all incident tickets to ``folder``, and return its path."""
    for topic in TOPICS:
        events = pq.read_table(f"{source}/{topic.event}_events.parquet")
        filtered_events = events.filter(pc.field(topic.time_column) < cutoff)
        folder.add(f"{topic.event}_events", filtered_events.to_pylist())
    tickets = pq.read_table(f"{source}/service_incidents.parquet")
    folder.add("service_incidents", tickets.to_pylist())
    return folder.path


@pytest.mark.parametrize(
    ("job", "learned", "known"),
    [
        (outages.incident_classifier, "score", "labelled_error_buckets"),
        (propensity.purchase_propensity, "score", "labelled_visits"),
        (order_volume_forecast, "forecast", "actual_product_hours"),
        (visitor_segments, "segment", "user_habits"),
    ],
)
def test_non_prediction_columns_match_reference(spark, any_data, job, learned, known):
    result = job(spark, any_data)
    assert_results_equal(result.drop(learned), run_reference_query(known, any_data))
    upper_bound = {"score": 1, "forecast": 1e9, "segment": 4}[learned]
    assert all(0 <= value <= upper_bound for (value,) in rows(result, learned))


def test_load_model_returns_latest_version(warehouse):
    with pytest.raises(LookupError):
        load_model(warehouse, "toy", LogisticModel)
    save_model(warehouse, "toy", LogisticModel(0.0, {}))
    save_model(warehouse, "toy", LogisticModel(-1.5, {"ln(x)": 1e-7}))
    save_model(warehouse, "other", LogisticModel(2.0, {}))
    assert load_model(warehouse, "toy", LogisticModel) == LogisticModel(
        -1.5, {"ln(x)": 1e-7}
    )


def test_outage_model_meets_holdout_auc_and_reproduces_scores_after_reload(
    spark, large_sample, warehouse
):
    scored = to_pandas(outages.incident_classifier(spark, large_sample, warehouse))
    assert roc_auc(scored) >= 0.85

    buckets = outages.build_error_buckets(read_events(spark, large_sample, ERRORS))
    rescored = outages.with_outage_score(warehouse, buckets).withColumnRenamed(
        "score", "again"
    )
    joined = scored.merge(to_pandas(rescored))
    assert len(joined) == len(scored)
    assert np.allclose(joined["score"], joined["again"])


def test_outage_model_is_robust_to_unclosed_ticket(spark, sample, folder):
    data = copy_until(sample, folder, utc_time("00:00"))
    open_ticket = {
        "incident_id": 1,
        "service_name": "mail-courier",
        "started_at": utc_time("00:00", 5),
    }
    folder.add("service_incidents", [open_ticket])
    assert roc_auc(to_pandas(outages.incident_classifier(spark, data))) >= 0.85


def test_outage_scores_ignore_future_errors(spark, sample, folder):
    full = to_pandas(outages.incident_classifier(spark, sample))
    truncated = to_pandas(
        outages.incident_classifier(
            spark, copy_until(sample, folder, utc_time("04:15", 8))
        )
    )
    joined = truncated.merge(full, on=["service_name", "bucket_start"])
    assert len(joined) == len(truncated) > 0
    assert np.allclose(joined["score_x"], joined["score_y"])


def test_single_class_training_data_gives_constant_score(spark, folder):
    timestamps = [
        utc_time("01:00", 4),
        utc_time("01:00", 8),
        utc_time("02:00", 9),
        utc_time("02:00", 9),
    ]
    folder.add("error_events", [error(ts) for ts in timestamps])
    assert rows(outages.incident_classifier(spark, folder.path), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_propensity_model_meets_holdout_auc(spark, large_sample, warehouse):
    scored = to_pandas(propensity.purchase_propensity(spark, large_sample, warehouse))
    assert roc_auc(scored) >= 0.7
    assert (
        load_model(warehouse, propensity.MODEL_NAME, LogisticModel).weights["saw_cart"]
        > 0
    )


def test_propensity_score_ignores_events_after_first_minute(spark, sample, folder):
    data = copy_until(sample, folder, TRAINING_END)
    first_clicks = [
        click(utc_time("12:00", 8), user_id=user_id) for user_id in ("buyer", "browser")
    ]
    checkout_click = click(
        utc_time("12:01:00.000001", 8), user_id="buyer", url="/page/checkout"
    )
    folder.add("click_events", [*first_clicks, checkout_click])
    folder.add("order_events", [order(utc_time("12:00", 8), user_id="buyer")])
    browser, buyer = rows(
        propensity.purchase_propensity(spark, data), "user_id", "label", "score"
    )
    assert (browser[1], buyer[1]) == (False, True)
    assert browser[2] == buyer[2]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_shop_anomaly_mahalanobis_distances_match_numpy(
    spark, warehouse, request, data
):
    data = request.getfixturevalue(data)
    buckets = (
        run_reference_query("activity_buckets", data)
        .to_pandas()
        .set_index("bucket_start")
        .sort_index()
    )
    train = buckets[buckets.index < TRAINING_END]
    holdout = buckets[buckets.index >= TRAINING_END]
    covariance = np.cov(np.log1p(train).T, bias=True) + 0.001 * np.eye(3)
    centered = (np.log1p(holdout) - np.log1p(train).mean()).to_numpy()
    distances = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)

    scored = to_pandas(
        shop_pattern.shop_anomaly_model(spark, data, warehouse).orderBy("bucket_start")
    )
    assert list(scored["bucket_start"]) == list(holdout.index)
    assert np.array_equal(scored[holdout.columns], holdout)
    assert np.allclose(scored["distance"], distances, rtol=1e-9)
    assert np.array_equal(scored["is_anomaly"], distances > 16.27)
    saved_model = load_model(
        warehouse, shop_pattern.MODEL_NAME, shop_pattern.ShopAnomalyModel
    )
    assert np.allclose(saved_model.covariance, covariance)


def test_shop_anomaly_scores_are_null_without_training_data(spark, folder):
    folder.add("click_events", [click(utc_time("12:01", 9))])
    result = shop_pattern.shop_anomaly_model(spark, folder.path)
    assert rows(result) == [(utc_time("12:00", 9), 0, 1, 0, None, None)]


def test_forecast_accuracy_on_holdout_day(spark, large_sample):
    result = to_pandas(order_volume_forecast(spark, large_sample))
    by_hour = result.groupby("hour_start")[["actual", "forecast"]].sum()
    relative_errors = (by_hour["forecast"] - by_hour["actual"]).abs() / by_hour[
        "actual"
    ].clip(lower=1)
    assert relative_errors.median() <= 0.25
    by_product = result.groupby("product_id")[["actual", "forecast"]].sum()
    assert by_product["actual"].corr(by_product["forecast"]) >= 0.9


def test_forecast_uses_old_orders_but_ignores_clock_reset_timestamps(spark, folder):
    hourly_times = [
        LAST_DAY - timedelta(days=40) + timedelta(hours=n) for n in range(11 * 24)
    ]
    clock_reset_times = [
        LAST_DAY.replace(year=2000) + timedelta(days=n) for n in range(30)
    ]
    folder.add("order_events", map(order, hourly_times + clock_reset_times))
    forecast = to_pandas(order_volume_forecast(spark, folder.path))["forecast"]
    assert forecast.tolist() == pytest.approx([1] * 24)


def test_dependency_confidence_reflects_fraction_of_prior_outages(spark):
    starts = [utc_time("00:00") + timedelta(hours=n) for n in range(30)]
    failures = [(start, "db", start, True, start) for start in starts]
    failures += [(start, "always", start, False, None) for start in starts]
    failures += [(start, "seldom", start, False, None) for start in starts[:3]]
    schema = (
        "outage_start TIMESTAMP, service_name STRING, onset TIMESTAMP, has_ticket BOOLEAN, "
        "confirmed_at TIMESTAMP"
    )
    confidences = learn_dependencies(spark.createDataFrame(failures, schema)).select(
        "follower",
        *(
            dependency_confidence(timestamp_literal(starts[n])).alias(f"after_{n}")
            for n in (2, 29)
        ),
    )
    assert rows(confidences) == [("always", 3 / 4, 30 / 31), ("seldom", 3 / 4, 3 / 31)]


def test_forecast_ignores_target_day_orders(spark, sample, folder):
    key_columns = ["product_id", "hour_start"]
    full, truncated = (
        to_pandas(order_volume_forecast(spark, data).orderBy(*key_columns))
        for data in (sample, copy_until(sample, folder, LAST_DAY))
    )
    assert full[key_columns].equals(truncated[key_columns])
    assert np.allclose(full["forecast"], truncated["forecast"], rtol=1e-12)


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, request, data
):
    users = to_pandas(visitor_segments(spark, request.getfixturevalue(data)))
    log_features = np.log1p(users[list(BEHAVIOUR_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users["segment"]).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(users)), users["segment"]]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_distances.sum() <= 0.4 * (scaled_features**2).to_numpy().sum()
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert users.groupby(list(BEHAVIOUR_FEATURES))["segment"].nunique().max() == 1


def test_fewer_users_than_segments(spark, folder):
    folder.add(
        "click_events",
        [click(None, user_id=user_id) for user_id in ("a", "b", "c", "c")],
    )
    segments = rows(visitor_segments(spark, folder.path), "user_id", "segment")
    assert segments == [("a", 0), ("b", 0), ("c", 1)]


def test_mines_templates_from_messages_and_stack_traces(spark, folder):
    names = ["alder", "birch", "cedar"]
    stack_trace = "".join(
        f"\n\tat {outer}.{inner} in line 7" for outer in names for inner in names
    )
    # Synthetic error messages for this test.
    messages = [f"Queue {name} holds {n} jobs" for n, name in enumerate(names)]
    messages += ["disk full", "disk gone", "timeout", "refused", "crashed", None]
    messages += ["disk full" + stack_trace]
    folder.add(
        "error_events", [error(None, error_message=message) for message in messages]
    )

    mined_by_message = {
        row["error_message"]: (row["template"], row["parameters"])
        for row in records(error_template_mining(spark, folder.path))
    }
    assert mined_by_message["Queue birch holds 1 jobs"] == (
        "queue <name> holds <num> jobs",
        "birch 1",
    )
    assert mined_by_message["disk gone"] == ("disk gone", "")
    assert mined_by_message["timeout"] == ("timeout", "")
    assert mined_by_message[None] == ("", "")
    template, parameters = mined_by_message["disk full" + stack_trace]
    assert template == "disk full\nat <name>.<name> in line <num>"
    assert parameters.endswith("cedar birch 7 cedar cedar 7")


def test_every_error_gets_one_template(spark, any_data):
    mined = error_template_mining(spark, any_data)
    assert_results_equal(
        mined.select(*ERRORS.event_columns), run_sql("FROM error_events", any_data)
    )


def test_template_count_is_bounded_and_messages_round_trip(spark, large_sample):
    mined = to_pandas(error_template_mining(spark, large_sample)).dropna(
        subset="error_message"
    )
    first_line_counts = Counter(
        template.partition("\n")[0] for template in mined["template"]
    )
    assert 25 <= len(first_line_counts) <= 35
    for message, template, parameters in mined[
        ["error_message", "template", "parameters"]
    ].values:
        if "\n" not in message:
            reconstructed = re.sub("<num>|<name>", "{}", template).format(
                *parameters.split()
            )
            assert reconstructed.lower().split() == message.lower().split()


def test_root_cause_ranks_ticketed_service_first(spark, large_sample):
    ranked = to_pandas(incident_root_cause(spark, large_sample))
    ticketed = ranked[ranked.groupby("outage_start")["has_ticket"].transform("any")]
    top_ranked = ticketed[ticketed["origin_rank"] == 1]
    assert len(top_ranked) >= 25
    assert top_ranked["has_ticket"].mean() >= 0.9
    assert ranked["score"].between(0, 1).all()


def test_root_cause_uses_only_prior_tickets_to_break_ties(spark, folder):
    baseline_errors = [
        error(utc_time("00:00", 3) + timedelta(hours=n), service_name="idle")
        for n in range(100)
    ]
    burst_errors = [
        error(utc_time("12:00", day) + timedelta(seconds=10 * n), service_name=service)
        for day in (4, 5)
        for service in ("app", "store")
        for n in range(60)
    ]
    folder.add("error_events", baseline_errors + burst_errors)
    ticket = {
        "incident_id": 1,
        "service_name": "store",
        "started_at": utc_time("12:01", 4),
    }
    folder.add("service_incidents", [{**ticket, "ended_at": utc_time("12:10", 4)}])

    top_ranked = incident_root_cause(spark, folder.path).where("origin_rank = 1")
    assert rows(top_ranked, "outage_start", "service_name") == [
        (utc_time("12:00", 4), "app"),
        (utc_time("12:00", 5), "store"),
    ]


def test_root_cause_ranks_each_service_once_per_outage(spark, any_data):
    ranked = incident_root_cause(spark, any_data)
    for key_columns in (
        ("outage_start", "service_name"),
        ("outage_start", "origin_rank"),
    ):
        keys = rows(ranked, *key_columns)
        assert len(keys) == len(set(keys))
