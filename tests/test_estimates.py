"""Tests that approximate results stay within their stated error bounds."""

import math

import pytest

from eventpulse.plans.audits.details import detail_quality_profile
from eventpulse.plans.audits.timing import arrival_lag_percentiles
from eventpulse.plans.dashboard.refresh import dashboard_refresh
from eventpulse.plans.dashboard.tiles import kpi_active_users
from eventpulse.plans.sales.revenue import order_value_percentiles
from eventpulse.plans.traffic.audience import active_users_rollup
from eventpulse.plans.traffic.pages import heavy_hitter_urls, find_heavy_hitters
from eventpulse.streaming.windows import active_users_stream
from tests.support import run_reference_query, pair_rows_by_key, records, rows


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def assert_exact_columns(actual, expected):
    for name in actual.keys() & expected.keys():
        value = expected[name]
        assert actual[name] == (
            pytest.approx(value) if isinstance(value, float) else value
        ), name


def assert_percentiles(actual, sorted_values, **quantiles):
    for name, quantile in quantiles.items():
        min_rank = max(math.floor((quantile - 0.005) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + 0.005) * len(sorted_values)), len(sorted_values)
        )
        assert (
            sorted_values[min_rank - 1] <= actual[name] <= sorted_values[max_rank - 1]
        )
    assert [actual[name] for name in quantiles] == sorted(
        actual[name] for name in quantiles
    )


def test_active_users_stream(spark, data):
    exact = run_reference_query("exact_closed_user_windows", data)
    pairs = pair_rows_by_key(
        active_users_stream(spark, data), exact, "window_start", "window_end"
    )
    counts = [
        (actual["active_users_approx"], expected["active_users"])
        for actual, expected in pairs
    ]
    assert all(is_within_tolerance(*pair, 0.25, 3) for pair in counts)
    assert sum(is_within_tolerance(*pair, 0.15, 1) for pair in counts) >= 0.95 * len(
        counts
    )


def test_active_users_tile(spark, data):
    exact = run_reference_query("exact_newest_user_window", data)
    [(actual, expected)] = pair_rows_by_key(
        kpi_active_users(spark, data), exact, "window_end"
    )
    assert is_within_tolerance(
        actual["current_users"], expected["active_users"], 0.2, 2
    )


def test_dashboard_refresh(spark, data):
    exact = run_reference_query("exact_dashboard_summary", data)
    [(actual, expected)] = pair_rows_by_key(
        dashboard_refresh(spark, data), exact, "threshold"
    )
    assert list(actual) == list(expected)
    assert is_within_tolerance(
        actual.pop("current_users"), expected["current_users"], 0.25, 3
    )
    assert_exact_columns(actual, expected)


def test_users_by_period(spark, data):
    exact = run_reference_query("exact_users_by_period", data)
    for actual, expected in pair_rows_by_key(
        active_users_rollup(spark, data), exact, "grain", "period_start"
    ):
        assert_exact_columns(actual, expected)
        assert is_within_tolerance(actual["users_approx"], expected["users"], 0.06, 2)


def test_column_profile(spark, data):
    key_columns = ("stream", "event_date", "column_name")
    exact = run_reference_query("exact_column_profile", data)
    for actual, expected in pair_rows_by_key(
        detail_quality_profile(spark, data), exact, *key_columns
    ):
        assert_exact_columns(actual, expected)
        assert is_within_tolerance(
            actual["distinct_approx"], expected["distinct_values"], 0.1, 2
        )


def test_arrival_lag_percentiles(spark, data):
    exact = run_reference_query("sorted_arrival_lags", data)
    for actual, expected in pair_rows_by_key(
        arrival_lag_percentiles(spark, data), exact, "topic", "hour_start"
    ):
        assert_exact_columns(actual, expected)
        assert_percentiles(
            actual, expected["sorted_values"], p50_lag=0.5, p95_lag=0.95, p99_lag=0.99
        )


def test_order_value_percentiles(spark, data):
    exact = run_reference_query("sorted_order_values", data)
    for actual, expected in pair_rows_by_key(
        order_value_percentiles(spark, data), exact, "hour_start"
    ):
        assert_exact_columns(actual, expected)
        quantiles = {"p50_total": 0.5, "p90_total": 0.9, "p99_total": 0.99}
        assert_percentiles(actual, expected["sorted_values"], **quantiles)


def test_heavy_hitter_urls(spark, data):
    estimates = records(heavy_hitter_urls(spark, data))
    estimates_by_key = {(row["click_date"], row["url"]): row for row in estimates}
    for exact in run_reference_query("exact_url_counts", data).to_pylist():
        row = estimates_by_key.pop((exact["click_date"], exact["url"]), None)
        if row is None:
            assert exact["clicks"] < 0.005 * exact["day_clicks"]
        else:
            assert row["day_clicks"] == exact["day_clicks"]
            assert exact["clicks"] >= 0.004 * exact["day_clicks"]
            assert (
                abs(row["clicks_approx"] - exact["clicks"])
                <= 0.001 * exact["day_clicks"]
            )
    assert not estimates_by_key


def test_heavy_hitters_stay_within_error_bounds_on_sketch_overflow(spark):
    clicks = spark.range(1_000_000, numPartitions=8).selectExpr(
        "timestamp_seconds(0) AS click_ts",
        "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 252 = 1 THEN 'just out' "
        "ELSE string(id) END AS url",
    )
    [(url, estimate)] = rows(find_heavy_hitters(clicks), "url", "clicks_approx")
    assert url == "just in"
    assert abs(estimate - 5000) <= 1000
