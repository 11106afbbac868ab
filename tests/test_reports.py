"""Report tests on small inputs whose expected results can be verified by hand."""

from datetime import date

import pytest

from eventpulse.functions.clock import HOUR, MINUTE
from eventpulse.plans.anomalies.moving import error_spikes
from eventpulse.plans.anomalies.outliers import double_submitted_orders
from eventpulse.plans.anomalies.shifts import error_level_shifts
from eventpulse.plans.orderdb.fulfilment import delivery_time_curve, overdue_orders
from eventpulse.plans.orderdb.reconciliation import change_feed_breaks
from eventpulse.plans.reliability.budget import error_budget_burn
from eventpulse.plans.reliability.correlation import compute_lagged_correlations
from eventpulse.plans.sales.cohorts import buyer_cohorts
from eventpulse.plans.sales.conversion import campaign_revenue
from eventpulse.plans.sales.revenue import revenue_bridge
from eventpulse.plans.traffic.pages import traffic_by_page_device
from eventpulse.sources.recorded import read_events
from eventpulse.sources.topics import ERRORS
from tests.support import (
    assert_results_equal,
    utc_time,
    make_change,
    click,
    run_reference_query,
    error,
    order,
    rows,
)


def make_order_lifecycle(order_id, *transitions):
    """Build CDC records: an insert at midnight, then an update per (status, hours since creation)."""
    base_seq = int(order_id) * 10
    return [
        make_change(
            base_seq + index,
            "u" if index else "c",
            order(None, status=status),
            order_id,
        )
        | {"changed_at": utc_time("00:00") + hours * HOUR}
        for index, (status, hours) in enumerate([("CREATED", 0), *transitions])
    ]


def test_revenue_bridge_splits_change_into_volume_price_and_assortment(spark, folder):
    previous_orders = [
        order(utc_time("12:00", 8), quantity=2),
        order(utc_time("12:00", 8), product_id="map", price=4.0),
    ]
    current_orders = [
        order(utc_time("12:00", 9), quantity=3, price=11.0),
        order(utc_time("12:00", 9), product_id="ink"),
    ]
    folder.add("order_events", previous_orders + current_orders)
    assert rows(revenue_bridge(spark, folder.path)) == [
        (date(2025, 3, 9), 2400, 1000, 300, 600, 4300)
    ]


def test_order_is_attributed_to_date_of_last_campaign_click(spark, folder):
    url_suffixes = {
        "10:00": "?from=banner",
        "11:00": "?a=1&from=letter",
        "12:00": "#?from=nothing",
    }
    folder.add(
        "click_events",
        [
            click(utc_time(ts, 8), url=f"/page/home{suffix}")
            for ts, suffix in url_suffixes.items()
        ],
    )
    folder.add(
        "order_events",
        [order(utc_time("11:00", 9)), order(utc_time("11:00:00.000001", 9))],
    )
    assert rows(campaign_revenue(spark, folder.path)) == [
        (date(2025, 3, 8), "banner", 1, 0, 0, 0.0),
        (date(2025, 3, 8), "letter", 1, 1, 1000, 1000.0),
    ]


def test_double_submissions_exclude_redeliveries_and_other_products(spark, folder):
    original = order(utc_time("01:00"))
    resubmitted = order(utc_time("01:01"), order_id="ORD-2")
    other_orders = [
        order(utc_time("01:00:30"), product_id="ink"),
        order(utc_time("01:02:01"), order_id="ORD-3"),
    ]
    folder.add("order_events", [original, original, resubmitted, *other_orders])
    double_submissions = double_submitted_orders(spark, folder.path)
    assert rows(
        double_submissions, "order_id", "previous_order_id", "seconds_after"
    ) == [("ORD-2", "ORD-1", 60.0)]


def test_delivery_curve_counts_open_orders_until_censored(spark, folder):
    lifecycles = [
        make_order_lifecycle("1", ("DELIVERED", 1)),
        make_order_lifecycle("2", ("CANCELLED", 2)),
        make_order_lifecycle("3", ("DELIVERED", 3)),
        make_order_lifecycle("4", ("SHIPPED", 4)),
    ]
    folder.add("order_changes", sum(lifecycles, []))
    assert rows(delivery_time_curve(spark, folder.path)) == [
        (1, 4, 1, 0.25),
        (2, 3, 0, 0.25),
        (3, 2, 1, 0.5),
        (4, 1, 0, 0.5),
    ]


def test_cancelled_orders_are_never_delivered(spark, folder):
    lifecycles = [make_order_lifecycle(str(n), ("CANCELLED", 1)) for n in range(9)] + [
        make_order_lifecycle("9", ("DELIVERED", 2))
    ]
    folder.add("order_changes", sum(lifecycles, []))
    shares = rows(
        delivery_time_curve(spark, folder.path), "age_hours", "delivered_share"
    )
    assert shares == [(1, 0), (2, pytest.approx(0.1))]


def test_order_with_null_status_can_be_overdue(spark, folder):
    lifecycles = [
        make_order_lifecycle("1", (None, 1), ("SHIPPED", 2), ("DELIVERED", 9)),
        make_order_lifecycle("2", (None, 1)),
    ]
    folder.add("order_changes", sum(lifecycles, []))
    assert rows(overdue_orders(spark, folder.path), "order_id", "status") == [
        ("2", None)
    ]


def test_implausibly_old_timestamp_does_not_create_cohort(spark, folder):
    folder.add(
        "order_events",
        [order(utc_time("00:00").replace(year=2000)), order(utc_time("12:00"))],
    )
    cohorts = rows(buyer_cohorts(spark, folder.path), "cohort_date", "days_since")
    assert cohorts == [(date(2025, 3, 10), 0)]


def test_overdue_threshold_depends_on_order_status(spark, folder):
    lifecycles = [
        make_order_lifecycle("1", ("SHIPPED", 1), ("DELIVERED", 9)),
        make_order_lifecycle("2", ("SHIPPED", 2)),
        make_order_lifecycle("3"),
    ]
    folder.add("order_changes", sum(lifecycles, []))
    overdue = overdue_orders(spark, folder.path)
    assert rows(overdue, "order_id", "waiting_seconds", "limit_seconds") == [
        ("3", 32400, 7200)
    ]


def test_missing_cdc_records_are_reported_as_change_feed_breaks(spark, folder):
    created, packed, shipped = (
        order(None, status=status) for status in ("NEW", "PACKED", "SHIPPED")
    )
    changes = [
        make_change(1, "c", created),
        make_change(3, "u", shipped) | {"row_before": packed},
        make_change(4, "d", None),
        make_change(6, "u", packed),
        make_change(8, "u", packed, order_id="ORD-2"),
    ]
    folder.add("order_changes", changes * 2)
    assert rows(
        change_feed_breaks(spark, folder.path), "change_seq", "previous_seq", "kind"
    ) == [
        (3, 1, "other_state"),
        (6, 4, "not_alive"),
        (8, None, "no_start"),
    ]


def test_paging_stops_when_short_window_burn_rate_recovers(spark, folder):
    reports = [
        {
            "instance_id": instance_id,
            "minute_start": utc_time("01:00") + n * MINUTE,
            **report,
        }
        for instance_id, requests in enumerate([4, 6, -3])
        for report in [{"service_name": "Till ", "requests": requests}] * 2
        for n in range(60)
    ]
    folder.add("service_requests", reports)
    warning = error(utc_time("01:50"), severity="WARN")
    folder.add(
        "error_events",
        [error(utc_time("01:49"))] * 100 + [warning, error(utc_time("01:59"))],
    )
    assert rows(error_budget_burn(spark, folder.path)) == [
        ("till", utc_time("01:49"), 100, pytest.approx(200), pytest.approx(20), True),
        ("till", utc_time("01:59"), 1, pytest.approx(2), pytest.approx(101 / 6), False),
    ]


def test_gradual_increase_is_level_shift_but_not_spike(spark, folder):
    counts = [1] * 1200 + [1 + minute // 20 for minute in range(240)]
    timestamps = [
        utc_time("00:00") + n * MINUTE
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    folder.add("error_events", map(error, timestamps))
    assert rows(error_spikes(spark, folder.path)) == []
    # In the first hour of the increase the allowance is 2. From 20:40, 3 errors per minute exceed
    # it, taking the CUSUM to 20. The next hour's baseline is 22/21, and six minutes of 4 errors
    # each bring the CUSUM to the threshold of 30 times that baseline.
    assert rows(
        error_level_shifts(spark, folder.path), "started_at", "detected_at", "peaked_at"
    ) == [(utc_time("20:40"), utc_time("21:05"), utc_time("23:59"))]


def test_increase_sustained_for_half_the_series_is_level_shift(spark, folder):
    counts = [1] * 1440 + [10] * 1440
    timestamps = [
        utc_time("00:00", 9) + n * MINUTE
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    folder.add("error_events", map(error, timestamps))
    # Each minute adds 10 - 2 errors to the CUSUM, which exceeds 30 in the fourth minute.
    shifts = rows(error_level_shifts(spark, folder.path), "started_at", "detected_at")
    assert shifts == [(utc_time("00:00"), utc_time("00:03"))]


def test_correlations_are_independent_of_tile_size(spark, awkward):
    correlations = compute_lagged_correlations(
        read_events(spark, awkward, ERRORS), tile_size=1
    )
    assert_results_equal(
        correlations, run_reference_query("service_error_correlation", awkward)
    )


def test_subtotals_count_distinct_non_null_visitors(spark, folder):
    hour = utc_time("01:00")
    next_hour = utc_time("02:00")
    clicks = [
        click(hour),
        click(hour),
        click(hour, device_type=" DESKTOP "),
        click(hour, url="/page/cart"),
        click(hour, user_id=""),
        click(hour, user_id=None),
        click(next_hour, user_id=None, url=None, device_type=""),
        click(None),
    ]
    folder.add("click_events", clicks)
    traffic = traffic_by_page_device(spark, folder.path)
    assert set(rows(traffic)) == {
        (hour, "cart", "mobile", 1, 1),
        (hour, "home", "desktop", 1, 1),
        (hour, "home", "mobile", 4, 2),
        (hour, "cart", None, 1, 1),
        (hour, "home", None, 5, 2),
        (hour, None, "desktop", 1, 1),
        (hour, None, "mobile", 5, 2),
        (hour, None, None, 6, 2),
        *(
            (next_hour, page, device, 1, 0)
            for page in ("other", None)
            for device in ("unknown", None)
        ),
    }
    assert_results_equal(
        traffic, run_reference_query("traffic_by_page_device", folder.path)
    )
