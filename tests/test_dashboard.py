"""Tests for dashboard partition pruning on a multi-day warehouse and the effect of repair jobs."""

import re
from datetime import date
from functools import partial

import pytest

from eventpulse.functions.clock import DAY, MINUTE
from eventpulse.jobs import JOBS
from eventpulse.plans.dashboard.refresh import refresh_dashboard
from eventpulse.plans.maintenance.merges import alerts_backfill_merge
from eventpulse.plans.maintenance.repair import (
    error_windows_late_repair,
    live_metrics_repair,
)
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming.monitor import monitor_app
from tests.support import (
    DataFolder,
    assert_results_equal,
    utc_time,
    click,
    error,
    order,
    rows,
)

NOW = utc_time("12:00")
TIME_DEPENDENT_PANELS = "kpi_orders kpi_revenue kpi_errors order_trend metrics_freshness recent_alerts".split()
PANELS = [*TIME_DEPENDENT_PANELS, "kpi_active_users", "latest_orders", "latest_errors"]


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    """Load a week of events into a folder and a warehouse where only the last day is readable."""
    root = tmp_path_factory.mktemp("week")
    folder = DataFolder(root / "data")
    timestamps = [
        NOW - days * DAY - n * MINUTE / 3 for days in range(7) for n in range(200)
    ]
    for event_type, make_event in (
        ("order", order),
        ("click", click),
        ("error", error),
    ):
        folder.add(f"{event_type}_events", map(make_event, timestamps))
        folder.send(event_type, *map(make_event, timestamps))
    warehouse = Warehouse(spark, "week", f"{root}/tables", f"{root}/checkpoints")
    monitor_app(spark, folder.path, warehouse)
    # Corrupt the older partitions so that any job that scans them fails.
    for file in root.glob("tables/*/event_date=2025-03-0?/*.parquet"):
        file.write_bytes(b"\0" * file.stat().st_size)
    return folder.path, warehouse


@pytest.mark.parametrize("name", PANELS)
def test_panel_scans_only_latest_partition_and_pushes_down_time_filter(
    spark, week, plan_of, name
):
    folder, warehouse = week
    job = partial(JOBS[name], now=NOW) if name in TIME_DEPENDENT_PANELS else JOBS[name]
    result = job(spark, warehouse)
    for pushed_filters in re.findall("PushedFilters: .*", plan_of(result)):
        assert re.search(r"GreaterThanOrEqual\(\w+_ts,2025-03-10", pushed_filters)
    assert_results_equal(result, job(spark, folder).toArrow())


def test_tile_finds_latest_window_of_stale_feed(spark, week):
    tile = JOBS["kpi_orders"](spark, week[1], now=NOW + 400 * DAY)
    assert rows(tile, "raw_sum", "latest_window_end") == [(None, "2025-03-10 11:58:00")]


@pytest.mark.parametrize("stalled_for, orders", [(0 * DAY, 18), (400 * DAY, 0)])
def test_refresh_reads_only_latest_rows(week, plan_of, stalled_for, orders):
    summary = refresh_dashboard(week[1], NOW + stalled_for).summary()
    scans = re.findall("PushedFilters: .*", plan_of(summary))
    assert scans and all(
        "GreaterThanOrEqual" in pushed_filters for pushed_filters in scans
    )
    actual = rows(
        summary, "current_orders", "current_users", "latest_error_window", "error_rows"
    )
    assert actual == [(orders, 1, utc_time("11:58"), 10)]


@pytest.mark.parametrize("name", ["metrics_freshness", "kpi_orders", "latest_orders"])
def test_lookback_expands_over_sparse_partitions_until_result_is_complete(
    spark, folder, warehouse, name
):
    orders = [
        order(utc_time("00:00:30")),
        order(utc_time("23:59:50", 9)),
        *[order(utc_time("12:00", 2))] * 9,
    ]
    folder.add("order_events", [*orders, order(None)])
    folder.send("order", *orders, order(None))
    JOBS["orders_ingest"](spark, folder.path, warehouse)
    assert_results_equal(
        JOBS[name](spark, warehouse), JOBS[name](spark, folder.path).toArrow()
    )


def test_repairs_update_tiles_without_disrupting_streams(spark, folder, warehouse):
    def ingest_errors(*event_times):
        folder.send(
            "error", *(error(utc_time(event_time)) for event_time in event_times)
        )
        monitor_app(spark, folder.path, warehouse)

    def get_current_errors():
        return refresh_dashboard(warehouse, NOW).tiles.first().current_errors

    def run_repair(**options):
        return rows(
            live_metrics_repair(spark, warehouse, **options).filter("updated_rows > 0")
        )

    ingest_errors("11:56", "12:00")
    ingest_errors("11:56", "11:57")
    assert get_current_errors() == 2
    assert run_repair() == [("errors_per_minute", 2, 2)]
    assert get_current_errors() == 6
    ingest_errors("12:10")
    assert get_current_errors() == 8
    assert run_repair(day=date(2025, 3, 10)) == []

    # Add a late message that the streams never consumed, then error events for the alert backfill.
    late_message = {"msg_partition": 1, "msg_offset": 0, "broker_ts": utc_time("13:00")}
    folder.add(
        "error_messages",
        [
            {
                **late_message,
                "value": '{"error_id": "", "error_time": "2025-03-10 11:56"}',
            }
        ],
    )
    error_windows_late_repair(spark, folder.path, warehouse)
    assert get_current_errors() == 10
    folder.add("error_events", [error(utc_time("12:10")), error(utc_time("12:11"))])
    alerts_backfill_merge(spark, folder.path, warehouse)
    latest_alerts = rows(
        refresh_dashboard(warehouse, NOW).alerts, "position", "alert_time"
    )[:3]
    assert latest_alerts == [(1, "12:11:00"), (2, "12:10:00"), (3, "12:00:00")]
