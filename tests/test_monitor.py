"""Tests for the monitoring application: output tables, restarts and stream failure handling."""

import os
import threading
import time
import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from eventpulse.plans.audits.completeness import metric_completeness
from eventpulse.plans.dashboard.refresh import refresh_dashboard
from eventpulse.sources import tables
from eventpulse.sources.brokers import LATEST, FolderBroker
from eventpulse.sources.topics import ERRORS
from eventpulse.streaming.alerts import (
    ALERT_TRAIL,
    fatal_alerts_stream,
    start_alert_trail,
    start_alerts,
)
from eventpulse.streaming.ingest import orders_ingest
from eventpulse.streaming.monitor import (
    monitor_app,
    start_monitor,
    stream_progress_report,
)
from eventpulse.streaming.runner import StreamFailed, StreamRunner
from eventpulse.streaming.windows import order_windows_stream
from tests.support import (
    assert_results_equal,
    utc_time,
    click,
    run_reference_query,
    error,
    serialize_event,
    order,
    records,
    rows,
)


def test_each_fatal_message_creates_alert_with_unique_id(spark, any_data):
    alerts = fatal_alerts_stream(spark, any_data)
    assert_results_equal(
        alerts.drop("alert_id"),
        run_reference_query("fatal_alerts_without_ids", any_data),
    )
    ids = [uuid.UUID(alert_id) for (alert_id,) in rows(alerts, "alert_id")]
    assert len(set(ids)) == len(ids)


def test_unicode_escaped_severity_triggers_alert(spark, folder):
    folder.send("error", r'{"severity": "F\u0041TAL"}', '{"error_message": "FATAL"}')
    assert rows(fatal_alerts_stream(spark, folder.path), "alert_type") == [
        ("FATAL_ERROR",)
    ]


def test_late_order_counts_only_in_open_windows(spark, folder, warehouse):
    def send_and_run(*time_strings):
        folder.send(
            "order", *(order(utc_time(f"01:{time_str}")) for time_str in time_strings)
        )
        windows = order_windows_stream(spark, folder.path, warehouse)
        return {
            f"{start:%M:%S}": n
            for start, n in rows(windows, "window_start", "orders_count")
        }

    assert send_and_run("00:10", "00:40") == {}
    assert send_and_run("03:00") == {"59:30": 1, "00:00": 2}
    assert send_and_run("00:45", "00:50", "00:05", "03:31") == {
        "59:30": 1,
        "00:00": 2,
        "00:30": 3,
    }
    newly_closed = {"02:30": 1, "03:00": 2, "03:30": 1}
    assert send_and_run("10:00") == {"59:30": 1, "00:00": 2, "00:30": 3, **newly_closed}


def test_restart_restores_window_state_without_duplicates(spark, folder, warehouse):
    def send_and_run(*time_strings, user_id):
        timestamps = [utc_time(time_str) for time_str in time_strings]
        folder.send("order", *(order(ts) for ts in timestamps))
        folder.send("click", *(click(ts, user_id=user_id) for ts in timestamps))
        folder.send("error", *(error(ts) for ts in timestamps))
        return rows(
            monitor_app(spark, folder.path, warehouse),
            "table_name",
            "row_count",
            "total",
        )

    send_and_run("01:00:10", user_id="ann")
    initial_alerts = rows(warehouse.read(tables.ALERTS))
    after_restart = send_and_run("01:00:20", "02:00:00", user_id="bob")

    assert after_restart == [
        ("active_users_per_window", 5, None),
        ("alerts", 3, 3.0),
        ("clicks_processed", 3, None),
        ("errors_per_minute", 2, 4.0),
        ("errors_processed", 3, None),
        ("orders_processed", 3, 30.0),
        ("orders_revenue_per_minute", 2, 40.0),
    ]
    assert (
        rows(warehouse.read(tables.ACTIVE_USER_WINDOWS), "active_users_approx")
        == [(2,)] * 5
    )
    assert initial_alerts[0] in rows(warehouse.read(tables.ALERTS))
    assert send_and_run(user_id="nobody") == after_restart


def test_completeness_audit_reports_events_dropped_from_streaming_metrics(
    spark, folder, warehouse
):
    def send_and_run(*time_strings):
        folder.send("order", *(order(utc_time(time_str)) for time_str in time_strings))
        return rows(metric_completeness(spark, folder.path, warehouse))

    metric_hour = ("orders_revenue_per_minute", utc_time("01:00"))
    assert send_and_run("01:10", "02:10") == [(*metric_hour, 2, 0, 2, 2, 1.0)]
    assert send_and_run("01:10", "01:20", "01:20") == [(*metric_hour, 4, 4, 2, 8, 0.25)]


def test_progress_is_recorded_per_run_and_stream(spark, folder, warehouse):
    def send_and_run(*messages):
        folder.send("error", *messages)
        return stream_progress_report(spark, folder.path, warehouse)

    send_and_run(
        error(utc_time("01:00"), severity="WARN"),
        error(utc_time("01:10"), severity="WARN"),
        None,
    )
    send_and_run(error(utc_time("01:10")))
    report = stream_progress_report(spark, folder.path, warehouse)
    assert rows(stream_progress_report(spark, warehouse)) == rows(report)
    assert report.count() == 21
    assert report.filter(
        "messages_read > 0 AND NOT (batches > 0 AND processing_rate > 0)"
    ).isEmpty()
    error_progress = report.filter("table_name IN ('alerts', 'errors_per_minute')")
    assert rows(
        error_progress, "table_name", "run_no", "messages_read", "open_groups"
    ) == [
        ("alerts", 1, 3, 0),
        ("alerts", 2, 1, 0),
        ("alerts", 3, 0, 0),
        ("errors_per_minute", 1, 3, 2),
        ("errors_per_minute", 2, 1, 4),
        ("errors_per_minute", 3, 0, 4),
    ]


def test_new_catalog_reuses_existing_data_and_checkpoints(spark, folder, warehouse):
    folder.send("order", order(utc_time("01:00")), "unreadable")
    orders_ingest(spark, folder.path, warehouse)
    folder.send("order", order(utc_time("02:00")))
    reopened = replace(warehouse, namespace=f"{warehouse.namespace}_reopened")
    timestamps = rows(orders_ingest(spark, folder.path, reopened), "order_ts")
    assert timestamps == [(None,), (utc_time("01:00"),), (utc_time("02:00"),)]


def test_ancient_timestamps_do_not_crash_application(spark, folder, warehouse):
    # Synthetic timestamps that a producer with an unset or corrupted clock might emit.
    time_strings = ["0001-01-01T00:00:00", "1582-10-10T00:00:00", "1899-12-30T00:00:00"]
    folder.send(
        "error",
        *({"severity": "FATAL", "error_time": time_str} for time_str in time_strings),
    )
    monitor_app(spark, folder.path, warehouse)
    stored = rows(warehouse.read(tables.ERRORS_PROCESSED), "error_ts")
    assert [ts.isoformat()[:19] for (ts,) in stored] == time_strings


@pytest.mark.parametrize("has_backlog", [True, False])
def test_starting_from_latest_skips_only_initial_backlog(
    spark, folder, warehouse, has_backlog
):
    def run(run_no):
        runner = StreamRunner(FolderBroker(spark, folder.path, start=LATEST), warehouse)
        runner.run(partial(start_alert_trail, run_no=run_no))
        return rows(warehouse.read(ALERT_TRAIL), "alert_timestamp", "run_no")

    if has_backlog:
        folder.send("error", error(utc_time("05:00")))
    assert run(1) == []
    folder.send("error", error(utc_time("01:00")))
    assert run(2) == [(utc_time("01:00"), 2)]
    folder.send("error", error(utc_time("02:00")))
    assert run(3) == [(utc_time("01:00"), 2), (utc_time("02:00"), 3)]


def test_backlog_is_defined_by_arrival_not_offset_or_file_age(spark, folder, warehouse):
    def write_message(offset):
        record = {
            "msg_partition": 0,
            "broker_ts": utc_time("00:00"),
            "value": serialize_event(error(None)),
        }
        folder.add("error_messages", [{**record, "msg_offset": offset}])

    runner = StreamRunner(FolderBroker(spark, folder.path, start=LATEST), warehouse)
    write_message(7)
    for file in Path(folder.path, "error_messages.parquet").iterdir():
        os.utime(file, (0, time.time() - 86_400))
    write_message(9)
    runner.run(start_alert_trail)
    write_message(8)
    backdated_file = max(Path(folder.path, "error_messages.parquet").iterdir())
    os.utime(backdated_file, (0, time.time() - 400 * 86_400))
    runner.run(start_alert_trail)
    assert rows(warehouse.read(ALERT_TRAIL), "msg_offset") == [(8,)]


def test_stream_failure_stops_all_streams_and_reports_stream_name(
    spark, folder, warehouse
):
    def start_failing_stream(runner):
        def fail(*_):
            raise OSError("disk full")

        runner.each_batch(ALERT_TRAIL, runner.events(ERRORS, ALERT_TRAIL), fail)

    folder.send("error", error(utc_time("01:00")))
    runner = StreamRunner(
        FolderBroker(spark, folder.path), warehouse, interval="1 second"
    )
    with pytest.raises(StreamFailed, match="alert_trail"):
        runner.run(start_alerts, start_failing_stream)
    assert spark.streams.active == []


def test_long_running_streams_process_new_messages_until_one_is_stopped(
    spark, folder, warehouse, monkeypatch, caplog
):
    monkeypatch.setattr("eventpulse.streaming.runner._REPORT_SECONDS", 1)
    caplog.set_level("INFO", "eventpulse")

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    runner = StreamRunner(
        FolderBroker(spark, folder.path), warehouse, interval="1 second"
    )
    supervisor = threading.Thread(target=runner.run, args=[start_monitor], daemon=True)
    supervisor.start()
    try:
        wait_for(lambda: len(spark.streams.active) == 7)
        folder.send("error", error(utc_time("01:00")))
        wait_for(lambda: warehouse.read(tables.ALERTS).count() == 1)
        wait_for(lambda: "watermark 2025-03-10T00:58:00" in caplog.text)
    finally:
        spark.streams.active[0].stop()
        supervisor.join(120)
    assert not supervisor.is_alive()
    assert spark.streams.active == []


def test_streams_leave_session_config_unchanged(spark, empty):
    original_conf = spark.conf.getAll
    order_windows_stream(spark, empty)
    assert spark.conf.getAll == original_conf


def test_dashboard_reflects_output_tables(spark, folder, warehouse):
    old_orders = [order(utc_time(f"0{hour}:00", 8)) for hour in range(9)]
    folder.send(
        "order",
        *old_orders,
        order(utc_time("11:56:10"), price=1234.5),
        order(utc_time("12:00")),
    )
    folder.send("click", click(utc_time("11:40")), click(utc_time("12:00")))
    folder.send("error", *(error(utc_time(f"11:{minute}")) for minute in range(45, 60)))
    monitor_app(spark, folder.path, warehouse)

    dashboard = refresh_dashboard(warehouse, utc_time("12:00:00.9"))
    assert records(dashboard.tiles) == [
        {
            "threshold": utc_time("11:55"),
            "current_orders": 2,
            "current_revenue": 2469.0,
            "current_users": 1,
            "current_errors": 4,
            "latest_order_window": utc_time("11:57"),
            "latest_error_window": utc_time("11:57"),
        }
    ]
    trend = rows(dashboard.trend, "position", "window_start")
    assert trend == [(1, utc_time("11:55:30")), (2, utc_time("11:56"))]
    assert rows(dashboard.alerts)[::4] == [
        (1, "FATAL_ERROR", "Fatal error in service: till - down", "11:59:00"),
        (5, "FATAL_ERROR", "Fatal error in service: till - down", "11:55:00"),
    ]
    assert rows(dashboard.orders, "position", "total_text", "order_time")[1::8] == [
        (2, "$1,234.50", "2025-03-10 11:56:10"),
        (10, "$10.00", "2025-03-08 01:00:00"),
    ]
    assert rows(dashboard.errors, "position", "error_time")[-1] == (
        10,
        "2025-03-10 11:50:00",
    )

    [wall_clock_summary] = records(refresh_dashboard(warehouse).summary())
    assert (wall_clock_summary["current_orders"], wall_clock_summary["order_rows"]) == (
        0,
        10,
    )
