"""Tests for the output and idempotency of jobs that write tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from eventpulse.jobs import JOBS
from eventpulse.plans.anomalies.moving import (
    ANOMALY_ALERTS,
    error_spikes,
    revenue_anomalies,
)
from eventpulse.plans.maintenance.backfill import (
    active_users_backfill,
    order_windows_backfill,
)
from eventpulse.plans.maintenance.compaction import (
    CLICKS_BY_DAY,
    CompactionError,
    clicks_compact_by_day,
    verify_copy,
)
from eventpulse.plans.maintenance.merges import (
    RECOVERED_ORDERS,
    alerts_backfill_merge,
    orders_replay_merge,
)
from eventpulse.plans.maintenance.publish import events_publish
from eventpulse.plans.traffic.audience import active_users_rollup
from eventpulse.sources.recorded import read_events, read_incidents, read_records
from eventpulse.sources.tables import ERRORS_PROCESSED, INCIDENTS
from eventpulse.sources.topics import CLICKS, ERRORS
from eventpulse.streaming.ingest import errors_ingest, orders_ingest, start_archive
from eventpulse.streaming.runner import run_available_now
from eventpulse.streaming.windows import order_windows_stream
from tests.support import (
    DataFolder,
    assert_results_equal,
    utc_time,
    click,
    run_reference_query,
    error,
    order,
    rows,
    run_sql,
)


@pytest.mark.parametrize(
    "name",
    [
        "order_windows_backfill",
        "active_users_backfill",
        "error_windows_backfill",
        "error_windows_late_repair",
        "alerts_backfill_merge",
        "orders_replay_merge",
        "clicks_compact_by_day",
        "order_status_history",
        "active_users_rollup",
    ],
)
def test_job_is_idempotent(spark, awkward, warehouse, name):
    first_result = JOBS[name](spark, awkward, warehouse).toArrow()
    reopened_warehouse = replace(warehouse, namespace=f"{warehouse.namespace}_reopened")
    assert_results_equal(JOBS[name](spark, awkward, reopened_warehouse), first_result)


def test_single_day_backfill_completes_boundary_windows_and_preserves_other_days(
    spark, folder, warehouse
):
    folder.add(
        "click_events", [click(utc_time("23:59:30", 8)), click(utc_time("12:00", 9))]
    )
    active_users_backfill(spark, folder.path, warehouse)
    folder.add(
        "click_events",
        [
            click(utc_time(time_str, 9), user_id="bob")
            for time_str in ("00:03", "12:00")
        ],
    )
    windows = active_users_backfill(spark, folder.path, warehouse, day=date(2025, 3, 8))
    user_counts = dict(rows(windows, "window_start", "active_users"))
    assert (
        user_counts[utc_time("23:58", 8)],
        user_counts[utc_time("23:59", 8)],
        user_counts[utc_time("12:00", 9)],
    ) == (1, 2, 1)
    assert len(user_counts) == 10


def test_backfill_preserves_windows_for_expired_events(spark, folder, warehouse):
    recent_folder = DataFolder(Path(folder.path).with_name("recent"))
    folder.add(
        "order_events", [order(utc_time("12:00", 9)), order(utc_time("00:00:10"))]
    )
    recent_folder.add("order_events", [order(utc_time("00:00:10"))])
    expected = rows(order_windows_backfill(spark, folder.path, warehouse))
    assert (
        rows(order_windows_backfill(spark, recent_folder.path, warehouse)) == expected
    )


def test_backfill_reads_ingested_events_from_warehouse(spark, folder, warehouse):
    folder.send("order", order(utc_time("01:00")))
    orders_ingest(spark, folder.path, warehouse)
    assert rows(order_windows_backfill(spark, warehouse), "total_revenue") == [
        (10.0,),
        (10.0,),
    ]


def test_audits_match_reference_with_warehouse_source(spark, awkward, warehouse):
    run_available_now(start_archive, spark, awkward, warehouse)
    warehouse.append(INCIDENTS, read_incidents(spark, awkward))
    warehouse.append(ERRORS_PROCESSED, read_events(spark, awkward, ERRORS))
    for name in ("offset_gap_audit", "change_feed_breaks", "alert_rule_quality"):
        assert_results_equal(
            JOBS[name](spark, warehouse), run_reference_query(name, awkward)
        )


def test_incremental_sketch_load_preserves_other_hours_of_same_day(
    spark, folder, warehouse
):
    incremental_folder = DataFolder(Path(folder.path).with_name("later"))
    folder.add(
        "click_events",
        [click(utc_time(f"0{hour}:00"), user_id=str(hour)) for hour in range(5)],
    )
    incremental_folder.add("click_events", [click(utc_time("05:00"))])
    active_users_rollup(spark, folder.path, warehouse)
    periods = active_users_rollup(spark, incremental_folder.path, warehouse).filter(
        "grain <> 'hour'"
    )
    assert rows(periods, "grain", "users_approx") == [("day", 6), ("week", 6)]


def test_replay_merge_rerun_picks_up_newly_stored_orders(spark, folder, warehouse):
    first, second, third, fourth = (
        order(utc_time("01:00"), order_id=order_id) for order_id in "1234"
    )
    folder.add("order_events", [first, order(utc_time("01:00", 8), order_id="0")])
    folder.send("order", first, second, third)
    orders_replay_merge(spark, folder.path, warehouse)
    folder.add("order_events", [second, fourth])
    assert dict(
        rows(orders_replay_merge(spark, folder.path, warehouse), "order_id", "origin")
    ) == {
        **dict.fromkeys("0124", "stored"),
        "3": "replayed",
    }
    assert warehouse.read(RECOVERED_ORDERS).count() == 5


def test_batch_append_to_streaming_sink_is_rejected(spark, empty, warehouse):
    with pytest.raises(ValueError, match=ERRORS_PROCESSED.name):
        warehouse.append(ERRORS_PROCESSED, errors_ingest(spark, empty, warehouse))


def test_backfill_corrects_closed_windows_in_streaming_table(spark, folder, warehouse):
    folder.send("order", order(utc_time("01:00")), order(utc_time("02:00")))
    order_windows_stream(spark, folder.path, warehouse)
    folder.add(
        "order_events", [order(utc_time("01:00"))] * 3 + [order(utc_time("02:00"))]
    )
    windows = order_windows_backfill(spark, folder.path, warehouse)
    assert rows(windows, "window_end", "orders_count") == [
        (utc_time("01:00:30"), 3),
        (utc_time("01:01"), 3),
    ]


def test_merged_alert_ids_are_unique_and_deterministic(spark, any_data):
    alerts = alerts_backfill_merge(spark, any_data)
    assert_results_equal(
        alerts.drop("alert_id"),
        run_reference_query("merged_alerts_without_ids", any_data),
    )
    ids = rows(alerts, "alert_id")
    assert len(set(ids) - {(None,)}) == len(ids)
    assert rows(alerts_backfill_merge(spark, any_data), "alert_id") == ids


def test_alert_ids_distinguish_nulls_empty_strings_and_field_boundaries(spark, folder):
    field_values = [("a", None), (None, "a"), ("a", ""), ("", "a")]
    folder.add(
        "error_events",
        [error(None, service_name=s, error_message=m) for s, m in field_values],
    )
    assert len(set(rows(alerts_backfill_merge(spark, folder.path), "alert_id"))) == 4


def test_anomaly_alerts_are_not_duplicated_on_rerun(spark, sample, warehouse):
    for _ in range(2):
        spike_count = error_spikes(spark, sample, warehouse).count()
        anomaly_count = (
            revenue_anomalies(spark, sample, warehouse)
            .filter("verdict <> 'normal'")
            .count()
        )
    ids = rows(warehouse.read(ANOMALY_ALERTS), "alert_id")
    assert spike_count and anomaly_count
    assert len(ids) == len(set(ids)) == spike_count + anomaly_count


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, any_data
):
    partition_stats = clicks_compact_by_day(spark, any_data)
    assert_results_equal(
        partition_stats.drop("file_count"),
        run_reference_query("click_day_contents", any_data),
    )
    assert set(rows(partition_stats, "file_count")) <= {(1,)}


def test_small_target_size_splits_partition_into_multiple_files(spark, folder):
    for part in range(8):
        clicks = (
            click(utc_time("01:00"), click_id=f"CLK-{part}-{n}") for n in range(5000)
        )
        folder.add("click_events", clicks)
    partition_stats = clicks_compact_by_day(
        spark, folder.path, target_file_bytes=50_000
    )
    [(row_count, file_count)] = rows(partition_stats, "row_count", "file_count")
    assert row_count == 40_000
    assert file_count > 1


def test_compaction_sizes_files_by_uncompressed_bytes(spark, folder):
    url = "/page/" + "a" * 2000
    folder.add(
        "click_events",
        [click(utc_time("01:00"), click_id=str(n), url=url) for n in range(2000)],
    )
    folder.add("click_events", [click(None, click_id=None)])
    partition_stats = clicks_compact_by_day(
        spark, folder.path, target_file_bytes=1_000_000
    )
    actual = rows(partition_stats, "row_count", "distinct_ids", "file_count")
    assert sorted(actual) == [(1, 0, 1), (2000, 2000, 5)]


def test_verify_copy_detects_modified_row(spark, folder, warehouse):
    folder.add("click_events", [click(utc_time("01:00")), click(None)])
    clicks = read_events(spark, folder.path, CLICKS)
    warehouse.append(CLICKS_BY_DAY, clicks.replace("ann", "bob"))
    with pytest.raises(CompactionError, match="2025-03-10"):
        verify_copy(warehouse, CLICKS_BY_DAY, clicks)


def test_every_stored_event_is_published(spark, any_data):
    messages = events_publish(spark, any_data)
    assert_results_equal(
        messages.drop("value"), run_reference_query("published_fields", any_data)
    )


def test_published_topics_are_ingested_and_offsets_stay_contiguous(
    spark, awkward, tmp_path
):
    topics_dir = str(tmp_path / "topics")
    events_publish(spark, awkward, topics_dir)
    assert_results_equal(
        errors_ingest(spark, topics_dir), run_sql("FROM error_events", awkward)
    )

    events_publish(spark, awkward, topics_dir)
    offsets = rows(read_records(spark, topics_dir, ERRORS), "msg_offset")
    assert offsets == [
        (n,) for n in range(2 * read_events(spark, awkward, ERRORS).count())
    ]
