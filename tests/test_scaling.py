"""Tests for query plan properties that matter at scale but are not visible in small results."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventpulse.functions.clock import SECOND
from eventpulse.jobs import JOBS, STREAMS
from eventpulse.operators.ordered import time_block, with_next_row, with_running_totals
from eventpulse.operators.sessions import with_session_no
from eventpulse.operators.skew import (
    HOT_KEY_ROWS_CONF,
    deduplicate_and_choose_blocks,
    apply_with_skew_split,
)
from eventpulse.plans.dashboard.exact import kpi_counted_once
from eventpulse.plans.dashboard.panels import latest_orders
from eventpulse.plans.dashboard.tiles import metrics_freshness
from eventpulse.plans.sales.conversion import order_last_click
from eventpulse.plans.traffic.pages import traffic_by_page_device
from eventpulse.plans.traffic.visits import VISIT_GAP, click_sessions
from eventpulse.session import scoped_conf, get_shared_folder
from eventpulse.sources.brokers import FolderBroker
from eventpulse.sources.recorded import read_events, read_period
from eventpulse.sources.tables import ALERTS, CLICKS_PROCESSED
from eventpulse.sources.topics import CLICKS, ERRORS
from eventpulse.streaming.runner import StreamRunner, run_available_now
from eventpulse.streaming.top_products import rank_top_products
from tests.support import (
    assert_results_equal,
    utc_time,
    click,
    run_reference_query,
    order,
    rows,
)


def test_time_filter_is_pushed_down_to_every_scan(spark, sample, plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: .*", plan_of(kpi_counted_once(spark, sample))
    )
    assert len(pushed_filters) == 3
    assert all(
        "GreaterThanOrEqual" in line and "LessThan" in line for line in pushed_filters
    )


def test_read_period_prunes_date_partitions(spark, awkward, warehouse, plan_of):
    warehouse.append(CLICKS_PROCESSED, read_events(spark, awkward, CLICKS))
    period = (CLICKS, utc_time("23:30", 5), utc_time("00:30", 6))
    clicks = read_period(spark, warehouse, *period)
    assert re.search(
        r"PartitionFilters: .*>= 2025-03-05.*<= 2025-03-06", plan_of(clicks)
    )
    assert rows(clicks) == rows(read_period(spark, awkward, *period))


def test_freshness_reads_only_timestamp_columns(spark, sample, plan_of):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(metrics_freshness(spark, sample))
    )
    assert schemas == ["order_ts:timestamp", "click_ts:timestamp", "error_ts:timestamp"]


def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert "TakeOrderedAndProject" in plan_of(latest_orders(spark, sample))
    sales = spark.range(9).selectExpr(
        "id % 2 AS window_start", "id AS units", "id AS product_id"
    )
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(rank_top_products(sales, 5))
    )


@pytest.mark.parametrize("job", [click_sessions, order_last_click])
def test_plan_has_single_shuffle_without_hot_keys(spark, sample, plan_of, job):
    with scoped_conf(spark, {HOT_KEY_ROWS_CONF: "1000000"}):
        assert len(re.findall(r"\(\d+\) Exchange", plan_of(job(spark, sample)))) == 1


@pytest.mark.parametrize("job", [click_sessions, order_last_click])
def test_plan_scans_clicks_once_with_hot_key(spark, sample, plan_of, job):
    plan = plan_of(job(spark, sample))
    assert "step-" in plan
    assert len(re.findall("Location: .*click_events", plan)) == 1


@pytest.mark.parametrize(
    "operator",
    [
        lambda events: with_next_row(events, ["key"], ["ts"], time_block("ts"), ["ts"]),
        lambda events: with_running_totals(
            events, ["key"], "ts", time_block("ts"), {"n": (F.sum, "id")}
        ),
        lambda events: with_session_no(events, ["key"], "ts", VISIT_GAP),
    ],
    ids=["next", "running", "sessions"],
)
def test_single_hot_key_is_distributed_across_partitions(spark, operator):
    events = spark.range(30_000).selectExpr(
        "id", "id < 0 AS key", "timestamp_seconds(id) AS ts"
    )
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_conf(spark, cluster_like_conf):
        result = operator(events).withColumn("task", F.spark_partition_id()).toArrow()
    assert result.num_rows == 30_000
    assert result["task"].to_pandas().value_counts().max() < 4_000


@pytest.mark.parametrize("busy_rows", [0, 1000])
def test_partition_size_stays_bounded_with_many_regular_keys(spark, busy_rows):
    events = spark.range(2_000_000).selectExpr(
        f"IF(id < {busy_rows}, -1, id DIV 50) AS key"
    )
    partition_ids = apply_with_skew_split(
        events, "key", lambda df, _: df.select(F.spark_partition_id().alias("n"))
    )
    partition_sizes = [
        size for (size,) in rows(partition_ids.groupBy("n").count(), "count")
    ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 300_000


def test_hot_key_with_constant_timestamp_is_split_into_balanced_blocks(spark):
    events = spark.range(16_000).selectExpr(
        "id", "id < 0 AS key", "timestamp_seconds(0) AS ts"
    )
    deduplicated, block_col = deduplicate_and_choose_blocks(
        events, True, ["key"], ["ts", "id"], time_block("ts")
    )
    assert max(rows(deduplicated.groupBy(block_col).count(), "count")) < (2_000,)


@pytest.mark.parametrize(
    "name",
    [
        "page_transitions",
        "order_last_click",
        "click_burst_users",
        "double_submitted_orders",
    ],
)
def test_results_are_exact_when_hot_key_events_fall_within_one_minute(
    spark, folder, name
):
    timestamps = [utc_time("01:00") + max(0, n - 260) * SECOND for n in range(300)]
    pages = ["/page/home", "/page/cart", "/page/help"]
    clicks = [
        click(ts, click_id=str(n), url=pages[n % 3]) for n, ts in enumerate(timestamps)
    ]
    folder.add(
        "click_events", [*clicks, *clicks[::7], click(utc_time("01:00"), user_id="bob")]
    )
    folder.add(
        "order_events", [order(ts, order_id=str(n)) for n, ts in enumerate(timestamps)]
    )
    assert_results_equal(
        JOBS[name](spark, folder.path), run_reference_query(name, folder.path)
    )


def test_traffic_shuffle_is_not_inflated_by_subtotals_or_duplicates(
    spark, folder, shuffled_rows
):
    unique_clicks = [click(utc_time("01:00"), user_id=f"user_{n}") for n in range(400)]
    folder.add(
        "click_events",
        [*unique_clicks, *[click(utc_time("01:00"), user_id="guest")] * 5_000],
    )
    assert sum(shuffled_rows(traffic_by_page_device(spark, folder.path))) < 2.5 * len(
        unique_clicks
    )


def test_micro_batches_enable_aqe_for_skewed_joins(spark, awkward, warehouse):
    aqe_settings = []

    def record_aqe_setting(_warehouse, batch, _batch_id):
        aqe_settings.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    def start_stream(runner):
        runner.each_batch(ALERTS, runner.events(ERRORS, ALERTS), record_aqe_setting)

    run_available_now(start_stream, spark, awkward, warehouse)
    assert aqe_settings == ["true"]


def test_micro_batches_clean_up_temp_files_and_caches(spark, awkward, warehouse):
    def get_temp_resources():
        temp_paths = Path(get_shared_folder(spark).removeprefix("file:")).glob(
            "eventpulse/step-*"
        )
        return set(temp_paths) | set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_resources = get_temp_resources()
    names = "abandoned_carts alert_notices error_kinds live_sessions net_revenue top_products"
    streams = [STREAMS[name] for name in names.split()]
    StreamRunner(FolderBroker(spark, awkward), warehouse).run(*streams)
    assert get_temp_resources() <= initial_resources
