"""Tests for stateful streams, restarting each from its checkpoint between input batches."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventpulse.functions.clock import EPOCH, HOUR, MINUTE, SECOND, floor_time
from eventpulse.operators.joins import union_all
from eventpulse.sources.recorded import read_changes, read_records
from eventpulse.sources.topics import CLICKS, ERRORS, ORDERS, decode
from eventpulse.streaming import order_state
from eventpulse.streaming.carts import (
    ABANDONED_CARTS,
    OPEN_CARTS,
    cart_abandonment_stream,
    extract_cart_events,
    write_abandoned_carts,
)
from eventpulse.streaming.cooldown import (
    NOTICES,
    alert_cooldown_stream,
    build_span_filters,
    count_errors_by_timestamp,
    write_notices,
)
from eventpulse.streaming.dedup import clicks_dedup_stream
from eventpulse.streaming.error_kinds import new_error_kinds_stream
from eventpulse.streaming.heartbeat import topic_heartbeat_stream
from eventpulse.streaming.quarantine import orders_quarantine_stream
from eventpulse.streaming.sessions import (
    LIVE_SESSIONS,
    live_sessions_stream,
    write_sessions,
)
from eventpulse.streaming.spikes import error_spikes_stream
from eventpulse.streaming.top_products import top_products_stream
from eventpulse.streaming.windows import error_rate_stream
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


@pytest.fixture
def resume(spark, folder, warehouse):
    """Run a job on the available input and return the selected columns of its output table."""
    return lambda job, *columns: rows(job(spark, folder.path, warehouse), *columns)


def cart_view(time_str, user_id):
    return click(utc_time(time_str), user_id=user_id, url="/page/cart")


def test_error_rate_waits_for_the_slower_topic(folder, resume):
    folder.send(
        "error",
        error(utc_time("01:00")),
        error(utc_time("01:00")),
        error(utc_time("02:00")),
    )
    assert resume(error_rate_stream) == []
    folder.send("order", order(utc_time("01:00:40")), order(utc_time("01:03")))
    assert resume(error_rate_stream, "window_end", "errors_per_order") == [
        (utc_time("01:00:30"), None),
        (utc_time("01:01:00"), 2.0),
    ]


def test_clicks_are_deduplicated_across_restarts(folder, resume):
    folder.send(
        "click", click(utc_time("01:06")), click(utc_time("01:06")), click(None)
    )
    assert resume(clicks_dedup_stream, "click_ts") == [(utc_time("01:06"),)]
    folder.send(
        "click",
        click(utc_time("01:06")),
        click(utc_time("01:06"), url=None),
        click(utc_time("01:00")),
        click(utc_time("00:59:59.9")),
    )
    assert resume(clicks_dedup_stream, "click_ts", "url") == [
        (utc_time("01:00"), "/page/home"),
        (utc_time("01:06"), None),
        (utc_time("01:06"), "/page/home"),
    ]


def test_initial_watermark_keeps_clicks_at_or_before_epoch(folder, resume):
    timestamps = [EPOCH - HOUR, EPOCH, utc_time("01:00")]
    folder.send("click", *map(click, timestamps * 2))
    assert resume(clicks_dedup_stream, "click_ts") == [(ts,) for ts in timestamps]


def test_each_order_message_is_routed_to_one_table_exactly_once(folder, resume):
    folder.send("order", order(utc_time("01:00")), order(None, quantity=0))
    assert resume(orders_quarantine_stream, "verdict") == [("bad_time",), ("ok",)]
    folder.send("order", None)
    assert resume(orders_quarantine_stream, "verdict") == [
        ("bad_time",),
        ("ok",),
        ("unreadable",),
    ]


def test_top_products_are_aggregated_across_batches_and_emitted_once(folder, resume):
    folder.send(
        "order",
        order(utc_time("01:01"), quantity=3),
        order(utc_time("01:02"), product_id="ink"),
    )
    assert resume(top_products_stream) == []
    folder.send(
        "order",
        order(utc_time("01:09"), product_id="ink", quantity=2),
        order(utc_time("01:12")),
    )
    expected = [
        (utc_time("01:00"), 1, "ink", 3, 2),
        (utc_time("01:00"), 2, "pen", 3, 1),
    ]
    assert resume(top_products_stream) == expected
    folder.send("order", order(utc_time("01:05"), quantity=99))
    assert resume(top_products_stream) == expected


def test_session_extends_across_restarts_and_closes_once_with_microsecond_precision(
    folder, resume
):
    folder.send(
        "click", click(utc_time("01:00")), click(utc_time("03:00"), user_id="bob")
    )
    assert resume(live_sessions_stream) == []
    folder.send(
        "order",
        order(utc_time("01:29:00.0002")),
        order(utc_time("02:01:00.000199"), user_id="bob"),
    )
    assert resume(live_sessions_stream) == []
    folder.send("order", order(utc_time("02:01:00.0002"), user_id="bob"))
    assert resume(live_sessions_stream) == [
        ("ann", utc_time("01:00"), utc_time("01:29:00.0002"), 1, 1, 10.0)
    ]
    assert len(resume(live_sessions_stream)) == 1


def test_sessions_match_reference_with_replayed_batches(spark, awkward, warehouse):
    decoded = (
        decode(read_records(spark, awkward, topic), topic) for topic in (CLICKS, ORDERS)
    )
    events = union_all(decoded).filter(F.isnotnull("user_id"))
    period = floor_time(F.coalesce("click_ts", "order_ts"), 2 * HOUR)
    for batch_no in (0, 1, 2, 2, 3):
        batch = events.filter(period == utc_time("00:00") + 2 * batch_no * HOUR)
        write_sessions(warehouse, batch, batch_no, gap=30 * MINUTE)
    assert_results_equal(
        warehouse.read(LIVE_SESSIONS),
        run_reference_query("live_sessions_stream", awkward),
    )


def test_cart_views_match_orders_across_batches_until_evicted_from_state(
    folder, warehouse, resume
):
    folder.send("order", order(utc_time("01:12"), user_id="order came first"))
    assert resume(cart_abandonment_stream) == []
    users = ["order came first", "just in time", "too slow", "ordered before"]
    folder.send(
        "click",
        *(cart_view("01:10", user) for user in users),
        cart_view("01:20", "later"),
    )
    folder.send("order", order(utc_time("01:09:59"), user_id="ordered before"))
    assert resume(cart_abandonment_stream) == []
    initial_state_files = set(warehouse.scan(OPEN_CARTS.table).inputFiles())

    folder.send("click", cart_view("01:56", "passing"))
    folder.send(
        "order",
        order(utc_time("01:40"), user_id="just in time"),
        order(utc_time("01:40:00.000001"), user_id="too slow"),
        order(utc_time("01:57"), user_id="passing"),
    )
    assert resume(cart_abandonment_stream, "user_id") == [
        ("ordered before",),
        ("too slow",),
    ]
    # The pending cart view's state has not been moved or rewritten.
    assert initial_state_files < set(warehouse.scan(OPEN_CARTS.table).inputFiles())
    assert warehouse.read(OPEN_CARTS.table).filter("user_id = 'later'").count() == 1

    folder.send("click", cart_view("05:00", "passing"))
    folder.send("order", order(utc_time("05:00"), user_id="passing"))
    abandoned = resume(cart_abandonment_stream, "user_id")
    assert abandoned == [("later",), ("ordered before",), ("too slow",)]
    active_partitions = OPEN_CARTS.parts.left_by(warehouse, batch_no=3).select(
        "part_no"
    )
    state_rows = rows(
        warehouse.read(OPEN_CARTS.table).join(active_partitions, "part_no"),
        "click_ts",
        "order_ts",
    )
    assert state_rows == [(None, utc_time("05:00")), (utc_time("05:00"), None)]

    # The matching order has been evicted from state, so this late view must not be reported.
    folder.send("click", cart_view("01:11", "just in time"))
    assert resume(cart_abandonment_stream, "user_id") == abandoned


def test_abandoned_carts_match_reference_with_replayed_batches(
    spark, awkward, warehouse
):
    events = extract_cart_events(
        *(read_records(spark, awkward, topic) for topic in (CLICKS, ORDERS))
    )
    period = floor_time(F.coalesce("click_ts", "order_ts"), 2 * HOUR)
    for batch_no in (0, 1, 1, 2, 3, 3):
        batch = events.filter(period == utc_time("00:00") + 2 * batch_no * HOUR)
        write_abandoned_carts(warehouse, batch, batch_no, wait=30 * MINUTE)
    assert_results_equal(
        warehouse.read(ABANDONED_CARTS),
        run_reference_query("cart_abandonment_stream", awkward),
    )


def test_idle_topic_is_flagged_when_other_topics_advance(folder, resume):
    def add_messages(event_type, *time_strs):
        folder.add(
            f"{event_type}_messages",
            [{"broker_ts": utc_time(time_str)} for time_str in time_strs],
        )

    add_messages("order", "01:00:10")
    add_messages("click", "01:00:20", "01:01:59")
    assert resume(topic_heartbeat_stream) == []
    add_messages("click", "01:00:30", "01:02")
    assert resume(topic_heartbeat_stream) == [
        (utc_time("01:00"), "clicks_topic", 2, False),
        (utc_time("01:00"), "errors_topic", 0, True),
        (utc_time("01:00"), "orders_topic", 1, False),
    ]


def test_error_kind_is_reported_once_per_service_unless_already_stored(folder, resume):
    # These error messages are synthetic.
    folder.add("error_events", [error(None, error_message="slot 1 full")])
    folder.send(
        "error",
        error(None, error_message="Slot 22 full"),
        error(None, service_name=None),
    )
    assert resume(new_error_kinds_stream) == [(None, "down", utc_time("00:00"))]
    folder.send("error", error(None, service_name=None), error(None))
    assert resume(new_error_kinds_stream, "service_name") == [(None,), ("till",)]


def test_known_error_template_with_new_parameter_is_not_reported(folder, resume):
    def make_pool_error(pool, **overrides):
        # This error message is synthetic.
        return error(
            None, error_message=f"pool {pool} has no free connection", **overrides
        )

    folder.add("error_events", [make_pool_error("alder"), make_pool_error("birch")])
    other_service_errors = [
        make_pool_error(pool, service_name="mail") for pool in ("elm", "fir")
    ]
    folder.send("error", make_pool_error("cedar"), *other_service_errors)
    assert resume(new_error_kinds_stream) == [
        ("mail", "pool elm has no free connection", utc_time("00:00"))
    ]


def test_error_baseline_persists_and_decays_across_restarts(folder, resume):
    def make_errors(time_str, count):
        return [error(utc_time(time_str), service_name=None)] * count

    folder.send("error", *make_errors("01:00", 20), *make_errors("01:03", 5))
    assert resume(error_spikes_stream) == [(None, utc_time("01:00"), 20, 0.0, True)]
    folder.send("error", *make_errors("01:04", 5), error(utc_time("01:07")))
    assert resume(error_spikes_stream)[1:] == [
        (None, utc_time("01:03"), 5, pytest.approx(1.62), True),
        (None, utc_time("01:04"), 5, pytest.approx(1.958), False),
    ]


def test_cooldowns_and_suppressed_counts_persist_across_restarts(folder, resume):
    folder.send("error", error(utc_time("01:00")), error(utc_time("01:05")))
    assert resume(alert_cooldown_stream, "alert_timestamp") == [(utc_time("01:00"),)]
    folder.send("error", error(utc_time("01:06"), service_name=None, error_id=None))
    assert len(resume(alert_cooldown_stream)) == 2
    first_error = error(utc_time("01:10"), error_id="first")
    folder.send(
        "error", first_error, error(utc_time("01:10")), error(utc_time("01:09"))
    )
    assert resume(alert_cooldown_stream) == [
        (None, utc_time("01:06"), None, 0),
        ("till", utc_time("01:00"), "ERR-1", 0),
        ("till", utc_time("01:10"), "first", 2),
    ]


@pytest.mark.parametrize("errors_per_second", [8, 150])
def test_notices_are_exact_at_high_error_rates_with_replayed_batches(
    spark, folder, warehouse, errors_per_second
):
    rng = random.Random(errors_per_second)
    offsets = sorted(rng.randrange(60_000) for _ in range(60 * errors_per_second))
    timestamps = [
        utc_time("01:00") + timedelta(milliseconds=offset) for offset in offsets
    ]
    folder.send(
        "error", *(error(ts, error_id=str(n)) for n, ts in enumerate(timestamps))
    )
    expected, suppressed_count = [], 0
    for n, ts in enumerate(timestamps):
        if expected and ts < expected[-1][1] + 3 * SECOND:
            suppressed_count += 1
        else:
            expected.append(("till", ts, str(n), suppressed_count))
            suppressed_count = 0

    fatal_errors = decode(read_records(spark, folder.path, ERRORS), ERRORS)
    in_first_batch = fatal_errors["error_ts"] < utc_time("01:00") + MINUTE / 3
    for batch_no in (0, 1, 1):
        batch = fatal_errors.filter(~in_first_batch if batch_no else in_first_batch)
        write_notices(warehouse, batch, batch_no, cooldown=3 * SECOND)
    assert rows(warehouse.read(NOTICES)) == expected


def test_backlog_is_processed_in_bounded_spans(spark, awkward, warehouse):
    errors = decode(read_records(spark, awkward, ERRORS), ERRORS)
    fatal_errors = errors.filter("severity = 'FATAL' AND error_ts IS NOT NULL")
    error_counts = count_errors_by_timestamp(fatal_errors)
    span_filters = build_span_filters(error_counts, most_cells=25)
    max_span_sizes = error_counts.groupBy("service_name").agg(
        F.greatest(*map(F.count_if, span_filters)).alias("most")
    )
    assert len(span_filters) > 2 and max(rows(max_span_sizes, "most")) <= (25,)
    write_notices(warehouse, fatal_errors, 0, cooldown=10 * MINUTE, span_cells=25)
    assert_results_equal(
        warehouse.read(NOTICES), run_reference_query("alert_cooldown_stream", awkward)
    )


def test_tombstone_persists_until_superseded_by_newer_change(folder, resume):
    def apply_changes(*changes):
        folder.add("order_changes", changes)
        return resume(order_state.order_changes_upsert, "order_id", "change_seq")

    after_image = order(utc_time("01:00"))
    unrelated_insert = make_change(1, "c", after_image, order_id="ORD-90000001")
    assert apply_changes(unrelated_insert, make_change(5, "d", None)) == [
        ("ORD-90000001", 1)
    ]
    assert apply_changes(
        make_change(2, "c", after_image), make_change(3, "u", after_image)
    ) == [("ORD-90000001", 1)]
    actual = apply_changes(make_change(9, "u", after_image), make_change(5, "d", None))
    assert actual == [("ORD-1", 9), ("ORD-90000001", 1)]


def test_net_revenue_updates_past_hours_and_drops_empty_hours(folder, resume):
    def apply_changes(*changes):
        folder.add("order_changes", changes)
        return resume(order_state.net_revenue_stream)

    unrelated_insert = make_change(
        1, "c", order(utc_time("02:10"), price=1.0), order_id="ORD-90000001"
    )
    assert apply_changes(
        unrelated_insert, make_change(2, "c", order(utc_time("23:10", 9)))
    ) == [
        (utc_time("23:00", 9), 1, 1000, 0, 0),
        (utc_time("02:00"), 1, 100, 0, 0),
    ]
    cross_hour_update = make_change(
        3, "u", order(utc_time("02:20"), status="CANCELLED")
    )
    assert apply_changes(cross_hour_update) == [(utc_time("02:00"), 1, 100, 1, 1000)]
    assert apply_changes(make_change(4, "d", None)) == [
        (utc_time("02:00"), 1, 100, 0, 0)
    ]


def test_cdc_tables_match_reference_with_out_of_order_and_replayed_batches(
    spark, awkward, warehouse
):
    changes = read_changes(spark, awkward)
    for bucket in (2, 0, 0, 1, 2):
        batch = changes.filter(f"pmod(hash(change_seq), 3) = {bucket}")
        order_state.write_order_states(warehouse, batch)
        order_state.write_net_revenue(warehouse, batch)
    assert_results_equal(
        order_state.current_orders(warehouse),
        run_reference_query("order_changes_upsert", awkward),
    )
    assert_results_equal(
        order_state.net_revenue(warehouse),
        run_reference_query("net_revenue_stream", awkward),
    )
