"""Compare block-wise operators with brute-force results, which must match for any partitioning."""

import itertools
import math
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventpulse.functions.clock import MINUTE, SECOND
from eventpulse.operators.ordered import join_as_of, with_next_row, with_running_totals
from eventpulse.operators.quantiles import compute_exact_distribution
from eventpulse.operators.runs import collapse_runs
from eventpulse.operators.sessions import aggregate_sessions, with_session_no
from eventpulse.operators.skew import HOT_KEY_ROWS_CONF, apply_with_skew_split
from eventpulse.operators.spans import aggregate_over_spans
from eventpulse.operators.windows import (
    SlidingWindowSpec,
    count_distinct_per_window,
    aggregate_sliding_windows,
    compute_window_progress,
)
from eventpulse.session import scoped_conf
from tests.support import utc_time, sort_null_safe, rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

# Strategy that generates (key, position, value) rows, sorted by their unique positions.
property_test_settings = st.dictionaries(
    st.integers(-60, 60),
    st.tuples(
        st.sampled_from(["hot"] * 3 + ["cold", None]), st.sampled_from([1, 1, 2, None])
    ),
    min_size=25,
    max_size=60,
).map(lambda entries: [(key, n, value) for n, (key, value) in sorted(entries.items())])
block_widths = st.sampled_from([7, 1, 3, 20, 1000])


@pytest.fixture(scope="module", params=["in blocks", "whole keys"])
def blocks_of(request):
    return lambda width: (
        F.expr(f"n div {width}") if request.param == "in blocks" else None
    )


def timestamp_at_step(step):
    return utc_time("00:00") + step * 20 * SECOND


def to_dataframe(spark, input_rows):
    keys, positions, values = zip(*input_rows)
    columns = {
        "key": pa.array(keys, pa.string()),
        "n": positions,
        "value": pa.array(values, pa.int64()),
        "ts": [timestamp_at_step(n) for n in positions],
    }
    return spark.createDataFrame(pa.table(columns))


def group_by_key(input_rows):
    for key in {key for key, _, _ in input_rows}:
        yield key, [(n, value) for row_key, n, value in input_rows if row_key == key]


@few_examples
@given(property_test_settings, block_widths)
def test_next_row(spark, blocks_of, input_rows, width):
    result = with_next_row(
        to_dataframe(spark, input_rows), ["key"], ["n"], blocks_of(width), ["n"]
    )
    assert rows(result.selectExpr("key", "n", "next.n AS following")) == sort_null_safe(
        (key, n, next_n)
        for key, group in group_by_key(input_rows)
        for (n, _), (next_n, _) in itertools.pairwise([*group, (None, None)])
    )


@few_examples
@given(property_test_settings, block_widths)
def test_running_totals_include_ties(spark, blocks_of, input_rows, width):
    tied_rows = [(key, n // 3, value or 0) for key, n, value in input_rows]
    result = with_running_totals(
        to_dataframe(spark, tied_rows),
        ["key"],
        "n",
        blocks_of(width),
        running={"so_far": (F.sum, "value")},
        overall={"total": (F.sum, "value")},
    )
    assert rows(result, "key", "n", "so_far", "total") == sort_null_safe(
        (
            key,
            n,
            sum(v for position, v in group if position <= n),
            sum(v for _, v in group),
        )
        for key, group in group_by_key(tied_rows)
        for n, _ in group
    )


@few_examples
@given(property_test_settings, block_widths)
def test_collapse_runs(spark, blocks_of, input_rows, width):
    expected = []
    for key, group in group_by_key(input_rows):
        runs = [list(run) for _, run in itertools.groupby(group, lambda row: row[1])]
        starts = [run[0][0] for run in runs] + [None]
        expected += [
            (key, i + 1, starts[i], len(run), starts[i + 1])
            for i, run in enumerate(runs)
        ]
    result = collapse_runs(
        to_dataframe(spark, input_rows), ["key"], "n", blocks_of(width), "value", ["n"]
    )
    actual = result.selectExpr(
        "key", "run_no", "head.n", "length", "next_head.n AS following"
    )
    assert rows(actual) == sort_null_safe(expected)


@few_examples
@given(property_test_settings)
def test_sessions_split_only_when_gap_is_exceeded(spark, input_rows):
    expected = []
    for key, group in group_by_key(input_rows):
        boundaries = [b for (a, _), (b, _) in itertools.pairwise(group) if b - a > 3]
        expected += [(key, n, 1 + sum(b <= n for b in boundaries)) for n, _ in group]
    events = to_dataframe(spark, input_rows)
    for is_hot in (True, False):
        result = with_session_no(events, ["key"], "ts", MINUTE, is_hot)
        assert rows(result, "key", "n", "session_no") == sort_null_safe(expected)

    sizes = Counter((key, session_no) for key, _, session_no in expected)
    totals = aggregate_sessions(
        events, ["key"], "ts", MINUTE, {"events": (F.sum, F.lit(1))}
    )
    assert rows(totals, "key", "session_no", "events") == sort_null_safe(
        (*session, size) for session, size in sizes.items()
    )


@few_examples
@given(property_test_settings, property_test_settings)
def test_as_of_join(spark, left_rows, right_rows):
    def find_latest_match(key, n):
        candidates = [
            right_n
            for k, right_n, _ in right_rows
            if k == key and k and 0 <= n - right_n <= 18
        ]
        return max(candidates, default=None)

    events = to_dataframe(spark, right_rows).selectExpr(
        "key", "n AS found", "ts AS event_ts"
    )
    expected = sort_null_safe(
        (key, n, find_latest_match(key, n)) for key, n, _ in left_rows
    )
    for hot_key_threshold in ("1", "1000"):
        with scoped_conf(spark, {HOT_KEY_ROWS_CONF: hot_key_threshold}):
            result = join_as_of(
                to_dataframe(spark, left_rows),
                "ts",
                events,
                "event_ts",
                "key",
                ["found"],
                6 * MINUTE,
            )
        assert rows(result, "key", "n", "found") == expected


@pytest.mark.parametrize(
    ("sizes", "busy"),
    [
        ({"a": 99, None: 5}, set()),
        ({"a": 100, "b": 5, None: 5}, {"a"}),
        ({"a": 5, None: 100}, {None}),
        (
            {"a": 5, **dict.fromkeys(map(str, range(1001)), 100)},
            set(map(str, range(1001))),
        ),
    ],
)
def test_skew_split_classifies_each_key_as_hot_or_regular(spark, sizes, busy):
    def count_by_key(df, is_hot):
        return df.groupBy("key").count().withColumn("is_busy", F.lit(is_hot))

    events = to_dataframe(
        spark, [(key, n, n) for key, size in sizes.items() for n in range(size)]
    )
    assert rows(apply_with_skew_split(events, "key", count_by_key)) == sort_null_safe(
        (key, size, key in busy) for key, size in sizes.items()
    )


@few_examples
@given(property_test_settings)
def test_exact_quantiles(spark, input_rows):
    expected = []
    for key, group in group_by_key(input_rows):
        values = sorted((n // 4) ** 3 for n, _ in group)
        ranks = (math.ceil(percentile * len(values) / 100) for percentile in (50, 95))
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    cubed_df = to_dataframe(
        spark, [(key, (n // 4) ** 3, value) for key, n, value in input_rows]
    )
    result = compute_exact_distribution(cubed_df, ["key"], "n", median=50, high=95)
    assert rows(result, "key", "value_count", "median", "high") == sort_null_safe(
        expected
    )


@few_examples
@given(
    property_test_settings,
    st.sets(st.tuples(st.integers(-70, 70), st.integers(-2, 40)), min_size=10),
)
def test_aggregates_over_overlapping_spans(spark, input_rows, span_specs):
    bounds = [
        (timestamp_at_step(start), timestamp_at_step(start + length))
        for start, length in span_specs
    ]
    spans = spark.createDataFrame(
        pa.table(list(zip(*bounds)), names=["span_start", "span_end"])
    )
    aggregations = {"events": (F.sum, F.lit(1))}
    result = aggregate_over_spans(
        to_dataframe(spark, input_rows), "ts", spans, aggregations
    )
    assert rows(result) == sort_null_safe(
        (
            start,
            end,
            sum(start <= timestamp_at_step(n) < end for _, n, _ in input_rows) or None,
        )
        for start, end in bounds
    )


@few_examples
@given(property_test_settings, st.sampled_from([5, 1, 61, 130]))
def test_sliding_distinct_count_matches_naive_aggregation(
    spark, input_rows, slides_per_window
):
    window_spec = SlidingWindowSpec(
        length=slides_per_window * 10 * SECOND, slide=10 * SECOND, delay=MINUTE
    )
    events = to_dataframe(spark, input_rows)
    expected = aggregate_sliding_windows(
        events, "ts", window_spec, [F.count_distinct("key").alias("keys")]
    )
    assert rows(
        count_distinct_per_window(events, "ts", window_spec, "key", "keys")
    ) == rows(expected)


@few_examples
@given(property_test_settings, st.sampled_from([120, 0, 50, 3600]))
def test_window_progress_matches_brute_force(spark, input_rows, delay):
    window_spec = SlidingWindowSpec(
        length=2 * MINUTE, slide=40 * SECOND, delay=delay * SECOND
    )
    events = to_dataframe(spark, input_rows)
    all_windows = aggregate_sliding_windows(events, "ts", window_spec, [F.count("*")])
    ends = [end for (end,) in rows(all_windows, "window_end")]
    max_event_ts = timestamp_at_step(input_rows[-1][1])
    closed_ends = [end for end in ends if end <= max_event_ts - window_spec.delay]
    expected = (
        max_event_ts,
        max(closed_ends, default=None),
        len(ends) - len(closed_ends),
    )
    assert rows(compute_window_progress(events, "ts", window_spec)) == [expected]


def test_window_length_must_be_multiple_of_slide():
    with pytest.raises(ValueError):
        SlidingWindowSpec(length=MINUTE, slide=45 * SECOND, delay=timedelta(0))
