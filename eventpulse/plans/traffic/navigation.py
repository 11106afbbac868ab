"""Navigation analysis: page transitions, search outcomes and cart reach probability."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import to_micros, micros_between
from eventpulse.functions.columns import all_not_null, sum_or_zero
from eventpulse.functions.text import (
    CART_PAGE,
    SEARCH_PAGE,
    page_of,
    path_of,
    extract_search_term,
)
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.ordered import time_block, with_next_row
from eventpulse.operators.skew import (
    deduplicate_and_choose_blocks,
    apply_with_skew_split,
)
from eventpulse.plans.traffic.visits import VISIT_GAP
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS

# Maps a URL column to a grouping key, such as its page type or path.
UrlMapper = Callable[[str], Column]

_CLICK_ORDER = ("click_ts", "click_id", "url", "device_type")


def build_click_transitions(clicks: DataFrame, url_mapper: UrlMapper) -> DataFrame:
    """Return one transition per distinct click, with ``source``, ``target`` and ``seconds`` taken.

    The target is the mapped URL of the user's next click, or null if the session ends.
    """

    def with_next_click(df: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            df, block = deduplicate_and_choose_blocks(
                df, True, ["user_id"], _CLICK_ORDER, time_block("click_ts")
            )
            return with_next_row(df, ["user_id"], _CLICK_ORDER, block, _CLICK_ORDER)
        # Duplicates are adjacent after sorting, so they can be dropped without an aggregation.
        paired_clicks = with_next_row(df, ["user_id"], _CLICK_ORDER, None, _CLICK_ORDER)
        return paired_clicks.filter(~F.equal_null("next", F.struct(*_CLICK_ORDER)))

    gap_micros = micros_between("click_ts", "next.click_ts")
    is_same_session = gap_micros <= to_micros(VISIT_GAP)
    valid_clicks = clicks.filter(all_not_null("user_id", "url", "click_ts"))
    return apply_with_skew_split(
        valid_clicks.select("user_id", *_CLICK_ORDER), "user_id", with_next_click
    ).select(
        "url",
        url_mapper("url").alias("source"),
        F.when(is_same_session, url_mapper("next.url")).alias("target"),
        F.when(is_same_session, gap_micros / 1e6).alias("seconds"),
    )


def compute_page_transitions(clicks: DataFrame) -> DataFrame:
    """Count transitions between page types, with each one's share of its source page's total."""
    return _with_transition_share(_count_transitions(clicks, page_of)).select(
        F.col("source").alias("from_page"),
        F.col("target").alias("to_page"),
        "moves",
        "share",
        "mean_seconds",
    )


def compute_search_outcomes(clicks: DataFrame) -> DataFrame:
    """Count the searches per term that led to a product view, another search or an exit."""
    target = F.col("target")
    return (
        build_click_transitions(clicks, page_of)
        .filter(F.col("url").startswith(SEARCH_PAGE))
        .groupBy(extract_search_term("url").alias("term"))
        .agg(
            F.count("*").alias("searches"),
            F.count_if(target == "product").alias("opened_product"),
            F.count_if(target == "search").alias("searched_again"),
            F.count_if(target.isNull()).alias("left_shop"),
        )
        .filter(F.isnotnull("term"))
        .withColumn("success_share", F.col("opened_product") / F.col("searches"))
    )


def compute_cart_reach_probability(
    clicks: DataFrame, max_clicks: int = 10
) -> DataFrame:
    """Compute the probability of reaching a cart page from each path within ``max_clicks``.

    Navigation is modelled as a first-order Markov chain. Probabilities propagate backwards from
    cart pages over the aggregated transitions, one join per step, so clicks are read only once.
    """
    is_cart = F.col("source").startswith(CART_PAGE)
    transitions = _count_transitions(clicks, path_of)
    non_cart_edges = _with_transition_share(transitions).filter(
        F.isnotnull("target") & ~is_cart
    )
    # Cart pages are absorbing states: a self-loop keeps their probability at 1.
    self_loops = (
        transitions.filter(is_cart).select("source", "source", F.lit(1.0)).distinct()
    )
    edges = materialize(
        non_cart_edges.select("source", "target", "share").union(self_loops)
    )

    probabilities = edges.filter(is_cart).select(
        "source", F.col("share").alias("chance")
    )
    for _ in range(max_clicks):
        probabilities = (
            join_lookup(
                edges, probabilities.withColumnRenamed("source", "target"), ["target"]
            )
            .groupBy("source")
            .agg(F.sum(F.col("share") * F.col("chance")).alias("chance"))
        )
    return (
        union_all([transitions, probabilities])
        .groupBy(F.col("source").alias("path"))
        .agg(
            F.sum("moves").alias("views"),
            F.least(sum_or_zero("chance"), F.lit(1.0)).alias("reach_probability"),
        )
    )


def _count_transitions(clicks: DataFrame, url_mapper: UrlMapper) -> DataFrame:
    grouped = build_click_transitions(clicks, url_mapper).groupBy("source", "target")
    counts = grouped.agg(
        F.count("*").alias("moves"), F.avg("seconds").alias("mean_seconds")
    )
    return materialize(counts)


def _with_transition_share(transitions: DataFrame) -> DataFrame:
    totals = transitions.groupBy("source").agg(F.sum("moves").alias("total"))
    return join_lookup(transitions, totals, ["source"]).withColumn(
        "share", F.col("moves") / F.col("total")
    )


def page_transitions(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report the next pages, exit rate and dwell time for each page type."""
    return compute_page_transitions(read_events(spark, data, CLICKS))


def search_term_outcomes(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report outcomes per search term to identify terms with poor results."""
    return compute_search_outcomes(read_events(spark, data, CLICKS))


def cart_reach_probability(spark: SparkSession, data: EventStore) -> DataFrame:
    """Score each URL path by its probability of reaching the cart to identify drop-off points."""
    return compute_cart_reach_probability(read_events(spark, data, CLICKS))
