"""Click-to-order conversion: site-wide and per-product funnels, and attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.functions.clock import DAY, utc_date
from eventpulse.functions.columns import all_not_null, sum_or_zero
from eventpulse.functions.money import order_cents
from eventpulse.functions.text import (
    CART_PAGE,
    CHECKOUT_PAGE,
    PRODUCT_PAGE,
    extract_query_parameter,
    extract_product_id,
)
from eventpulse.operators.joins import join_lookup, union_all
from eventpulse.operators.ordered import join_as_of
from eventpulse.plans.traffic.visits import VISIT_GAP
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import CLICKS, ORDERS

# The query parameter that identifies the campaign in newsletter and banner links.
CAMPAIGN_PARAMETER = "from"

_USER_DAY_KEYS = ("user_id", "day")


def build_daily_funnel(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count daily users reaching each funnel step in sequence: product view, cart, checkout, order.

    Each step is reduced to one row per user and day, so the join with the next step can't fan out.
    """
    product_views, cart_views, checkout_views = (
        _with_user_day_keys(clicks.filter(F.col("url").startswith(page)), "click_ts")
        for page in (PRODUCT_PAGE, CART_PAGE, CHECKOUT_PAGE)
    )
    step_users = [
        product_views.groupBy(*_USER_DAY_KEYS).agg(F.min("ts").alias("since"))
    ]
    for events in (cart_views, checkout_views, _with_user_day_keys(orders, "order_ts")):
        in_sequence = join_lookup(events, step_users[-1], _USER_DAY_KEYS).filter(
            F.col("ts") >= F.col("since")
        )
        step_users.append(
            in_sequence.groupBy(*_USER_DAY_KEYS).agg(F.min("ts").alias("since"))
        )
    step_names = ("viewed", "carted", "checked_out", "ordered")
    return (
        union_all(
            users.withColumnRenamed("since", name)
            for name, users in zip(step_names, step_users)
        )
        .groupBy(F.col("day").alias("funnel_date"))
        .agg(*(F.count(name).alias(name) for name in step_names))
        .withColumn("conversion", F.col("ordered") / F.col("viewed"))
    )


def build_product_funnel(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each viewed product's daily viewers and how many of them went on to order it."""
    views = _with_user_day_keys(
        clicks.filter(F.col("url").startswith(PRODUCT_PAGE)), "click_ts"
    )
    events = union_all(
        [
            views.withColumn("product_id", extract_product_id("url")),
            _with_user_day_keys(orders, "order_ts"),
        ]
    )
    return (
        events.filter(F.isnotnull("product_id"))
        .groupBy(*_USER_DAY_KEYS, "product_id")
        .agg(
            F.count("click_ts").alias("views"),
            (F.max("order_ts") >= F.min("click_ts")).alias("has_bought"),
        )
        .filter(F.col("views") > 0)
        .groupBy(F.col("day").alias("view_date"), "product_id")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("viewers"),
            F.count_if("has_bought").alias("buyers"),
        )
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    )


def _with_user_day_keys(events: DataFrame, time_col: str) -> DataFrame:
    valid_events = events.filter(all_not_null("user_id", time_col))
    return valid_events.withColumns({"day": utc_date(time_col), "ts": F.col(time_col)})


def attribute_orders(
    orders: DataFrame, clicks: DataFrame, lookback: timedelta = VISIT_GAP
) -> DataFrame:
    """Join each order row to the user's last click within the ``lookback`` window, if any."""
    return join_as_of(
        orders.select("order_id", "user_id", "order_ts", "order_total"),
        "order_ts",
        clicks,
        "click_ts",
        key="user_id",
        columns=["click_id", "url", "device_type"],
        within=lookback,
    )


def attribute_to_campaigns(
    orders: DataFrame, clicks: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Aggregate clicks, orders and revenue per day and campaign using last-click attribution.

    An order is attributed to the last campaign click within ``lookback`` and counts on the click date.
    """
    campaign_clicks = materialize(
        clicks.filter(F.col("url").contains(f"{CAMPAIGN_PARAMETER}="))
        .select(
            "user_id",
            "click_ts",
            extract_query_parameter("url", CAMPAIGN_PARAMETER).alias("campaign"),
        )
        .filter(all_not_null("campaign", "click_ts"))
    )
    sales = orders.select("user_id", "order_ts", order_cents().alias("cents"))
    attributed = join_as_of(
        sales,
        "order_ts",
        campaign_clicks,
        "click_ts",
        "user_id",
        ["campaign"],
        lookback,
    )
    return (
        union_all([campaign_clicks, attributed.filter(F.isnotnull("campaign"))])
        .groupBy(utc_date("click_ts").alias("click_date"), "campaign")
        .agg(
            F.count_if(F.isnull("order_ts")).alias("click_count"),
            F.count("order_ts").alias("order_rows"),
            sum_or_zero("cents").alias("revenue_cents"),
        )
        .withColumn("cents_per_click", F.col("revenue_cents") / F.col("click_count"))
    )


def conversion_funnel(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report the daily user funnel from product page through cart and checkout to order.

    When orders fall, the step with unusually high drop-off shows where to investigate.
    """
    return build_daily_funnel(
        read_events(spark, data, CLICKS), read_events(spark, data, ORDERS)
    )


def product_view_conversion(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report each product's daily viewer-to-buyer conversion rate.

    Steady views with no purchases indicate that a product is sold out, mispriced or broken.
    """
    return build_product_funnel(
        read_events(spark, data, CLICKS), read_events(spark, data, ORDERS)
    )


def order_last_click(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report each order with the page and device of the user's last click in the prior 30 minutes."""
    return attribute_orders(
        read_events(spark, data, ORDERS), read_events(spark, data, CLICKS)
    )


def campaign_revenue(spark: SparkSession, data: EventStore) -> DataFrame:
    """Report orders and revenue per campaign using a one-day attribution window.

    An account shared by many people almost always has a recent campaign click, so exclude accounts
    flagged by ``click_burst_users`` if these figures are used for payouts.
    """
    orders, clicks = (read_events(spark, data, topic) for topic in (ORDERS, CLICKS))
    return attribute_to_campaigns(orders, clicks)
