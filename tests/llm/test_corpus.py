import re

from pyspark.sql import functions as F

from eventpulse.llm.corpus import bloom_semi_join, salted_join, bloom_anti_join
from eventpulse.session import scoped_conf
from tests.support import rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    skewed = spark.range(20_000).select(key, "id")
    lookup = spark.range(400).select(
        F.col("id").alias("key"), F.hex("id").alias("fact")
    )
    with scoped_conf(spark, SHUFFLE_JOIN_CONF):
        joined = salted_join(skewed, lookup, ["key"], spread_by="id", share=50)
        assert rows(joined) == rows(skewed.join(lookup, "key"))
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_bloom_semi_join_prefilters_rows_before_shuffle(spark, plan_of):
    wide_df = spark.range(-5_000, 5_000).select("id", F.hex("id").alias("text"))
    join_keys = spark.range(-9_000, 9_000).select(
        (F.col("id") - F.col("id") % 7).alias("id")
    )
    with scoped_conf(spark, SHUFFLE_JOIN_CONF):
        matched = bloom_semi_join(wide_df, join_keys, "id")
        assert "BroadcastHashJoin LeftSemi" in plan_of(matched)
        assert rows(matched) == rows(wide_df.filter("id % 7 = 0"))


def test_wide_rows_are_not_shuffled_when_all_keys_are_given(spark, plan_of):
    wide_df = spark.range(20_000).selectExpr("id", "repeat('x', id % 50) AS text")
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        matched = bloom_semi_join(
            wide_df, spark.range(0, 20_000, 2), "id", all_keys=spark.range(20_000)
        )
        assert not re.search(r"\) Exchange\nInput.*text", plan_of(matched))
        assert rows(matched) == rows(wide_df.filter("id % 2 = 0"))


def test_bloom_filter_false_positives_do_not_change_join_results(spark, monkeypatch):
    monkeypatch.setattr("eventpulse.llm.corpus._FILTER_WORDS", 1)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    for remainder in (0, 1):
        subset = df.filter(f"id % 10 = {remainder}")
        assert rows(bloom_semi_join(df, subset, "key", all_keys=df), "id") == rows(
            subset, "id"
        )
        assert rows(bloom_anti_join(df, subset, "key"), "id") == rows(
            df.exceptAll(subset), "id"
        )
