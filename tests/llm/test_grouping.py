"""Test salted joins and prefix sums on skewed data."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from brewtally.llm.grouping import salted_join, with_exclusive_prefix_sum
from tests.building import settings
from tests.comparing import assert_same_rows


def make_skewed_df(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL ELSE id % 500 END AS key"
    return spark.range(6000).selectExpr("id", key_expr, "xxhash64(id DIV 2) AS lot")


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark)
    key_counts = df.groupBy("key").agg(count("*").alias("members"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined = salted_join(df, key_counts, "key", col("id"))
        partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 1200
    assert_same_rows(
        joined, df.withColumn("members", count("*").over(Window.partitionBy("key")))
    )


def test_exclusive_prefix_sum_matches_window_sum(spark):
    df = make_skewed_df(spark)
    expected_sum = F.sum("id").over(
        Window.partitionBy("key").orderBy("lot", "id")
    ) - col("id")
    actual = with_exclusive_prefix_sum(df, ["key"], ["lot", "id"], col("id"), "before")
    assert_same_rows(actual, df.withColumn("before", expected_sum))
