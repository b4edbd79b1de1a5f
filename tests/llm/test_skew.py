from __future__ import annotations

from pyspark.sql import functions as F

from tapehouse.llm.skew import with_group_total
from tests.llm.corpora import simulate_cluster


def test_group_total_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn(
        "group", F.when(F.col("id") >= 10_000, -1).otherwise(F.col("id"))
    )
    with simulate_cluster(spark):
        result_df = with_group_total(
            skewed_df, "group", F.min("id").alias("least"), spread_by="id"
        )
        actual = result_df.select(
            "id", "least", F.spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(actual) == 20_000
        and (actual["least"] == actual["id"].clip(upper=10_000)).all()
    )
    assert actual["task"].value_counts().max() < 4_500
