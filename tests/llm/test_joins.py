"""Tests that salted joins keep partitions balanced when one join key accounts for a third of the rows."""

from pyspark.sql.functions import spark_partition_id

from tests.comparison import get_executed_plan, rows_of
from watchlake.llm import joins


def test_salts_skewed_key_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = joins.salted_left_join(
        skewed_df,
        spark.range(20_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "values",
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert (
        joined_df.where("value <=> if(key < 20000, -key, NULL)").count()
        == joined_df.count()
        == 30_000
    )
    assert (
        max(
            count
            for _, count in rows_of(joined_df.groupBy(spark_partition_id()).count())
        )
        < 30_000 / 5
    )
