import pytest
from pyspark.sql import functions as F

from riskloom.operators import joins
from riskloom.operators.joins import find_skewed_keys, join_lookup, join_salted
from riskloom.session import session_settings
from tests.support import assert_same_rows, column, get_executed_plan, make_df

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"]
)
def test_lookup_is_broadcast_only_within_size_limits(spark, monkeypatch, exceeded):
    if exceeded:
        monkeypatch.setattr(joins, exceeded, 1)
    df = make_df(spark, [("a",), ("b",), (None,)], key="string")
    lookup_df = make_df(
        spark, [("a", 1), (None, 2), ("z", 3)], key="string", value="int"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = join_lookup(df, lookup_df, ["key"])
        assert dict(joined_df.collect()) == {"a": 1, "b": None, None: 2}
        assert ("Broadcast" in get_executed_plan(joined_df)) == (exceeded is None)


def test_salted_join_distributes_skewed_and_null_keys_and_matches_left_join(spark):
    id_col = F.col("id")
    df = spark.range(12_000).withColumn(
        "key", F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col)
    )
    lookup_df = spark.range(6000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    skewed_keys = find_skewed_keys(df, "key")
    assert skewed_keys == [7]
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = join_salted(df, lookup_df, "key", skewed_keys, id_col)
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
        assert (
            max(column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 2500
        )


@pytest.mark.parametrize("busy", [7, None])
def test_salts_skewed_key_when_lookup_exceeds_broadcast_limit(spark, monkeypatch, busy):
    id_col = F.col("id")
    df = spark.range(12_000).withColumn(
        "key", F.when(id_col % 3 == 0, busy).otherwise(id_col)
    )
    lookup_df = spark.range(6000).select(
        F.nullif(id_col, F.lit(1)).cast("int").alias("key"), (id_col * 2).alias("value")
    )
    expected_df = join_lookup(df, lookup_df, ["key"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = join_lookup(df, lookup_df, ["key"], salt_by=id_col)
        assert_same_rows(joined_df, expected_df)
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert (
            max(column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 2500
        )
