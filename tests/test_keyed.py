from pyspark.sql import functions as F

from recordflow.operators.keyed import (
    salted_join,
    first_per_key,
    get_latest_versions,
    find_hot_keys,
    last_per_key,
    semi_join,
    join_lookup,
)
from recordflow.session import spark_settings
from tests.helpers import get_physical_plan, collect_sorted_rows, table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_df(spark, row_count):
    return spark.range(row_count, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )


def test_first_and_last_row_per_key(spark):
    df = table(
        spark,
        "key string, rank int, note string",
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y")],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["rank"])) == [
        (None, 5, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["rank"])) == [
        (None, 5, "y"),
        ("a", 2, "x"),
    ]


def test_hot_key_is_reduced_before_shuffle(spark):
    pre_shuffle_plan = get_physical_plan(
        first_per_key(make_skewed_df(spark, 100), ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_keeps_all_rows_of_latest_version(spark):
    df = table(
        spark,
        "key string, version int, item int",
        [("a", 1, 1), ("a", 2, 2), ("a", 2, 3), ("b", 1, 4)],
    )
    assert collect_sorted_rows(
        semi_join(df, get_latest_versions(df, ["key"], "version")), "item"
    ) == [(2,), (3,), (4,)]


def test_lookup_against_aggregate_uses_skew_join(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = make_skewed_df(spark, 40_000)
    with spark_settings(spark, NO_BROADCAST | small_partition_conf):
        result_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(result_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(result_df)


def test_salted_join_matches_left_join_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr("recordflow.operators.keyed.SLICE_ROWS", 20)
    df = make_skewed_df(spark, 2000).union(
        table(spark, "id bigint, key bigint", [(-1, None)])
    )
    lines_df = table(
        spark, "key bigint, line int", [(0, 1), (0, 2), (0, 3), (4, 4), (None, 5)]
    )
    with spark_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = salted_join(
            df, lines_df, "key", row_id="id", hot=find_hot_keys(df, "key")
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            df.join(lines_df, "key", "left")
        )
        partition_sizes = [
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
