import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from recordflow.operators.ordered import (
    RunningAggregate,
    with_global_row_number,
    with_running_aggregates,
)
from recordflow.session import spark_settings
from tests.helpers import counting_jobs, get_physical_plan, collect_sorted_rows, table


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    keys = [None, *random.Random(1).sample(range(10**12), 500)]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_global_row_number(
            table(spark, "key bigint", [(key,) for key in keys]), ["key"], "position"
        )
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered, "position", "key") == list(
        enumerate([None, *sorted(keys[1:])], 1)
    )
    assert "SinglePartition" not in get_physical_plan(numbered)


def test_global_row_number_handles_empty_input(spark):
    assert (
        with_global_row_number(
            table(spark, "key bigint", []), ["key"], "position"
        ).collect()
        == []
    )


@pytest.mark.parametrize("groups", [["hot", "hot", "a", "b"], ["hot", None]])
def test_running_aggregates_match_python_reference(spark, short_stretches, groups):
    rng = random.Random(2)
    rows = [
        (rng.choice(groups), position, rng.choice([None, None, rng.randrange(-50, 50)]))
        for position in rng.sample(range(-100, 300), 250)
    ] + [("short", 1000, 7)]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        seen = []
        for _, position, value in group_rows:
            previous_value = seen[-1] if seen else None
            seen += [] if value is None else [value]
            expected.append(
                (
                    position,
                    *((sum(seen), max(seen), seen[-1]) if seen else (None,) * 3),
                    previous_value,
                )
            )

    aggregates = {
        "total": RunningAggregate("sum", F.col("value")),
        "peak": RunningAggregate("max", F.col("value")),
        "latest": RunningAggregate("last", F.col("value")),
        "before": RunningAggregate("last", F.col("value"), earlier_only=True),
    }
    result = with_running_aggregates(
        table(spark, "name string, position int, value bigint", rows),
        "name",
        "position",
        aggregates,
    )
    assert collect_sorted_rows(result, "position", *aggregates) == sorted(expected)


def test_running_aggregates_trigger_no_jobs_during_planning(spark):
    with counting_jobs(spark) as jobs:
        with_running_aggregates(
            spark.range(9).selectExpr("'a' AS name", "id"),
            "name",
            "id",
            {"total": RunningAggregate("sum", F.lit(1))},
        )
    assert jobs == []


def test_skewed_group_is_distributed_across_partitions(spark, short_stretches):
    df = spark.range(3000).selectExpr("'hot' AS name", "id")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_running_aggregates(
            df, "name", "id", {"total": RunningAggregate("sum", F.lit(1))}
        )
        partition_sizes = collect_sorted_rows(
            result.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("total"))
        )
    assert max(size for _, size in partition_sizes) < 600
