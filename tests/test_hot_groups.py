"""Data skew tests: rows must be distributed across tasks even if all belong to one file, sheet, publisher or order."""

import pytest
from pyspark.sql import functions as F

from recordflow.operators.clock import stamp
from recordflow.operators.deliveries import order_timelines
from recordflow.operators.framing import line_roles
from recordflow.operators.sheets import fill_down
from recordflow.session import spark_settings

ROW_COUNT = 2400

SHEET_EXPRS = ["1 AS sheet_id", "id AS row_no", "if(id = 0, 'E', NULL) AS entity_id"]
FILE_EXPRS = ["1 AS file_id", "id + 1 AS line_no", "'text' AS line_text"]
EVENT_BURST_EXPRS = [
    "id AS event_id",
    "'000A' AS publisher_code",
    "0 AS seq",
    "TIMESTAMP_NTZ '2025-01-01' AS clock_time",
]
ORDER_EXPRS = [
    "'A' AS order_ref",
    "format_string('%012X-0000-000A-000000000000', id) AS hlc_id",
    "'new' AS event_type",
]


@pytest.mark.parametrize(
    ("operator", "columns", "result", "expected"),
    [
        (fill_down, SHEET_EXPRS, "entity_id", {"E"}),
        (line_roles, FILE_EXPRS, "row_no", {None, *range(1, ROW_COUNT - 2)}),
        (stamp, EVENT_BURST_EXPRS, "counter", set(range(ROW_COUNT))),
        (order_timelines, ORDER_EXPRS, "step", set(range(1, ROW_COUNT + 1))),
    ],
)
def test_skewed_group_is_balanced_across_partitions(
    spark, short_stretches, operator, columns, result, expected
):
    large_scale_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, large_scale_conf):
        df = operator(spark.range(ROW_COUNT).selectExpr(*columns))
        partition_ids, values = zip(
            *df.select(F.spark_partition_id(), result).collect()
        )
    assert (len(values), set(values)) == (ROW_COUNT, expected)
    assert max(map(partition_ids.count, set(partition_ids))) < ROW_COUNT / 5
