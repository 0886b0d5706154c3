"""Shared test helpers for locating datasets, comparing results with DuckDB, and building small DataFrames."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.sources.inputs import SCHEMAS


def get_data_dir(name: str) -> str:
    """Return the directory of the named test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run ``sql`` in DuckDB against the input ``tables`` and return the result."""
    with duckdb.connect() as connection:
        for table_name in tables:
            path = f"{data_dir}/{table_name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def _to_row_multiset(table: pa.Table) -> Counter:
    columns = (
        ["NaN" if isinstance(v, float) and math.isnan(v) else v for v in c.to_pylist()]
        for c in table.columns
    )
    return Counter(zip(*columns))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that ``df`` has exactly the same columns, types and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir, tables)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts (missing keys become null). ``schema`` is DDL or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the given columns or SQL expressions as tuples, sorted with nulls first."""
    expressions = [
        F.expr(column) if isinstance(column, str) else column
        for column in columns or "*"
    ]
    rows = map(tuple, df.select(*expressions).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def make_sheets(
    spark: SparkSession, rows_by_sheet: dict[int, list[tuple]]
) -> DataFrame:
    """Build instrument sheets from (entity_id, isin, alt_a, alt_b, line_id) tuples. Trailing values may be omitted."""
    columns = ("sheet_id", "row_no", "entity_id", "isin", "alt_a", "alt_b", "line_id")
    numbered = (
        (sheet, row_no, *row)
        for sheet, rows in rows_by_sheet.items()
        for row_no, row in enumerate(rows, 1)
    )
    return table(
        spark, "instrument_sheet", [dict(zip(columns, row)) for row in numbered]
    )


def from_epoch_millis(millis: float) -> datetime:
    """Convert epoch milliseconds to a naive datetime."""
    return datetime(1970, 1, 1) + timedelta(milliseconds=millis)


def event_id(millis: int, counter: int = 0, publisher: str = "000A") -> str:
    """Build a well-formed event ID."""
    return f"{millis:012X}-{counter:04X}-{publisher}-{'0' * 12}"


def make_delivery(
    delivery_id: int, hlc_id: str | None, at: int = 0, **overrides
) -> dict:
    """Build a queue delivery row. ``at`` is the delivery time in epoch milliseconds."""
    defaults = {
        "broker": "mq",
        "channel": "live",
        "delivered_at": from_epoch_millis(at),
    }
    return {"delivery_id": delivery_id, "hlc_id": hlc_id, **defaults, **overrides}
