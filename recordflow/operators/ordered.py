"""Skew-resistant row numbering and running aggregates.

A standard window sends each group to a single task, which fails when the data is skewed towards one file, sheet,
publisher or broker. These operators split each group into *chunks* of bounded size, process the chunks in parallel,
and carry only one summary row from each chunk to the next.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.numbers import div
from recordflow.sources.workspace import materialize

STRETCH_ROWS = 8192

# monotonically_increasing_id() stores the per-partition row index in the lower 33 bits and the partition ID above them.
_ROW_BITS = 33


class RunningAggregate(NamedTuple):
    """A running ``sum``, ``max`` or ``last`` of a value, ignoring nulls.

    With ``earlier_only``, the current row is excluded, so the first row of each group gets null.
    """

    kind: Literal["sum", "max", "last"]
    value: Column
    earlier_only: bool = False

    def in_order(self, column: str) -> Column:
        """Return the aggregate expression for an ordered window."""
        if self.kind == "last":
            return F.last(column, ignorenulls=True)
        return F.sum(column) if self.kind == "sum" else F.max(column)

    def in_any_order(self, column: str, position: Column) -> Column:
        """Return the equivalent aggregate expression for unsorted rows."""
        if self.kind == "last":
            return F.max_by(column, F.when(F.isnotnull(column), position))
        return self.in_order(column)


def get_chunk_index(position: Column) -> Column:
    """Return the index of the chunk that contains an integer position."""
    return div(position, STRETCH_ROWS)


def get_chunk_positions(chunk_index: Column, max_position: Column) -> Column:
    """Return an array of all positions in a chunk, capped at ``max_position``."""
    start = chunk_index * STRETCH_ROWS
    return F.sequence(start, F.least(start + (STRETCH_ROWS - 1), max_position))


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive 1-based row numbers, sorted by the ``order`` columns with nulls first.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding partitions.
    The partitions are materialized before counting because Spark would sample different range boundaries on
    recomputation. Only the row counts are collected to the driver, one per shuffle partition.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS)
    row_index = F.col(output_col) % (1 << _ROW_BITS)
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))), initial=1
        )
    )
    return indexed_df.withColumn(
        output_col, F.get(F.lit(offsets), partition_id) + row_index
    )


def with_running_aggregates(
    df: DataFrame,
    group_col: str,
    position_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add or replace a column for each running aggregate, partitioned by ``group_col`` and ordered by ``position_col``.

    ``position_col`` must be a non-null integer that is unique within its group, which bounds the chunk size. For any
    other ordering, apply ``with_global_row_number`` first. ``df`` is evaluated more than once, so it should be cheap
    to compute.
    """
    input_exprs = {name: agg.value for name, agg in aggregates.items()}
    chunked_df = df.withColumns(
        {"_stretch": get_chunk_index(F.col(position_col)), **input_exprs}
    )
    chunked_df = chunked_df.unionByName(
        _aggregate_preceding_chunks(chunked_df, group_col, position_col, aggregates),
        allowMissingColumns=True,
    )

    # A carry-over row has a null position, so it sorts first in the chunk it seeds. It is filtered out afterwards.
    chunk_window = Window.partitionBy(group_col, "_stretch").orderBy(
        F.asc_nulls_first(position_col)
    )
    inclusive_window, exclusive_window = (
        chunk_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, -1)
    )
    running_exprs = {
        name: agg.in_order(name).over(
            exclusive_window if agg.earlier_only else inclusive_window
        )
        for name, agg in aggregates.items()
    }
    return (
        chunked_df.withColumns(running_exprs)
        .filter(F.isnotnull(position_col))
        .drop("_stretch")
    )


def _aggregate_preceding_chunks(
    chunked_df: DataFrame,
    group_col: str,
    position_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return a carry-over row for each chunk except a group's first, aggregating all preceding chunks."""
    position = F.col(position_col)
    summary_df = chunked_df.groupBy(group_col, "_stretch").agg(
        *(
            agg.in_any_order(name, position).alias(name)
            for name, agg in aggregates.items()
        )
    )
    group_window = Window.partitionBy(group_col).orderBy("_stretch")
    running_exprs = {
        name: agg.in_order(name).over(group_window) for name, agg in aggregates.items()
    }
    return summary_df.withColumns(
        {**running_exprs, "_stretch": F.lead("_stretch").over(group_window)}
    ).filter("_stretch IS NOT NULL")
