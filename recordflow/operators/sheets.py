"""Derive the current trading lines from sparse instrument sheets.

A sheet lists a hierarchy: an entity (a security), its SEDOLs, their listings on markets, and each listing's trading
lines. A row with an entity ID starts a block, and within a block a blank cell inherits the value above it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import is_not_blank
from recordflow.operators.keyed import get_latest_versions, last_per_key, semi_join
from recordflow.operators.ordered import RunningAggregate, with_running_aggregates
from recordflow.sources.workspace import materialize

# The text columns of a sheet, from the top of the hierarchy down.
HIERARCHY_COLUMNS = (
    "entity_id",
    "isin",
    "cusip",
    "sedol",
    "alt_b",
    "alt_a",
    "alt_b_market",
    "market",
    "market_code",
    "market_id",
    "line_id",
    "currency",
)


def fill_down(sheets: DataFrame) -> DataFrame:
    """Forward-fill blank cells within each block. Blanks with no preceding value in the block become null.

    ``sheets`` requires ``sheet_id``, ``row_no`` and ``entity_id``. The other ``HIERARCHY_COLUMNS`` are optional.
    """
    columns = {
        name: F.col(name) for name in HIERARCHY_COLUMNS if name in sheets.columns
    }
    # Blanks on a block's first row are forward-filled as empty strings, so values can't leak from the previous block.
    empty = F.lit("")
    block_reset = F.when(is_not_blank(columns["entity_id"]), empty)
    fill_aggs = {
        name: RunningAggregate(
            "last", F.when(is_not_blank(col), col).otherwise(block_reset)
        )
        for name, col in columns.items()
    }
    filled = with_running_aggregates(sheets, "sheet_id", "row_no", fill_aggs)
    return filled.withColumns(
        {name: F.nullif(col, empty) for name, col in columns.items()}
    )


def get_all_line_versions(sheets: DataFrame) -> DataFrame:
    """Return all forward-filled rows that have an entity and a trading line, including superseded rows."""
    return fill_down(sheets).filter("entity_id IS NOT NULL AND line_id IS NOT NULL")


def without_superseded(lines: DataFrame) -> DataFrame:
    """Keep the last row per trading line from each entity's latest sheet, which is a full snapshot of the entity."""
    latest = last_per_key(lines, ["line_id", "entity_id"], ["sheet_id", "row_no"])
    return semi_join(latest, get_latest_versions(lines, ["entity_id"], "sheet_id"))


def current_lines(sheets: DataFrame) -> DataFrame:
    """Return the current row per entity and trading line. The forward fill is materialized so it runs only once."""
    return without_superseded(materialize(get_all_line_versions(sheets)))
