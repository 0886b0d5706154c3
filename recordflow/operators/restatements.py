"""Build the reference data change history by diffing each entity's consecutive sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.columns import concat_matching_names
from recordflow.operators.keyed import last_per_key
from recordflow.operators.ordered import RunningAggregate, with_running_aggregates
from recordflow.operators.sheets import HIERARCHY_COLUMNS, get_all_line_versions
from recordflow.sources.workspace import materialize

_LINE_KEY = ["entity_id", "line_id"]
_DETAIL_COLUMNS = [column for column in HIERARCHY_COLUMNS if column not in _LINE_KEY]


def build_line_history(sheets_df: DataFrame) -> DataFrame:
    """Return the trading lines that each sheet added, removed or changed since the entity's ``previous_sheet_id``.

    ``changed_columns`` lists the columns that differ in a changed line. An entity's first sheet produces no rows.
    """
    lines_df = last_per_key(
        get_all_line_versions(sheets_df), [*_LINE_KEY, "sheet_id"], ["row_no"]
    )
    lines_df = materialize(
        lines_df.select(*_LINE_KEY, "sheet_id", F.struct(*_DETAIL_COLUMNS).alias("new"))
    )
    restatements_df = materialize(_find_restatements(lines_df))
    after_df = lines_df.join(restatements_df, ["entity_id", "sheet_id"])
    previous_lines_df = lines_df.withColumnsRenamed(
        {"sheet_id": "previous_sheet_id", "new": "old"}
    )
    before_df = previous_lines_df.join(
        restatements_df, ["entity_id", "previous_sheet_id"]
    )

    join_keys = [*_LINE_KEY, "sheet_id", "previous_sheet_id"]
    old = F.col("old")
    new = F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_columns = concat_matching_names(
        {column: ~old[column].eqNullSafe(new[column]) for column in _DETAIL_COLUMNS}
    )
    changes_df = after_df.join(before_df, join_keys, "full").filter(
        ~old.eqNullSafe(new)
    )
    changed_columns = F.when(change_kind == "changed", diff_columns)
    return changes_df.select(
        *join_keys,
        change_kind.alias("change_kind"),
        changed_columns.alias("changed_columns")
    )


def _find_restatements(lines_df: DataFrame) -> DataFrame:
    """Pair each of an entity's sheets with its ``previous_sheet_id``, excluding the entity's first sheet."""
    entity_sheets_df = materialize(lines_df.select("entity_id", "sheet_id").distinct())
    aggregates = {
        "previous_sheet_id": RunningAggregate(
            "last", F.col("sheet_id"), earlier_only=True
        )
    }
    return with_running_aggregates(
        entity_sheets_df, "entity_id", "sheet_id", aggregates
    ).filter("previous_sheet_id IS NOT NULL")
