"""Incrementally update the reverse index as instrument sheets arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.keyed import last_per_key, join_lookup
from recordflow.operators.lookups import SCHEME_COLUMNS
from recordflow.operators.records import ALT_SCHEMES, explode_identifiers
from recordflow.operators.sheets import get_all_line_versions
from recordflow.sources.tables import DEFAULT_BUCKETS, KeyedTable, UpsertTable
from recordflow.sources.workspace import materialize
from recordflow.streaming.batches import start_foreach_batch

_ROW_KEY = ["sheet_id", "row_no"]
_POINTER_KEY = ["alt_id", "scheme"]
_POINTER_ENTITY_KEY = [*_POINTER_KEY, "entity_id"]
_POINTER_ENTITY_SHEET_KEY = [*_POINTER_ENTITY_KEY, "sheet_id"]


class LivePointers:
    """A reverse index of every alternate ID ever listed: active, ambiguous, or retired once no current line has it.

    The pointers affected by a batch are found through three tables, each read only by key: sheet rows by sheet,
    claims (each sheet's ID-to-entity mappings) by entity, and holdings (the entities linked to an ID) by alternate ID.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        def keep_latest(key: list[str]) -> partial:
            return partial(last_per_key, key=key, order=["commit"])

        self._sheets = KeyedTable(
            spark, f"{path}/sheets", keep_latest(_ROW_KEY), "sheet_id", buckets
        )
        self._claims = KeyedTable(
            spark,
            f"{path}/claims",
            keep_latest(_POINTER_ENTITY_SHEET_KEY),
            "entity_id",
            buckets,
        )
        self._holdings = KeyedTable(
            spark,
            f"{path}/holdings",
            keep_latest(_POINTER_ENTITY_KEY),
            "alt_id",
            buckets,
        )
        self._pointers = UpsertTable(
            spark, f"{path}/pointers", keep_latest(_POINTER_KEY)
        )

    def start(
        self, sheets: DataFrame, checkpoint: str, catch_up: bool = False
    ) -> StreamingQuery:
        """Start a query that updates the pointers. Sheets, and the parts of a sheet, may arrive out of order."""
        return start_foreach_batch(sheets, self.add, checkpoint, catch_up)

    def add(self, sheets: DataFrame, label: str) -> None:
        """Upsert sheet rows. A sheet that receives more rows is reprocessed, which may retract earlier claims."""
        if self._sheets.has(label):
            return
        incoming_df = materialize(
            sheets.select(*_ROW_KEY, "entity_id", "line_id", *ALT_SCHEMES)
        )
        existing_df = (
            materialize(self._sheets.fetch(incoming_df))
            if self._sheets.exists()
            else incoming_df.limit(0)
        )
        self._claims.upsert(
            _claims(existing_df, existing_df.union(incoming_df).distinct()), label
        )
        self._holdings.upsert(
            _holdings(materialize(self._claims.fetch(self._claims.added_by(label)))),
            label,
        )
        self._pointers.upsert(
            _pointers(self._holdings.fetch(self._holdings.added_by(label))), label
        )
        # Write the sheet rows last, so a replayed batch reads the same existing rows.
        self._sheets.upsert(incoming_df.distinct(), label)

    def read(self) -> DataFrame:
        """Return one row per ``scheme`` and ``alt_id``. Only active pointers have an ``entity_id``."""
        return self._pointers.read().filter("status IS NOT NULL")


def _claims(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each sheet's ID-to-entity mappings (claims) found in ``previous_df`` or ``current_df``.

    ``stated`` is true if a current row still contains the mapping, and ``stands`` if that is the sheet's last row for
    its line. The entity's own ID is included, so even a sheet without listings counts as a new version of the entity.
    """

    def extract_claims(lines: DataFrame, stated: bool, stands: bool) -> DataFrame:
        flags = {"stated": F.lit(stated), "stands": F.lit(stands)}
        return explode_identifiers(
            lines, SCHEME_COLUMNS, "entity_id", "sheet_id"
        ).withColumns(flags)

    lines = materialize(get_all_line_versions(current_df))
    last_rows = last_per_key(lines, ["line_id", "entity_id", "sheet_id"], ["row_no"])
    return (
        extract_claims(get_all_line_versions(previous_df), stated=False, stands=False)
        .union(extract_claims(lines, stated=True, stands=False))
        .union(extract_claims(last_rows, stated=True, stands=True))
        .groupBy(_POINTER_ENTITY_SHEET_KEY)
        .agg(F.bool_or("stated").alias("stated"), F.bool_or("stands").alias("stands"))
    )


def _holdings(claims: DataFrame) -> DataFrame:
    """Flag whether each entity-ID pair was ever ``listed``, and whether it is ``current`` in the entity's latest sheet."""
    latest_df = (
        claims.filter("stated")
        .groupBy("entity_id")
        .agg(F.max("sheet_id").alias("newest"))
    )
    is_current = F.col("stands") & (F.col("sheet_id") == F.col("newest"))
    grouped = (
        join_lookup(claims, latest_df, ["entity_id"])
        .filter(F.col("scheme").isin(*ALT_SCHEMES))
        .groupBy(_POINTER_ENTITY_KEY)
    )
    return grouped.agg(
        F.bool_or("stated").alias("listed"), F.bool_or(is_current).alias("current")
    )


def _pointers(holdings: DataFrame) -> DataFrame:
    """Resolve the status and entity of each ID. The status is null if all of the ID's claims were retracted."""
    entity_count = F.count_if("current")
    current_entity = F.max(F.when(F.col("current"), F.col("entity_id")))
    status = (
        F.when(entity_count == 1, "active")
        .when(entity_count > 1, "ambiguous")
        .when(F.bool_or("listed"), "retired")
    )
    entity_id = F.when(entity_count == 1, current_entity)
    return holdings.groupBy("scheme", "alt_id").agg(
        status.alias("status"), entity_id.alias("entity_id")
    )
