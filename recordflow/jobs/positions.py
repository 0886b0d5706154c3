"""Load published position files into a typed table with resolved securities and row-level lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.ingest import Ingestion
from recordflow.jobs.published import get_published_files, read_published
from recordflow.operators.keyed import get_latest_versions, semi_join
from recordflow.operators.lookups import with_market
from recordflow.operators.positions import with_trade_join_key, parse_positions
from recordflow.sources.tables import UpsertTable
from recordflow.sources.workspace import scratch_scope


class PositionsTable:
    """Stores positions per published object, so reloading a file replaces its rows.

    Each object also has a marker row with a null ``row_no``, so even one without positions replaces its previous load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _filter_latest_loads)

    def load(
        self,
        ingestion: Ingestion,
        ledger: DataFrame,
        trading_lines: DataFrame,
        source_name: str = "positions",
    ) -> None:
        """Load the source's published files listed in ``ledger``, resolving listings against ``trading_lines``.

        Unknown or ambiguous listings get a null entity and market.
        """
        with scratch_scope(ingestion.spark):
            published_files = get_published_files(ledger, source_name)
            positions = parse_positions(
                read_published(ingestion, published_files, source_name)
            )
            resolved = with_market(
                with_trade_join_key(positions), trading_lines
            ).select(*positions.columns, "entity_id", "market_code")
            lineage = published_files.select(
                "file_id", "source_name", "file_name", "object_key", "business_date"
            )
            self._table.upsert(
                resolved.join(lineage, "file_id").unionByName(
                    lineage, allowMissingColumns=True
                )
            )

    def not_loaded(self, ledger: DataFrame) -> DataFrame:
        """Return the ``ledger`` rows whose object has not been loaded or was loaded from an older file."""
        if not self._table.exists():
            return ledger
        loaded = (
            self._table.read()
            .filter("row_no IS NULL")
            .select("object_key", F.col("file_id").alias("loaded_id"))
        )
        joined = ledger.join(loaded, "object_key", "left")
        return joined.filter("loaded_id IS NULL OR file_id > loaded_id").drop(
            "loaded_id"
        )

    def read(self) -> DataFrame:
        """Return the positions from the latest load of each object."""
        return self._table.read().filter("row_no IS NOT NULL")


def _filter_latest_loads(rows: DataFrame) -> DataFrame:
    return semi_join(
        rows,
        get_latest_versions(rows.filter("row_no IS NULL"), ["object_key"], "commit"),
    )
