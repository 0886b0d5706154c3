"""Reference data storage: trading lines, canonical records and reverse pointers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.exports import to_hash_rows, to_json_documents
from recordflow.operators.lookups import with_entity
from recordflow.operators.records import build_full_records, reverse_pointers
from recordflow.operators.sheets import current_lines, without_superseded
from recordflow.sources.hadoop import HadoopPath
from recordflow.sources.tables import UpsertTable
from recordflow.sources.workspace import scratch_scope, write_parquet


class ReferenceStore:
    """Tables that are rebuilt together. Each build has a numbered folder and is committed by a single marker file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def build(self, sheets: DataFrame) -> None:
        """Rebuild the store from ``sheets``. Readers see the previous build until the new one is committed."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        with scratch_scope(self._spark):
            lines = write_parquet(current_lines(sheets), f"{folder}/lines")
        records = write_parquet(build_full_records(lines), f"{folder}/records")
        pointers = write_parquet(reverse_pointers(lines), f"{folder}/pointers")
        _build_security_lookup(records, pointers).write.parquet(f"{folder}/securities")
        HadoopPath(self._spark, f"{folder}/_DONE").write_text("")

    def lines(self) -> DataFrame:
        """Return the current trading lines."""
        return self._table("lines")

    def records(self) -> DataFrame:
        """Return one record per entity, with its ID lists and a listing map per scheme."""
        return self._table("records")

    def pointers(self) -> DataFrame:
        """Return the reverse pointers for both alternate ID schemes."""
        return self._table("pointers")

    def enrich(self, trades: DataFrame) -> DataFrame:
        """Add ``status``, ``entity_id``, ``isin`` and ``cusip`` to trades of any ID scheme, in a single join."""
        return with_entity(trades, self._table("securities"), details=["isin", "cusip"])

    def unused_folders(self) -> list[str]:
        """Return the superseded build folders, which a retention policy may remove once their readers finish."""
        current = self._current()
        return [self._folder(number) for number in self._numbers() if number < current]

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder(self._current())}/{name}")

    def _folder(self, number: int) -> str:
        return f"{self._path}/{number:010d}"

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in HadoopPath(self._spark, self._path).children()
            if name.isdigit()
        ]

    def _current(self) -> int:
        for number in reversed(self._numbers()):
            if HadoopPath(self._spark, f"{self._folder(number)}/_DONE").exists():
                return number
        raise FileNotFoundError(f"No finished build in {self._path}")


def _build_security_lookup(records: DataFrame, pointers: DataFrame) -> DataFrame:
    """Map IDs of every scheme to their enrichment columns, so records and pointers aren't joined per trade batch."""
    codes = records.select("entity_id", "isin", "cusip")
    entity_lookup = codes.withColumns(
        {
            "scheme": F.lit("entity"),
            "alt_id": F.col("entity_id"),
            "entity_count": F.lit(1),
        }
    )
    return (
        pointers.join(codes, "entity_id", "left")
        .select(entity_lookup.columns)
        .union(entity_lookup)
    )


class TradingLinesTable(UpsertTable):
    """The current trading lines, updated incrementally from sheets instead of being rebuilt."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, without_superseded)

    def load(self, sheets: DataFrame) -> None:
        """Merge complete sheets, inserting, updating and deleting the lines of each entity they restate.

        The sheet number determines which lines are current, so loads are idempotent and order-independent.
        """
        self.upsert(current_lines(sheets))


def export_hashes(records: DataFrame, output: str) -> DataFrame:
    """Write full records as key, field and value rows to the new folder ``output``."""
    return write_parquet(to_hash_rows(records), output)


def export_json(records: DataFrame, output: str) -> DataFrame:
    """Write full records as JSON lines of ``entity_id`` and ``document`` to the new folder ``output``."""
    documents = to_json_documents(records)
    documents.write.json(output)
    return (
        records.sparkSession.read.schema(documents.schema)
        .option("mode", "FAILFAST")
        .json(output)
    )
