"""Config-driven jobs that filter a table by run mode, apply processors and persist the result."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import Config, required
from recordflow.operators.audit import audit_mapping
from recordflow.operators.cutoffs import RunMode
from recordflow.operators.keyed import last_per_key
from recordflow.operators.mapping import Mapper
from recordflow.sources.tables import Table, UpsertTable
from recordflow.sources.workspace import write_parquet

Processor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ProcessorChain:
    """Applies a run mode and then a sequence of processors, passing each step's output to the next."""

    mode: RunMode
    processors: tuple[Processor, ...]

    @classmethod
    def from_config(cls, config: Config) -> "ProcessorChain":
        """Create a chain from ``mode``, ``criteria`` and ``processors`` (mapper configs or DataFrame callables)."""
        processors = (
            spec if callable(spec) else Mapper.from_config(spec)
            for spec in required(config, "processors")
        )
        return cls(RunMode.from_config(config), tuple(processors))

    @property
    def names(self) -> list[str]:
        """The processors' names, in order."""
        return [
            getattr(step, "name", getattr(step, "__name__", type(step).__name__))
            for step in self.processors
        ]

    def __call__(self, df: DataFrame) -> DataFrame:
        for step in (self.mode, *self.processors):
            df = df.transform(step)
        return df


def extract(df: DataFrame, config: Config, output_path: str) -> DataFrame:
    """Filter ``df`` by the configured run mode and write the result, with all columns, to a new directory."""
    return write_parquet(RunMode.from_config(config)(df), output_path)


def map_records(df: DataFrame, config: Config, output_path: str) -> DataFrame:
    """Apply the configured mapper to ``df`` and write the result to a new directory."""
    return write_parquet(Mapper.from_config(config)(df), output_path)


def run_chain(df: DataFrame, config: Config, output_path: str) -> DataFrame:
    """Apply the configured ``ProcessorChain`` to ``df`` and write the result to a new directory."""
    return write_parquet(ProcessorChain.from_config(config)(df), output_path)


def log_mapping_audit(
    df: DataFrame, config: Config, log_path: str, run_id: str
) -> DataFrame:
    """Append the mapping audit of ``df`` to the log table, once per ``run_id``, and return that run's entries."""
    audit_log = Table(df.sparkSession, log_path)
    audit_log.append(
        audit_mapping(df, Mapper.from_config(config)).withColumn(
            "run_id", F.lit(run_id)
        ),
        run_id,
    )
    return audit_log.added_by(run_id)


class LatestRecordsTable:
    """Stores the latest mapped record per ``key`` across runs that may overlap.

    Records are ordered by the ``version`` columns rather than by run order, so an older record never overwrites a newer
    one and reruns are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], version: Sequence[str]
    ):
        self._key = list(key)
        self._version = list(version)
        self._newest = partial(last_per_key, key=key, order=version)
        self.table = UpsertTable(spark, path, self._newest)

    def merge(self, df: DataFrame, config: Config) -> DataFrame:
        """Apply the configured chain to ``df`` and upsert the result.

        Returns the whole table with the ``outcome`` of this run for each key: inserted, updated or unchanged.
        """
        before = self.table.read() if self.table.exists() else None
        self.table.upsert(self._newest(ProcessorChain.from_config(config)(df)))
        after = self.table.read()
        if before is None:
            return after.withColumn("outcome", F.lit("inserted"))
        version = F.struct(*self._version)
        outcome = (
            F.when(F.col("_stored").isNull(), "inserted")
            .when(F.col("_stored") == version, "unchanged")
            .otherwise("updated")
        )
        previous_versions = before.select(*self._key, version.alias("_stored"))
        return (
            after.join(previous_versions, self._key, "left")
            .withColumn("outcome", outcome)
            .drop("_stored")
        )
