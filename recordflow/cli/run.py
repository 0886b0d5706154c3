"""Job context: the Spark session, the configuration, and access to the configured tables and stores."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from recordflow.config import Config, ConfigError, required
from recordflow.jobs.ingest import Ingestion
from recordflow.jobs.reference_store import ReferenceStore


@dataclass(frozen=True)
class Run:
    """Context for a single job run. ``ctx["name"]`` returns a required setting."""

    spark: SparkSession
    config: Config

    def __getitem__(self, key: str) -> Any:
        return required(self.config, key)

    def optional(self, *keys: str) -> dict[str, Any]:
        """Return the settings in ``keys`` that are present, for use as keyword arguments."""
        return {key: self.config[key] for key in keys if key in self.config}

    def parsed(self, key: str, parse: Callable[[str], Any]) -> Any:
        """Parse a required setting that JSON can only represent as a string, such as a date."""
        raw_value = self[key]
        try:
            return parse(raw_value)
        except (TypeError, ValueError) as error:
            raise ConfigError(f"Can't read the setting '{key}': {error}") from error

    def table(self, key: str = "input") -> DataFrame:
        """Read the Parquet table at the path configured under ``key``."""
        return self.spark.read.parquet(self[key])

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as Parquet to the ``output`` path, which must not exist yet."""
        df.write.parquet(self["output"])

    def ingestion(self) -> Ingestion:
        """Build an ``Ingestion`` from the ``sources``, ``root`` and ``store`` settings."""
        return Ingestion.from_config(self.spark, self.config)

    def reference_data(self) -> ReferenceStore:
        """Return the reference store at the ``reference_data`` path."""
        return ReferenceStore(self.spark, self["reference_data"])
