"""Persist the field catalog as a table."""

from pyspark.sql import DataFrame

from recordflow.operators.catalog import field_catalog
from recordflow.sources.tables import Table


def write_catalog(mappings: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the field catalog of ``mappings``, skipping unparseable documents."""
    table = Table(mappings.sparkSession, path)
    table.replace(field_catalog(mappings))
    return table.read()
