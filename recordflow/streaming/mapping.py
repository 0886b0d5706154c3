"""Apply a configured mapping to a stream of records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recordflow.config import Config
from recordflow.operators.mapping import Mapper
from recordflow.streaming.batches import create_stream_writer


def start_mapping(
    records: DataFrame,
    config: Config,
    output: str,
    checkpoint: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Start a query that applies the configured mapper and appends the results to the Parquet table ``output``."""
    return (
        create_stream_writer(Mapper.from_config(config)(records), checkpoint, catch_up)
        .format("parquet")
        .start(output)
    )
