"""Apply a batch function to each micro-batch of a stream with exactly-once semantics."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordflow.sources.hadoop import HadoopPath
from recordflow.sources.workspace import scratch_scope

logger = logging.getLogger(__name__)


def create_stream_writer(
    stream: DataFrame, checkpoint: str, catch_up: bool
) -> DataStreamWriter:
    """Create a writer that resumes from ``checkpoint``. With ``catch_up``, it stops after processing available data."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if catch_up else writer


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    catch_up: bool,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and a label for its table writes.

    Spark replays an incomplete batch after a restart. The label stays the same, so tables skip committed writes.
    """
    stream_id = _get_or_create_stream_id(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, f"{stream_id}.{batch_id}")
        logger.info("Finished batch %d of the stream at %s", batch_id, checkpoint)

    return (
        create_stream_writer(stream, checkpoint, catch_up)
        .foreachBatch(process_batch)
        .start()
    )


def _get_or_create_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return an ID persisted in the checkpoint, which keeps labels unique when a new checkpoint resets batch IDs."""
    id_file = HadoopPath(spark, f"{checkpoint}/stream-id")
    if not id_file.exists():
        id_file.write_text(uuid.uuid4().hex)
    return id_file.read_text()
