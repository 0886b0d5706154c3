"""Watch the inboxes and ingest files as they arrive."""

import threading
import time

from pyspark.sql import DataFrame

from recordflow.jobs.ingest import Ingestion


class InboxWatcher:
    """A streaming query that drains the backlog, oldest first, and then polls for new files every ``poll_seconds``.

    The stream's offset only counts polls. The inboxes act as queues and are listed by Spark tasks, so a burst of files
    is buffered there and ingested in bounded batches.
    """

    def __init__(self, ingestion: Ingestion, checkpoint: str, poll_seconds: float = 5):
        self._ingestion = ingestion
        self._working = threading.Lock()
        self._stopping = threading.Event()
        self._caught_up_to = -float("inf")
        ingestion.prepare()
        self.query = (
            ingestion.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
            .writeStream.option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{int(poll_seconds * 1000)} milliseconds")
            .foreachBatch(self._poll)
            .start()
        )

    def catch_up(self) -> None:
        """Block until the files currently in the inboxes have been ingested, or the query terminates."""
        now = time.monotonic()
        while self._caught_up_to < now and not self.query.awaitTermination(0.05):
            continue

    def stop(self) -> None:
        """Stop gracefully after finishing in-flight files. Remaining files stay in the inboxes for the next run."""
        self._stopping.set()
        with self._working:
            pass
        self.query.stop()

    def _poll(self, _batch_df: DataFrame, _batch_id: int) -> None:
        with self._working:
            start_time = time.monotonic()
            self._ingestion.drain(until=self._stopping.is_set)
            self._caught_up_to = start_time
