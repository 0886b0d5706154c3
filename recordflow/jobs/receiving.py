"""Exactly-once file ingestion from inboxes, in numbered batches that can be resumed after an interruption."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.numbers import div
from recordflow.sources.feeds import FeedSource, source_setting_column
from recordflow.sources.files import (
    map_files,
    make_folder,
    modified_at,
    move_file,
    get_file_size,
)
from recordflow.sources.hadoop import HadoopPath, find_last_path_number
from recordflow.sources.inbox import list_inboxes
from recordflow.sources.workspace import materialize

FILE_COLUMNS = ("file_id", "source_name", "file_name", "modified_at")
FILE_SCHEMA = (
    "file_id bigint, source_name string, file_name string, modified_at timestamp_ntz"
)

# A file ID holds the batch number in its high bits and the file's index within the batch in this many low bits.
_FILE_INDEX_BITS = 32

# Some object stores report modification times in whole seconds for a single file, but more precisely in a listing.
_TIME_PRECISION = timedelta(seconds=1)


def iter_pending_batches(
    spark: SparkSession, sources: Sequence[FeedSource]
) -> Iterator[DataFrame]:
    """Yield batches of pending files, each with the oldest ``max_files`` per source, until no listed files remain.

    A backlog is listed once and materialized. Between batches, only sources with no batches left are listed again, so
    their new files aren't blocked by another source's backlog.
    """
    listings: list[tuple[DataFrame, int]] = []
    last_batch_by_source: dict[str, int] = {}
    for batch_idx in count():
        if idle := [
            source
            for source in sources
            if last_batch_by_source.get(source.source_name, -1) < batch_idx
        ]:
            if batch_idx and len(idle) == len(sources):
                return
            batch_col = batch_idx + div(
                F.col("files_ahead"),
                source_setting_column(idle, lambda source: source.max_files, "bigint"),
            )
            listing_df = materialize(
                list_inboxes(spark, idle).withColumn("turn", batch_col)
            )
            new_last_batches = dict(
                listing_df.groupBy("source_name").max("turn").collect()
            )
            last_batch_by_source |= new_last_batches
            listings.append((listing_df, max(new_last_batches.values(), default=-1)))
        if not (
            listings := [
                (df, last_batch)
                for df, last_batch in listings
                if last_batch >= batch_idx
            ]
        ):
            return
        yield reduce(DataFrame.union, (df for df, _ in listings)).filter(
            F.col("turn") == batch_idx
        )


@dataclass(frozen=True)
class Batch:
    """A numbered folder under ``root`` holding a batch's claim manifest, received files and completion marker.

    The manifest is written before any file is moved, so a later run can resume an interrupted batch.
    """

    spark: SparkSession
    root: str
    number: int

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Batch":
        """Return the highest-numbered batch, or an empty batch 0 if none exists."""
        return cls(
            spark,
            root,
            find_last_path_number(
                lambda number: HadoopPath(spark, f"{root}/{number:010d}")
            ),
        )

    def next(self) -> "Batch":
        """Return the batch that follows this one."""
        return replace(self, number=self.number + 1)

    @property
    def label(self) -> str:
        """The batch identifier used in tables and logs."""
        return f"batch-{self.number}"

    @property
    def files_folder(self) -> str:
        """The folder containing the received files, each named by its ``file_id``."""
        return self._path("files")

    def claim(self, pending_df: DataFrame) -> None:
        """Write the pending files to this batch's manifest, assigning file IDs oldest first."""
        sorted_df = pending_df.coalesce(1).sortWithinPartitions(
            "modified_at", "file_name", "source_name"
        )
        file_id = F.monotonically_increasing_id() + (self.number << _FILE_INDEX_BITS)
        sorted_df.withColumn("file_id", file_id).select(*FILE_COLUMNS).write.parquet(
            self._path("claim")
        )

    def receive(self, inboxes: Mapping[str, str]) -> DataFrame:
        """Move the claimed files out of their inboxes and return them with their new ``path`` and ``byte_count``.

        Files removed since the listing are skipped. Files that were replaced are deferred to a later batch.
        """
        folder = self.files_folder

        def receive_file(file: dict) -> dict:
            source = f"{inboxes[file['source_name']]}/{file['file_name']}"
            target = f"{folder}/{file['file_id']}"
            mtime = modified_at(source)
            is_unchanged = (
                mtime is not None and abs(mtime - file["modified_at"]) < _TIME_PRECISION
            )
            # If the target exists, any inbox file with the same name is new and belongs to a later batch.
            if is_unchanged and get_file_size(target) is None:
                with suppress(FileNotFoundError):
                    move_file(source, target)
            return {"path": target, "byte_count": get_file_size(target)}

        make_folder(folder)
        claimed_df = self.spark.read.schema(FILE_SCHEMA).parquet(self._path("claim"))
        return map_files(
            claimed_df, "file_id", receive_file, "path string, byte_count bigint"
        ).filter("byte_count IS NOT NULL")

    def mark_done(self) -> None:
        """Write the batch's completion marker."""
        HadoopPath(self.spark, self._path("_DONE")).write_text("")

    def was_interrupted(self) -> bool:
        """Return whether the batch has a committed manifest but no completion marker."""
        claimed, done = (
            HadoopPath(self.spark, self._path(name)).exists()
            for name in ("claim/_SUCCESS", "_DONE")
        )
        return claimed and not done

    def _path(self, name: str) -> str:
        return f"{self.root}/{self.number:010d}/{name}"
