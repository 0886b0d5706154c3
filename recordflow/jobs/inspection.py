"""Read-only inspection of the actual contents of ingestion directories."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.jobs.ingest import Ingestion
from recordflow.operators.framing import classify_numbered_lines
from recordflow.operators.keyed import join_lookup
from recordflow.sources.feeds import source_setting_column
from recordflow.sources.files import FILE_STATS_SCHEMA, map_files, compute_file_stats
from recordflow.sources.text_files import read_lines

logger = logging.getLogger(__name__)


def log_dispositions(ledger: DataFrame) -> None:
    """Log file counts by disposition, at warning level if any failed uploads need a retry."""
    counts = dict(ledger.groupBy("disposition").count().collect())
    logger.log(
        logging.WARNING if "failed" in counts else logging.INFO,
        "Files ingested so far: %s",
        counts,
    )


def inspect_pending_files(ingestion: Ingestion, files: DataFrame) -> DataFrame:
    """Classify the lines of pending inbox files by role. The caller must assign each file a ``file_id``."""
    inbox = source_setting_column(
        ingestion.sources, lambda source: ingestion.inboxes[source.source_name]
    )
    return classify_numbered_lines(
        read_lines(
            files.withColumn("path", F.concat_ws("/", inbox, "file_name")), "file_size"
        )
    )


def with_source_batch_number(ledger: DataFrame) -> DataFrame:
    """Add ``batch_no``, a 1-based sequence number over the batches that contain files from the row's source."""
    join_keys = ["source_name", "batch"]
    batch_no = (
        F.row_number()
        .over(Window.partitionBy("source_name").orderBy("batch"))
        .cast("bigint")
    )
    return join_lookup(
        ledger,
        ledger.select(join_keys).distinct().withColumn("batch_no", batch_no),
        join_keys,
    )


def inspect_archives(ingestion: Ingestion) -> DataFrame:
    """Return the ledger with the line count, byte count and SHA-256 of each file's decompressed archive."""
    archives = ingestion.ledger().withColumn(
        "path", ingestion.outputs.archive_path(F.col("disposition"))
    )
    return map_files(
        archives.drop("byte_count"),
        "path",
        lambda file: compute_file_stats(file["path"], "gzip"),
        FILE_STATS_SCHEMA,
    )


def inspect_objects(ingestion: Ingestion) -> DataFrame:
    """Return ledger rows for published files with each stored object's line count, byte count, SHA-256 and ``tags``.

    ``published_rows`` is the line count excluding the header.
    """
    store = ingestion.store

    def inspect_object(file: dict) -> dict:
        key = file["object_key"]
        return {**compute_file_stats(store.path_of(key)), "tags": store.tags_of(key)}

    published_files = (
        ingestion.ledger().filter("disposition = 'accepted'").drop("byte_count")
    )
    stats = map_files(
        published_files,
        "file_id",
        inspect_object,
        f"{FILE_STATS_SCHEMA}, tags map<string, string>",
    )
    header_line_count = source_setting_column(
        ingestion.sources, lambda source: int(source.clean_header), "int"
    )
    return stats.withColumn("published_rows", F.col("line_count") - header_line_count)
