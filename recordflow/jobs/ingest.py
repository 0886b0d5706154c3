"""Ingest pending inbox files: validate them, publish their clean rows and archive the originals.

Files are processed in numbered batches, each with the same steps:

1. Claim each source's oldest pending files, and move them from the inboxes to ``_received/<batch>``.
2. Validate file framing and rows, and write clean CSVs, error TSVs and reject reports.
3. Publish the clean CSVs, and record each file's disposition in the ledger.
4. Archive each original under its disposition, and mark the batch as done.

Moving a file guarantees that it is claimed exactly once. All later steps are idempotent, so a run starts by resuming
any interrupted batch. Received files are retained. Only one process may ingest under a root at a time, and senders must
deliver files to the inbox atomically, for example by renaming them.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import Config, ConfigError, required
from recordflow.functions.patterns import check_regex
from recordflow.jobs.feed_outputs import (
    FeedOutputWriter,
    build_reject_report,
    build_output_basename,
)
from recordflow.jobs.receiving import (
    FILE_COLUMNS,
    FILE_SCHEMA,
    Batch,
    iter_pending_batches,
)
from recordflow.operators.framing import judge_frames, extract_data_rows
from recordflow.operators.keyed import last_per_key
from recordflow.operators.row_checks import check_rows
from recordflow.sources.feeds import (
    FOLDER_KINDS,
    FeedSource,
    object_key,
    source_setting_column,
)
from recordflow.sources.files import (
    map_files,
    make_folder,
    move_file,
    run,
    get_file_size,
    write_file,
)
from recordflow.sources.hadoop import HadoopPath
from recordflow.sources.inbox import list_inboxes
from recordflow.sources.named_files import gzip_files
from recordflow.sources.object_store import ObjectStore
from recordflow.sources.tables import UpsertTable
from recordflow.sources.text_files import read_non_blank_lines, split_into_chunks
from recordflow.sources.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

DEFAULT_MAX_FILES = 100_000

_LEDGER_SCHEMA = f"""
    {FILE_SCHEMA}, batch bigint, stored_as string, byte_count bigint, business_date date, reasons string,
    clean_rows bigint, invalid_rows bigint, disposition string, object_key string, upload_attempts int,
    upload_error string"""

# Ledger columns populated by file-level validation.
_VALIDATION_RESULT_COLUMNS = (
    *FILE_COLUMNS,
    "batch",
    "stored_as",
    "byte_count",
    "business_date",
    "reasons",
)


class Ingestion:
    """Ingests the feeds of ``sources`` under ``root`` and publishes to ``store``.

    ``max_files`` is the default per-source file limit for a batch, so one source's backlog cannot starve the others.
    The root and the source inboxes must share a file system. The other directories and the store may be anywhere.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[FeedSource],
        root: str,
        store: ObjectStore,
        max_files: int = DEFAULT_MAX_FILES,
    ):
        if not sources or len({source.source_name for source in sources}) < len(
            sources
        ):
            raise ConfigError(
                "There must be at least one source, and each must have a name of its own"
            )
        for pattern in {
            rule.cell_pattern for source in sources for rule in source.column_rules
        } - {None}:
            check_regex(pattern)
        self.spark = spark
        self.root = HadoopPath(spark, root).qualified()
        self.sources = [self._completed(source, max_files) for source in sources]
        self.store = store
        self.inboxes = {source.source_name: source.inbox for source in self.sources}
        self.outputs = FeedOutputWriter(self.sources, self.root)
        get_latest_entries = partial(last_per_key, key=["file_id"], order=["commit"])
        self._ledger = UpsertTable(spark, f"{self.root}/_ledger", get_latest_entries)

    @classmethod
    def from_config(cls, spark: SparkSession, config: Config) -> "Ingestion":
        """Create an instance from the ``sources``, ``root``, ``store`` and optional ``max_files`` settings."""
        sources = [
            FeedSource.from_config(source) for source in required(config, "sources")
        ]
        store = ObjectStore(HadoopPath(spark, required(config, "store")).qualified())
        return cls(
            spark,
            sources,
            required(config, "root"),
            store,
            config.get("max_files", DEFAULT_MAX_FILES),
        )

    def run_backlog(self) -> DataFrame:
        """Ingest all pending files, oldest first, and return the ledger."""
        self.prepare()
        self.drain()
        return self.ledger()

    def prepare(self) -> None:
        """Create missing directories and resume any interrupted batch."""
        for source in self.sources:
            for kind in FOLDER_KINDS:
                make_folder(source.folder(self.root, kind))
        self._finish_latest_batch()

    def waiting(self) -> DataFrame:
        """List the inbox files currently eligible for ingestion."""
        return list_inboxes(self.spark, self.sources)

    def drain(self, until: Callable[[], bool] = lambda: False) -> None:
        """Ingest pending files in batches, stopping before the next batch once ``until`` returns true."""
        with scratch_scope(self.spark):
            batches = iter_pending_batches(self.spark, self.sources)
            while not until() and (pending_files := next(batches, None)) is not None:
                self.ingest(pending_files)

    def ingest(self, pending_files: DataFrame) -> None:
        """Ingest ``pending_files`` as a single batch."""
        batch = self._finish_latest_batch().next()
        logger.info("Ingesting %s", batch.label)
        batch.claim(pending_files)
        self._complete(batch)

    def retry_failed(self) -> DataFrame:
        """Retry failed clean CSV uploads, move the archives of those that succeed, and return the ledger.

        Failed files that have since been redelivered are skipped, so already published objects are not overwritten.
        """
        self.prepare()
        with scratch_scope(self.spark):
            valid_files = (
                self.ledger()
                .filter("disposition != 'rejected'")
                .withColumn("object_key", object_key(self.sources))
            )
            latest_files = last_per_key(
                valid_files, ["source_name", "file_name", "object_key"], ["file_id"]
            )
            failed_files = materialize(
                latest_files.filter("disposition = 'failed'").drop("upload_error")
            )
            if not failed_files.isEmpty():
                self._ledger.upsert(self._publish(failed_files))
        self._refile_retried()
        return self.ledger()

    def ledger(self) -> DataFrame:
        """Return one row per ingested file, with a ``disposition`` of accepted, rejected or failed (upload error)."""
        return (
            self._ledger.read()
            if self._ledger.exists()
            else self.spark.createDataFrame([], _LEDGER_SCHEMA)
        )

    def _completed(self, source: FeedSource, max_files: int) -> FeedSource:
        """Resolve the source's file limit and qualify its paths, since tasks don't know the default file system."""
        file_limit = max_files if source.max_files is None else source.max_files
        if not 0 < file_limit < 2**31:
            raise ConfigError("The setting 'max_files' must be a positive number")
        paths = {
            kind: HadoopPath(self.spark, source.folder(self.root, kind)).qualified()
            for kind in FOLDER_KINDS
        }
        return replace(source, max_files=file_limit, **paths)

    def _finish_latest_batch(self) -> Batch:
        batch = Batch.latest(self.spark, f"{self.root}/_received")
        if batch.was_interrupted():
            logger.warning("Finishing the interrupted %s", batch.label)
            self._complete(batch)
        return batch

    def _complete(self, batch: Batch) -> None:
        if not self._ledger.has(batch.label):
            with scratch_scope(self.spark):
                self._ledger.upsert(self._publish(self._validate(batch)), batch.label)
        originals = self._ledger.added_by(batch.label).select(
            F.concat(F.lit(f"{batch.files_folder}/"), "file_id").alias("original"),
            "byte_count",
            self.outputs.archive_path(F.col("disposition")).alias("path"),
        )
        gzip_files(originals)
        batch.mark_done()

    def _validate(self, batch: Batch) -> DataFrame:
        """Receive and validate a batch's files and write their rows. Each file is read twice; no lines are shuffled.

        Returns per-file validation results with row counts, plus a ``report`` for each rejected file.
        """
        chunks = materialize(
            judge_frames(split_into_chunks(batch.receive(self.inboxes)), self.sources)
        )
        metadata = {
            "batch": F.lit(batch.number).cast("bigint"),
            "stored_as": build_output_basename(F.col("content_digest")),
        }
        file_results = chunks.filter("stretch = 0").withColumns(metadata)
        rows = extract_data_rows(
            read_non_blank_lines(chunks.filter("accepted"), "source_name", "file_size")
        )
        file_summaries = file_results.select(
            *_VALIDATION_RESULT_COLUMNS, "accepted", "data_rows"
        )
        write_results = self.outputs.write_rows(
            file_summaries, check_rows(rows, self.sources), gathered=True
        )
        count_exprs = (
            "line_count AS clean_rows",
            "data_rows - line_count AS invalid_rows",
        )
        accepted = write_results.filter("kind = 'clean'").selectExpr(
            *_VALIDATION_RESULT_COLUMNS, *count_exprs
        )
        rejected = file_results.filter("NOT accepted").select(
            *_VALIDATION_RESULT_COLUMNS, build_reject_report().alias("report")
        )
        files = accepted.unionByName(rejected, allowMissingColumns=True).withColumn(
            "upload_attempts", F.lit(0)
        )
        return files.fillna(0, ["clean_rows", "invalid_rows"])

    def _publish(self, file_results: DataFrame) -> DataFrame:
        """Return the files' ledger rows. Evaluating them uploads the clean CSVs and writes the reject reports."""
        is_accepted = F.col("reasons") == ""
        is_uploaded = F.isnull("upload_error")
        attempts = F.col("upload_attempts")
        upload_columns = {
            "path": self.outputs.output_path(
                F.when(is_accepted, "clean").otherwise("reject")
            ),
            "object_key": object_key(self.sources),
            "tagging": source_setting_column(
                self.sources, lambda source: source.tagging, "boolean"
            ),
        }
        upload = partial(_upload_file, self.store)
        return map_files(
            file_results.withColumns(upload_columns),
            "file_id",
            upload,
            "upload_error string",
        ).select(
            *_VALIDATION_RESULT_COLUMNS,
            "clean_rows",
            "invalid_rows",
            F.when(~is_accepted, "rejected")
            .when(is_uploaded, "accepted")
            .otherwise("failed")
            .alias("disposition"),
            F.when(is_accepted & is_uploaded, F.col("object_key")).alias("object_key"),
            F.when(is_accepted, attempts + 1).otherwise(0).alias("upload_attempts"),
            "upload_error",
        )

    def _refile_retried(self) -> None:
        """Move archives of successful retries out of ``failed``. Using the ledger also covers interrupted retries."""
        retried_files = self.ledger().filter(
            "upload_attempts > 1 AND disposition != 'failed'"
        )
        moves = retried_files.select(
            self.outputs.archive_path(F.lit("failed")).alias("old"),
            self.outputs.archive_path(F.col("disposition")).alias("new"),
        )
        run(map_files(moves, "old", _move_archive))


def _upload_file(store: ObjectStore, file: dict) -> dict | None:
    if file["reasons"]:
        return write_file(file["path"], file["report"].encode())
    tags = (
        {"outType": "clean", "source": file["source_name"]} if file["tagging"] else {}
    )
    try:
        store.put(file["path"], file["object_key"], tags)
    except OSError as error:
        logger.warning(
            "The upload of %s from %s failed: %s",
            file["file_name"],
            file["source_name"],
            error,
        )
        return {"upload_error": f"{type(error).__name__}: {error}"}
    return None


def _move_archive(archive: dict) -> None:
    if get_file_size(archive["old"]) is not None:
        move_file(archive["old"], archive["new"])
