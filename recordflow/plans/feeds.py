"""Queries on feed files whose metadata and lines are already loaded into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.feed_outputs import FeedOutputWriter, build_output_basename
from recordflow.operators import framing
from recordflow.operators.row_checks import (
    check_rows,
    summarize_feed_quality,
    select_valid_cells,
)
from recordflow.sources.feeds import FeedSource, get_source_by_name, sources_from_table
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import materialize, new_folder_path


def inbox_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files to process for each source, ranked oldest first."""
    files = read_input(spark, data_dir, "inbox_files").select(
        "file_id", "source_name", "file_name", "modified_at"
    )
    return framing.with_queue_position(files, load_feed_sources(spark, data_dir))


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header, column names, trailer and row count, and report any rejection reasons."""
    file_results = _validate_files(spark, data_dir, load_feed_sources(spark, data_dir))
    return file_results.select(
        "file_id", "business_date", "data_rows", "reasons", "accepted"
    )


def reject_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each rejected file and return the failed checks with the offending lines."""
    sources = load_feed_sources(spark, data_dir)
    file_results = materialize(_validate_files(spark, data_dir, sources))
    FeedOutputWriter(sources, new_folder_path(spark, "feeds")).write_reject_reports(
        file_results
    )
    return framing.failed_checks(file_results)


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an errors TSV for each accepted file and return all row errors."""
    errors = _write_outputs(spark, data_dir, "errors", "NOT valid")
    return errors.select("file_id", "row_no", "col_index", "code", "message")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean CSV for each accepted file and return the valid rows."""
    return _write_outputs(spark, data_dir, "clean", "valid").select(
        "file_id", "row_no", "csv_line"
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected files and invalid rows per source and day."""
    sources = load_feed_sources(spark, data_dir)
    file_results = materialize(_validate_files(spark, data_dir, sources))
    return summarize_feed_quality(
        file_results,
        check_rows(
            framing.get_data_lines(file_results, _lines(spark, data_dir)), sources
        ),
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an older file from the same source under a different name."""
    files = read_input(spark, data_dir, "inbox_files")
    return framing.find_duplicate_files(
        files, _lines(spark, data_dir), load_feed_sources(spark, data_dir)
    )


def load_feed_sources(spark: SparkSession, data_dir: str) -> list[FeedSource]:
    """Load the configuration of every feed source."""
    return sources_from_table(read_input(spark, data_dir, "feed_sources"))


def read_valid_rows(
    spark: SparkSession, data_dir: str, source_name: str, *file_columns: str
) -> DataFrame:
    """Read the valid rows of one source's accepted files into named columns, plus the given ``file_columns``."""
    source = get_source_by_name(load_feed_sources(spark, data_dir), source_name)
    rows = framing.data_rows(
        materialize(_validate_files(spark, data_dir, [source])),
        _lines(spark, data_dir),
        *file_columns
    )
    return select_valid_cells(check_rows(rows, [source]), source, *file_columns)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "inbox_lines")


def _validate_files(
    spark: SparkSession, data_dir: str, sources: Sequence[FeedSource]
) -> DataFrame:
    # In the input tables a file's ID determines its contents, so it can be used in place of a content hash.
    files = read_input(spark, data_dir, "inbox_files").withColumn(
        "stored_as", build_output_basename(F.hex("file_id"))
    )
    return framing.validate_files(files, _lines(spark, data_dir), sources)


def _write_outputs(
    spark: SparkSession, data_dir: str, kind: str, condition: str
) -> DataFrame:
    """Write outputs of the given ``kind`` from the checked rows that match ``condition``, and return those rows."""
    sources = load_feed_sources(spark, data_dir)
    file_results = materialize(_validate_files(spark, data_dir, sources))
    checked_rows = check_rows(
        framing.data_rows(file_results, _lines(spark, data_dir)), sources
    )
    output_rows = materialize(
        checked_rows.filter(condition).drop("source_name", "line_text", "cells")
    )
    FeedOutputWriter(sources, new_folder_path(spark, "feeds")).write_rows(
        file_results, output_rows, [kind]
    )
    return output_rows
