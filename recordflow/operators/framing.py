"""Feed file framing: select candidate files, classify their lines, and validate headers, trailers and row counts.

``files`` has the columns ``file_id``, ``source_name``, ``file_name`` and ``modified_at``. ``lines`` has ``file_id``,
``line_no`` and ``line_text``. All files are processed in one query plan, and no step shuffles an entire file to a
single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import is_not_blank, matches
from recordflow.functions.times import parse_ordinal_date
from recordflow.operators.keyed import join_lookup
from recordflow.operators.ordered import get_chunk_index, with_global_row_number
from recordflow.sources.feeds import FeedSource, source_setting_column
from recordflow.sources.workspace import materialize

# The control header and the column names precede the data rows, and the trailer follows them.
_HEADER_LINE_COUNT = 2
_HEADER_TRAILER_LINE_COUNT = 3


def candidates(files: DataFrame, sources: Sequence[FeedSource]) -> DataFrame:
    """Return the files whose name ends with one of their source's allowed extensions (case-sensitive)."""
    extensions = source_setting_column(
        sources, lambda source: source.allowed_extensions, "array<string>"
    )
    return files.filter(
        F.exists(extensions, lambda extension: F.endswith("file_name", extension))
    )


def with_queue_position(files: DataFrame, sources: Sequence[FeedSource]) -> DataFrame:
    """Return candidate files with a per-source ``queue_position``, oldest first with ties broken by file name."""
    sort_columns = ["source_name", "modified_at", "file_name", "file_id"]
    numbered_df = with_global_row_number(
        candidates(files, sources), sort_columns, "_place"
    )
    source_offsets_df = numbered_df.groupBy("source_name").agg(
        F.min("_place").alias("_head")
    )
    position = F.col("_place") - F.col("_head") + 1
    return join_lookup(numbered_df, source_offsets_df, ["source_name"]).select(
        *files.columns, position.alias("queue_position")
    )


def line_roles(lines: DataFrame) -> DataFrame:
    """Classify each non-blank line by position as header, columns, data or trailer, and number the data rows."""
    return classify_numbered_lines(_number_lines(lines))


def classify_numbered_lines(numbered_lines: DataFrame) -> DataFrame:
    """Classify non-blank lines that already have ``place`` and ``file_size`` columns. See ``line_roles``."""
    position = F.col("place")
    role = (
        F.when(position == 1, "header")
        .when(position == 2, "columns")
        .when(position == F.col("file_size"), "trailer")
        .otherwise("data")
    )
    row_no = F.when(role == "data", position - _HEADER_LINE_COUNT)
    return numbered_lines.select(
        "file_id",
        "line_no",
        role.alias("line_role"),
        row_no.alias("row_no"),
        "line_text",
    )


def validate_files(
    files: DataFrame, lines: DataFrame, sources: Sequence[FeedSource]
) -> DataFrame:
    """Validate each candidate file's control header, column names, trailer and row count.

    Adds ``business_date``, ``data_rows``, ``accepted``, ``reasons`` (the failure codes) and ``failed_checks`` (the
    offending line and a message for each failure). A missing line fails its check. The data rows lie between
    ``names_line_no`` and ``trailer_line_no``.
    """
    return judge_frames(
        candidates(files, sources).join(
            _extract_headers_and_trailers(lines), "file_id", "left"
        ),
        sources,
    )


def judge_frames(file_summaries: DataFrame, sources: Sequence[FeedSource]) -> DataFrame:
    """Run the ``validate_files`` checks on rows that have ``header``, ``names``, ``trailer`` and ``file_size``."""
    header_prefix = source_setting_column(
        sources, lambda source: f"{source.header_prefix} "
    )
    trailer_prefix = source_setting_column(
        sources, lambda source: f"{source.trailer_prefix} "
    )
    control_columns = {
        "stated_day": _extract_after_prefix(
            F.col("header.line_text"), header_prefix, "[0-9]{7}"
        ),
        "stated_count": _extract_after_prefix(
            F.col("trailer.line_text"), trailer_prefix, "[0-9]+"
        ),
        "data_rows": F.greatest(
            F.col("file_size") - _HEADER_TRAILER_LINE_COUNT, F.lit(0)
        ),
    }
    return (
        file_summaries.withColumns(control_columns)
        .withColumn("business_date", parse_ordinal_date(F.col("stated_day")))
        .withColumn("failed_checks", _build_file_checks(sources))
        .select(
            *file_summaries.drop("header", "names", "trailer").columns,
            "business_date",
            "data_rows",
            F.array_join("failed_checks.code", ",").alias("reasons"),
            (F.size("failed_checks") == 0).alias("accepted"),
            "failed_checks",
            F.col("names.line_no").alias("names_line_no"),
            F.col("trailer.line_no").alias("trailer_line_no"),
        )
    )


def failed_checks(validation_results: DataFrame) -> DataFrame:
    """Return one row per failed check for each rejected file."""
    return validation_results.select("file_id", F.inline("failed_checks"))


def get_data_lines(validation_results: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the data lines of accepted files with their ``source_name``. Skips row numbering to avoid a sort."""
    accepted_df = validation_results.filter("accepted").select(
        "file_id", "source_name", "names_line_no", "trailer_line_no"
    )
    data_lines_df = (
        _drop_blank_lines(lines)
        .join(accepted_df, "file_id")
        .filter("names_line_no < line_no AND line_no < trailer_line_no")
    )
    return data_lines_df.drop("names_line_no", "trailer_line_no")


def data_rows(
    validation_results: DataFrame, lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the same lines as ``get_data_lines`` with their ``row_no`` and chunk index (``stretch``).

    ``extra_columns`` names the columns to carry over from ``validation_results``.
    """
    numbered_df = _number_lines(
        lines,
        validation_results.filter("accepted").select(
            "file_id", "source_name", *extra_columns
        ),
    )
    return extract_data_rows(numbered_df, *extra_columns)


def extract_data_rows(numbered_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract data rows from non-blank lines that already have ``place`` and ``file_size``. See ``data_rows``."""
    position = F.col("place")
    return numbered_lines.filter(
        (position > _HEADER_LINE_COUNT) & (position < F.col("file_size"))
    ).select(
        "file_id",
        "stretch",
        (position - _HEADER_LINE_COUNT).alias("row_no"),
        "source_name",
        *extra_columns,
        "line_text",
    )


def find_duplicate_files(
    files: DataFrame, lines: DataFrame, sources: Sequence[FeedSource]
) -> DataFrame:
    """Find candidate files with the same content as an older file (``original_file_id``) from the same source.

    Duplicate files are still ingested, so their rows may be double-counted. Content is compared using two 64-bit
    hashes aggregated over the lines, independent of processing order and partitioning.
    """
    fingerprints_df = lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line_text"))
                for seed in (1, 2)
            )
        ).alias("fingerprint"),
    )
    candidates_df = materialize(
        candidates(files, sources).join(fingerprints_df, "file_id")
    )
    content_key = ["fingerprint", "line_count", "source_name"]
    oldest_file_id = F.min(F.struct("modified_at", "file_id"))["file_id"]
    originals_df = candidates_df.groupBy(*content_key).agg(
        oldest_file_id.alias("original_file_id")
    )
    duplicates_df = join_lookup(
        candidates_df, originals_df, content_key, "inner"
    ).filter("file_id != original_file_id")
    return duplicates_df.select(
        "file_id", "source_name", "file_name", "original_file_id", "line_count"
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_not_blank(F.col("line_text")))


def _number_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return non-blank lines with their 1-based position (``place``) and per-file count (``file_size``).

    If ``files`` is given, only lines from those files are returned. The first pass only counts the lines in each chunk
    (``stretch``), so the lines themselves are shuffled just once, by chunk.
    """
    chunk_key = ["file_id", "stretch"]
    non_blank_df = _drop_blank_lines(lines).withColumn(
        "stretch", get_chunk_index(F.col("line_no"))
    )
    file_window = Window.partitionBy("file_id")
    chunk_counts_df = non_blank_df.groupBy(*chunk_key).count()
    chunk_offsets_df = chunk_counts_df.select(
        *chunk_key,
        (F.sum("count").over(file_window.orderBy("stretch")) - F.col("count")).alias(
            "lines_before"
        ),
        F.sum("count").over(file_window).alias("file_size"),
    )
    if files is not None:
        chunk_offsets_df = chunk_offsets_df.join(files, "file_id")
    position_in_chunk = F.row_number().over(
        Window.partitionBy(*chunk_key).orderBy("line_no")
    )
    return non_blank_df.join(materialize(chunk_offsets_df), chunk_key).withColumn(
        "place", F.col("lines_before") + position_in_chunk
    )


def _extract_headers_and_trailers(lines: DataFrame) -> DataFrame:
    """Return each file's first, second and last non-blank lines, and its non-blank line count.

    Only the header and trailer candidates from each task are shuffled.
    """
    non_blank_df = _drop_blank_lines(lines)
    line = F.struct("line_no", "line_text")
    # Spark also applies the row number limit within each task, before the shuffle.
    position = F.col("place")
    headers_df = (
        non_blank_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("file_id").orderBy("line_no")),
        )
        .filter(position <= _HEADER_LINE_COUNT)
        .groupBy("file_id")
        .agg(
            F.max(F.when(position == 1, line)).alias("header"),
            F.max(F.when(position == 2, line)).alias("names"),
        )
    )
    trailers_df = non_blank_df.groupBy("file_id").agg(
        F.max_by(line, "line_no").alias("trailer"), F.count("*").alias("file_size")
    )
    return headers_df.join(trailers_df, "file_id")


def _extract_after_prefix(line: Column, prefix: Column, pattern: str) -> Column:
    """Return the text after ``prefix``, or null if the prefix is missing or the text does not match ``pattern``."""
    suffix = F.substr(line, F.length(prefix) + 1)
    return F.when(line.startswith(prefix) & matches(suffix, pattern), suffix)


def _build_file_checks(sources: Sequence[FeedSource]) -> Column:
    """Build an array column of each file's failed validation checks."""
    expected_header = source_setting_column(
        sources, lambda source: f"{source.header_prefix} YYYYDDD"
    )
    expected_columns = source_setting_column(
        sources, lambda source: source.column_delimiter.join(source.expected_columns)
    )
    expected_trailer = source_setting_column(
        sources, lambda source: f"{source.trailer_prefix} <row count>"
    )
    trailer_count = F.col("stated_count")
    actual_count = F.col("data_rows")
    count_mismatch = trailer_count.isNotNull() & ~trailer_count.try_cast(
        "bigint"
    ).eqNullSafe(actual_count)
    checks = F.array(
        _failure_when(
            "BAD_HEADER", F.isnull("business_date"), "header", expected_header
        ),
        _failure_when(
            "BAD_COLUMNS",
            ~F.col("names.line_text").eqNullSafe(expected_columns),
            "names",
            expected_columns,
        ),
        _failure_when(
            "BAD_TRAILER", trailer_count.isNull(), "trailer", expected_trailer
        ),
        _failure_when(
            "COUNT_MISMATCH",
            count_mismatch,
            "trailer",
            F.format_string("a row count of %d", actual_count),
        ),
    )
    return F.array_compact(checks)


def _failure_when(
    code: str, condition: Column, line_column: str, expected: Column
) -> Column:
    failure = F.struct(
        F.lit(code).alias("code"),
        f"{line_column}.line_no",
        F.col(f"{line_column}.line_text").alias("found_text"),
        F.format_string("Expected %s", expected).alias("message"),
    )
    return F.when(condition, failure)
