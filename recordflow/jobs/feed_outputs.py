"""Feed validation outputs: clean CSVs, error TSVs, reject reports and archives."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.columns import switch
from recordflow.functions.text import csv_line
from recordflow.sources.feeds import FeedSource, source_setting_column
from recordflow.sources.files import map_files, run, write_file
from recordflow.sources.named_files import write_lines

# File extension for each output kind. The kind is also the directory name.
_EXTENSIONS = {"clean": "csv", "errors": "tsv", "reject": "jsonl"}
_ROW_KINDS = ("clean", "errors")

# Truncate the original file name so that output names fit the 255-byte file system limit.
_MAX_NAME_PREFIX_LENGTH = 40


def build_output_basename(content_digest: Column) -> Column:
    """Build the ``stored_as`` basename, without an extension, shared by all outputs of a file.

    It combines the file name prefix, the modification time, and hashes of the full name and contents. Two files
    therefore share a basename only if their outputs are identical.
    """
    name_prefix = F.translate("file_name", "/", "_").substr(1, _MAX_NAME_PREFIX_LENGTH)
    timestamp = F.translate(F.col("modified_at").cast("string"), " -:", "T")
    return F.format_string(
        "%s.%s.%.16s-%.32s",
        name_prefix,
        timestamp,
        F.sha2("file_name", 256),
        content_digest,
    )


def build_reject_report() -> Column:
    """Build a file's reject report, with one JSON line per failed check."""
    return F.array_join(
        F.transform(
            "failed_checks", lambda check: F.concat(F.to_json(check), F.lit("\n"))
        ),
        "",
    )


@dataclass(frozen=True)
class FeedOutputWriter:
    """Builds paths and writes outputs for ``sources``. Directories are under ``root`` unless a source overrides them.

    Each file's row must contain ``source_name`` and ``stored_as``, the result of ``build_output_basename``.
    """

    sources: Sequence[FeedSource]
    root: str

    def output_path(self, kind: Column) -> Column:
        """Return a file's output path for the given output kind."""
        return F.format_string(
            "%s/%s/%s.%s",
            self._folder("output"),
            kind,
            "stored_as",
            switch(kind, _EXTENSIONS),
        )

    def archive_path(self, disposition: Column) -> Column:
        """Return a file's gzip archive path for the given disposition."""
        return F.format_string(
            "%s/%s/%s.gz", self._folder("archive"), disposition, "stored_as"
        )

    def write_rows(
        self,
        file_results: DataFrame,
        row_results: DataFrame,
        kinds: Sequence[str] = _ROW_KINDS,
        gathered: bool = False,
    ) -> DataFrame:
        """Write each accepted file's validated rows to its clean CSV and error TSV, creating them even if empty.

        Returns the file validation result for each output, with ``kind``, ``path`` and ``line_count`` (excluding the
        header). Set ``gathered`` if the rows of each chunk (``stretch``) are already in a single partition.
        """
        is_valid, kind = F.col("valid"), F.col("kind")
        error_line = F.format_string(
            "%d\t%d\t%s\t%s", "row_no", "col_index", "code", "message"
        )
        row_stride = 1 + max(len(source.expected_columns) for source in self.sources)
        lines = row_results.select(
            "file_id",
            "stretch",
            F.when(is_valid, "clean").otherwise("errors").alias("kind"),
            (F.col("row_no") * row_stride + F.coalesce("col_index", F.lit(0))).alias(
                "position"
            ),
            F.when(is_valid, F.col("csv_line")).otherwise(error_line).alias("text"),
        )
        outputs = file_results.filter("accepted").withColumn(
            "kind", F.explode(F.lit(list(kinds)))
        )
        header = F.when(kind == "clean", self._column_names())
        targets = outputs.withColumns(
            {"path": self.output_path(kind), "heading": header}
        ).drop("failed_checks")
        return write_lines(lines, targets, gathered)

    def write_reject_reports(self, file_results: DataFrame) -> None:
        """Write a report for each rejected file, with one JSON line per failed check."""
        path = self.output_path(F.lit("reject"))
        reports = file_results.filter("NOT accepted").select(
            path.alias("path"), build_reject_report().alias("report")
        )
        run(
            map_files(
                reports,
                "path",
                lambda file: write_file(file["path"], file["report"].encode()),
            )
        )

    def _folder(self, kind: str) -> Column:
        return source_setting_column(
            self.sources, lambda source: source.folder(self.root, kind)
        )

    def _column_names(self) -> Column:
        """Return the clean CSV header line, or null if the source disables headers."""
        column_names = source_setting_column(
            self.sources, lambda source: source.expected_columns, "array<string>"
        )
        include_header = source_setting_column(
            self.sources, lambda source: source.clean_header, "boolean"
        )
        return F.when(include_header, F.concat(csv_line(column_names), F.lit("\n")))
