"""Read a source's published CSVs and recover each row's number in the original file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.columns import quoted
from recordflow.jobs.ingest import Ingestion
from recordflow.operators.keyed import last_per_key
from recordflow.operators.ordered import get_chunk_positions, get_chunk_index
from recordflow.operators.reconciliation import parse_confirmations
from recordflow.sources.feeds import get_source_by_name
from recordflow.sources.files import repartition_files
from recordflow.sources.text_files import read_lines
from recordflow.sources.workspace import materialize


def get_published_files(ledger: DataFrame, source_name: str) -> DataFrame:
    """Return a source's latest published ledger row per object key, since later uploads overwrite earlier ones."""
    published_files = ledger.filter(
        (F.col("source_name") == source_name) & (F.col("disposition") == "accepted")
    )
    return materialize(last_per_key(published_files, ["object_key"], ["file_id"]))


def read_published(
    ingestion: Ingestion, files: DataFrame, source_name: str
) -> DataFrame:
    """Read the files from ``get_published_files`` as ``file_id``, ``row_no`` and one string column per CSV field."""
    source = get_source_by_name(ingestion.sources, source_name)
    objects = files.withColumn(
        "path", F.concat(F.lit(f"{ingestion.store.root}/"), "object_key")
    )
    rows = read_lines(objects).withColumn(
        "clean_no", F.col("line_no") - int(source.clean_header)
    )
    numbered_rows = rows.join(
        _recover_original_row_numbers(files, _read_invalid_rows(ingestion, files)),
        ["clean_no", "file_id"],
    )

    schema = ", ".join(f"{quoted(name)} string" for name in source.expected_columns)
    parsed_rows = numbered_rows.withColumn(
        "cells", F.from_csv("line_text", schema, {"escape": '"'})
    )
    return parsed_rows.select("file_id", "row_no", "cells.*").fillna("")


def read_published_confirmations(
    ingestion: Ingestion, source_name: str = "confirmations"
) -> DataFrame:
    """Read all published confirmations, cast to the trade column types, each with its file's ``modified_at``."""
    files = get_published_files(ingestion.ledger(), source_name)
    raw_confirmations = read_published(ingestion, files, source_name)
    return parse_confirmations(
        raw_confirmations.join(files.select("file_id", "modified_at"), "file_id")
    )


def _read_invalid_rows(ingestion: Ingestion, files: DataFrame) -> DataFrame:
    """Read the ``file_id`` and ``row_no`` of every entry in the files' error TSVs."""
    error_reports = files.filter("invalid_rows > 0").withColumn(
        "path", ingestion.outputs.output_path(F.lit("errors"))
    )
    row_no = F.substring_index("line_text", "\t", 1).cast("bigint")
    return materialize(
        read_lines(error_reports).select("file_id", row_no.alias("row_no"))
    )


def _recover_original_row_numbers(
    files: DataFrame, invalid_rows: DataFrame
) -> DataFrame:
    """Map each clean CSV row number (``clean_no``) to its original ``row_no``: the nth clean row is the nth valid row.

    Valid row numbers are computed per chunk to keep the arrays bounded regardless of file size.
    """
    last_row_no = F.col("clean_rows") + F.col("invalid_rows")
    chunks = files.select(
        "file_id",
        last_row_no.alias("last"),
        F.explode(F.sequence(F.lit(0), get_chunk_index(last_row_no))).alias("stretch"),
    )
    invalid_by_chunk = invalid_rows.groupBy(
        "file_id", get_chunk_index(F.col("row_no")).alias("stretch")
    )
    invalid_row_numbers = invalid_by_chunk.agg(F.collect_set("row_no").alias("dropped"))

    join_keys = ["file_id", "stretch"]
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    invalid_counts = chunks.join(
        invalid_row_numbers.select(*join_keys, F.size("dropped").alias("size")),
        join_keys,
        "left",
    )
    offsets = invalid_counts.withColumn(
        "dropped_before", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    )

    row_numbers = get_chunk_positions(F.col("stretch"), F.col("last"))
    valid_row_numbers = F.array_except(row_numbers, F.coalesce("dropped", F.array()))
    first_clean_no = row_numbers[0] - F.col("dropped_before")
    return (
        repartition_files(offsets, *join_keys)
        .join(invalid_row_numbers, join_keys, "left")
        .withColumn("first_clean_no", first_clean_no)
        .select(
            "file_id",
            "first_clean_no",
            F.posexplode(valid_row_numbers).alias("place", "row_no"),
        )
        .filter("row_no > 0")
        .select(
            "file_id",
            (F.col("first_clean_no") + F.col("place")).alias("clean_no"),
            "row_no",
        )
    )
