"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's output. Results are materialized as
Parquet in the session's shared directory, so losing an executor only requires recomputing part of one stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import is_not_blank
from recordflow.llm.jaccard import drop_near_duplicates
from recordflow.llm.language import filter_by_language, train_language_profiles
from recordflow.llm.queries import (
    read_corpus,
    build_training_mix,
    pack_training_documents,
)
from recordflow.llm.substrings import remove_repeated_passages
from recordflow.session import build_session
from recordflow.sources.workspace import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language or clearly differ from their declared language."""
    return filter_by_language(docs, train_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Drop documents that become blank as a result."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("rest")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    text = F.col("text")
    is_unchanged = F.col("removed_bytes") == 0
    length = F.when(is_unchanged, F.col("rest.n_chars")).otherwise(F.length(text))
    document = F.col("rest").withField("text", text).withField("n_chars", length)
    return (
        deduped_df.filter(is_unchanged | is_not_blank(text))
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents from each source up to its target. Oversampled documents appear multiple times."""
    return build_training_mix(docs).documents().select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, including token IDs, into sequences."""
    return pack_training_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit supplies one"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
