"""Predefined corpus queries. Each takes a Spark session and a directory containing the tables in ``SCHEMAS``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm import language_model
from recordflow.llm.jaccard import similarity_components
from recordflow.llm.language import identify_languages, train_language_profiles
from recordflow.llm.mixing import CorpusMix, mix_sources
from recordflow.llm.neighbours import nearest_neighbours
from recordflow.llm.packing import pack_documents
from recordflow.llm.quality_classifier import classify_quality, page_metadata_features
from recordflow.llm.quality_rules import flag_outliers
from recordflow.llm.substrings import remove_repeated_passages
from recordflow.llm.toxicity import score_toxicity, train_toxicity_model

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

TOXICITY_THRESHOLD = 0.3


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def build_training_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix 1.5 times the corpus size, weighted by ``SOURCE_WEIGHTS`` and capped at two epochs per source."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    return mix_sources(
        docs, F.get(F.lit(SOURCE_WEIGHTS), weight_index), budget=1.5, max_epochs=2
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences of up to 2,048 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT, capacity=2048
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_corpus(spark, data_dir)).usage()


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each packed document piece, with a checksum of its token IDs."""
    pieces = pack_training_documents(read_corpus(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def cotrained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether to keep it."""
    return classify_quality(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels"),
        page_metadata_features(),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers by language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return flag_outliers(read_corpus(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return similarity_components(read_corpus(spark, data_dir)).drop("text_hash")


def multiprobe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose ID is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence and reporting what was removed."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on three quarters of the documents."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_held_out(4))
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def bloom_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under trigram and unigram models trained on 6/7 of the documents."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", _is_held_out(7).alias("held_out")
    )
    training = docs.filter("NOT held_out")
    counts = language_model.count_tokens(training)
    model = language_model.train_ngram_model(training)
    scored = language_model.score_texts(
        language_model.score_unigrams(docs, counts), model
    )
    train_tokens = F.lit(counts.total).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on labels for three quarters of the documents."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~_is_held_out(4)))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold (one of ``num_folds``), or null if its ID is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 2
