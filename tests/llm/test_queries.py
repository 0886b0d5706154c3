"""Integration tests for the predefined queries and the corpus pipeline on the input tables."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordflow.llm import queries, queries_sql
from recordflow.llm.quality_classifier import classify_quality, page_metadata_features
from recordflow.llm.queries import read_corpus
from recordflow.sources.workspace import materialize
from tests.helpers import assert_matches_sql, get_data_dir, collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text

TABLES = ["documents"]


@pytest.fixture
def labels(spark, data_dir):
    return read_corpus(spark, data_dir, "labels")


def fraction_matching(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_source_mix_samples_one_and_a_half_times_corpus_size(spark, data_dir):
    usage_df = materialize(queries.source_mix(spark, data_dir))
    assert_matches_sql(
        usage_df.select("doc_id", "size", "source_size"),
        queries_sql.SOURCE_SIZES,
        data_dir,
        TABLES,
    )
    assert usage_df.agg(F.sum("taken") / F.sum("size")).first()[0] == pytest.approx(
        1.5, abs=1e-4
    )


def test_packed_sequences_need_little_padding(spark, data_dir):
    segments = queries.sequence_packing(spark, data_dir).collect()
    assert sum(segment.length for segment in segments) > 0.99 * 2048 * len(
        {segment.sequence_id for segment in segments}
    )
    assert {segment.ids_crc32 for segment in segments if segment.doc_tokens == 1} <= {
        zlib.crc32(b"\1\0\0\0")
    }


def test_quality_classifier_predicts_held_out_labels(spark, data_dir, labels):
    docs = read_corpus(spark, data_dir)
    is_held_out = F.col("doc_id") % 2 == 0
    predictions_df = classify_quality(
        docs, labels.filter(~is_held_out), page_metadata_features()
    )
    assert (
        fraction_matching(
            predictions_df.join(labels.filter(is_held_out), "doc_id"),
            "kept = (quality = 1)",
        )
        > 0.95
    )


def test_outliers_match_low_quality_labels(spark, data_dir, labels):
    flagged_df = queries.quality_outliers(spark, data_dir)
    assert_matches_sql(
        flagged_df.drop("kept", "distance"),
        queries_sql.TEXT_STATISTICS,
        data_dir,
        TABLES,
    )
    labelled_df = flagged_df.filter("NOT base_failed").join(labels, "doc_id")
    assert fraction_matching(labelled_df.filter("quality = 1"), "kept") > 0.97
    assert fraction_matching(labelled_df.filter("quality = 0"), "kept") < 0.1


def test_jaccard_components_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.jaccard_components(spark, data_dir),
        queries_sql.JACCARD_COMPONENTS,
        data_dir,
        TABLES,
    )


def test_nearest_neighbours_meet_recall_target(spark):
    input_dir = get_data_dir("sf0.1")
    ids, points = map(
        np.array, zip(*collect_sorted_rows(read_corpus(spark, input_dir, "embeddings")))
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = {
        (ids[i], neighbour_id)
        for i in np.flatnonzero(ids % 50 == 0)
        for neighbour_id in ids[np.argsort(-unit_vectors @ unit_vectors[i])[1:6]]
    }
    actual = collect_sorted_rows(
        queries.multiprobe_neighbours(spark, input_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_passage_dedup_empties_exact_duplicates(spark, data_dir):
    texts = dict(
        collect_sorted_rows(
            read_corpus(spark, data_dir).filter("length(text) > 200"), "doc_id", "text"
        )
    )
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    deduped_texts = dict(
        collect_sorted_rows(queries.passage_dedup(spark, data_dir), "doc_id", "text")
    )
    assert {
        deduped_texts[doc_id] for doc_id in texts.keys() - first_id_by_text.values()
    } == {""}


def test_identifies_language_of_held_out_documents(spark, data_dir):
    predictions = (
        queries.language_id(spark, data_dir)
        .join(read_corpus(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions
                if row.held_out and row.lang and row.text
            ]
        )
        > 0.98
    )


def test_trigrams_outperform_unigrams_on_held_out_texts(spark, data_dir):
    scored_rows = queries.bloom_lm_scores(spark, data_dir).collect()
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    assert (
        sum(row.base_score for row in scored_rows if row.held_out)
        < sum(row.score for row in scored_rows if row.held_out)
        < 0
    )


def test_detects_held_out_toxic_documents(spark):
    input_dir = get_data_dir("sf0.1")
    predictions_df = queries.toxicity_scores(spark, input_dir).join(
        read_corpus(spark, input_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(predictions_df.filter("held_out"), "toxic", "predicted")
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_transforms_its_input(spark):
    passage = generate_text("passage", 80)
    original = generate_text("original", 300)
    rows = [
        (i, generate_text(i, 150, lang), lang, f"site{i % 3}")
        for i, lang in enumerate(["aa", "bb"] * 15)
    ]
    rows += [
        (50, original),
        (51, f"{original} more"),
        (52, generate_text(52, 99, "bb"), "aa"),
    ]
    rows += [
        (53, f"{generate_text(53, 99)} {passage}"),
        (54, f"{passage} {generate_text(54, 99)}"),
        *edge_case_rows(),
    ]
    results = [documents(spark, rows)]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    (
        input_df,
        lang_filtered_df,
        doc_deduped_df,
        passage_deduped_df,
        mixed_df,
        packed_df,
    ) = results
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])

    assert collect_sorted_rows(input_df.exceptAll(lang_filtered_df), "doc_id") == [
        (i,) for i in (None, 52, 9000, 9001, 9002, 9003, 9004)
    ]
    assert collect_sorted_rows(
        lang_filtered_df.exceptAll(doc_deduped_df), "doc_id"
    ) == [(51,), (9007,)]
    [changed_row] = passage_deduped_df.exceptAll(doc_deduped_df).collect()
    assert (changed_row.doc_id, changed_row.n_chars) == (
        54,
        len(changed_row.text),
    ) and passage[:300] not in changed_row.text
    assert (
        mixed_df.subtract(passage_deduped_df).isEmpty()
        and max(Counter(collect_sorted_rows(mixed_df)).values()) == 2
    )
    assert collect_sorted_rows(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")


def test_cli_writes_packed_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main([get_data_dir("sf0.001"), str(tmp_path / "pieces")])
    assert (
        fraction_matching(
            spark.read.parquet(str(tmp_path / "pieces")), "length(ids) = 4 * length"
        )
        == 1
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
