"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH and exact reranking.

Every vector is indexed in several hash tables, whose buckets are partitioned into cells of bounded size. A query is
routed only to the cells containing buckets it probes and scored exactly against those buckets' vectors. The top matches
from all tables are then merged. For unit vectors, Euclidean distance and cosine similarity give the same ranking.
"""

import logging
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm import arrays
from recordflow.llm.blocks import arrow_layout
from recordflow.llm.frames import salt_cogroup_inputs, materialize_for_join, require
from recordflow.llm.stable_hashing import PStableLSHTables
from recordflow.operators.keyed import first_per_key
from recordflow.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Approximate number of vector components per task, for each of the index and query sides.
CELL_COMPONENTS = 1 << 20

_MAX_HASHES = 24
_SCORE_BATCH_SIZE = 1 << 20
_MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Rounding in matrix products varies by row, so candidates within this tolerance of the top k are rescored.
_SCORE_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    num_tables: int = 4,
    probes: int = 512,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own ID. The score is the exact cosine
    similarity, with ties broken by the smaller ID. Each query checks ``probes`` buckets in each of ``num_tables`` hash
    tables. Buckets are made as selective as possible while meeting ``target_recall`` against brute force on
    ``sample_size`` indexed vectors. Queries with too few matches are retried with coarser buckets, so each gets ``k``
    rows if there are enough vectors.

    Rows are dropped if the ID or vector is null, or if the vector is zero, has a null or non-finite component, or does
    not have the most common dimension. Rows are deduplicated by ID, keeping the vector that sorts first. Other columns
    are ignored, and empty input gives an empty result.
    """
    require(
        min(k, num_tables, probes, sample_size) >= 1 and 0 < target_recall <= 1,
        "Counts must be positive, and recall at most 1",
    )
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    dimension = next(
        (
            row.dimension
            for row in dimension_counts.orderBy(F.desc("count"), "dimension").take(1)
        ),
        1,
    )
    queries, vectors = (
        materialize(
            first_per_key(
                _filter_valid_vectors(df).filter(F.size("embedding") == dimension),
                ["vec_id"],
                ["embedding"],
            )
        )
        for df in (queries, vectors)
    )
    num_vectors = vectors.count()
    pairs = _sample_neighbours(vectors, dimension, k, sample_size, seed)
    bucket_width = (
        3 * max(np.quantile(np.linalg.norm(pairs[0] - pairs[1], axis=1), 0.9), 0.01)
        if len(pairs[0])
        else 1.0
    )

    def build_lsh(num_hashes: int) -> PStableLSHTables:
        return PStableLSHTables(
            dimension,
            num_tables if num_hashes else 1,
            num_hashes,
            bucket_width,
            probes,
            seed,
        )

    num_hashes = 0
    while (
        num_hashes < _MAX_HASHES
        and num_vectors > k << num_hashes // 2
        and build_lsh(num_hashes + 1).recall(*pairs) >= target_recall
    ):
        num_hashes += 1
    logger.info(
        "%d hashes of width %.3f reach a recall of %.2f on the sample",
        num_hashes,
        bucket_width,
        target_recall,
    )

    results = pass_results = materialize(
        _probe_and_rerank(
            queries, vectors, build_lsh(num_hashes), num_vectors, dimension, k
        )
    )
    while num_hashes:
        completed_ids = pass_results.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        queries, num_hashes = (
            materialize(queries.join(completed_ids, "vec_id", "left_anti")),
            num_hashes // 2,
        )
        if queries.isEmpty():
            break
        pass_results = materialize(
            _probe_and_rerank(
                queries, vectors, build_lsh(num_hashes), num_vectors, dimension, k
            )
        )
        results = results.join(
            queries.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti"
        ).union(pass_results)
    return results


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two, which avoids overflow and preserves cosines."""
    matrix = arrays.from_lists(embeddings)[0].astype(np.float64).reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _sample_neighbours(
    vectors: DataFrame, dimension: int, k: int, sample_size: int, seed: int
) -> list[np.ndarray]:
    """Return sampled vectors and their brute-force nearest neighbours as two row-aligned, L2-normalised matrices."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                sample,
                batch,
                [(np.arange(len(sample)), np.arange(len(batch)))],
                dimension,
                k,
            ).to_batches()

    nearest = materialize_for_join(
        _rank_top_k(vectors.mapInArrow(brute_force_search, _MATCH_SCHEMA), k)
    )
    pairs = vectors.join(nearest, "vec_id").select("query_id", "embedding").toArrow()
    query_embeddings = sample["embedding"].take(
        np.searchsorted(sample["vec_id"].to_numpy(), pairs["query_id"].to_numpy())
    )
    return [
        _l2_normalise(_to_scaled_matrix(embeddings, dimension))
        for embeddings in (query_embeddings, pairs["embedding"])
    ]


def _probe_and_rerank(
    queries: DataFrame,
    vectors: DataFrame,
    lsh: PStableLSHTables,
    num_vectors: int,
    dimension: int,
    k: int,
) -> DataFrame:
    """Run one probe-and-rerank pass, salting cells that are skewed on either the index or the query side."""
    rows_per_cell = max(CELL_COMPONENTS // max(dimension, 64), 1)
    num_cells = math.ceil(4 * (num_vectors + 1) / rows_per_cell)
    row_weight = F.lit(1 / rows_per_cell)
    index_df = _assign_to_cells(
        vectors,
        lambda unit_vectors: lsh.buckets(unit_vectors)[:, :, None],
        num_cells,
        dimension,
    )
    probe_df = _assign_to_cells(queries, lsh.probes, num_cells, dimension)
    index_df, probe_df = salt_cogroup_inputs(
        index_df, probe_df, ["cell"], "part", row_weight, "vec_id"
    )
    probe_df, index_df = salt_cogroup_inputs(
        probe_df, index_df, ["cell", "part"], "lane", row_weight, "vec_id"
    )

    def rerank(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return _top_k_matches(
            query_table,
            index_table,
            _iter_bucket_candidates(query_table["buckets"], index_table["buckets"]),
            dimension,
            k,
        )

    group_keys = ["cell", "part", "lane"]
    return _rank_top_k(
        probe_df.groupBy(group_keys)
        .cogroup(index_df.groupBy(group_keys))
        .applyInArrow(rerank, _MATCH_SCHEMA),
        k,
    )


def _assign_to_cells(
    df: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    num_cells: int,
    dimension: int,
) -> DataFrame:
    """Emit each row once per ``cell`` containing any of its ``buckets``. Each hash table has ``num_cells`` cells."""
    schema = f"vec_id long, embedding {dict(df.dtypes)['embedding']}, cell long, buckets array<long>"
    arrow_schema = arrow_layout(schema)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            for table_id, keys in enumerate(
                bucket_fn(
                    _l2_normalise(_to_scaled_matrix(chunk["embedding"], dimension))
                )
            ):
                keys = np.sort(arrays.mix64(keys.view(np.uint64)), axis=1)
                row_cell_ids = np.arange(len(chunk))[
                    :, None
                ] * num_cells + arrays.hash_to_range(keys, num_cells)
                row_cell_ids, offsets = arrays.run_length_encode(row_cell_ids.ravel())
                buckets = arrays.to_lists(keys.view(np.int64).ravel(), offsets)
                columns = [
                    *chunk.take(row_cell_ids // num_cells).columns,
                    table_id * num_cells + row_cell_ids % num_cells,
                    buckets,
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(assign_cells, schema)


def _iter_bucket_candidates(
    query_buckets: pa.ChunkedArray, index_buckets: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the queries and the indexed vectors for each bucket present on both sides."""
    (probe_keys, sizes), (index_keys, _) = arrays.from_lists(
        query_buckets
    ), arrays.from_lists(index_buckets)
    probe_order = np.argsort(probe_keys)
    index_rows = np.argsort(index_keys)
    probe_keys = probe_keys[probe_order]
    query_rows = arrays.segment_ids(sizes)[probe_order]
    unique_keys, offsets = arrays.run_length_encode(index_keys[index_rows])
    probe_starts = np.searchsorted(probe_keys, unique_keys)
    probe_ends = np.searchsorted(probe_keys, unique_keys, "right")
    for probe_start, probe_end, (index_start, index_end) in zip(
        probe_starts, probe_ends, pairwise(offsets)
    ):
        if probe_start < probe_end:
            yield query_rows[probe_start:probe_end], index_rows[index_start:index_end]


def _top_k_matches(
    query_table: pa.Table,
    index_table: pa.Table,
    candidates: Iterator[tuple],
    dimension: int,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates with their exact cosine similarities."""
    query_matrix = _to_scaled_matrix(query_table["embedding"], dimension)
    index_matrix = _to_scaled_matrix(index_table["embedding"], dimension)
    query_ids = query_table["vec_id"].to_numpy()
    index_ids = index_table["vec_id"].to_numpy()
    query_norms = np.linalg.norm(query_matrix, axis=1)
    index_norms = np.linalg.norm(index_matrix, axis=1)

    def rescore_top_k(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
        dot_products = np.zeros(len(rows))
        for start in range(0, len(rows), step := _SCORE_BATCH_SIZE // dimension + 1):
            chunk = slice(start, start + step)
            dot_products[chunk] = (
                query_matrix[rows[chunk]] * index_matrix[columns[chunk]]
            ).sum(axis=1)
        scores = dot_products / (query_norms[rows] * index_norms[columns])
        order = np.lexsort((index_ids[columns], -scores, rows))
        top_k = order[
            arrays.segment_positions(np.diff(arrays.run_length_encode(rows[order])[1]))
            < k
        ]
        return rows[top_k], columns[top_k], scores[top_k]

    top_scores = np.full((len(query_matrix), k), -2.0)
    shortlist = [np.zeros((2, 0), np.int64)]
    for query_rows, index_rows in candidates:
        for rows in np.array_split(
            query_rows, len(query_rows) * len(index_rows) // _SCORE_BATCH_SIZE + 1
        ):
            approx_scores = (query_matrix[rows] / query_norms[rows, None]) @ (
                index_matrix[index_rows] / index_norms[index_rows, None]
            ).T
            approx_scores[query_ids[rows, None] == index_ids[index_rows]] = -np.inf
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], approx_scores]), -k, axis=1
            )[:, -k:]
            within_tolerance = np.nonzero(
                approx_scores >= top_scores[rows, :1] - _SCORE_TOLERANCE
            )
            pairs = rows[within_tolerance[0]], index_rows[within_tolerance[1]]
            shortlist.append(
                np.stack(
                    pairs
                    if len(pairs[0]) <= k * len(rows)
                    else rescore_top_k(*pairs)[:2]
                )
            )
    rows, columns, scores = rescore_top_k(*np.hstack(shortlist))
    return pa.table(
        {"query_id": query_ids[rows], "vec_id": index_ids[columns], "score": scores}
    )
