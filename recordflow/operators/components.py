"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, the edge count never grows, and no step collects a node's adjacency list. Between
iterations, each task also contracts the edges in its own partition, which speeds up convergence.
"""

import logging
from collections.abc import Iterable, Iterator
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from recordflow.operators.keyed import join_lookup
from recordflow.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Maximum number of edges a task holds in memory at a time.
LINKS_IN_MEMORY = 250_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and nodes with only self-loops are omitted from the result.
    """
    endpoints = pairs.toDF("one", "other").where("one != other")
    edges = endpoints.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    for iteration in count():
        edges = materialize(_contract_edges_locally(edges.distinct()))
        if _has_converged(edges):
            logger.info("The components settled after %d passes", iteration)
            break
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _find_min_neighbours(edges), ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], None, "side", "node")
    not_converged = F.bool_or(F.col("side") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    """Replace each chunk of edges within a partition with star graphs that preserve connectivity."""
    arrow_schema = to_arrow_schema(edges.schema)
    chunk_size = LINKS_IN_MEMORY

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["high"].to_pylist(), batch["low"].to_pylist())
        )
        for chunk in batched(pairs, chunk_size):
            roots = _find_roots(chunk)
            yield pa.record_batch(
                [list(roots), list(roots.values())], schema=arrow_schema
            )

    return edges.mapInArrow(contract_partition, edges.schema)


def _find_roots(pairs: Iterable[tuple]) -> dict:
    """Map each non-root node in ``pairs`` to the smallest node in its component, using union-find."""
    parents = {}

    def find_root(node):
        while node in parents:
            grandparent = parents.get(parents[node], parents[node])
            parents[node] = grandparent
            node = grandparent
        return node

    for pair in pairs:
        low, high = sorted(map(find_root, pair))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}
