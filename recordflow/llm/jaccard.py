"""An exact Jaccard self-join on word shingles, pruned by a token-group matrix.

The matrix is from Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

1. Count how many of each document's shingles occur in other documents, and prune documents with too few to match.
2. Deduplicate identical sets, and bucket similar sets into groups of bounded size by their lowest shared shingle.
3. Store each group's union of shingles in the matrix, which identifies the candidate groups for a set.
4. Compare a set with a group's members only if its overlap with their union reaches the threshold.

Grouping affects only the cost, never the result. A comparison emits an edge count and one spanning edge per set rather
than every matching pair. Shingles are compared by 64-bit hash.

Counting a set's edges requires comparing it with every candidate group. Finding connected components does not, so
near-duplicate removal skips comparisons between sets that are already known to be connected.
"""

import hashlib
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.numbers import div
from recordflow.llm import arrays
from recordflow.llm.blocks import TextBlock, arrow_layout, map_blocks
from recordflow.llm.frames import (
    materialize_for_hash_join,
    salt_cogroup_inputs,
    require,
    text_hash,
)
from recordflow.llm.shingles import find_overlap_candidates, shingle_sets
from recordflow.operators.components import connected_components
from recordflow.operators.keyed import semi_join, join_lookup
from recordflow.sources.workspace import materialize

# Approximate capacity of a group, in shingles or in sets. Also applies to each salted batch of sets that probe it.
GROUP_SHINGLES, GROUP_SETS = 1 << 19, 1536

_COLUMN_BATCH_SIZE = 1024


def similarity_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest ID in the
    component), ``n_links`` (number of directly matching documents) and ``text_hash``. Matching is case-insensitive for
    ASCII letters. A text with fewer than ``shingle_words`` words forms a single shingle.

    Null texts and texts without words never match. Neither do rows with a null ID, which get a null component. Rows
    with duplicate IDs are treated as separate documents. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, percent, _find_all_edges)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest ID in each component and preserving all columns.

    See ``similarity_components`` for how components are built and edge cases are handled. Unmatched rows are always
    kept. Matched rows with the same ID and text are reduced to one.
    """
    join_keys = ["doc_id", "text_hash"]
    matched = _assign_components(
        docs, shingle_words, percent, _find_spanning_edges
    ).filter("n_links > 0")
    keep_flags = materialize_for_hash_join(
        matched.select(
            *join_keys, (F.col("doc_id") == F.col("component_id")).alias("first")
        ).distinct()
    )
    flagged = docs.select("doc_id", text_hash(), F.struct("*").alias("document")).join(
        keep_flags, join_keys, "left"
    )
    numbered = flagged.withColumn(
        "repeat", F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
    )
    return numbered.filter("first IS NULL OR first AND repeat = 1").select("document.*")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    find_edges: Callable[[DataFrame, DataFrame, int], DataFrame],
) -> DataFrame:
    """Assign each row a component, using the edges that ``find_edges`` returns for the grouped sets and their probes."""
    require(
        shingle_words >= 1 and 1 <= percent <= 100,
        "Shingles need a word, and the percentage must be 1 to 100",
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    anchored = texts.join(
        materialize_for_hash_join(
            find_overlap_candidates(texts, shingle_words, percent)
        ),
        "doc_id",
        "left",
    )
    shingled = materialize(_compute_shingles(anchored, shingle_words))
    sets = _group_distinct_sets(shingled.filter("digest IS NOT NULL"))
    edges = materialize(
        find_edges(sets, _select_probe_shingles(sets, percent), percent)
    )

    link_counts = edges.groupBy("set_no").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    set_stats = sets.join(link_counts, "set_no", "left").select(
        "set_no", "digest", "first_id", n_links
    )
    sets_with_root = materialize(_with_root(set_stats, _resolve_component_roots(edges)))
    components = join_lookup(
        sets_with_root,
        sets_with_root.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    candidates = shingled.join(components, "digest")
    singletons = shingled.filter("digest IS NULL").withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    columns = ["doc_id", "n_shingles", "component_id", "n_links", "text_hash"]
    return candidates.select(columns).union(singletons.select(columns))


def _resolve_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("set_no", "root")).withColumnRenamed(
        "node", "set_no"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "set_no", "left").withColumn(
        "root", F.coalesce("root", "set_no")
    )


def _compute_shingles(anchored: DataFrame, shingle_words: int) -> DataFrame:
    """Compute ``n_shingles`` for every row, plus the ``shingles`` and their ``digest`` for rows with an anchor."""

    def shingle_batch(batch: pa.RecordBatch, block: TextBlock) -> list:
        shingles, sizes = shingle_sets(block, shingle_words)
        has_anchor = batch["anchor"].is_valid().to_numpy(zero_copy_only=False)
        values = shingles[np.repeat(has_anchor, sizes)].view(np.int64)
        offsets = arrays.sizes_to_offsets(sizes * has_anchor)
        digests = [
            hashlib.blake2b(values[a:b], digest_size=16).digest() if a < b else None
            for a, b in pairwise(offsets)
        ]
        return [
            batch["doc_id"],
            batch["text_hash"],
            batch["anchor"],
            sizes,
            digests,
            arrays.to_lists(values, offsets),
        ]

    schema = "doc_id long, text_hash long, anchor long, n_shingles long, digest binary, shingles array<long>"
    return map_blocks(anchored.select("*", text_hash()), shingle_batch, schema)


def _capacity_fraction() -> Column:
    """Return the fraction of a group's capacity that a set uses."""
    return F.col("n_shingles") / GROUP_SHINGLES + 1 / GROUP_SETS


def _group_distinct_sets(shingled: DataFrame) -> DataFrame:
    """Deduplicate and group the sets, adding ``set_no``, ``copies``, ``first_id``, ``group`` and ``group_size``."""
    by_digest = shingled.groupBy("digest", "n_shingles")
    set_anchors = by_digest.agg(F.min("anchor").alias("anchor"))
    anchor_stats = set_anchors.groupBy("anchor").agg(
        F.count("*").alias("sets"), F.ceil(F.sum(_capacity_fraction())).alias("parts")
    )
    sets = by_digest.agg(
        F.min("anchor").alias("anchor"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.any_value("shingles").alias("shingles"),
    )
    return materialize(
        sets.join(materialize(anchor_stats), "anchor").select(
            *("digest", "n_shingles", "copies", "first_id", "shingles"),
            F.monotonically_increasing_id().alias("set_no"),
            F.xxhash64("anchor", F.pmod(F.xxhash64("digest"), "parts")).alias("group"),
            F.ceil(F.col("sets") / F.col("parts")).alias("group_size"),
        )
    )


def _select_probe_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``set_no`` and its ``home`` group, with one row per ``shingle`` used to probe other groups.

    This is a prefix filter. A set's overlap with any other group is at most the number of its shingles that occur in
    multiple groups. If that exceeds the required overlap by ``slack``, matching sets must share one of their
    ``slack + 1`` rarest such shingles, so a common passage alone does not generate candidate groups.
    """
    exploded = sets.select(
        "set_no",
        "n_shingles",
        "group",
        "group_size",
        F.explode("shingles").alias("shingle"),
    )
    matrix = materialize(exploded.select("shingle", "group").distinct())
    shared_shingles = materialize(
        matrix.groupBy("shingle").agg(F.count("*").alias("groups")).filter("groups > 1")
    )
    slack = F.count("*") - div(F.col("n_shingles") * percent + 99, 100)
    rarest_first = F.sort_array(F.collect_list(F.struct("groups", "shingle")))[
        "shingle"
    ]
    return materialize(
        exploded.join(shared_shingles, "shingle")
        .groupBy("set_no", "n_shingles", "group", "group_size")
        .agg(F.slice(rarest_first, 1, F.greatest(slack + 1, F.lit(0))).alias("probes"))
        .select(
            "set_no",
            F.struct("group_size", "group").alias("home"),
            F.explode("probes").alias("shingle"),
        )
    )


def _find_all_edges(sets: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Find every edge once. For each pair of groups that share a probe shingle, only the smaller probes the larger."""
    hosts = probes.select("shingle", F.col("home").alias("host")).distinct()
    candidates = (
        join_lookup(probes, hosts, ["shingle"], "inner")
        .filter("home < host")
        .select("set_no", "host.group")
        .distinct()
    )
    return _opened(sets, sets, materialize(candidates), percent)


def _find_spanning_edges(sets: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Find enough edges to give the same components as ``_find_all_edges``, at a cost linear in a dense cluster's size.

    The first pass compares each set with only the largest group that shares one of its probe shingles. Each shingle is
    then assigned a leader: the component that probes it most. The leader's sets are already connected, so only the
    remaining sets probe other groups in the second pass.
    """
    largest_hosts = join_lookup(
        probes,
        probes.groupBy("shingle").agg(F.max("home").alias("host")),
        ["shingle"],
        "inner",
    )
    candidates = (
        largest_hosts.filter("home < host")
        .groupBy("set_no")
        .agg(F.max("host")["group"].alias("group"))
    )
    first_pass_edges = materialize(
        _opened(sets, sets, materialize(candidates), percent)
    )
    roots = _resolve_component_roots(first_pass_edges)

    probes_with_root = _with_root(probes, roots)
    leader_root = F.max(F.struct("count", "root"))["root"].alias("lead")
    leaders = (
        probes_with_root.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(leader_root)
    )
    flagged_probes = materialize(
        join_lookup(probes_with_root, leaders, ["shingle"]).selectExpr(
            *probes.columns, "root = lead AS leading"
        )
    )
    hosts = flagged_probes.groupBy("shingle", F.col("home").alias("host")).agg(
        F.bool_or("leading").alias("stays")
    )
    probe_matches = join_lookup(
        flagged_probes.filter("NOT leading"), hosts, ["shingle"], "inner"
    )
    required_matches = probe_matches.filter("home < host OR home > host AND stays")
    candidates = materialize(required_matches.select("set_no", "host.group").distinct())
    second_pass_edges = _opened(
        semi_join(sets, candidates.select("group").distinct()),
        sets,
        candidates,
        percent,
    )
    return _with_root(first_pass_edges.drop("root"), roots).unionByName(
        second_pass_edges
    )


def _opened(
    hosts: DataFrame, sets: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Compare the members of each group in ``hosts`` with each other and with the group's ``candidates`` in ``sets``.

    Each comparison emits one row per matched ``set_no``, with its number of ``links`` and the ``root`` of its connected
    component. Both are local to that comparison.
    """
    members = hosts.select("group", "set_no", "n_shingles", "copies", "shingles")
    candidate_sets = candidates.join(sets.drop("group"), "set_no").select(
        members.columns
    )
    candidate_sets, members = salt_cogroup_inputs(
        candidate_sets, members, ["group"], "lane", _capacity_fraction(), "set_no"
    )
    schema = "set_no long, root long, links long"
    arrow_schema = arrow_layout(schema)

    def compare_group(
        key: tuple[pa.Scalar, ...], member_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        if len(candidate_table):
            union = arrays.count_by_key(arrays.from_lists(member_table["shingles"])[0])[
                0
            ]
            shingles, sizes = arrays.from_lists(candidate_table["shingles"])
            overlap_bounds = arrays.reduce_segments(
                arrays.find_sorted(shingles, union) >= 0, arrays.sizes_to_offsets(sizes)
            )
            candidate_table = candidate_table.filter(
                100 * overlap_bounds >= percent * sizes
            )
        if len(member_table) + len(candidate_table) < 2:
            return arrow_schema.empty_table()
        combined = pa.concat_tables(
            [member_table, candidate_table], promote_options="permissive"
        )
        adjacency = _build_adjacency_matrix(
            *arrays.from_lists(combined["shingles"]), len(member_table), percent
        )
        if key[1].as_py() > 0:
            adjacency[: len(member_table), : len(member_table)] = False
        set_ids = combined["set_no"].to_numpy()
        link_counts = np.einsum("ij,j->i", adjacency, combined["copies"].to_numpy())
        return pa.table(
            [set_ids, set_ids[_find_local_roots(adjacency)], link_counts],
            schema=arrow_schema,
        ).filter(link_counts > 0)

    return (
        members.groupBy("group", "lane")
        .cogroup(candidate_sets.groupBy("group", "lane"))
        .applyInArrow(compare_group, schema)
    )


def _build_adjacency_matrix(
    shingles: np.ndarray, sizes: np.ndarray, n_members: int, percent: int
) -> np.ndarray:
    """Build a symmetric adjacency matrix of the matches between all sets and the first ``n_members`` sets.

    Shingles that occur in exactly the same sets are merged into one weighted column to keep the matrix product small.
    """
    order = np.argsort(shingles)
    set_indices = arrays.segment_ids(sizes)[order]
    offsets = arrays.run_length_encode(shingles[order])[1]
    membership_hashes = arrays.reduce_segments(
        arrays.mix64(set_indices.view(np.uint64) + arrays.GOLDEN_RATIO_64), offsets
    )
    _, columns, weights = np.unique(
        membership_hashes, return_inverse=True, return_counts=True
    )
    columns = np.repeat(columns, np.diff(offsets))
    overlaps = np.zeros((len(sizes), n_members))
    for start in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        incidence = np.zeros((len(sizes), len(batch_weights)))
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ (incidence[:n_members] * batch_weights).T
    adjacency = np.zeros((len(sizes), len(sizes)), bool)
    adjacency[:, :n_members] = overlaps * (100 + percent) >= np.add.outer(
        percent * sizes, percent * sizes[:n_members]
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable index for each node of a symmetric adjacency matrix, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
