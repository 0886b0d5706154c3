"""Count hashed keys across a corpus and look up the counts for each document's keys.

Counts are stored in shards of bounded size, whose number grows with the corpus. If their total size is within a
threshold, the shards are broadcast as files that an executor's workers share through memory mapping. Otherwise each
block's distinct keys are shuffled to the shards, which gives the same results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from recordflow.functions.numbers import div
from recordflow.llm import arrays
from recordflow.llm.blocks import (
    TextBlock,
    arrow_layout,
    split_into_blocks,
    map_blocks,
    map_texts,
)
from recordflow.llm.frames import (
    materialize_for_hash_join,
    corpus_size,
    salt_cogroup_inputs,
    shard_count,
)
from recordflow.sources.hadoop import HadoopPath
from recordflow.sources.workspace import materialize, new_folder_path

MAX_BROADCAST_BYTES = 256 << 20

# Bytes of input text per shard, and bytes of requested keys that a task looks up at a time.
SHARD_TEXT_BYTES = 8 << 20
REQUEST_BYTES = 32 << 20
PARCEL_ROWS = 1024

# Each shard in a broadcast file has a header with its ID and size. The header and trailer preserve 8-byte alignment.
_FILE_BYTES = 64 << 20
_HEADER = "%16d%16d"
_HEADER_BYTES = 32
_ENDING = "\n" * 8

# Extracts the keys of a block, at least one per text.
KeyExtractor = Callable[[TextBlock], np.ndarray]


class ShardFormat(Protocol):
    """Serialization format for a shard's counts. It receives keys truncated to the low bits that fit ``key_type``."""

    key_type: type

    def write(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Serialize the ``counts`` of sorted, distinct ``keys`` into a shard."""

    def read(self, shard: bytes, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key in ``shard``."""


class ExactCounts:
    """Shard format that stores sorted keys with their exact counts."""

    key_type = np.uint64

    def write(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        return keys.tobytes() + counts.astype(np.uint64).tobytes()

    def read(self, shard: bytes, keys: np.ndarray) -> np.ndarray:
        shard_keys, counts = np.frombuffer(shard, np.uint64).reshape(2, -1)
        indices = arrays.find_sorted(keys, shard_keys)
        return np.where(indices < 0, 0.0, counts[indices])


@dataclass(frozen=True)
class CountTable:
    """Materialized ``shards`` counting ``total`` occurrences of ``distinct`` keys across ``documents`` texts."""

    shards: DataFrame
    shard_count: int
    keys_of: KeyExtractor
    form: ShardFormat
    documents: int
    size: int
    distinct: int
    total: int


def count_keys(docs: DataFrame, key_fn: KeyExtractor, fmt: ShardFormat) -> CountTable:
    """Count the 64-bit keys of all texts.

    Keys are pre-aggregated per block before the shuffle, and each shard merges its partial counts incrementally, so
    even a hot key that appears in every block uses no more memory than any other.
    """
    num_docs, text_bytes = corpus_size(docs)
    num_shards = shard_count(text_bytes, SHARD_TEXT_BYTES)
    buffer_bytes = arrays.PORTION_BYTES
    schema = "shard long, data binary, size long, distinct long, total long"
    arrow_schema = arrow_layout(schema)

    def count_block(_: pa.RecordBatch, block: TextBlock) -> list:
        keys, counts = arrays.count_by_key(key_fn(block))
        shard_ids, offsets = arrays.run_length_encode(
            arrays.hash_to_range(keys, num_shards)
        )
        return [
            shard_ids,
            *(
                arrays.to_blobs(x, offsets)
                for x in (keys.astype(fmt.key_type), counts.astype(np.uint32))
            ),
        ]

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, fmt.key_type)
        counts = np.zeros(0, np.uint32)
        for chunk in arrays.coalesce_batches(batches, buffer_bytes):
            keys = np.append(keys, arrays.from_blobs(chunk["keys"], fmt.key_type))
            keys, counts = arrays.sum_by_key(
                keys, np.append(counts, arrays.from_blobs(chunk["counts"], np.uint32))
            )
        data = fmt.write(keys, counts)
        yield pa.record_batch(
            [[key[0].as_py()], [data], [len(data)], [len(keys)], [counts.sum()]],
            schema=arrow_schema,
        )

    partial_counts_df = map_blocks(
        docs.select("text"), count_block, "shard long, keys binary, counts binary"
    )
    shards_df = materialize(
        partial_counts_df.groupBy("shard").applyInArrow(build_shard, schema)
    )
    totals = [
        value or 0
        for value in shards_df.groupBy().sum("size", "distinct", "total").first()
    ]
    return CountTable(
        shards_df.select("shard", "data"), num_shards, key_fn, fmt, num_docs, *totals
    )


def with_counts(
    docs: DataFrame,
    table: CountTable,
    summary_fn: Callable[[TextBlock, np.ndarray], Sequence],
    schema: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add or replace the columns of ``schema``, computed by ``summary_fn`` from each block and its key counts."""
    if table.size > max_broadcast_bytes:
        return _with_counts_via_shuffle(docs, table, summary_fn, schema)
    key_fn = table.keys_of
    fmt = table.form
    num_shards = table.shard_count
    files = _broadcast_shard_files(table)

    def summarize_block(block: TextBlock) -> Sequence:
        shards_by_id = dict(_memory_map_shards(files))
        keys, inverse = np.unique(key_fn(block), return_inverse=True)
        shard_ids, offsets = arrays.run_length_encode(
            arrays.hash_to_range(keys, num_shards)
        )
        counts = np.zeros(len(keys))
        for shard_id, (start, end) in zip(shard_ids.tolist(), pairwise(offsets)):
            counts[start:end] = _lookup_shard_counts(
                fmt, shards_by_id.get(shard_id), keys[start:end]
            )
        return summary_fn(block, counts[inverse])

    summary = map_texts(F.col("text"), summarize_block, schema)
    return docs.withColumns(
        {name: summary[name] for name in arrow_layout(schema).names}
    )


def _broadcast_shard_files(table: CountTable) -> list[str]:
    """Distribute the shards to all current and future executors as files, and return the file names.

    The files must outlive any scratch scope, since executors that join later also fetch them.
    """
    spark = table.shards.sparkSession
    folder = new_folder_path(spark, "counts")
    header = F.format_string(_HEADER, "shard", F.length("data"))
    framed_df = table.shards.select(F.concat(header, F.col("data").cast("string")))
    framed_df.coalesce(table.size // _FILE_BYTES + 1).write.text(
        folder, compression="none", lineSep=_ENDING
    )
    names = [
        name
        for name in HadoopPath(spark, folder).children()
        if name.startswith("part-")
    ]
    for name in names:
        spark.sparkContext.addFile(f"{folder}/{name}")
    return names


def _memory_map_shards(files: Sequence[str]) -> Iterator[tuple[int, memoryview]]:
    for name in files:
        remaining = memoryview(pa.memory_map(SparkFiles.get(name)).read_buffer())
        while remaining:
            shard_id, size = map(int, bytes(remaining[:_HEADER_BYTES]).split())
            yield shard_id, remaining[_HEADER_BYTES:][:size]
            remaining = remaining[_HEADER_BYTES + size + len(_ENDING) :]


def _lookup_shard_counts(
    fmt: ShardFormat, shard: bytes | memoryview | None, keys: np.ndarray
) -> np.ndarray:
    return fmt.read(shard, keys.astype(fmt.key_type)) if shard else np.zeros(len(keys))


def _with_counts_via_shuffle(
    docs: DataFrame,
    table: CountTable,
    summary_fn: Callable[[TextBlock, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Shuffle-based implementation of ``with_counts`` for a table of any size.

    Each run of consecutive rows, identified by its first ``row``, sends its distinct keys to the shards as lookup
    requests. Responses contain only the counts, in key order, and are cogrouped with the texts in chunks of rows
    (the ``parcel`` column). That cogroup shuffles the texts once.
    """
    key_fn = table.keys_of
    fmt = table.form
    num_shards = table.shard_count
    chunk_rows = PARCEL_ROWS
    schemas = (
        "row long, shard long, keys binary",
        "row long, shard long, counts binary",
        f"row long, {schema}",
    )
    request_schema, response_schema, result_schema = map(arrow_layout, schemas)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (
            run
            for batch in batches
            for run in _split_consecutive_runs(batch, chunk_rows)
        ):
            keys = arrays.count_by_key(key_fn(TextBlock(run["text"])))[0]
            shard_ids, offsets = arrays.run_length_encode(
                arrays.hash_to_range(keys, num_shards)
            )
            blobs = arrays.to_blobs(keys.astype(fmt.key_type), offsets)
            yield pa.record_batch(
                [pa.repeat(run["row"][0], len(shard_ids)), shard_ids, blobs],
                schema=request_schema,
            )

    def lookup_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys = arrays.from_blobs(requests["keys"], fmt.key_type)
        counts = _lookup_shard_counts(
            fmt, shard["data"][0].as_py() if len(shard) else None, keys
        )
        offsets = arrays.sizes_to_offsets(requests["size"].to_numpy() // keys.itemsize)
        return pa.table(
            [requests["row"], requests["shard"], arrays.to_blobs(counts, offsets)],
            schema=response_schema,
        )

    def summarize_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("row")
        responses = responses.sort_by([("row", "ascending"), ("shard", "ascending")])
        run_starts, offsets = arrays.run_length_encode(responses["row"].to_numpy())
        bounds = [*np.searchsorted(chunk["row"].to_numpy(), run_starts), len(chunk)]
        results = []
        for (start, end), (low, high) in zip(pairwise(bounds), pairwise(offsets)):
            block = TextBlock(chunk["text"][start:end])
            counts = arrays.from_blobs(responses["counts"][low:high], float)
            inverse = np.unique(key_fn(block), return_inverse=True)[1]
            results.append(
                [chunk["row"][start:end], *summary_fn(block, counts[inverse])]
            )
        return pa.concat_tables(
            pa.table(columns, schema=result_schema) for columns in results
        )

    def group_by_chunk(df: DataFrame) -> GroupedData:
        return df.withColumn("parcel", div(F.col("row"), chunk_rows)).groupBy("parcel")

    indexed_df = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("document"),
        )
    )
    texts_df = indexed_df.select("row", "document.text")
    requests_df = materialize(
        texts_df.mapInArrow(build_requests, schemas[0]).withColumn(
            "size", F.length("keys")
        )
    )
    requests_df, shards_df = salt_cogroup_inputs(
        requests_df,
        table.shards,
        ["shard"],
        "lane",
        F.col("size") / REQUEST_BYTES,
        "row",
    )
    responses_df = (
        requests_df.groupBy("shard", "lane")
        .cogroup(shards_df.groupBy("shard", "lane"))
        .applyInArrow(lookup_counts, schemas[1])
    )
    results_df = (
        group_by_chunk(texts_df)
        .cogroup(group_by_chunk(materialize(responses_df)))
        .applyInArrow(summarize_chunk, schemas[2])
    )
    document = F.col("document")
    for name in result_schema.names[1:]:
        document = document.withField(name, F.col(name))
    return (
        indexed_df.join(materialize_for_hash_join(results_df), "row")
        .select(document.alias("document"))
        .select("document.*")
    )


def _split_consecutive_runs(
    batch: pa.RecordBatch, chunk_rows: int
) -> list[pa.RecordBatch]:
    """Split ``batch`` at gaps in its row IDs and at chunk and block boundaries."""
    row_ids = batch["row"].to_numpy()
    is_start = arrays.run_start_mask(
        row_ids - np.arange(len(batch))
    ) | arrays.run_start_mask(row_ids // chunk_rows)
    is_start[[rows.start for rows in split_into_blocks(batch["text"])]] = True
    return [
        batch[start:end]
        for start, end in pairwise([*np.flatnonzero(is_start), len(batch)])
    ]
