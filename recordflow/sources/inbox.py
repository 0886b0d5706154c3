"""List pending files in inbox folders.

Spark's file sources can't be used here: they skip empty files and names with a leading underscore, which feeds must
also account for.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.feeds import FeedSource
from recordflow.sources.files import list_files

_SCHEMA = "source_name string, file_name string, modified_at timestamp_ntz, files_ahead bigint"
_ENTRIES_PER_BATCH = 10_000


def list_inboxes(spark: SparkSession, sources: Sequence[FeedSource]) -> DataFrame:
    """List the inbox files that match each source's allowed extensions. The listing runs on the executors.

    ``files_ahead`` is a file's 0-based position within its source, ordered oldest first with ties broken by name.
    """
    inboxes = [
        (source.source_name, source.inbox, tuple(source.allowed_extensions))
        for source in sources
    ]

    def list_inbox_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, folder, extensions in (
            inboxes[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            files = (
                file
                for file in list_files(folder)
                if file.base_name.endswith(extensions)
            )
            sorted_files = sorted(
                (file.mtime_ns // 1000, file.base_name) for file in files
            )
            for positions in batched(range(len(sorted_files)), _ENTRIES_PER_BATCH):
                mtimes, file_names = zip(
                    *(sorted_files[position] for position in positions)
                )
                yield pa.record_batch(
                    {
                        "source_name": [name] * len(file_names),
                        "file_name": file_names,
                        "modified_at": pa.array(mtimes, pa.timestamp("us")),
                        "files_ahead": positions,
                    }
                )

    num_partitions = min(len(inboxes), spark.sparkContext.defaultParallelism)
    return spark.range(len(inboxes), numPartitions=num_partitions).mapInArrow(
        list_inbox_files, _SCHEMA
    )
