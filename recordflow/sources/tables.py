"""Parquet tables with incremental writes that can be safely retried after a failure.

Each write goes to a new directory ``commit=<number>-from<first>-<label>`` and is committed only once Spark has written
its ``_SUCCESS`` marker. A commit covers all writes from ``first`` through its own number: an append covers only itself,
and a replace covers the full history. Its manifest lists the few commits in that snapshot, so reads and writes never
list the table's history. Data is never overwritten or deleted, and a table supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.config import ConfigError
from recordflow.operators.keyed import first_per_key
from recordflow.sources.hadoop import HadoopPath, find_last_path_number

logger = logging.getLogger(__name__)

# Number of similarly sized commits that triggers compaction into a single commit.
COMPACT_AFTER = 32

DEFAULT_BUCKETS = 16

_LABEL = re.compile(r"[\w.-]+", re.ASCII)
_COMMIT_FOLDER = re.compile(r"commit=(\d+)-from\d+-.+")


class _Commit(NamedTuple):
    number: int
    first: int
    label: str

    @property
    def writes(self) -> int:
        return self.number - self.first + 1

    @property
    def name(self) -> str:
        return f"commit={self.number:010d}-from{self.first}-{self.label}"


class _Manifest(NamedTuple):
    """The active ``commits``, oldest first, and their ``schema``, which can't be inferred from an empty commit."""

    commits: list[_Commit]
    schema: dict


class Table:
    """A table that supports labelled appends and full replacement."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._attempts = 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest() is not None

    def has(self, label: str) -> bool:
        """Return whether the write with this label has been committed."""
        return self._labelled(label) is not None

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at the write labelled ``as_of``. Later writes don't affect it."""
        return self._rows(self._finished(as_of))

    def added_by(self, label: str) -> DataFrame:
        """Read only the rows stored by the write with this label."""
        commits, schema = self._finished(label)
        return self._rows(_Manifest(commits[-1:], schema))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows. This is a no-op if ``label`` is already committed, which makes batch replays idempotent."""
        if label is None or not self.has(label):
            latest = self._latest()
            self._commit(df, latest.commits if latest else [], label)
            self._compact_recent()

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._commit(df, [], label)

    def unused_folders(self) -> list[str]:
        """List superseded and aborted commit directories, which a retention policy may delete once readers finish."""
        active = [commit.number for commit in self._finished().commits]
        matches = filter(
            None,
            map(_COMMIT_FOLDER.fullmatch, HadoopPath(self.spark, self.path).children()),
        )
        return [
            f"{self.path}/{m[0]}"
            for m in matches
            if int(m[1]) < active[-1] and int(m[1]) not in active
        ]

    def _compact_recent(self) -> None:
        """Compact recent commits to limit their number in long-running streams without frequent full rewrites."""
        commits, schema = self._finished()
        recent = commits[-COMPACT_AFTER:]
        if len(recent) == COMPACT_AFTER and recent[0].writes <= sum(
            commit.writes for commit in recent[1:]
        ):
            self._commit(
                self._rows(_Manifest(recent, schema)),
                commits[:-COMPACT_AFTER],
                recent[-1].label,
            )

    def _commit(
        self, df: DataFrame, retained: Sequence[_Commit], label: str | None
    ) -> None:
        """Commit a new snapshot consisting of the ``retained`` commits followed by ``df``."""
        commit = _Commit(
            self._last_attempt() + 1,
            retained[-1].number + 1 if retained else 1,
            label or uuid.uuid4().hex,
        )
        manifest = json.dumps(_Manifest([*retained, commit], df.schema.jsonValue()))
        if label and not self.has(label):
            self._label_file(label).write_text(manifest)
        self._manifest_file(commit.number).write_text(manifest)
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{commit.name}")
        logger.info("Wrote %s in %s", commit.name, self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _rows(self, manifest: _Manifest) -> DataFrame:
        return self._scan(manifest).drop("commit")

    def _scan(self, manifest: _Manifest) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(manifest.schema).add("commit", "string")
        )
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{c.name}" for c in manifest.commits)
        )

    def _manifest_file(self, commit_number: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.path}/_manifests/{commit_number:010d}.json"
        )

    def _label_file(self, label: str) -> HadoopPath:
        """Return the path of the manifest copy for the first write committed under this label."""
        if not _LABEL.fullmatch(label):
            raise ConfigError(
                f"A label may hold only letters, digits, dots, dashes and underscores: '{label}'"
            )
        return HadoopPath(self.spark, f"{self.path}/_labels/{label}.json")

    def _last_attempt(self) -> int:
        self._attempts = find_last_path_number(self._manifest_file, self._attempts)
        return self._attempts

    def _if_finished(self, manifest_file: HadoopPath) -> _Manifest | None:
        """Load a manifest, or return None if the file is missing or truncated, or its write was never committed."""
        try:
            commits, schema = json.loads(
                manifest_file.read_text() if manifest_file.exists() else ""
            )
        except ValueError:
            return None
        manifest = _Manifest([_Commit(*commit) for commit in commits], schema)
        success_marker = HadoopPath(
            self.spark, f"{self.path}/{manifest.commits[-1].name}/_SUCCESS"
        )
        return manifest if success_marker.exists() else None

    def _labelled(self, label: str) -> _Manifest | None:
        return self._if_finished(self._label_file(label))

    def _latest(self) -> _Manifest | None:
        manifest_files = map(self._manifest_file, range(self._last_attempt(), 0, -1))
        return next(filter(None, map(self._if_finished, manifest_files)), None)

    def _finished(self, label: str | None = None) -> _Manifest:
        if manifest := self._latest() if label is None else self._labelled(label):
            return manifest
        raise FileNotFoundError(
            f"No finished write in {self.path}"
            + (f" is labelled '{label}'" if label else "")
        )


class UpsertTable(Table):
    """A merge-on-read table that supports upserts by key, at a cost proportional to the size of the change.

    An upsert stores only the changed rows, and reads reconcile them with older rows using ``merge``. That function
    receives the rows of consecutive commits, with a ``commit`` column that sorts in write order. Compaction applies
    it to recent commits only, so merging incrementally must give the same result as merging in one pass.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._merge = merge

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, in which rows that share a key must already be merged."""
        self.append(df, label)

    def _rows(self, manifest: _Manifest) -> DataFrame:
        return self._settled(self._scan(manifest), manifest)

    def _settled(self, df: DataFrame, manifest: _Manifest) -> DataFrame:
        return (self._merge(df) if len(manifest.commits) > 1 else df).drop("commit")


class KeyedTable(UpsertTable):
    """An upsert table that supports lookups by ``key``, partitioned into hash buckets and sorted by key within each.

    ``merge`` must process each key independently. The number of ``buckets`` can't change after the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        key: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, path, merge)
        self._key = key
        self._buckets = buckets
        self._column = f"bucket_of_{buckets}"
        if (latest := self._latest()) and self._column not in StructType.fromJson(
            latest.schema
        ).names:
            raise ConfigError(f"The table {path} wasn't written with {buckets} buckets")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, scanning only the matching buckets."""
        manifest = self._finished()
        lookup_keys = keys_df.select(self._key)
        bucket_ids = lookup_keys.agg(F.collect_set(self._bucket())).first()[0]
        pruned_df = self._scan(manifest).filter(F.col(self._column).isin(bucket_ids))
        return self._settled(
            pruned_df.join(lookup_keys, self._key, "left_semi").select(
                pruned_df.columns
            ),
            manifest,
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self._key), F.lit(self._buckets))

    def _commit(
        self, df: DataFrame, retained: Sequence[_Commit], label: str | None
    ) -> None:
        super()._commit(df.withColumn(self._column, self._bucket()), retained, label)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing, unlike repartitioning, lets Spark split a skewed bucket across multiple tasks.
        sorted_df = df.hint("rebalance", F.col(self._column)).sortWithinPartitions(
            self._column, self._key
        )
        return sorted_df.write.partitionBy(self._column)

    def _settled(self, df: DataFrame, manifest: _Manifest) -> DataFrame:
        return super()._settled(df.drop(self._column), manifest)


class DatedTable(Table):
    """A table with one row per ``key``, partitioned by ``date`` and sorted by key within each partition.

    All rows with the same key must have the same non-null date. Duplicates can then be detected however late they
    arrive, by scanning only the key column for a batch's dates and key range. If ``first_by`` is set, a write may
    contain duplicate keys: the first row by those columns is kept, reusing the shuffle that sorts the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        date: str,
        first_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self._key = key
        self._date = date
        self._first_by = first_by

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key isn't in the table yet."""
        if not self.exists():
            return df
        day = F.unix_date(self._date)
        days, min_key, max_key = df.agg(
            F.collect_set(day), F.min(self._key), F.max(self._key)
        ).first()
        existing_df = self.read().filter(
            day.isin(days) & F.col(self._key).between(min_key, max_key)
        )
        # Semi-join first so that Spark can broadcast a small batch's keys instead of shuffling the existing keys.
        duplicate_keys = existing_df.select(self._key).join(
            df.select(self._key).distinct(), self._key, "left_semi"
        )
        return df.join(duplicate_keys, self._key, "left_anti").select(*df.columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Range partitioning spreads a skewed date across tasks and narrows each file's key range for data skipping.
        sort_columns = [self._date, self._key]
        partitioned_df = df.repartitionByRange(*sort_columns)
        output_df = (
            first_per_key(partitioned_df, sort_columns, self._first_by)
            if self._first_by
            else partitioned_df
        )
        return output_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            self._date
        )
