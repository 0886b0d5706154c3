import os
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.sources.hadoop import HadoopPath, find_last_path_number
from recordflow.sources.tables import DatedTable, KeyedTable, Table, UpsertTable
from recordflow.sources.workspace import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.helpers import get_physical_plan, collect_sorted_rows, table

DATED_SCHEMA = "id bigint, day date"


def test_append_is_idempotent_per_label(spark, tmp_path):
    for label in ("first", "first", "second"):
        Table(spark, str(tmp_path)).append(spark.range(2), label)
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]
    with pytest.raises(ConfigError, match="label"):
        Table(spark, str(tmp_path)).append(spark.range(2), "../outside")


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    target_table.append(spark.range(1), "first")
    with pytest.raises(PySparkException):
        target_table.append(
            spark.range(5, 9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            "second",
        )
    assert collect_sorted_rows(target_table.read()) == [(0,)]
    target_table.append(spark.range(5, 7), "second")
    assert collect_sorted_rows(target_table.read()) == [(0,), (5,), (6,)]
    assert collect_sorted_rows(target_table.added_by("second")) == [(5,), (6,)]


def test_replace_preserves_earlier_snapshots(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    assert not target_table.exists()
    target_table.replace(spark.range(2), "old")
    snapshot = target_table.read()
    target_table.replace(snapshot.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(target_table.read()) == [(10,), (11,)]
    assert (
        collect_sorted_rows(snapshot)
        == collect_sorted_rows(target_table.read(as_of="old"))
        == [(0,), (1,)]
    )
    assert [os.path.basename(folder) for folder in target_table.unused_folders()] == [
        "commit=0000000001-from1-old"
    ]


def test_compaction_preserves_rows_and_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("recordflow.sources.tables.COMPACT_AFTER", 3)
    totals = UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for label in ("a", "b", "c", "c", "a", "d"):
        totals.upsert(spark.range(1).selectExpr("id", "1L AS n"), label)
    assert collect_sorted_rows(totals.read()) == [(0, 4)]
    assert len(totals.unused_folders()) == 3
    assert collect_sorted_rows(totals.added_by("c")) == [(0, 1)]


def test_compaction_limits_commit_count_without_full_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("recordflow.sources.tables.COMPACT_AFTER", 3)
    dated_table = DatedTable(spark, str(tmp_path), "id", "day")
    rows = [(key, date(2025, 1, 1 + key % 2)) for key in range(6)]
    for row in rows:
        dated_table.append(table(spark, DATED_SCHEMA, [row]), f"load{row[0]}")
    assert collect_sorted_rows(dated_table.read()) == rows
    commits = {path.split("/")[-3] for path in dated_table.read().inputFiles()}
    assert commits == {"commit=0000000004-from1-load2", "commit=0000000008-from5-load5"}


def test_deduplication_prunes_date_partitions(spark, tmp_path):
    dated_table = DatedTable(spark, str(tmp_path), "id", "day")
    dated_table.append(
        table(spark, DATED_SCHEMA, [(1, date(2025, 1, 1)), (2, date(2025, 1, 2))])
    )
    new_records = dated_table.unseen(
        table(spark, DATED_SCHEMA, [(2, date(2025, 1, 2)), (3, date(2025, 1, 2))])
    )
    assert collect_sorted_rows(new_records, "id") == [(3,)]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(new_records)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 5000])
def test_latest_commit_is_found_in_few_probes(count):
    probes = []
    assert (
        find_last_path_number(
            lambda number: SimpleNamespace(
                exists=lambda: probes.append(1) or number <= count
            )
        )
        == count
    )
    assert len(probes) <= 26


def test_reads_and_writes_do_not_list_commit_history(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(HadoopPath, "children")
    # Simulate 5,000 earlier interrupted writes with empty manifests.
    (tmp_path / "_manifests").mkdir()
    for number in range(1, 5001):
        (tmp_path / f"_manifests/{number:010d}.json").touch()
    Table(spark, str(tmp_path)).replace(spark.range(1))
    probes, original_exists = [], HadoopPath.exists
    monkeypatch.setattr(
        HadoopPath, "exists", lambda path: probes.append(path) or original_exists(path)
    )
    Table(spark, str(tmp_path)).append(spark.range(1), "next")
    assert len(probes) < 50
    assert Table(spark, str(tmp_path)).read().count() == 2


def test_fetch_reads_only_buckets_for_requested_keys(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").count(), "id", buckets=4
    )
    for num_rows in (0, 40, 20):
        keyed_table.upsert(spark.range(num_rows))
    lookup_keys = spark.range(40).filter("pmod(hash(id), 4) = 1")
    # Corrupt the files in all other buckets so that reading them would fail.
    for path in tmp_path.glob("*/bucket_of_4=[023]/*.parquet"):
        path.write_text("unreadable")
    assert collect_sorted_rows(keyed_table.fetch(lookup_keys)) == collect_sorted_rows(
        lookup_keys, "id", "if(id < 20, 2, 1)"
    )
    with pytest.raises(ConfigError, match="buckets"):
        KeyedTable(spark, str(tmp_path), lambda df: df, "id", buckets=8)


def test_table_with_only_empty_writes_can_be_reopened(spark, tmp_path):
    DatedTable(spark, str(tmp_path), "id", "day").append(table(spark, DATED_SCHEMA, []))
    reopened = DatedTable(spark, str(tmp_path), "id", "day")
    reopened.append(
        reopened.unseen(table(spark, DATED_SCHEMA, [(1, date(2025, 1, 1))]))
    )
    assert collect_sorted_rows(reopened.read()) == [(1, date(2025, 1, 1))]


def test_scratch_scope_removes_only_its_own_data(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_path = materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        assert inner_path.startswith(get_checkpoint_folder(spark).removeprefix("file:"))
    assert not os.path.exists(inner_path)
    assert outer_df.count() == 1


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
