"""Filesystem integration tests for the ingestion job. All feed data is synthetic, and some is deliberately malformed."""

import gzip
import json
import os
import re
import threading
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from recordflow.config import ConfigError
from recordflow.jobs import ingest, receiving
from recordflow.jobs.ingest import Ingestion
from recordflow.jobs.inspection import (
    inspect_archives,
    inspect_objects,
    with_source_batch_number,
)
from recordflow.jobs.positions import PositionsTable
from recordflow.operators.sheets import current_lines
from recordflow.sources.feeds import ColumnRule, FeedSource
from recordflow.sources.object_store import ObjectStore
from recordflow.streaming.inbox import InboxWatcher
from tests.helpers import counting_jobs, collect_sorted_rows, table

SOURCE = FeedSource(
    source_name="positions",
    allowed_extensions=(".txt",),
    header_prefix="HDR",
    trailer_prefix="TRL",
    column_delimiter="|",
    expected_columns=("account", "alt_a", "quantity", "market_value"),
    column_rules=(ColumnRule(1, required=True), ColumnRule(3, cell_type="integer")),
)
CSV_HEADER = "account,alt_a,quantity,market_value\n"
FILE_TIMESTAMP = "19700101T000100"
DIGEST_PATTERN = re.compile(r"\.[0-9a-f]{16}-[0-9a-f]{32}")


def with_header_and_trailer(*rows: str) -> str:
    return "\n".join(
        [
            "HDR 2025276",
            "account|alt_a|quantity|market_value",
            *rows,
            "",
            f"TRL {len(rows)}",
            "",
        ]
    )


class IngestDirs:
    """Manage the directories and object store used by an ingestion test."""

    def __init__(self, spark, path: Path):
        self.spark = spark
        self.path = path
        self.store = ObjectStore(str(path / "store"))

    def ingestion(self, source=SOURCE, **settings) -> Ingestion:
        return Ingestion(self.spark, [source], str(self.path), self.store, **settings)

    def send(
        self, name: str, contents: str, modified: int = 60, source: str = "positions"
    ) -> None:
        staging_path = self.path / "draft"
        staging_path.write_bytes(contents.encode(errors="surrogateescape"))
        os.utime(staging_path, (modified, modified))
        (self.path / source / "inbox").mkdir(parents=True, exist_ok=True)
        staging_path.rename(self.path / source / "inbox" / name)

    def files(self, folder: str) -> dict[str, str]:
        """Return a folder's decompressed file contents, keyed by relative path with digests removed."""
        root = self.path / folder
        paths = (path for path in root.rglob("*") if path.is_file())
        raw_contents = {
            DIGEST_PATTERN.sub("", str(path.relative_to(root))): path.read_bytes()
            for path in paths
        }
        decompressed = {
            name: gzip.decompress(data)
            for name, data in raw_contents.items()
            if name.endswith(".gz")
        }
        return {
            name: data.decode() for name, data in (raw_contents | decompressed).items()
        }

    def block(self, name: str) -> Path:
        """Make a file's upload fail by creating a directory at its destination path."""
        blocking_dir = self.path / f"store/positions/2025-10-03/{name}.csv"
        blocking_dir.mkdir(parents=True)
        return blocking_dir


@pytest.fixture
def site(spark, tmp_path):
    return IngestDirs(spark, tmp_path)


def test_first_run_creates_directories(site):
    assert site.ingestion().run_backlog().collect() == []
    assert sorted(path.name for path in (site.path / "positions").iterdir()) == [
        "archive",
        "inbox",
        "output",
    ]


def test_routes_files_by_disposition(site):
    input_files = {
        "_a {date}: 1%.txt": with_header_and_trailer(
            ' x,"y"\\ |é|007|', "|a|1.5|", "short"
        ),
        "miscounted.txt": with_header_and_trailer("x|a|1|2").replace("TRL 1", "TRL 2"),
        "empty.txt": "",
        "unlucky.txt": with_header_and_trailer(),
        "ignored.TXT": with_header_and_trailer(),
    }
    for name, contents in input_files.items():
        site.send(name, contents)
    site.block("unlucky.txt")

    ledger_df = site.ingestion().run_backlog()

    accepted_name = "_a {date}: 1%.txt"
    clean_csv = CSV_HEADER + '" x,""y""\\ ",é,007,\n'
    outcomes = [
        (accepted_name, "accepted"),
        ("empty.txt", "rejected"),
        ("miscounted.txt", "rejected"),
        ("unlucky.txt", "failed"),
    ]
    assert collect_sorted_rows(ledger_df, "file_name", "disposition") == outcomes
    assert collect_sorted_rows(
        ledger_df.filter("upload_error IS NOT NULL"), "file_name"
    ) == [("unlucky.txt",)]
    assert site.files("positions/inbox") == {"ignored.TXT": input_files["ignored.TXT"]}
    assert site.files("positions/archive") == {
        f"{folder}/{name}.{FILE_TIMESTAMP}.gz": input_files[name]
        for name, folder in outcomes
    }
    assert site.files("positions/output/clean") == {
        f"{accepted_name}.{FILE_TIMESTAMP}.csv": clean_csv,
        f"unlucky.txt.{FILE_TIMESTAMP}.csv": CSV_HEADER,
    }
    assert site.files("store/positions") == {
        f"2025-10-03/{accepted_name}.csv": clean_csv
    }
    assert site.store.tags_of(f"positions/2025-10-03/{accepted_name}.csv") == {
        "outType": "clean",
        "source": "positions",
    }
    errors = site.files("positions/output/errors")[
        f"{accepted_name}.{FILE_TIMESTAMP}.tsv"
    ].splitlines()
    assert [line.split("\t")[:3] for line in errors] == [
        ["2", "1", "REQUIRED"],
        ["2", "3", "TYPE"],
        ["3", "0", "COLUMN_COUNT"],
    ]
    reports = site.files("positions/output/reject")
    assert (
        len(reports) == 2
        and len(reports[f"empty.txt.{FILE_TIMESTAMP}.jsonl"].splitlines()) == 3
    )
    assert json.loads(reports[f"miscounted.txt.{FILE_TIMESTAMP}.jsonl"]) == {
        "code": "COUNT_MISMATCH",
        "line_no": 5,
        "found_text": "TRL 2",
        "message": "Expected a row count of 1",
    }

    mtimes_before = {path: path.stat().st_mtime_ns for path in site.path.rglob("*")}
    assert collect_sorted_rows(site.ingestion().run_backlog()) == collect_sorted_rows(
        ledger_df
    )
    assert {
        path: path.stat().st_mtime_ns for path in site.path.rglob("*")
    } == mtimes_before


def test_processes_backlog_oldest_first_in_bounded_batches(site):
    for name, modified in {"a.txt": 3, "c.txt": 1, "b.txt": 1}.items():
        site.send(name, with_header_and_trailer("x|a|1|2"), modified)
    plain_source = replace(
        SOURCE, clean_header=False, tagging=False, key_template="{file}"
    )
    ledger_df = site.ingestion(plain_source, max_files=2).run_backlog()
    assert [
        row[1:]
        for row in collect_sorted_rows(
            ledger_df, "file_id", "shiftright(file_id, 32)", "file_name"
        )
    ] == [
        (1, "b.txt"),
        (1, "c.txt"),
        (2, "a.txt"),
    ]
    assert site.files("store") == dict.fromkeys(
        ["a.txt", "b.txt", "c.txt"], "x,a,1,2\n"
    )


@pytest.mark.parametrize(
    "step", ["Batch.receive", "judge_frames", "check_rows", "gzip_files"]
)
def test_next_run_resumes_interrupted_batch(site, monkeypatch, step):
    def crash(*_):
        raise InterruptedError

    site.send("a.txt", with_header_and_trailer("x|a|1|2"))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(f"recordflow.jobs.ingest.{step}", crash)
        site.ingestion().run_backlog()
    assert site.files("positions/archive") == {}
    assert collect_sorted_rows(
        site.ingestion().run_backlog(), "file_name", "upload_attempts"
    ) == [("a.txt", 1)]
    assert site.files("positions/archive") == {
        f"accepted/a.txt.{FILE_TIMESTAMP}.gz": with_header_and_trailer("x|a|1|2")
    }
    assert site.files("store/positions") == {
        "2025-10-03/a.txt.csv": CSV_HEADER + "x,a,1,2\n"
    }


def test_backlog_is_listed_once_and_does_not_block_other_sources(site, monkeypatch):
    listed_sources = []
    list_inboxes = receiving.list_inboxes

    def list_with_late_arrival(spark, sources):
        listed_sources.append([source.source_name for source in sources])
        if len(listed_sources) == 2:
            site.send("late.txt", "", source="quiet")
        return list_inboxes(spark, sources)

    monkeypatch.setattr(receiving, "list_inboxes", list_with_late_arrival)
    for name in ("a.txt", "b.txt", "c.txt"):
        site.send(name, "")
    sources = [replace(SOURCE, max_files=2), replace(SOURCE, source_name="quiet")]
    ledger_df = with_source_batch_number(
        Ingestion(site.spark, sources, str(site.path), site.store).run_backlog()
    )
    expected = [("a.txt", 1, 1), ("b.txt", 1, 1), ("c.txt", 2, 2), ("late.txt", 2, 1)]
    assert collect_sorted_rows(ledger_df, "file_name", "batch", "batch_no") == expected
    assert listed_sources == [["positions", "quiet"], ["quiet"]]


def test_spark_job_count_per_batch_is_bounded(site):
    site.send("a.txt", with_header_and_trailer("x|a|1|2"))
    with counting_jobs(site.spark) as jobs:
        site.ingestion().run_backlog()
    assert 0 < len(jobs) <= 18


def test_files_with_same_name_and_mtime_have_separate_outputs(site):
    ingestion = site.ingestion()
    versions = [
        with_header_and_trailer("x|a|1|2"),
        with_header_and_trailer("x|a|1|2").replace("\n", "\r\n"),
    ]
    for contents in versions:
        site.send("a.txt", contents)
        ingestion.run_backlog()
    archives = (site.path / "positions/archive/accepted").iterdir()
    assert {gzip.decompress(path.read_bytes()).decode() for path in archives} == set(
        versions
    )
    assert len(list((site.path / "positions/output/clean").iterdir())) == 2


def test_preserves_bytes_through_validation_and_upload(site):
    site.send("marked.txt", "\ufeff" + with_header_and_trailer())
    site.send(
        "mixed.txt", with_header_and_trailer("M\udcfcller|a|1|2", "lone\rreturn|a|1|2")
    )
    ingestion = site.ingestion()
    ledger_df = ingestion.run_backlog()
    assert collect_sorted_rows(ledger_df, "reasons", "clean_rows", "invalid_rows") == [
        ("", 1, 1),
        ("BAD_HEADER", 0, 0),
    ]
    assert site.files("store/positions") == {
        "2025-10-03/mixed.txt.csv": CSV_HEADER + "lone\rreturn,a,1,2\n"
    }
    assert site.files("positions/output/errors")[
        f"mixed.txt.{FILE_TIMESTAMP}.tsv"
    ].startswith("1\t0\tENCODING")

    (site.path / "store/positions/2025-10-03/mixed.txt.csv").write_text(CSV_HEADER)
    assert collect_sorted_rows(
        inspect_objects(ingestion), "clean_rows", "published_rows"
    ) == [(1, 0)]


def test_rejects_invalid_cell_pattern_on_init(site):
    with pytest.raises(ConfigError, match="pattern"):
        site.ingestion(
            replace(SOURCE, column_rules=(ColumnRule(1, cell_pattern="a)(b"),))
        )


def test_max_length_file_name_does_not_block_batch(site):
    site.send("é" * 125 + ".txt", "")
    ingestion = site.ingestion()
    ingestion.run_backlog()
    assert collect_sorted_rows(
        inspect_archives(ingestion), "disposition", "line_count"
    ) == [("rejected", 0)]


def test_skips_files_deleted_or_replaced_after_listing(site):
    site.send("replaced.txt", with_header_and_trailer(), modified=60)
    ingestion = site.ingestion()
    schema = "source_name string, file_name string, modified_at timestamp_ntz"
    ingestion.ingest(
        table(
            site.spark,
            schema,
            [("positions", "withdrawn.txt", 0), ("positions", "replaced.txt", 0)],
        )
    )
    assert ingestion.ledger().collect() == []
    assert list(site.files("positions/inbox")) == ["replaced.txt"]


@pytest.mark.parametrize("sources", [[], [SOURCE, SOURCE]])
def test_rejects_missing_or_duplicate_sources(site, sources):
    with pytest.raises(ConfigError, match="source"):
        Ingestion(site.spark, sources, str(site.path), site.store)


def test_retry_publishes_only_failed_files_that_are_not_superseded(site):
    site.send("late.txt", with_header_and_trailer("x|a|1|2"))
    site.send("resent.txt", with_header_and_trailer("old|a|1|2"))
    blocking_dirs = [site.block("late.txt"), site.block("resent.txt")]
    site.ingestion().run_backlog()
    for blocking_dir in blocking_dirs:
        blocking_dir.rmdir()
    site.send("resent.txt", with_header_and_trailer("new|a|1|2"), modified=120)
    site.ingestion().run_backlog()

    for _ in range(2):
        assert collect_sorted_rows(
            site.ingestion().retry_failed(),
            "file_name",
            "disposition",
            "upload_attempts",
        ) == [
            ("late.txt", "accepted", 2),
            ("resent.txt", "accepted", 1),
            ("resent.txt", "failed", 1),
        ]
    published = site.files("store/positions/2025-10-03")
    assert published == {
        "late.txt.csv": CSV_HEADER + "x,a,1,2\n",
        "resent.txt.csv": CSV_HEADER + "new,a,1,2\n",
    }
    assert list(site.files("positions/archive/failed")) == [
        f"resent.txt.{FILE_TIMESTAMP}.gz"
    ]
    assert len(site.files("positions/archive/accepted")) == 2


def test_watcher_finishes_batch_on_shutdown_and_resumes(site, monkeypatch):
    archiving_started = threading.Event()
    gzip_files = ingest.gzip_files
    monkeypatch.setattr(
        ingest, "gzip_files", lambda *args: (archiving_started.set(), gzip_files(*args))
    )
    site.send("first.txt", with_header_and_trailer("x|a|1|2"), modified=1_700_000_000)
    site.send("second.txt", with_header_and_trailer("x|a|1|2"), modified=1_700_000_001)
    checkpoint = str(site.path / "checkpoint")

    watcher = InboxWatcher(site.ingestion(max_files=1), checkpoint, poll_seconds=0.1)
    assert archiving_started.wait(timeout=300)
    watcher.stop()
    assert len(site.files("positions/archive/accepted")) == 1
    assert list(site.files("positions/inbox")) == ["second.txt"]

    site.send("_ancient.txt", "", modified=1)
    watcher = InboxWatcher(site.ingestion(), checkpoint, poll_seconds=0.1)
    watcher.catch_up()
    watcher.stop()
    assert collect_sorted_rows(site.ingestion().ledger(), "file_name") == [
        ("_ancient.txt",),
        ("first.txt",),
        ("second.txt",),
    ]
    assert site.files("positions/inbox") == {}
    assert not any(
        b".txt" in path.read_bytes()
        for path in (site.path / "checkpoint/offsets").iterdir()
    )


def test_positions_keep_row_numbers_and_are_replaced_on_reload(site, short_stretches):
    sheet = [
        {
            "sheet_id": 1,
            "row_no": 1,
            "entity_id": "E",
            "alt_a": "a",
            "market_code": "DE",
            "line_id": "L",
        }
    ]
    lines_df = current_lines(table(site.spark, "instrument_sheet", sheet))
    ingestion = site.ingestion()
    positions = PositionsTable(site.spark, str(site.path / "table"))
    site.send(
        "_a.txt",
        with_header_and_trailer(
            "bad", '#x,"y" |a|007|-1.005', "||x|", "bad", f"z|b|{2**63}|", "bad"
        ),
    )
    site.send("b.txt", with_header_and_trailer("w|a|1|" + "9" * 17))

    positions.load(ingestion, ingestion.run_backlog(), lines_df)
    unchanged_row = ("b.txt", 1, "w", 1, None, "DE")
    columns = (
        "file_name",
        "row_no",
        "account",
        "quantity",
        "market_value",
        "market_code",
    )
    assert collect_sorted_rows(positions.read(), *columns) == [
        ("_a.txt", 2, '#x,"y" ', 7, Decimal("-1.01"), "DE"),
        ("_a.txt", 5, "z", None, None, None),
        unchanged_row,
    ]

    site.send("_a.txt", with_header_and_trailer(), modified=120)
    pending_df = positions.not_loaded(ingestion.run_backlog())
    assert collect_sorted_rows(pending_df, "file_name", "clean_rows") == [("_a.txt", 0)]
    positions.load(ingestion, pending_df, lines_df)
    assert collect_sorted_rows(positions.read(), *columns) == [unchanged_row]
