import gzip
import random

import pytest
from pyspark.sql import functions as F

from recordflow.session import spark_settings
from recordflow.sources.files import map_files, move_file, whole_file
from recordflow.sources.named_files import gzip_files, write_lines
from recordflow.sources.object_store import ObjectStore
from recordflow.sources.text_files import read_lines
from tests.helpers import collect_sorted_rows, table


@pytest.mark.parametrize("stretch_bytes", [7, 4000])
def test_chunked_read_preserves_line_numbers_and_content(
    spark, tmp_path, monkeypatch, stretch_bytes
):
    monkeypatch.setattr("recordflow.sources.text_files.STRETCH_BYTES", stretch_bytes)
    lines = ["" if i % 7 == 0 else f"é{i}" * (i % 20) for i in range(400)] + [
        "no line feed"
    ]
    contents = {1: "\n".join(lines), 2: "\ufeffa\r\n \r\nb\rc\r\n", 3: ""}
    for file_id, text in contents.items():
        (tmp_path / f"_{file_id}").write_bytes(text.encode())
    files_df = table(
        spark,
        "file_id bigint, path string",
        [(file_id, f"{tmp_path}/_{file_id}") for file_id in contents],
    )
    expected = [(1, *line) for line in enumerate(lines, 1) if line[1]] + [
        (2, 1, "\ufeffa"),
        (2, 3, "b\rc"),
    ]
    lines_df = read_lines(files_df, "header", "names", "trailer").cache()
    assert collect_sorted_rows(lines_df, "file_id", "line_no", "line_text") == expected
    assert [
        row[2] for row in collect_sorted_rows(lines_df, "file_id", "line_no", "place")
    ] == [*range(1, len(expected) - 1), 1, 2]
    assert set(
        collect_sorted_rows(
            lines_df, "header.line_no", "names.line_no", "trailer.line_no"
        )
    ) == {(2, 3, 401), (1, 3, 3)}


def test_chunked_write_preserves_all_lines_in_order(spark, tmp_path):
    long_file_rows = [
        (1, position, f" é{position} " * (position % 3)) for position in range(200)
    ]
    rows = [*long_file_rows, (2, 5, "only"), (9, 1, "stray")]
    lines_df = table(
        spark,
        "file_id int, position bigint, text string",
        random.Random(3).sample(rows, len(rows)),
    )
    file_names = {1: "_long: 100%.csv", 2: "short.csv", 3: "empty.csv"}
    headers = {2: "names\n"}
    targets = [
        (file_id, "clean", f"file:{tmp_path}/{name}", headers.get(file_id))
        for file_id, name in file_names.items()
    ]
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        written_df = write_lines(
            lines_df.selectExpr("*", "'clean' AS kind", "position div 16 AS stretch"),
            table(
                spark, "file_id int, kind string, path string, heading string", targets
            ),
        )
    assert collect_sorted_rows(written_df, "file_id", "line_count") == [
        (1, 200),
        (2, 1),
        (3, 0),
    ]
    assert {
        path.name: path.read_text(encoding="utf-8") for path in tmp_path.iterdir()
    } == {
        file_names[1]: "".join(f"{text}\n" for _, _, text in long_file_rows),
        file_names[2]: "names\nonly\n",
        file_names[3]: "",
    }


def test_file_partitioning_depends_only_on_key(spark):
    def get_partition_assignments(seed):
        files_df = spark.range(200).withColumn("spool", F.rand(seed))
        return collect_sorted_rows(
            map_files(files_df, "id", lambda file: None), "id", F.spark_partition_id()
        )

    assert get_partition_assignments(seed=1) == get_partition_assignments(seed=2)


def test_chunked_gzip_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("recordflow.sources.named_files.GZIP_PIECE_BYTES", 100)
    originals = {
        size: random.Random(size).randbytes(size) for size in (0, 1, 100, 101, 2500)
    }
    for size, contents in originals.items():
        (tmp_path / str(size)).write_bytes(contents)
    rows = [
        (f"{tmp_path}/{size}", size, f"{tmp_path}/packed/{size}.gz")
        for size in originals
    ]
    gzip_files(table(spark, "original string, byte_count bigint, path string", rows))
    assert {
        size: gzip.decompress((tmp_path / f"packed/{size}.gz").read_bytes())
        for size in originals
    } == originals


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ConnectionError), whole_file(f"{tmp_path}/object") as output:
        output.write(b"half")
        raise ConnectionError
    assert list(tmp_path.iterdir()) == []


def test_move_file_is_idempotent(tmp_path):
    (tmp_path / "a").write_text("contents")
    for _ in range(2):
        move_file(f"{tmp_path}/a", f"{tmp_path}/moved/b")
    assert (tmp_path / "moved/b").read_text() == "contents"
    with pytest.raises(FileNotFoundError):
        move_file(f"{tmp_path}/a", f"{tmp_path}/elsewhere")


def test_object_store_rejects_path_traversal(tmp_path):
    with pytest.raises(PermissionError):
        ObjectStore(f"{tmp_path}/store").put(__file__, "a/../../outside", {})
