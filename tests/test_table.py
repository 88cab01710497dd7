from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier

import pytest

from tapelens.operators.merge import insert_if_absent, upsert
from tapelens.session import run_concurrently
from tapelens.sources.files import Folder
from tapelens.sources.table import Batch, ConcurrentWriteError, Table
from tests.rows import collect_column

FIRST = {("2025-03-01",)}
SECOND = {("2025-03-02",)}


@pytest.fixture
def open_table(spark, tmp_path):
    day_expr = "date_add(DATE '2025-03-01', int(id DIV 10))"
    return lambda: Table(spark, str(tmp_path / "a table"), {"day": day_expr})


@pytest.fixture
def rows(spark):
    def make_df(*ids: int, label: str = "old"):
        return (
            spark.range(100)
            .filter(f"id IN (-1, {', '.join(map(str, ids))})")
            .selectExpr("id", f"'{label}' AS label")
        )

    return make_df


def ids(table: Table) -> list[int]:
    return collect_column(table.read(), "id")


def test_reading_missing_table_raises(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_replace_overwrites_or_empties_only_target_partitions(open_table, rows):
    open_table().append(rows(1, 11, 21))
    open_table().replace(rows(2), FIRST | SECOND)
    assert ids(open_table()) == [2, 21]
    assert open_table().partitions_between(None, date(2025, 3, 2)) == FIRST
    stale_names = [Path(path).name for path in open_table().stale_paths()]
    assert stale_names == ["day=2025-03-01", "day=2025-03-02", "0000000001.json"]


def test_overwriting_table_from_itself_preserves_reader_snapshot(open_table, rows):
    table = open_table()
    table.append(rows(1, 11))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS id", "label"))
    assert (collect_column(snapshot_df, "id"), ids(open_table())) == ([1, 11], [2, 12])


def test_replayed_batch_is_skipped(open_table, rows):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        open_table().append(rows(1), batch)
    assert ids(open_table()) == [1, 1, 1]


def test_uncommitted_write_leaves_table_unchanged(open_table, rows, stop_before_commit):
    open_table().append(rows(1))
    stop_before_commit("a table")
    with pytest.raises(RuntimeError):
        open_table().replace(rows(11))
    assert ids(open_table()) == [1]
    [orphaned_path] = open_table().stale_paths()
    assert (Path(orphaned_path) / "day=2025-03-02").is_dir()


def test_concurrent_writes_conflict_only_on_overlapping_partitions(open_table, rows):
    open_table().append(rows(1, 11))
    appender = open_table()
    disjoint_writer = open_table()
    conflicting_writer = open_table()
    appender.append(rows(2))
    disjoint_writer.replace(rows(12), SECOND)
    with pytest.raises(ConcurrentWriteError):
        conflicting_writer.replace(rows(3), FIRST)
    assert ids(open_table()) == [1, 2, 12]


def test_append_rejects_schema_mismatch(open_table, rows):
    open_table().append(rows(1))
    with pytest.raises(ValueError, match="label"):
        open_table().append(rows(2).selectExpr("id", "7 AS label"))


def test_insert_if_absent_keeps_and_upsert_replaces_existing_rows(open_table, rows):
    insert_if_absent(open_table(), rows(1, 11), ["id"])
    insert_if_absent(open_table(), rows(1, 2, label="new"), ["id"])
    upsert(open_table(), rows(2, 3, label="newer"), ["id"])
    assert collect_column(open_table().read(), "label", "id") == [
        "old",
        "newer",
        "newer",
        "old",
    ]


def test_exactly_one_concurrent_writer_creates_each_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    barrier = Barrier(4)

    def try_create_files(writer_id: int) -> list[bool]:
        return [
            barrier.wait() >= 0 and folder.create_text(f"{n}.txt", str(writer_id))
            for n in range(60)
        ]

    with ThreadPoolExecutor(4) as pool:
        outcomes = list(zip(*pool.map(try_create_files, range(4)), strict=True))
    for n, created in enumerate(outcomes):
        assert sum(created) == 1 and folder.read_text(f"{n}.txt") == str(
            created.index(True)
        )


def test_concurrent_appends_all_commit(spark, open_table, rows):
    run_concurrently(
        spark, *(lambda n=n: open_table().append(rows(n)) for n in range(6))
    )
    assert ids(open_table()) == list(range(6))


def test_opening_table_lists_manifests_only_if_version_hint_is_invalid(
    open_table, rows, monkeypatch
):
    for n in range(3):
        open_table().append(rows(n))
    manifests = Folder(open_table().spark, f"{open_table().path}/_manifests")
    manifests.write_bytes("latest", b"", overwrite=True)
    assert open_table().version == 3
    manifests.write_bytes("latest", b"1", overwrite=True)
    monkeypatch.delattr(Folder, "glob")
    assert open_table().version == 3
