"""Test compaction of the raw archive. All messages are synthetic."""

import hashlib
from pathlib import Path

import pytest

from tests.builders import at, write_stream_input, to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.crashes import CRASH_MESSAGE
from trunkline import cli
from trunkline.folders import Folder
from trunkline.queries.streams import ARCHIVED_TOTALS_SQL, archive_compaction
from trunkline.sources.topics import FolderTopic
from trunkline.streaming import archive as archiving
from trunkline.streaming.archive import (
    compact_archive,
    list_files_by_date,
    read_archive,
    list_replaced_files,
    start_archive,
)
from trunkline.streaming.batches import Schedule

DAY_MINUTES = 24 * 60
FIRST, SECOND = "2024-11-04", "2024-11-05"
LINES = [None, "", ' ;\r"é\U0001f4de', "twice", "twice"]


class ArchiveHarness:
    """Streams messages into a test archive and tracks the rows it should contain."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.root = str(folder / "raw archive")
        self.sent = []

    def flush(self, days, lines=LINES):
        timestamped_lines = [
            (at(day * DAY_MINUTES), line) for day in days for line in lines
        ]
        rows = [
            (len(self.sent) + i, 0, *row) for i, row in enumerate(timestamped_lines)
        ]
        self.sent += rows
        write_stream_input(self.folder / "topic", "cdr_messages", rows)
        messages_df = FolderTopic(str(self.folder / "topic")).stream(self.spark)
        start_archive(
            messages_df, self.root, Schedule(str(self.folder / "state"))
        ).awaitTermination()

    def live(self, ingest_date):
        return list_files_by_date(self.spark, self.root)[ingest_date].live

    def is_whole(self):
        return to_sorted_tuples(read_archive(self.spark, self.root)) == [
            (*row, row[2].date()) for row in self.sent
        ]


@pytest.fixture
def archive(spark, tmp_path):
    harness = ArchiveHarness(spark, tmp_path)
    for _ in range(2):
        harness.flush(days=[0, 1])
    return harness


def test_closed_partitions_are_compacted_once_and_accept_late_data(spark, archive):
    assert compact_archive(spark, archive.root) == [FIRST]
    assert (len(archive.live(FIRST)), len(archive.live(SECOND))) == (1, 2)
    assert archive.is_whole()
    assert compact_archive(spark, archive.root) == []

    archive.flush(days=[0, 2])
    assert len(archive.live(FIRST)) == 2 and archive.is_whole()
    assert compact_archive(spark, archive.root) == [FIRST, SECOND]
    assert len(archive.live(FIRST)) == 1 and archive.is_whole()


def test_replaced_files_can_be_deleted_and_reads_prune_partitions(spark, archive):
    compact_archive(spark, archive.root)
    replaced_files = list_replaced_files(spark, archive.root)
    assert len(replaced_files) == 2
    for path in replaced_files:
        Path(path).unlink()
    archive.flush(days=[0])
    assert archive.is_whole() and list_replaced_files(spark, archive.root) == []

    for name in archive.live(SECOND):
        Path(archive.root, f"ingest_date={SECOND}", name).unlink()
    expected = [row for row in archive.sent if row[2] == at()]
    assert (
        to_sorted_tuples(
            read_archive(spark, archive.root, at().date()).drop("ingest_date")
        )
        == expected
    )
    assert (
        to_sorted_tuples(
            read_archive(spark, archive.root)
            .filter(f"ingest_date = '{FIRST}'")
            .drop("ingest_date")
        )
        == expected
    )


def test_large_files_are_not_rewritten(spark, archive):
    small_files = archive.live(FIRST)
    archive.flush(days=[0], lines=[hashlib.shake_128(b"long").hexdigest(40_000)])
    (large_file,) = set(archive.live(FIRST)) - set(small_files)
    assert compact_archive(spark, archive.root, target_bytes=20_000) == [FIRST]
    assert len(archive.live(FIRST)) == 2 and large_file in archive.live(FIRST)
    assert compact_archive(spark, archive.root, target_bytes=20_000) == []
    assert archive.is_whole()


def test_crash_during_compaction_does_not_lose_or_duplicate_rows(spark, archive):
    original_move_in = Folder.move_in

    def crash_on_commit(folder, source, name):
        if name.startswith("_merged"):
            raise RuntimeError(CRASH_MESSAGE)
        original_move_in(folder, source, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match=CRASH_MESSAGE
    ):
        patch.setattr(Folder, "move_in", crash_on_commit)
        compact_archive(spark, archive.root)
    assert archive.is_whole() and list_replaced_files(spark, archive.root) == []
    assert compact_archive(spark, archive.root) == [FIRST] and archive.is_whole()


def test_concurrent_flush_and_compaction_do_not_lose_or_duplicate_rows(
    spark, archive, monkeypatch
):
    original_write_merged = archiving._write_merged

    def write_with_concurrent_compaction(*args):
        monkeypatch.undo()
        original_write_merged(*args)
        archive.flush(days=[0])
        compact_archive(spark, archive.root)

    monkeypatch.setattr(archiving, "_write_merged", write_with_concurrent_compaction)
    with pytest.raises(FileExistsError):
        compact_archive(spark, archive.root)
    assert len(archive.live(FIRST)) == 1 and archive.is_whole()


def test_cli_lists_replaced_files_without_deleting_them(
    spark, archive, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["compact-archive", archive.root, "--target-mb", "64"])
    replaced_files = capsys.readouterr().out.splitlines()
    assert len(replaced_files) == 2 and all(
        Path(path).exists() for path in replaced_files
    )


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir", "empty_dir"])
def test_totals_after_compaction_match_sql(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    daily_totals_df = archive_compaction(spark, data_dir)
    assert_same_rows(
        daily_totals_df.drop("files_before", "files_after"),
        run_sql(data_dir, ARCHIVED_TOTALS_SQL),
    )
    rows = daily_totals_df.collect()
    assert all(
        row.files_after == (1 if row.finished else row.files_before) for row in rows
    )
    assert warehouse != "sample_dir" or any(
        row.files_before > row.files_after for row in rows
    )
