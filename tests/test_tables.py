from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, input_file_name

from tests.builders import NOON, at, fact, make_df, to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.counters import rows_read
from tests.crashes import crash_at_commit
from trunkline.deliveries import BatchIdentifier
from trunkline.folders import Folder
from trunkline.plans.summary import VendorSummary
from trunkline.quality.feed import (
    ACCEPTED,
    QUARANTINED,
    read_validated_lines,
    write_validated_lines,
)
from trunkline.quality.records import write_latest_versions
from trunkline.sinks import table as table_module
from trunkline.sinks.drilldown import write_drilldown
from trunkline.sinks.table import TableLayout, VersionedTable, list_superseded_paths
from trunkline.sources.warehouse import read_table
from trunkline.workspace import get_shared_folder

ID_RANGE_LAYOUT = TableLayout("id bigint", "id DIV 10")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), ID_RANGE_LAYOUT)


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_write_overwrites_and_appends_atomically(spark, open_table):
    open_table().write(spark.range(8, 22))
    snapshot = open_table()
    open_table().write(spark.range(1), replacing=["1"])
    assert collect_sorted_ids(open_table().read()) == [0, 8, 9, 20, 21]
    assert collect_sorted_ids(open_table().read(["2", "7"])) == [20, 21]
    assert collect_sorted_ids(snapshot.read()) == list(range(8, 22))


def test_write_is_idempotent_per_batch(spark, open_table):
    for batch_id in (
        BatchIdentifier("a", 0),
        BatchIdentifier("a", 1),
        BatchIdentifier("a", 1),
        BatchIdentifier("a", 0),
        BatchIdentifier("b", 0),
    ):
        open_table().write(spark.range(1), batch_id)
    assert collect_sorted_ids(open_table().read()) == [0, 0, 0]


def test_stale_writer_fails_on_commit_conflict(spark, open_table):
    stale_writer = open_table()
    open_table().write(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.write(spark.range(5))
    assert collect_sorted_ids(open_table().read()) == [0]


def test_stale_writer_fails_after_conflicting_commit_expires(
    spark, open_table, tmp_path
):
    stale_writer = open_table()
    for _ in range(2):
        open_table().write(spark.range(1))
    (expired_commit,) = list_superseded_paths(spark, str(tmp_path))
    Path(expired_commit).unlink()
    with pytest.raises(FileExistsError):
        stale_writer.write(spark.range(5))


@pytest.mark.parametrize(("small_bytes", "files_left"), [(1_000_000, 1), (1, 3)])
def test_compacts_only_small_appends(
    spark, open_table, monkeypatch, small_bytes, files_left
):
    monkeypatch.setattr(table_module, "_APPENDS_PER_MERGE", 3)
    monkeypatch.setattr(table_module, "_SMALL_FOLDER_BYTES", small_bytes)
    for sequence, row_id in enumerate((10, 1, 2, 3)):
        open_table().write(
            spark.range(row_id, row_id + 1), BatchIdentifier("a", sequence)
        )
    table = open_table()
    assert collect_sorted_ids(table.read()) == [1, 2, 3, 10]
    assert len(table.read(["0"]).inputFiles()) == files_left
    assert collect_sorted_ids(table.read_last_write("a")) == [3]


def test_lists_only_superseded_commits_and_partitions(spark, open_table, tmp_path):
    open_table().write(spark.range(20))
    open_table().write(spark.range(1), replacing=["0"])
    with crash_at_commit():
        open_table().write(spark.range(1))
    old_commit, old_data = (
        Path(path).relative_to(tmp_path)
        for path in list_superseded_paths(spark, str(tmp_path))
    )
    assert old_commit.match("commits/*/*/0000000001.json")
    assert old_data.match("data/0000000001-*/part=0")


def test_opening_table_does_not_list_full_commit_history(
    spark, open_table, tmp_path, monkeypatch
):
    open_table().write(spark.range(1))
    (first_commit,) = tmp_path.rglob("*.json")
    for version in range(2, 1051):
        commit_path = tmp_path / "commits" / table_module._commit_name(version)
        commit_path.parent.mkdir(exist_ok=True)
        commit_path.write_bytes(first_commit.read_bytes())
    original_names, listed_names = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_names.extend(entries := original_names(*args)) or entries,
    )
    assert open_table().version == 1050
    assert len(listed_names) < 100


def test_summary_merge_is_idempotent(spark, tmp_path):
    facts_df = make_df(
        spark, "cdr_fact", [fact(1, call_ts=at(minutes=-24 * 60)), fact(2)]
    )
    writes_df = make_df(spark, "fact_writes", [fact(1, write_seq=1, e_pdd=5)])
    summary = VendorSummary(spark, str(tmp_path))
    summary.add_facts(facts_df)
    for batch_df in (writes_df, writes_df, writes_df.union(writes_df)):
        summary.merge_writes(facts_df, batch_df)
        assert to_sorted_tuples(summary.read()) == [(NOON, 5, 2, 2, 2, 805)]


def test_reloading_date_overwrites_only_its_partition(spark, tmp_path):
    def write_batch(*rows):
        batch_df = make_df(spark, "day string, cdr_seq bigint", rows).selectExpr(
            "date(day) AS call_date", "cdr_seq"
        )
        return write_drilldown(batch_df, "reloaded_drilldown", str(tmp_path))

    write_batch(("2024-11-01", 1), ("2024-11-02", 2))
    write_batch((None, 3))
    write_batch()
    drilldown_df = write_batch(("2024-11-02", 4), ("2024-11-03", 5))
    assert to_sorted_tuples(drilldown_df, "cdr_seq") == [(1,), (3,), (4,), (5,)]
    partition_df = spark.table("reloaded_drilldown").filter(
        col("call_date") == date(2024, 11, 2)
    )
    assert "call_date=2024-11-02" in partition_df.select(input_file_name()).first()[0]


def test_every_message_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "cdr_messages")
    output_dir = str(tmp_path / "sorted")
    write_validated_lines(messages_df, output_dir)
    accepted_df, quarantined_df = (
        read_validated_lines(spark, output_dir, status)
        for status in (ACCEPTED, QUARANTINED)
    )
    assert accepted_df.filter("reason IS NOT NULL").isEmpty()
    assert_same_rows(
        accepted_df.union(quarantined_df).select(*messages_df.columns), messages_df
    )


def test_write_latest_versions_preserves_records_and_quarantines_missing_keys(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "call_records")
    latest_df = write_latest_versions(
        records_df, str(tmp_path / "latest"), str(tmp_path / "side")
    )
    assert latest_df.select(*records_df.columns).subtract(records_df).isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "side")),
        records_df.filter("coalesce(gc_id, '') = ''"),
    )


def test_shared_folder_is_required_outside_local_mode(spark):
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert Path(get_shared_folder(make_fake_session("local[8]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))
