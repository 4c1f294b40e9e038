from datetime import datetime

from tests.builders import (
    backdate,
    write_stream_input,
    make_df,
    make_message,
    to_sorted_tuples,
)
from trunkline.deliveries import BatchIdentifier
from trunkline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    ReaderState,
    kafka_messages,
)
from trunkline.streaming.batches import Schedule, process_available_input
from trunkline.streaming.publisher import start_file_replay


def test_kafka_reads_from_earliest_offset_in_bounded_batches():
    topic = KafkaTopic(
        "broker.example.com:9092", "calls", parallelism=3, options={"kafka.acks": "all"}
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "calls",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000000",
        "minPartitions": "3",
        "kafka.acks": "all",
    }
    assert (
        topic.writer_options().items()
        >= {"topic": "calls", "kafka.acks": "all", "kafka.retries": "1"}.items()
    )


def test_kafka_records_become_messages_with_unique_ids(spark):
    records_df = make_df(
        spark,
        "partition int, offset bigint, text string",
        [(0, 1, "é"), (1, 0, None), (1, 1, "")],
    )
    records_df = records_df.selectExpr(
        "*", "binary(text) AS value", "timestamp'2024-11-03 06:30:00Z' AS timestamp"
    )
    arrival_ts = datetime(2024, 11, 3, 6, 30)
    expected = [
        (1, 1, arrival_ts, None),
        (65_536, 0, arrival_ts, "é"),
        (65_537, 1, arrival_ts, ""),
    ]
    assert to_sorted_tuples(kafka_messages(records_df)) == expected


def test_folder_topic_deduplicates_batches_and_assigns_increasing_ids(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for sequence, lines in [(0, "ab"), (0, "ab"), (1, ""), (2, "c"), (0, "ab")]:
        topic.publish(
            make_df(spark, "raw_line string", lines), BatchIdentifier("test", sequence)
        )
    ids, lines = zip(
        *to_sorted_tuples(topic.read(spark), "message_id", "raw_line"), strict=True
    )
    assert lines == ("a", "b", "c")
    assert len(set(ids)) == topic.size(spark) == 3


def test_running_replay_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "files"
    topic = FolderTopic(str(tmp_path / "topic"))
    input_dir.mkdir()
    query = start_file_replay(
        spark,
        str(input_dir),
        topic,
        Schedule(str(tmp_path / "state"), every_seconds=0.1),
    )
    try:
        (tmp_path / "new.txt").write_text("new")
        (tmp_path / "new.txt").rename(input_dir / "new.txt")
        process_available_input(query)
    finally:
        query.stop()
    assert to_sorted_tuples(topic.read(spark), "raw_line") == [("new",)]


def test_files_are_published_once_and_unchanged_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "files"
    topic = FolderTopic(str(tmp_path / "topic"))
    input_dir.mkdir()
    batches = [
        {"a.txt": ' one;"é \n\nagain\n', "b.txt": "again"},
        {"c.txt": "late\rline\n"},
        {},
    ]
    for batch in batches:
        for name, text in batch.items():
            (input_dir / name).write_bytes(text.encode())
        start_file_replay(
            spark, str(input_dir), topic, Schedule(str(tmp_path / "state")), 1
        ).awaitTermination()
    assert to_sorted_tuples(topic.read(spark), "raw_line") == [
        ("",),
        (' one;"é ',),
        ("again",),
        ("again",),
        ("late\rline",),
    ]


def test_replay_publishes_backdated_file_and_strips_only_leading_bom(spark, tmp_path):
    input_dir = tmp_path / "files"
    topic = FolderTopic(str(tmp_path / "topic"))
    input_dir.mkdir()
    (input_dir / "new.txt").write_text("new")
    query = start_file_replay(
        spark,
        str(input_dir),
        topic,
        Schedule(str(tmp_path / "state"), every_seconds=0.1),
    )
    try:
        process_available_input(query)
        (tmp_path / "old.txt").write_text("\ufeffold\n\ufeffold", encoding="utf-8-sig")
        backdate(tmp_path / "old.txt", days=30).rename(input_dir / "old.txt")
        process_available_input(query)
    finally:
        query.stop()
    assert to_sorted_tuples(topic.read(spark), "raw_line") == [
        ("new",),
        ("\ufeffold",),
        ("\ufeffold",),
    ]


def test_folder_topic_caches_row_count_per_file(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    write_stream_input(tmp_path, "cdr_messages", [make_message(1), make_message(2)])
    assert topic.size(spark) == 2
    (counted_file,) = tmp_path.iterdir()
    counted_file.write_text("deliberately damaged, so that reading it again would fail")
    write_stream_input(tmp_path, "cdr_messages", [make_message(3)])
    assert topic.backlog(spark, ReaderState(total=1)) == 2


def test_kafka_backlog_is_computed_from_source_offsets(spark):
    # Mock streaming query progress with one newly added partition.
    offsets = {
        "endOffset": {"calls": {"0": 100, "1": 40}},
        "latestOffset": {"calls": {"0": 150, "1": 40, "2": 7}},
    }
    topic = KafkaTopic("broker.example.com:9092", "calls")
    assert topic.backlog(spark, ReaderState(160, 20, {"sources": [offsets]})) == 37
    assert topic.backlog(spark, ReaderState(20, 20)) is None
