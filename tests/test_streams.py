"""Check that streaming results are independent of micro-batch boundaries, crashes and restarts."""

from collections import Counter
from datetime import date
from random import Random

import pytest

from tests import awkward
from tests.builders import (
    at,
    make_early_events,
    write_stream_input,
    fact,
    make_message,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from tests.crashes import crash_at_commit
from trunkline.operators.lookups import vendor_lookup
from trunkline.queries import plain_sql, streams
from trunkline.sources.replay import FILES_PER_BATCH, stream_folder
from trunkline.sources.warehouse import TRAFFIC_SCHEMAS, read_table
from trunkline.streaming.archive import read_archive, start_archive
from trunkline.streaming.batches import Schedule
from trunkline.streaming.callbacks import CallbackMatcher
from trunkline.streaming.closed_windows import ClosedWindowSink
from trunkline.streaming.dashboards import (
    EventTimeDashboard,
    RouteHealthDashboard,
    VendorDashboard,
)
from trunkline.streaming.dedup import Deduplicator
from trunkline.streaming.redials import RedialSessionizer
from trunkline.streaming.streaks import StreakDetector

EDGE_CASE_TABLES = awkward.generate_tables()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that restarts a job from its checkpoint and processes rows as one micro-batch."""

    def run_batch(start_job, rows, table="cdr_messages"):
        write_stream_input(tmp_path / "input", table, rows)
        stream_df = stream_folder(
            spark, str(tmp_path / "input"), TRAFFIC_SCHEMAS[table]
        )
        start_job(stream_df, Schedule(str(tmp_path / "state"))).awaitTermination()

    return run_batch


@pytest.fixture
def feed_roughly(feed):
    """Return a function that streams an edge-case table in three batches, crashing after batch two's first commit."""

    def run_with_crash(start_job, table="cdr_messages", sort_key=None):
        rows = (
            sorted(EDGE_CASE_TABLES[table], key=sort_key)
            if sort_key
            else Random(3).sample(EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table]))
        )
        batch_size = len(rows) // 3
        feed(start_job, rows[:batch_size], table)
        with crash_at_commit(after=True):
            feed(start_job, rows[batch_size : 2 * batch_size], table)
        feed(start_job, rows[2 * batch_size :], table)

    return run_with_crash


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(awkward_dir, plain_sql.load_statements()[name])


def test_vendor_dashboard(spark, awkward_dir, feed_roughly, expected, output):
    dashboard = VendorDashboard(output)
    vendors = vendor_lookup(read_table(spark, awkward_dir, "vendor_dim"))
    feed_roughly(
        lambda stream_df, schedule: dashboard.start(stream_df, vendors, schedule)
    )
    assert_same_rows(dashboard.read(spark), expected("stream_asr_dashboard"))


def test_dashboard_window_and_excluded_causes_are_configurable(
    spark, dimension_dir, feed, output
):
    dashboard = VendorDashboard(output, window_minutes=60, excluded_causes=[34])
    vendors = vendor_lookup(read_table(spark, dimension_dir, "vendor_dim"))
    messages = [
        make_message(1, early_events=make_early_events((500, 34), (500, 17))),
        make_message(2, at(minutes=59)),
    ]
    feed(
        lambda stream_df, schedule: dashboard.start(stream_df, vendors, schedule),
        messages,
    )
    assert to_sorted_tuples(dashboard.read(spark)) == [
        (at(), 5, 4, 2, 50.0, 3, pytest.approx(200 / 3))
    ]


def test_event_time_dashboard(spark, feed_roughly, expected, output):
    dashboard = EventTimeDashboard(output)
    feed_roughly(dashboard.start)
    expected_windows = expected("stream_event_time_asr")
    late_rows = to_sorted_tuples(dashboard.read_late(spark))
    assert_same_rows(dashboard.read(spark), expected_windows)
    assert (
        len(set(late_rows))
        == len(late_rows)
        == sum(expected_windows["late_calls"].to_pylist())
        > 0
    )
    assert set(late_rows) <= set(EDGE_CASE_TABLES["cdr_messages"])


def test_route_health_dashboard(spark, awkward_dir, feed_roughly, expected, output):
    dashboard = RouteHealthDashboard(output)
    geography_df = read_table(spark, awkward_dir, "geography_dim")
    feed_roughly(
        lambda stream_df, schedule: dashboard.start(stream_df, geography_df, schedule)
    )
    assert_same_rows(dashboard.read(spark), expected("stream_sliding_route_health"))


def test_closed_window_is_emitted_once_and_late_messages_are_quarantined(
    spark, feed, output
):
    sink = ClosedWindowSink(output)
    feed(sink.start, [make_message(1), make_message(2, at(minutes=74))])
    with crash_at_commit(after=True, under="/windows"):
        feed(
            sink.start,
            [make_message(3, call_status="U"), make_message(4, at(minutes=76))],
        )
    feed(sink.start, [])
    feed(sink.start, [make_message(5), make_message(6, at(minutes=15))])
    assert to_sorted_tuples(sink.read(spark), "window_start", "seizures", "asr") == [
        (at(), 2, 50.0)
    ]
    assert to_sorted_tuples(sink.read_refused(spark)) == [
        tuple(make_message(5).values())
    ]


def test_out_of_order_messages_are_either_counted_or_quarantined(
    spark, tmp_path, output
):
    messages = Random(1).sample(
        [make_message(i, at(minutes=7 * i)) for i in range(100)], 100
    )
    for age_days, batch in enumerate(
        [
            [make_message(100, at(minutes=9999))],
            *(messages[start::4] for start in range(4)),
        ]
    ):
        write_stream_input(tmp_path / "input", "cdr_messages", batch, days_old=age_days)
    stream_df = stream_folder(
        spark,
        str(tmp_path / "input"),
        TRAFFIC_SCHEMAS["cdr_messages"],
        files_per_batch=1,
    )
    sink = ClosedWindowSink(output)
    sink.start(stream_df, Schedule(str(tmp_path / "state"))).awaitTermination()
    late_count = sink.read_refused(spark).count()
    assert (
        0
        < late_count
        == 100 - sum(window.seizures for window in sink.read(spark).collect())
    )


def test_closed_window_replay_is_independent_of_file_layout(spark, tmp_path, expected):
    messages = Random(2).sample(
        EDGE_CASE_TABLES["cdr_messages"], len(EDGE_CASE_TABLES["cdr_messages"])
    )
    num_files = 3 * FILES_PER_BATCH + 1
    for i in range(num_files):
        file_slice = slice(
            i * len(messages) // num_files, (i + 1) * len(messages) // num_files
        )
        write_stream_input(
            tmp_path / "cdr_messages.parquet", "cdr_messages", messages[file_slice]
        )
    assert_same_rows(
        streams.stream_closed_window_asr(spark, str(tmp_path)),
        expected("stream_closed_window_asr"),
    )


def test_archive_stores_each_message_once_by_ingest_date(spark, feed, output):
    messages = EDGE_CASE_TABLES["cdr_messages"]
    for batch in (messages[::2], messages[1::2], []):
        feed(
            lambda stream_df, schedule: start_archive(stream_df, output, schedule),
            batch,
        )
    assert to_sorted_tuples(read_archive(spark, output).drop("ingest_date")) == messages
    day = date(2024, 11, 3)
    assert to_sorted_tuples(read_archive(spark, output, day)) == [
        (*row, day) for row in messages if row[2].date() == day
    ]


def record_key(message_id, raw_line):
    key = tuple((raw_line or "").split(";")[3:5])
    return key if len(key) == 2 and all(key) else message_id


def test_removes_duplicates_regardless_of_arrival_gap(spark, feed_roughly, output):
    deduplicator = Deduplicator(output, period_minutes=60)
    feed_roughly(deduplicator.start)
    deduped_rows = deduplicator.read(spark).collect()
    input_rows = EDGE_CASE_TABLES["cdr_messages"]
    expected_keys = {
        record_key(message_id, raw_line) for message_id, *_, raw_line in input_rows
    }
    assert Counter(
        record_key(row.message_id, row.raw_line) for row in deduped_rows
    ) == Counter(expected_keys)
    assert {row[:4] for row in deduped_rows} < set(input_rows)


def test_removes_duplicates_with_malformed_update_time(spark, feed, output):
    deduplicator = Deduplicator(output)
    feed(
        deduplicator.start,
        [make_message(1, gc_id="a", update_t="soon"), make_message(2, update_t="soon")],
    )
    feed(
        deduplicator.start,
        [make_message(3, gc_id="a", update_t="soon"), make_message(4, update_t="soon")],
    )
    assert to_sorted_tuples(deduplicator.read(spark), "message_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_dedup_query_returns_key_of_each_retained_message(spark, sample_dir):
    lines_by_id = dict(
        to_sorted_tuples(
            read_table(spark, sample_dir, "cdr_messages"), "message_id", "raw_line"
        )
    )
    deduped_rows = streams.stream_dedup_calls(spark, sample_dir).collect()
    keys = [row[:2] if all(row[:2]) else row.message_id for row in deduped_rows]
    assert keys == [
        record_key(row.message_id, lines_by_id[row.message_id]) for row in deduped_rows
    ]
    assert Counter(keys) == Counter({record_key(*item) for item in lines_by_id.items()})


@pytest.mark.parametrize("period_minutes", [24 * 60, 5])
def test_redial_sessions(spark, feed_roughly, expected, output, period_minutes):
    sessionizer = RedialSessionizer(output, period_minutes=period_minutes)
    feed_roughly(sessionizer.start)
    assert_same_rows(sessionizer.read(spark), expected("stream_redial_sessions"))


def test_late_arriving_call_merges_two_sessions(spark, feed, output):
    sessionizer = RedialSessionizer(output)
    feed(
        sessionizer.start,
        [
            make_message(minute, i_iam_t=at(minute), call_status="U")
            for minute in (0, 1, 11, 12)
        ],
    )
    assert to_sorted_tuples(sessionizer.read(spark), "first_try", "tries") == [
        (at(0), 2),
        (at(11), 2),
    ]
    feed(
        sessionizer.start,
        [make_message(6, i_iam_t=at(6)), make_message(13, i_iam_t=at(12))],
    )
    assert to_sorted_tuples(
        sessionizer.read(spark), "first_try", "last_try", "tries", "answers"
    ) == [(at(0), at(12), 5, 2)]


@pytest.mark.parametrize("period_minutes", [24 * 60, 5])
def test_callback_pairs(spark, feed_roughly, expected, output, period_minutes):
    matcher = CallbackMatcher(output, period_minutes=period_minutes)
    feed_roughly(matcher.start)
    assert_same_rows(matcher.read(spark), expected("stream_callback_pairs"))


def test_failure_streaks(spark, feed_roughly, expected, output):
    detector = StreakDetector(output)
    feed_roughly(
        detector.start, "cdr_fact", sort_key=lambda row: (row["call_ts"], -row["id"])
    )
    assert_same_rows(detector.read(spark), expected("stream_failure_streaks"))


def test_failure_streak_is_reported_while_ongoing(spark, feed, output):
    detector = StreakDetector(output, shortest_streak=3)
    batches_and_streaks = [
        ([fact(9, connected=0), fact(8, connected=0)], []),
        ([fact(7, vend_id=6)], []),
        ([fact(6, connected=0, call_ts=at(1))], [(5, 9, at(), at(1), 3, None)]),
        (
            [fact(5, call_ts=at(2)), fact(4, connected=0, call_ts=at(2))],
            [(5, 9, at(), at(1), 3, at(2))],
        ),
    ]
    for batch, expected_streaks in batches_and_streaks:
        feed(detector.start, batch, "cdr_fact")
        assert to_sorted_tuples(detector.read(spark)) == expected_streaks
