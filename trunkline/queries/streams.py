"""Queries that run streaming jobs to completion over stored messages and return the final output."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays
from pyspark.sql.streaming import StreamingQuery

from trunkline.operators.lookups import vendor_lookup
from trunkline.queries.inputs import REPLAY_BATCHES
from trunkline.sources.replay import OrderedReplay, write_replay_files
from trunkline.sources.topics import FolderTopic
from trunkline.sources.warehouse import read_table
from trunkline.streaming.archive import (
    DatePartitionFiles,
    compact_archive,
    list_files_by_date,
    read_archive,
    start_archive,
)
from trunkline.streaming.batches import Schedule, process_available_input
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
from trunkline.workspace import new_job_folder

# DuckDB SQL for the ``archive_compaction`` columns that do not depend on file layout.
ARCHIVED_TOTALS_SQL = """
SELECT ingest_date, ingest_date < max(ingest_date) OVER () AS finished, count(*) AS messages,
       count(DISTINCT message_id) AS distinct_messages, count(*) - count(raw_line) AS null_lines,
       coalesce(sum(length(raw_line)), 0)::BIGINT AS line_characters
FROM (SELECT *, arrived_at::DATE AS ingest_date FROM cdr_messages)
GROUP BY ingest_date
"""


def _prepare_stream_job(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, str, Schedule]:
    """Return the message stream, a new output path and a schedule that stops at the end of the input."""
    job_dir = new_job_folder(spark, name)
    messages = FolderTopic(f"{data_dir}/cdr_messages.parquet").stream(spark)
    return messages, f"{job_dir}/output", Schedule(f"{job_dir}/state")


def _replay_in_order(
    df: DataFrame,
    time_col: str,
    start: Callable[[DataFrame, Schedule], StreamingQuery],
    job_dir: str,
) -> None:
    """Run a streaming job over ``df`` in batches ordered by ``time_col``, regardless of file layout."""
    replay = OrderedReplay.by_time(df, time_col, REPLAY_BATCHES, f"{job_dir}/input")
    query = start(replay.stream(), Schedule(f"{job_dir}/state", every_seconds=0))
    try:
        for batch_number in replay.waiting():
            replay.release(batch_number)
            process_available_input(query)
    finally:
        query.stop()


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw messages, partitioned by ingest date, so any load can be replayed."""
    messages, output_dir, schedule = _prepare_stream_job(spark, data_dir, "archive")
    start_archive(messages, output_dir, schedule).awaitTermination()
    return read_archive(spark, output_dir).select(
        "message_id", "topic_partition", "arrived_at", "ingest_date", "raw_line"
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files in completed date partitions and return control totals and file counts per date."""
    job_dir = new_job_folder(spark, "archive-compaction")
    archive_dir = f"{job_dir}/output"
    topic_dir = f"{job_dir}/input"
    files_per_batch = write_replay_files(
        read_table(spark, data_dir, "cdr_messages"), topic_dir, REPLAY_BATCHES
    )
    messages = FolderTopic(topic_dir, files_per_batch).stream(spark)
    start_archive(
        messages, archive_dir, Schedule(f"{job_dir}/state")
    ).awaitTermination()
    ingest_date = col("ingest_date").cast("string")

    def count_live_files(files_by_date: Mapping[str, DatePartitionFiles]) -> Column:
        counts = lit([len(files.live) for files in files_by_date.values()]).cast(
            "array<bigint>"
        )
        return map_from_arrays(lit(list(files_by_date)).cast("array<string>"), counts)[
            ingest_date
        ]

    files_before = list_files_by_date(spark, archive_dir)
    compact_archive(spark, archive_dir)
    return (
        read_archive(spark, archive_dir)
        .groupBy("ingest_date")
        .agg(
            (ingest_date < max(files_before, default="")).alias("finished"),
            expr("count(*) AS messages"),
            expr("count(DISTINCT message_id) AS distinct_messages"),
            expr("count_if(raw_line IS NULL) AS null_lines"),
            expr("coalesce(sum(length(raw_line)), 0) AS line_characters"),
            count_live_files(files_before).alias("files_before"),
            count_live_files(list_files_by_date(spark, archive_dir)).alias(
                "files_after"
            ),
        )
    )


def stream_asr_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and adjusted ASR per vendor trunk and 15-minute arrival-time window, for monitoring."""
    messages, output_dir, schedule = _prepare_stream_job(
        spark, data_dir, "vendor-dashboard"
    )
    vendors = vendor_lookup(read_table(spark, data_dir, "vendor_dim"))
    dashboard = VendorDashboard(output_dir)
    dashboard.start(messages, vendors, schedule).awaitTermination()
    return dashboard.read(spark)


def stream_closed_window_asr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final ASR per vendor trunk for the 15-minute windows closed by the watermark."""
    job_dir = new_job_folder(spark, "closed-windows")
    sink = ClosedWindowSink(f"{job_dir}/output")
    _replay_in_order(
        read_table(spark, data_dir, "cdr_messages"), "arrived_at", sink.start, job_dir
    )
    return sink.read(spark)


def stream_event_time_asr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ASR per customer trunk by event time (call start), and report late-arriving calls."""
    messages, output_dir, schedule = _prepare_stream_job(
        spark, data_dir, "event-time-dashboard"
    )
    dashboard = EventTimeDashboard(output_dir)
    dashboard.start(messages, schedule).awaitTermination()
    return dashboard.read(spark)


def stream_sliding_route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ASR and delay per vendor trunk and country over a one-hour window sliding every 15 minutes."""
    messages, output_dir, schedule = _prepare_stream_job(
        spark, data_dir, "route-health"
    )
    dashboard = RouteHealthDashboard(output_dir)
    dashboard.start(
        messages, read_table(spark, data_dir, "geography_dim"), schedule
    ).awaitTermination()
    return dashboard.read(spark)


def stream_dedup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages, keeping corrections to a record."""
    messages, output_dir, schedule = _prepare_stream_job(spark, data_dir, "dedup")
    deduplicator = Deduplicator(output_dir)
    deduplicator.start(messages, schedule).awaitTermination()
    return deduplicator.read(spark).select("gc_id", "update_text", "message_id")


def stream_redial_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions in which a caller dialled one number at least twice, and whether it was answered."""
    messages, output_dir, schedule = _prepare_stream_job(spark, data_dir, "redials")
    sessionizer = RedialSessionizer(output_dir)
    sessionizer.start(messages, schedule).awaitTermination()
    return sessionizer.read(spark)


def stream_callback_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unanswered calls to callbacks within ten minutes, a pattern seen in one-ring fraud."""
    messages, output_dir, schedule = _prepare_stream_job(spark, data_dir, "callbacks")
    matcher = CallbackMatcher(output_dir)
    matcher.start(messages, schedule).awaitTermination()
    return matcher.read(spark)


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vendor outages as long failure streaks, replaying the fact table in ``call_ts`` order."""
    facts = read_table(spark, data_dir, "cdr_fact").select(
        "id", "call_ts", "vend_id", "connected"
    )
    job_dir = new_job_folder(spark, "streaks")
    detector = StreakDetector(f"{job_dir}/output")
    _replay_in_order(facts, "call_ts", detector.start, job_dir)
    return detector.read(spark)
