"""Finalized ASR metrics per tumbling window, for append-only consumers."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.folders import Folder
from trunkline.functions import measures, times
from trunkline.operators.calls import attempts_from_calls, calls_from_lines
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.sources.warehouse import MESSAGE_SCHEMA
from trunkline.streaming.batches import Schedule, start_foreach_batch
from trunkline.workspace import materialize

_WINDOWS_LAYOUT = TableLayout(
    schema="""
        window_start timestamp_ntz, e_tg_id int, seizures bigint, answers bigint, asr double,
        adjusted_seizures bigint, adjusted_asr double""",
    partition="date(window_start)",
)
_LATE_MESSAGES_LAYOUT = TableLayout(MESSAGE_SCHEMA, "date(arrived_at)")


def windowed_asr(
    attempts: DataFrame,
    window_minutes: int = 15,
    grace_minutes: int = 60,
    excluded_causes: Sequence[int] = measures.USER_SIDE_CAUSES,
) -> DataFrame:
    """Compute raw and adjusted ASR per vendor trunk and arrival-time window, with a watermark.

    When streaming, a window is emitted and its state evicted once a message arrives
    ``grace_minutes`` after the window ends. Attempts read after their window closes are dropped,
    as are arrival times before 1970, the initial watermark.
    """
    return (
        attempts.withColumn("arrival", times.as_instant("arrived_at"))
        .withWatermark("arrival", f"{grace_minutes} minutes")
        .groupBy(window("arrival", f"{window_minutes} minutes"), "e_tg_id")
        .agg(*measures.seizure_totals("e_rel_cause", excluded_causes))
        .select(
            times.as_utc("window.start").alias("window_start"),
            "e_tg_id",
            *measures.answer_ratios(),
        )
    )


@dataclass(frozen=True)
class ClosedWindowSink:
    """Appends each ``windowed_asr`` window once, when it closes, and stores late messages separately.

    Every message ends up in a window (open or closed) or in the late-message table. Historical data must be
    replayed in arrival order, or much of it is rejected as late; the dashboards accept any order.
    """

    root: str
    window_minutes: int = 15
    grace_minutes: int = 60
    excluded_causes: Sequence[int] = measures.USER_SIDE_CAUSES
    layout: RecordLayout = SWITCH_RECORD

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query. Raw messages are also passed through, as the aggregation silently drops late rows."""
        attempts = attempts_from_calls(calls_from_lines(messages, self.layout))
        windows = windowed_asr(
            attempts, self.window_minutes, self.grace_minutes, self.excluded_causes
        )
        windows_and_messages = windows.unionByName(messages, allowMissingColumns=True)
        return start_foreach_batch(
            windows_and_messages, partial(self._flush, schedule), schedule
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the windows closed so far."""
        return VersionedTable(spark, f"{self.root}/windows", _WINDOWS_LAYOUT).read()

    def read_refused(self, spark: SparkSession) -> DataFrame:
        """Return the raw messages that were read after their window had closed."""
        return VersionedTable(
            spark, f"{self.root}/refused", _LATE_MESSAGES_LAYOUT
        ).read()

    def _flush(
        self, schedule: Schedule, batch_df: DataFrame, batch_id: BatchIdentifier
    ) -> None:
        spark = batch_df.sparkSession
        window_micros = self.window_minutes * times.MINUTE
        watermark = _read_previous_watermark(spark, schedule, batch_id.sequence)
        is_window = col("window_start").isNotNull()
        rows = materialize(
            batch_df.filter(
                is_window
                | (
                    times.floor_micros("arrived_at", window_micros) + window_micros
                    <= watermark
                )
            )
        )
        VersionedTable(spark, f"{self.root}/refused", _LATE_MESSAGES_LAYOUT).write(
            rows.filter(~is_window), batch_id
        )
        VersionedTable(spark, f"{self.root}/windows", _WINDOWS_LAYOUT).write(
            rows.filter(is_window), batch_id
        )


def _read_previous_watermark(
    spark: SparkSession, schedule: Schedule, batch_number: int
) -> int:
    """Return the previous batch's watermark in epoch microseconds, which Spark uses to drop late rows.

    It is read from the checkpoint because progress reports do not survive a restart.
    """
    if not batch_number:
        return 0
    _, metadata, *_ = (
        Folder(spark, f"{schedule.checkpoint}/offsets")
        .read_text(str(batch_number - 1))
        .splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"] * times.MILLISECOND
