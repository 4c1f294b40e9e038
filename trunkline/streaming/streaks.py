"""Detect vendor outages as streaks of consecutive failed attempts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.operators.runs import merge_runs
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.streaming.batches import Schedule, start_foreach_batch

_RUNNING = "running"

# Sort key for load order. IDs are assigned in descending order, so their bitwise complement breaks ties.
_POSITION_TYPE = "struct<flush: int, call_ts: timestamp_ntz, tiebreak: bigint>"

_STREAKS_LAYOUT = TableLayout(
    schema=f"vend_id bigint, first {_POSITION_TYPE}, last {_POSITION_TYPE}, failures bigint, recovered_at timestamp_ntz",
    partition=f"coalesce(string(trunc(date(recovered_at), 'month')), '{_RUNNING}')",
)


@dataclass(frozen=True)
class StreakDetector:
    """Records each vendor's failure streaks from a stream of fact rows.

    Rows are ordered by micro-batch, then by ``call_ts``, then by descending ``id``.
    Each vendor's open streak is stored as one row, which the next micro-batch extends or closes.
    """

    root: str
    shortest_streak: int = 10

    def start(self, facts: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query that detects streaks in fact rows."""
        return start_foreach_batch(
            facts.select("vend_id", "call_ts", "id", "connected"), self.flush, schedule
        )

    def flush(self, facts: DataFrame, batch_identifier: BatchIdentifier) -> None:
        """Merge one micro-batch with the open streaks and write the result.

        Rows are range-partitioned evenly, so one vendor's rows can be spread across many tasks.
        """
        table = VersionedTable(facts.sparkSession, self.root, _STREAKS_LAYOUT)
        open_streaks = table.read([_RUNNING]).selectExpr(
            "vend_id", "first", "last", "failures", "true AS failed"
        )
        position = f"struct({table.version} AS flush, call_ts, ~id AS tiebreak)"
        new_attempts = facts.filter("vend_id <> 0").selectExpr(
            "vend_id", position, position, "1L", "connected <> 1"
        )
        segments = open_streaks.union(new_attempts).repartitionByRange(
            "vend_id", "first"
        )
        streak_filter = (
            f"failed AND (failures >= {self.shortest_streak} OR next_first IS NULL)"
        )
        streaks = merge_runs(
            segments,
            ["vend_id"],
            [spark_partition_id()],
            alike=["failed"],
            totals=["failures"],
            keep=streak_filter,
        )
        table.write(
            streaks.withColumn("recovered_at", col("next_first.call_ts")),
            batch_identifier,
            replacing=[_RUNNING],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return streaks with at least ``shortest_streak`` failures; ``recovered_at`` is null for open streaks."""
        streaks = VersionedTable(spark, self.root, _STREAKS_LAYOUT).read()
        return streaks.filter(col("failures") >= self.shortest_streak).selectExpr(
            "vend_id",
            "~first.tiebreak AS first_id",
            "first.call_ts AS started_at",
            "last.call_ts AS last_failure_at",
            "failures",
            "recovered_at",
        )
