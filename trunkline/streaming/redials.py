"""Sessionize repeated call attempts from one caller to the same number."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.functions import times
from trunkline.functions.phone import UNKNOWN_NUMBER
from trunkline.operators.calls import parse_call_starts
from trunkline.operators.joins import BatchKeyFilter
from trunkline.operators.runs import merge_runs
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.streaming.batches import Schedule, start_foreach_batch
from trunkline.streaming.periods import PERIOD_MINUTES, fix_lengths
from trunkline.workspace import materialize

_NUMBER_PAIR_KEYS = ["orig_number", "dn"]
_NUMBER_PAIR_PERIOD_KEYS = [*_NUMBER_PAIR_KEYS, "period"]

_ATTEMPTS_LAYOUT = TableLayout(
    "orig_number string, dn string, period bigint, began bigint, answered boolean",
    "period",
)
_SESSIONS_LAYOUT = TableLayout(
    "orig_number string, dn string, period bigint, first bigint, last bigint, tries bigint, answers bigint",
    "period",
)


@dataclass(frozen=True)
class RedialSessionizer:
    """Maintains exact sessions with arbitrarily late data: a late attempt can still merge two sessions.

    Spark's session windows would have to drop such an attempt or hold every session in memory. Instead,
    attempts are stored by period, and each micro-batch recomputes sessions only for the affected callers
    and periods. Sessions that cross a period boundary are merged at read time. ``gap_minutes`` and
    ``period_minutes`` cannot change after the first run.
    """

    root: str
    gap_minutes: int = 5
    period_minutes: int = PERIOD_MINUTES
    layout: RecordLayout = SWITCH_RECORD

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start sessionizing calls between known numbers in a stream of raw messages."""
        fix_lengths(
            messages.sparkSession,
            self.root,
            period_minutes=self.period_minutes,
            gap_minutes=self.gap_minutes,
        )
        has_known_numbers = (col("orig_number") != UNKNOWN_NUMBER) & (
            col("dn") != UNKNOWN_NUMBER
        )
        calls = parse_call_starts(messages, self.layout).filter(has_known_numbers)
        period = times.floor_micros("i_iam_t", self._period).alias("period")
        attempts = calls.select(
            *_NUMBER_PAIR_KEYS,
            period,
            times.epoch_micros("i_iam_t").alias("began"),
            "answered",
        )
        return start_foreach_batch(attempts, self._flush, schedule)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return sessions with at least two attempts, including open sessions."""
        partial_sessions = VersionedTable(
            spark, f"{self.root}/sessions", _SESSIONS_LAYOUT
        ).read()
        return (
            self._merge(partial_sessions, _NUMBER_PAIR_KEYS, col("period"))
            .filter("tries > 1")
            .select(
                *_NUMBER_PAIR_KEYS,
                times.from_epoch_micros("first").alias("first_try"),
                times.from_epoch_micros("last").alias("last_try"),
                "tries",
                "answers",
            )
        )

    @property
    def _gap(self) -> int:
        return self.gap_minutes * times.MINUTE

    @property
    def _period(self) -> int:
        return self.period_minutes * times.MINUTE

    def _flush(self, batch_df: DataFrame, batch_id: BatchIdentifier) -> None:
        attempts_table = VersionedTable(
            batch_df.sparkSession, f"{self.root}/tries", _ATTEMPTS_LAYOUT
        )
        sessions_table = VersionedTable(
            batch_df.sparkSession, f"{self.root}/sessions", _SESSIONS_LAYOUT
        )
        new_attempts = materialize(batch_df)
        periods = attempts_table.partitions_of(new_attempts)
        key_filter = BatchKeyFilter(new_attempts, _NUMBER_PAIR_PERIOD_KEYS)
        updated_sessions = self._sessions_within_periods(
            new_attempts.unionByName(key_filter.within(attempts_table.read(periods)))
        )
        sessions_table.write(
            key_filter.outside(sessions_table.read(periods)).unionByName(
                updated_sessions
            ),
            batch_id,
            replacing=periods,
        )
        attempts_table.write(new_attempts, batch_id, rebalance=False)

    def _sessions_within_periods(self, attempts: DataFrame) -> DataFrame:
        """Sessionize each period, keeping single-attempt sessions only if they could extend into an adjacent period."""
        partial_sessions = (
            attempts.groupBy(*_NUMBER_PAIR_PERIOD_KEYS, "began")
            .agg(expr("max(bigint(answered)) AS answers"))
            .selectExpr(
                *_NUMBER_PAIR_PERIOD_KEYS,
                "began AS first",
                "began AS last",
                "1L AS tries",
                "answers",
            )
        )
        is_near_boundary = f"first - period < {self._gap} OR period + {self._period} - last <= {self._gap}"
        sessions = self._merge(
            partial_sessions,
            _NUMBER_PAIR_PERIOD_KEYS,
            expr(f"(first - period) DIV {times.QUARTER_HOUR}"),
        )
        return sessions.filter(f"tries > 1 OR {is_near_boundary}").drop("next_first")

    def _merge(
        self, partial_sessions: DataFrame, keys: list[str], time_bucket: Column
    ) -> DataFrame:
        return merge_runs(
            partial_sessions,
            keys,
            [time_bucket],
            lambda prev_end, next_start: next_start - prev_end <= self._gap,
            totals=["tries", "answers"],
        )
