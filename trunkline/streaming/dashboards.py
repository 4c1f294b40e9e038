"""Live answer-seizure ratios (ASR) for operations dashboards.

Each micro-batch is aggregated into per-window counters and added to a ``TotalsTable``. Ratios are computed
at read time, so a window stays correct regardless of how many batches contribute to it or how late they are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, struct, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.functions import measures, times
from trunkline.operators.calls import (
    attempts_from_calls,
    parse_call_starts,
    calls_from_lines,
    explode_attempts,
    with_failed_attempts,
)
from trunkline.operators.geography import dial_plan, lookup_geography
from trunkline.operators.lookups import with_surrogate_key
from trunkline.operators.prefixes import PrefixTable
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.sinks.totals import TotalsLayout, TotalsTable
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.sources.warehouse import MESSAGE_SCHEMA
from trunkline.streaming.batches import Schedule, start_foreach_batch
from trunkline.workspace import cached

_VENDOR_TOTALS_LAYOUT = TotalsLayout(
    ("vend_id bigint",), ("seizures", "answers", "adjusted_seizures")
)
_CUSTOMER_TOTALS_LAYOUT = TotalsLayout(
    ("i_tg_id int",), ("calls", "answers", "late_calls")
)
_ROUTE_TOTALS_LAYOUT = TotalsLayout(
    ("e_tg_id int", "country_name string"),
    ("seizures", "answers", "calls", "e_pdd_total"),
)
_LATE_MESSAGES_LAYOUT = TableLayout(MESSAGE_SCHEMA, "date(arrived_at)")


@dataclass(frozen=True)
class VendorDashboard:
    """Raw and adjusted ASR per vendor trunk and tumbling arrival-time window."""

    root: str
    window_minutes: int = 15
    excluded_causes: Sequence[int] = measures.USER_SIDE_CAUSES

    def start(
        self,
        messages: DataFrame,
        vendors: DataFrame,
        schedule: Schedule,
        layout: RecordLayout = SWITCH_RECORD,
    ) -> StreamingQuery:
        """Start updating the dashboard directly from raw messages; ``vendors`` is the vendor lookup table."""

        def process_batch(batch_df: DataFrame, batch_id: BatchIdentifier) -> None:
            self.add(
                with_surrogate_key(
                    attempts_from_calls(calls_from_lines(batch_df, layout)),
                    vendors,
                    "e_tg_id",
                    "vend_id",
                ),
                batch_id,
            )

        return start_foreach_batch(messages, process_batch, schedule)

    def add(self, attempts: DataFrame, batch_id: BatchIdentifier) -> None:
        """Add one micro-batch of attempts to the totals. The attempts must already have ``vend_id``."""
        window_start = times.floor_time(
            "arrived_at", self.window_minutes * times.MINUTE
        )
        totals = attempts.groupBy(window_start.alias("window_start"), "vend_id").agg(
            *measures.seizure_totals("e_rel_cause", self.excluded_causes)
        )
        TotalsTable(attempts.sparkSession, self.root, _VENDOR_TOTALS_LAYOUT).add(
            totals, batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current metrics for each window and vendor."""
        totals = TotalsTable(spark, self.root, _VENDOR_TOTALS_LAYOUT).read()
        return totals.select("window_start", "vend_id", *measures.answer_ratios())


@dataclass(frozen=True)
class EventTimeDashboard:
    """ASR per customer trunk, windowed by call start time.

    A window closes ``grace_minutes`` after it ends. Lateness is based on each message's own arrival
    time rather than a watermark, so clock skew on one switch cannot close other windows, and
    replays are deterministic. Late messages are counted and stored separately.
    """

    root: str
    window_minutes: int = 15
    grace_minutes: int = 60
    layout: RecordLayout = SWITCH_RECORD

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start updating the dashboard from a stream of raw messages."""
        return start_foreach_batch(messages, self.flush, schedule)

    def flush(self, messages: DataFrame, batch_id: BatchIdentifier) -> None:
        """Store one micro-batch's late messages and add its on-time and late call counts to the totals."""
        spark = messages.sparkSession
        window_start = times.floor_micros("i_iam_t", self.window_minutes * times.MINUTE)
        is_late = (
            times.epoch_micros("arrived_at")
            > window_start + (self.window_minutes + self.grace_minutes) * times.MINUTE
        )
        flagged_calls = parse_call_starts(messages, self.layout).select(
            times.from_epoch_micros(window_start).alias("window_start"),
            "i_tg_id",
            "answered",
            when(is_late, struct(*messages.columns)).alias("late"),
        )
        with cached(flagged_calls):
            late_messages = flagged_calls.filter("late IS NOT NULL").select("late.*")
            self._late(spark).write(late_messages, batch_id)
            totals = flagged_calls.groupBy("window_start", "i_tg_id").agg(
                expr("count_if(late IS NULL) AS calls"),
                expr("count_if(late IS NULL AND answered) AS answers"),
                expr("count(late) AS late_calls"),
            )
            self._windows(spark).add(totals, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current metrics for each window and customer trunk."""
        asr = measures.percent("answers", "calls").alias("asr")
        totals = self._windows(spark).read()
        return totals.select(
            "window_start", "i_tg_id", "calls", "answers", asr, "late_calls"
        )

    def read_late(self, spark: SparkSession) -> DataFrame:
        """Return the raw messages that arrived late."""
        return self._late(spark).read()

    def _windows(self, spark: SparkSession) -> TotalsTable:
        return TotalsTable(spark, f"{self.root}/windows", _CUSTOMER_TOTALS_LAYOUT)

    def _late(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/late", _LATE_MESSAGES_LAYOUT)


@dataclass(frozen=True)
class RouteHealthDashboard:
    """ASR and post-dial delay (PDD) per vendor trunk and destination country over a sliding window.

    Each window is ``steps_per_window`` steps long and slides by one step.
    """

    root: str
    step_minutes: int = 15
    steps_per_window: int = 4
    layout: RecordLayout = SWITCH_RECORD

    def start(
        self, messages: DataFrame, geography: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start updating the dashboard from a stream of raw messages."""
        prefix_table = dial_plan(geography, "country_name")
        return start_foreach_batch(
            messages,
            lambda batch_df, batch_id: self.flush(batch_df, prefix_table, batch_id),
            schedule,
        )

    def flush(
        self, messages: DataFrame, prefix_table: PrefixTable, batch_id: BatchIdentifier
    ) -> None:
        """Add one micro-batch, pre-aggregating attempts per step so only the totals are exploded into windows."""
        step_micros = self.step_minutes * times.MINUTE
        attempts = explode_attempts(
            lookup_geography(
                with_failed_attempts(calls_from_lines(messages, self.layout)),
                prefix_table,
            )
        )
        step_totals = attempts.groupBy(
            times.floor_micros("arrived_at", step_micros).alias("step"),
            "e_tg_id",
            measures.or_unknown("country_name"),
        ).agg(
            expr("count(*) AS seizures"),
            expr("count_if(connected) AS answers"),
            expr("count_if(NOT early_event) AS calls"),
            expr("sum(e_pdd) AS e_pdd_total"),
        )
        window_starts = expr(
            f"sequence(step - {(self.steps_per_window - 1) * step_micros}, step, {step_micros})"
        )
        windows = step_totals.withColumn("step", explode(window_starts))
        totals = windows.withColumn(
            "window_start", times.from_epoch_micros("step")
        ).drop("step")
        TotalsTable(messages.sparkSession, self.root, _ROUTE_TOTALS_LAYOUT).add(
            totals, batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current metrics for each window, trunk and country. Average PDD covers final attempts only."""
        totals = TotalsTable(spark, self.root, _ROUTE_TOTALS_LAYOUT).read()
        return totals.withColumns(
            {
                "asr": measures.percent("answers", "seizures"),
                "avg_e_pdd": try_divide("e_pdd_total", "calls"),
            }
        ).drop("calls", "e_pdd_total")
