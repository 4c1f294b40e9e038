"""Match missed calls with their callbacks, the pattern behind one-ring (Wangiri) fraud."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, greatest, least, sequence
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.functions import times
from trunkline.functions.phone import national_number
from trunkline.operators.calls import parse_call_starts
from trunkline.operators.joins import BatchKeyFilter
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.streaming.batches import Schedule, start_foreach_batch
from trunkline.streaming.periods import PERIOD_MINUTES, fix_lengths
from trunkline.workspace import materialize

_CALLS_LAYOUT = TableLayout(
    "message_id bigint, caller string, callee string, began timestamp_ntz, answered boolean, period bigint",
    "period",
)
_PAIRS_LAYOUT = TableLayout(
    schema="""
        missed_message_id bigint, return_message_id bigint, caller string, callee string,
        missed_at timestamp_ntz, returned_at timestamp_ntz, return_answered boolean""",
    partition="date(missed_at)",
)


def callback_pairs(
    original_calls: DataFrame, return_calls: DataFrame, within: int
) -> DataFrame:
    """Join unanswered ``original_calls`` to reverse-direction calls at most ``within`` microseconds later.

    The join key includes a time bucket of that length, so a call is compared only with calls in its
    own bucket and the next, regardless of the two numbers' daily volume. Both sides feed the join
    directly from its shuffle, so adaptive query execution can split any remaining skewed bucket.
    """
    time_bucket = times.floor_micros("began", within)
    missed_calls = original_calls.filter("NOT answered").select(
        expr("message_id AS missed_message_id"),
        "caller",
        "callee",
        expr("began AS missed_at"),
        explode(array(time_bucket, time_bucket + within)).alias("band"),
    )
    callbacks = return_calls.withColumn("band", time_bucket).selectExpr(
        "message_id AS return_message_id",
        "callee AS caller",
        "caller AS callee",
        "began AS returned_at",
        "answered AS return_answered",
        "band",
    )
    delay = times.epoch_micros("returned_at") - times.epoch_micros("missed_at")
    return (
        missed_calls.join(callbacks, ["caller", "callee", "band"])
        .filter(delay.between(1, within))
        .drop("band")
    )


@dataclass(frozen=True)
class CallbackMatcher:
    """Appends each callback pair once, in the micro-batch in which its second message arrives.

    Calls are stored in a table partitioned by period rather than in join state, so a pair's messages
    can arrive in either order with any delay. ``period_minutes`` cannot change after the first run.
    """

    root: str
    within_minutes: int = 10
    period_minutes: int = PERIOD_MINUTES
    layout: RecordLayout = SWITCH_RECORD

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start matching calls between two distinct national numbers in a stream of raw messages."""
        fix_lengths(
            messages.sparkSession, self.root, period_minutes=self.period_minutes
        )
        calls = parse_call_starts(messages, self.layout).select(
            "message_id",
            national_number("cpn").alias("caller"),
            national_number("dn").alias("callee"),
            col("i_iam_t").alias("began"),
            "answered",
            self._period("i_iam_t").alias("period"),
        )
        return start_foreach_batch(
            calls.filter("caller <> callee"), self._flush, schedule
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all callback pairs matched so far."""
        return VersionedTable(spark, f"{self.root}/pairs", _PAIRS_LAYOUT).read()

    def _period(self, start_time: Column | str) -> Column:
        return times.period_number(start_time, self.period_minutes * times.MINUTE)

    def _flush(self, batch_df: DataFrame, batch_id: BatchIdentifier) -> None:
        spark = batch_df.sparkSession
        within = self.within_minutes * times.MINUTE
        calls_table = VersionedTable(spark, f"{self.root}/calls", _CALLS_LAYOUT)
        new_calls = materialize(batch_df)
        first_period, last_period = (
            self._period(expr(f"began {sign} INTERVAL {self.within_minutes} MINUTES"))
            for sign in "-+"
        )
        candidate_periods = new_calls.select(
            explode(sequence(first_period, last_period)).alias("period")
        )
        key_filter = BatchKeyFilter(
            new_calls, [least("caller", "callee"), greatest("caller", "callee")]
        )
        stored_calls = key_filter.within(
            calls_table.read(calls_table.partitions_of(candidate_periods))
        )
        pairs = callback_pairs(
            new_calls, new_calls.unionByName(stored_calls), within
        ).unionByName(callback_pairs(stored_calls, new_calls, within))
        # Write pairs first: if the batch's calls were already stored, a retry would produce duplicate pairs.
        VersionedTable(spark, f"{self.root}/pairs", _PAIRS_LAYOUT).write(
            pairs, batch_id
        )
        calls_table.write(new_calls, batch_id, rebalance=False)
