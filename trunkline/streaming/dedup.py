"""Deduplicate records that a producer sent more than once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.functions.fields import build_cast_sql
from trunkline.functions.times import MINUTE, period_number
from trunkline.operators.joins import BatchKeyFilter, broadcast_keys_if_small
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.sources.delimited import field_text, split_fields
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.sources.warehouse import MESSAGE_SCHEMA
from trunkline.streaming.batches import Schedule, start_foreach_batch
from trunkline.streaming.periods import PERIOD_MINUTES, fix_lengths
from trunkline.workspace import materialize

_DEDUP_KEY = ["gc_id", "update_text"]

_NUM_UNDATED_PARTITIONS = 64

# Duplicates share an update time, so they land in the same period partition regardless of arrival time.
# Records with an unparseable update time are partitioned by key hash instead.
_OUTPUT_LAYOUT = TableLayout(
    schema=f"{MESSAGE_SCHEMA}, gc_id string, update_text string, period bigint",
    partition=f"""IF(gc_id IS NULL OR update_text IS NULL, 'unkeyed',
        coalesce(string(period), 'undated-' || pmod(hash(gc_id, update_text), {_NUM_UNDATED_PARTITIONS})))""",
)


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates messages by call id and update time. Corrections have a different update time and are kept.

    The output table also serves as the deduplication state. Each micro-batch reads keys only from
    the period partitions its own records belong to, so duplicates are detected no matter how far
    apart they arrive, without executors holding every key ever seen. ``period_minutes`` cannot change
    after the first run.
    """

    root: str
    period_minutes: int = PERIOD_MINUTES
    layout: RecordLayout = SWITCH_RECORD

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start deduplicating a stream of raw messages."""
        fix_lengths(
            messages.sparkSession, self.root, period_minutes=self.period_minutes
        )
        return start_foreach_batch(messages, self._flush, schedule)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated raw messages with their ``gc_id`` and ``update_text``."""
        return VersionedTable(spark, self.root, _OUTPUT_LAYOUT).read().drop("period")

    def _flush(self, messages: DataFrame, batch_id: BatchIdentifier) -> None:
        """Append unseen messages. Only keys are compared, so raw lines are not shuffled when duplicates are few."""
        output_table = VersionedTable(messages.sparkSession, self.root, _OUTPUT_LAYOUT)
        records = self._with_record_key(messages)
        keys = materialize(
            records.select(*_DEDUP_KEY, "period", "message_id").dropna(
                subset=_DEDUP_KEY
            )
        )
        existing_records = BatchKeyFilter(keys, _DEDUP_KEY).within(
            output_table.read(output_table.partitions_of(keys))
        )
        first_per_key = keys.groupBy(*_DEDUP_KEY).agg(
            expr("min(message_id) AS message_id")
        )
        new_keys = first_per_key.join(existing_records, _DEDUP_KEY, "left_anti")
        duplicate_ids = materialize(
            keys.select("message_id").join(new_keys, "message_id", "left_anti")
        )
        output_table.write(
            records.join(
                broadcast_keys_if_small(duplicate_ids), "message_id", "left_anti"
            ),
            batch_id,
            rebalance=False,
        )

    def _with_record_key(self, messages: DataFrame) -> DataFrame:
        call_id_field = self.layout.field("gc_id")
        update_field = self.layout.field("update_t")
        update_time = expr(
            build_cast_sql("update_text", update_field.type, update_field.time_format)
        )
        return (
            split_fields(
                messages,
                self.layout,
                through=max(call_id_field.position, update_field.position),
            )
            .selectExpr(
                *messages.columns,
                f"{build_cast_sql(field_text(call_id_field), 'string')} AS gc_id",
                f"{build_cast_sql(field_text(update_field), 'string')} AS update_text",
            )
            .withColumn(
                "period", period_number(update_time, self.period_minutes * MINUTE)
            )
        )
