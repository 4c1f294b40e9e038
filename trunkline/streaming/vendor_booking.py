"""Attribute call attempts to vendors using a versioned vendor dimension."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.operators.calls import attempts_from_calls, calls_from_lines
from trunkline.operators.lookups import with_surrogate_key
from trunkline.sinks.lookup_store import LookupStore
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.streaming.batches import Schedule, start_foreach_batch

_ATTRIBUTIONS_LAYOUT = TableLayout(
    schema="""
        message_id bigint, arrived_at timestamp_ntz, route int, e_tg_id int, e_rel_cause int,
        connected boolean, vend_id bigint, dim_version int""",
    partition="date(arrived_at)",
)


@dataclass(frozen=True)
class VendorAttribution:
    """Writes each attempt with its ``vend_id`` and the lookup version used to resolve it.

    Each micro-batch uses the latest version in the lookup store; previously written rows keep their IDs.
    The version provides an audit trail when a vendor disputes traffic on a reassigned trunk.
    """

    root: str
    lookup_folder: str
    layout: RecordLayout = SWITCH_RECORD

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query that attributes attempts from raw messages."""
        return start_foreach_batch(messages, self.flush, schedule)

    def flush(self, messages: DataFrame, batch_identifier: BatchIdentifier) -> None:
        """Write one micro-batch of attempts with vendor IDs from the latest lookup version."""
        store = LookupStore(messages.sparkSession, self.lookup_folder)
        attempts = attempts_from_calls(calls_from_lines(messages, self.layout))
        attributions = with_surrogate_key(
            attempts, store.lookups().vendors, "e_tg_id", "vend_id"
        )
        table = VersionedTable(messages.sparkSession, self.root, _ATTRIBUTIONS_LAYOUT)
        table.write(
            attributions.withColumn("dim_version", lit(store.version)),
            batch_identifier,
            rebalance=False,
        )

    def seizures_by_version(self, spark: SparkSession) -> DataFrame:
        """Count attempts by dimension version, trunk and vendor."""
        attributions = VersionedTable(spark, self.root, _ATTRIBUTIONS_LAYOUT).read()
        return attributions.groupBy("dim_version", "e_tg_id", "vend_id").agg(
            expr("count(*) AS seizures")
        )
