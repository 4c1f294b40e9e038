"""Stream into the live drill-down table independently of the fact load."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.operators.calls import calls_from_lines, with_call_timestamp
from trunkline.operators.lookups import Lookups
from trunkline.plans.enrichment import enrich
from trunkline.sinks.drilldown import LiveDrilldown
from trunkline.streaming.batches import Schedule, start_foreach_batch


def start_drilldown(
    messages: DataFrame, lookups: Lookups, table: LiveDrilldown, schedule: Schedule
) -> StreamingQuery:
    """Append the enriched attempts from each batch of raw messages, using arrival time as the call timestamp."""

    def process_batch(batch_df: DataFrame, batch_id: BatchIdentifier) -> None:
        table.add(
            enrich(
                with_call_timestamp(calls_from_lines(batch_df), "arrived_at"), lookups
            ),
            batch_id,
        )

    return start_foreach_batch(messages, process_batch, schedule)
