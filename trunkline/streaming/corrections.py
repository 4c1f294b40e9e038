"""Apply a stream of corrections to the fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trunkline.deliveries import BatchIdentifier
from trunkline.plans.summary import VendorSummary
from trunkline.sinks.fact_table import FactSink
from trunkline.streaming.batches import Schedule, start_foreach_batch


def start_corrections(
    corrections: DataFrame,
    open_table: Callable[[SparkSession], FactSink],
    schedule: Schedule,
    summary_folder: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of corrections by id, and update the vendor summary if one is configured.

    The table (Parquet or database) stores each row's ``write_seq``, so a stale write that arrives
    out of order is ignored.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchIdentifier) -> None:
        table = open_table(batch_df.sparkSession)
        if summary_folder:
            # Update the summary first, because it needs the pre-upsert rows.
            affected_rows = table.rows_around(batch_df)
            VendorSummary(batch_df.sparkSession, summary_folder).merge_writes(
                affected_rows, batch_df, batch_id
            )
        table.upsert(batch_df, batch_id)

    return start_foreach_batch(corrections, process_batch, schedule)
