"""Reload one date from the raw archive into the fact table to recover from a bad load."""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, input_file_name

from trunkline.operators.calls import calls_from_lines, with_call_timestamp
from trunkline.operators.joins import broadcast_if_small
from trunkline.operators.lookups import Lookups
from trunkline.operators.numbering import with_descending_ids
from trunkline.plans.enrichment import enrich, fact_rows
from trunkline.sinks.fact_table import FactTable
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.streaming.archive import read_archive


def reload_archived_date(
    table: FactTable,
    archive_path: str,
    day: date,
    lookups: Lookups,
    layout: RecordLayout = SWITCH_RECORD,
) -> int:
    """Rebuild the fact rows for messages archived on ``day`` and return the number of reloaded rows.

    Rows are matched on ``message_id``, so other rows for that date are preserved and rows missed by the
    original load are inserted. Only the affected folders are rewritten, in one atomic commit, so the job
    is safe to rerun or retry after a failure. Corrections to the replaced rows are discarded.
    """
    messages = read_archive(table.spark, archive_path, day)
    min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
    if min_id is None:
        return 0
    # Apply pending corrections first so they cannot restore a replaced row.
    table.fold_corrections()
    message_ids = broadcast_if_small(messages.select("message_id"))
    folders = _find_affected_folders(table, message_ids, min_id, max_id)
    attempts = enrich(
        with_call_timestamp(calls_from_lines(messages, layout), "arrived_at"), lookups
    )
    reloaded = with_descending_ids(
        fact_rows(attempts, "message_id", "call_ts AS loaded_ts"), table.next_id()
    )
    retained_rows = table.read(folders).join(message_ids, "message_id", "left_anti")
    table.write(
        reloaded.rows, replacing=folders, rebalance=False, keeping=retained_rows
    )
    return reloaded.size


def _find_affected_folders(
    table: FactTable, message_ids: DataFrame, min_id: int, max_id: int
) -> list[str]:
    """Return the folders that overlap the id range, within the partitions containing ``message_ids``.

    A single scan finds both the partitions and the folders, using Parquet statistics to skip files
    outside the range.
    """
    observation = Observation()
    in_range = table.read().filter(col("message_id").between(min_id, max_id))
    observed = in_range.withColumn("file", input_file_name()).observe(
        observation, collect_set("file").alias("files")
    )
    partitions = table.partitions_of(
        observed.join(message_ids, "message_id", "left_semi")
    )
    # When a join turns out to be empty, Spark optimizes it away along with the observation.
    return (
        table.folders_with(observation.get["files"], partitions) if partitions else []
    )
