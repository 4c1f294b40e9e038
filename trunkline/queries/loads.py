"""Queries that run loads against a copy of the warehouse and return their output."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from trunkline.operators.lookups import Lookups
from trunkline.plans.enrichment import enrich
from trunkline.plans.repair import repair_unmatched
from trunkline.plans.summary import VendorSummary
from trunkline.quality.facts import load_control_totals, classify_upsert_outcomes
from trunkline.queries.inputs import (
    REPLAY_BATCHES,
    with_flush_count,
    read_calls,
    table_name,
    prepare_sandbox_settings,
)
from trunkline.sinks.drilldown import (
    PHONE_COLUMNS,
    LiveDrilldown,
    drilldown_rows,
    write_drilldown,
)
from trunkline.sinks.export import export_facts
from trunkline.sinks.fact_table import FactTable
from trunkline.sinks.lookup_store import LookupStore
from trunkline.sources.replay import OrderedReplay, write_replay_files, stream_folder
from trunkline.sources.warehouse import (
    FACT_COLUMNS,
    FACT_VALUES,
    parquet_tables,
    read_table,
    read_tables,
)
from trunkline.streaming.batches import Schedule
from trunkline.streaming.corrections import start_corrections
from trunkline.streaming.drilldown import start_drilldown
from trunkline.streaming.fact_load import FactLoad
from trunkline.streaming.positions import consumer_lag
from trunkline.streaming.progress import ProgressLog
from trunkline.streaming.recovery import run_recovery_drill
from trunkline.streaming.service import Service
from trunkline.workspace import new_job_folder, materialize


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load and return the inserted fact rows with their source message ids."""
    settings = prepare_sandbox_settings(spark, data_dir, "fact-load")
    FactLoad(settings).drain(spark)
    inserted = (
        FactTable(spark, settings.fact_folder).read().filter("message_id IS NOT NULL")
    )
    return inserted.select("message_id", *FACT_COLUMNS)


def fact_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals after the load crashes, restarts and is relaunched, which must not lose data."""
    settings = with_flush_count(
        spark, prepare_sandbox_settings(spark, data_dir, "restart")
    )
    run_recovery_drill(spark, settings)
    return load_control_totals(FactTable(spark, settings.fact_folder).facts())


def load_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, elapsed time and backlog per micro-batch, to show whether the streaming load keeps up."""
    settings = with_flush_count(
        spark, prepare_sandbox_settings(spark, data_dir, "progress-log")
    )
    settings = replace(settings, progress_folder=settings.state("progress"))
    FactLoad(settings).drain(spark)
    return ProgressLog(spark, settings.progress_folder).read()


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition after a simulated 24-hour outage, and again once the load catches up."""
    messages = read_table(spark, data_dir, "cdr_messages")
    settings = prepare_sandbox_settings(spark, data_dir, "consumer-lag")
    in_outage = (
        col("arrived_at")
        >= messages.agg(expr("max(arrived_at) - INTERVAL 24 HOURS")).scalar()
    )
    topic = OrderedReplay(messages, in_outage.cast("int"), settings.state("topic"))
    settings = replace(settings, topic_folder=topic.folder, consumer_group="fact_load")
    if 0 in topic.waiting():
        topic.release(0)
        FactLoad(settings).drain(spark)
    for batch_number in topic.waiting():
        topic.release(batch_number)
    outage_lag = materialize(
        consumer_lag(spark, settings).select(lit(1).alias("reading"), "*")
    )
    FactLoad(settings).drain(spark)
    return outage_lag.union(consumer_lag(spark, settings).select(lit(2), "*"))


def unmatched_fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded fact rows that change once missing trunks and release causes are added to the dimensions."""
    settings = prepare_sandbox_settings(spark, data_dir, "repair")
    FactLoad(settings).drain(spark)
    table = FactTable(spark, settings.fact_folder)
    messages = settings.topic().read(spark)
    return repair_unmatched(table, messages, data_dir, settings.state("dimensions"))


def stream_outputs_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full service and return hourly control totals for its four outputs, failing on a mismatch."""
    service = Service(prepare_sandbox_settings(spark, data_dir, "service"))
    service.drain(spark)
    return service.reconcile(spark)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending new and corrected rows by id and return the resulting fact table."""
    existing, writes = read_tables(spark, data_dir, "cdr_fact", "fact_writes")
    table = FactTable.create(existing, new_job_folder(spark, "fact-upsert"))
    table.upsert(writes)
    return table.facts()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the writes out of order and return each upserted row with its outcome."""
    existing, writes = read_tables(spark, data_dir, "cdr_fact", "fact_writes")
    folder = new_job_folder(spark, "corrections")
    FactTable.create(existing, f"{folder}/facts")
    out_of_order = writes.sortWithinPartitions(xxhash64("write_seq"))
    files_per_batch = write_replay_files(
        out_of_order, f"{folder}/writes", REPLAY_BATCHES
    )
    stream = stream_folder(spark, f"{folder}/writes", writes.schema, files_per_batch)
    open_table = partial(FactTable, root=f"{folder}/facts")
    start_corrections(
        stream, open_table, Schedule(f"{folder}/state")
    ).awaitTermination()
    return classify_upsert_outcomes(existing, open_table(spark).read(), writes)


def incremental_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor summary after incrementally merging the pending writes instead of rebuilding it."""
    existing, writes = read_tables(spark, data_dir, "cdr_fact", "fact_writes")
    summary = VendorSummary(spark, new_job_folder(spark, "vendor-summary"))
    summary.add_facts(existing)
    summary.merge_writes(existing, writes)
    return summary.read()


def dimension_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the lookups. More than one candidate indicates a duplicate key in the dimension."""
    store = LookupStore(spark, new_job_folder(spark, "lookups"))
    store.publish(parquet_tables(spark, data_dir))
    return store.read()


def drilldown_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all attempts with their phone numbers to a new date-partitioned catalog table for drill-down analysis."""
    attempts = enrich(
        read_calls(spark, data_dir),
        Lookups.from_dimensions(parquet_tables(spark, data_dir)),
    )
    folder = new_job_folder(spark, "call_drilldown")
    return write_drilldown(drilldown_rows(attempts), table_name(folder), folder)


def live_drilldown_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream attempts with their phone numbers into a date-partitioned table that SQL can query during the load."""
    read = parquet_tables(spark, data_dir)
    folder = new_job_folder(spark, "live_drilldown")
    messages = read("cdr_messages")
    table = LiveDrilldown(spark, f"{folder}/table", table_name(folder))
    files_per_batch = write_replay_files(messages, f"{folder}/topic", REPLAY_BATCHES)
    stream = stream_folder(spark, f"{folder}/topic", messages.schema, files_per_batch)
    start_drilldown(
        stream, Lookups.from_dimensions(read), table, Schedule(f"{folder}/state")
    ).awaitTermination()
    return table.read().select("call_date", "message_id", *FACT_VALUES, *PHONE_COLUMNS)


def fact_sink_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table using the serving database's narrower types, flagging rows that do not fit them."""
    return export_facts(
        read_table(spark, data_dir, "cdr_fact"), new_job_folder(spark, "fact-export")
    )
