"""Data quality queries for the warehouse's feed, records and dimensions."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.calls import filter_completed_calls
from trunkline.operators.lookups import Lookups
from trunkline.quality import dimensions, facts, feed, records
from trunkline.quality.calls import rebuild_calls
from trunkline.queries.inputs import read_calls
from trunkline.sources.warehouse import parquet_tables, read_table
from trunkline.workspace import new_job_folder, materialize_to_parquet


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages and return them with the failure reason, so they can be fixed and resent."""
    folder = new_job_folder(spark, "quarantine")
    feed.write_validated_lines(read_table(spark, data_dir, "cdr_messages"), folder)
    quarantined = feed.read_validated_lines(spark, folder, feed.QUARANTINED)
    return quarantined.select(
        "message_id", "reason", "field_count", "bad_position", "raw_line"
    )


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed field against its declared type to detect format drift."""
    return feed.record_field_profile(read_table(spark, data_dir, "cdr_messages"))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from call release to arrival on the topic, to detect backlogs."""
    return feed.arrival_lag_report(read_table(spark, data_dir, "cdr_messages"))


def latest_call_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each call, with its delivery and version counts."""
    folder = new_job_folder(spark, "latest-versions")
    call_records = read_table(spark, data_dir, "call_records")
    latest = records.write_latest_versions(
        call_records, f"{folder}/calls", f"{folder}/without_call_id"
    )
    return latest.select(
        "gc_id", "update_t", "cdr_seq", "call_duration_cust", "deliveries", "versions"
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sequence numbers that each switch emitted but the warehouse never received."""
    return records.sequence_gaps(read_table(spark, data_dir, "call_records"))


def fact_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id ranges missing from the fact table, which indicate lost writes."""
    return facts.fact_id_gaps(read_table(spark, data_dir, "cdr_fact"))


def signalling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inconsistent records per switch that would distort delay and usage metrics."""
    return records.signalling_audit(
        filter_completed_calls(read_table(spark, data_dir, "call_records"))
    )


def skipped_attempt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unparseable routing attempts that loads skip. Skipping them undercounts vendor failures."""
    return records.skipped_attempt_report(read_calls(spark, data_dir))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys that are missing from the dimensions and therefore default to id 0."""
    lookups = Lookups.from_dimensions(parquet_tables(spark, data_dir))
    return dimensions.unmatched_keys(read_calls(spark, data_dir), lookups)


def dial_prefix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage per dial prefix to identify unused and shadowed prefixes."""
    return dimensions.dial_prefix_usage(
        read_calls(spark, data_dir), read_table(spark, data_dir, "geography_dim")
    )


def legacy_geography_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geography differences between history loaded under the legacy number rule and new loads."""
    geography = read_table(spark, data_dir, "geography_dim")
    return dimensions.legacy_geography_difference(
        read_calls(spark, data_dir), geography
    )


def fact_call_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a table of calls from the fact rows, flagging incomplete calls and likely duplicates."""
    return materialize_to_parquet(
        rebuild_calls(read_table(spark, data_dir, "cdr_fact")),
        new_job_folder(spark, "calls"),
    )
