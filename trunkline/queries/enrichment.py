"""Queries for the individual enrichment steps and the full enrichment pipeline."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators import calls as steps
from trunkline.operators import lookups
from trunkline.operators.geography import dial_plan, lookup_geography
from trunkline.operators.numbering import next_free_id, with_descending_ids
from trunkline.plans.enrichment import enrich, fact_rows
from trunkline.queries.inputs import read_calls
from trunkline.sources.delimited import parse_records
from trunkline.sources.layout import ENRICHMENT_FIELDS
from trunkline.sources.warehouse import parquet_tables, read_table, read_tables


def parse_call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into the typed fields needed for enrichment, applying schema defaults."""
    return parse_records(read_table(spark, data_dir, "cdr_messages")).selectExpr(
        "message_id", *ENRICHMENT_FIELDS
    )


def completed_call_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calling and called numbers of completed calls across the domestic and international feeds."""
    feeds = steps.split_by_class(read_calls(spark, data_dir))
    return steps.union_call_classes(*feeds).select(
        "cdr_seq", "call_status", "orig_number", "term_number", "call_class"
    )


def call_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each call's destination by longest prefix match, for reporting traffic by location."""
    plan = dial_plan(
        read_table(spark, data_dir, "geography_dim"), "latitude", "longitude"
    )
    return lookup_geography(read_calls(spark, data_dir), plan).selectExpr(
        "cdr_seq",
        "call_class",
        "term_number",
        "dial_prefix AS matched_prefix",
        "geo_id",
        "latitude",
        "longitude",
    )


def post_dial_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's post-dial delay (time until ringing) on the customer and vendor sides."""
    return steps.with_post_dial_delay(read_calls(spark, data_dir)).select(
        "cdr_seq", "i_pdd", "e_pdd"
    )


def route_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per routing attempt, with its order, vendor trunk and release cause."""
    outcome_columns = (
        "connected",
        "early_event",
        "call_duration_cust",
        "i_pdd",
        "e_pdd",
    )
    attempts = steps.attempts_from_calls(read_calls(spark, data_dir))
    return attempts.select(
        "cdr_seq", "route", "e_tg_id", "e_rel_cause", *outcome_columns
    )


def attempt_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer, vendor and release surrogate keys for each routing attempt."""
    read = parquet_tables(spark, data_dir)
    customers = lookups.customer_lookup(read("customer_dim"))
    vendors = lookups.vendor_lookup(read("vendor_dim"))
    releases = lookups.release_lookup(read("release_code_dim"))
    calls = lookups.with_customer_ids(read_calls(spark, data_dir), customers, releases)
    attempts = lookups.with_vendor_ids(
        steps.attempts_from_calls(calls), vendors, releases
    )
    return attempts.select(
        "cdr_seq", "route", "cust_id", "vend_id", "cust_rel_id", "vend_rel_id"
    )


def call_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each call's end time to the local 15-minute bucket and date id that the warehouse groups by."""
    dates = lookups.date_lookup(read_table(spark, data_dir, "date_dim"))
    calls = lookups.with_date_id(
        steps.with_time_buckets(read_calls(spark, data_dir)), dates, "date_key"
    )
    return calls.select("cdr_seq", "call_end", "time_id", "date_key", "date_id")


def descending_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign descending ids to new fact rows in arrival order, so that the newest rows sort first."""
    messages, existing = read_tables(spark, data_dir, "cdr_messages", "cdr_fact")
    arrival_order = ["arrived_at", "message_id", "route"]
    attempts = steps.attempts_from_calls(steps.calls_from_lines(messages)).select(
        *arrival_order
    )
    return with_descending_ids(
        attempts, next_free_id(existing), arrival_order
    ).rows.drop("arrived_at")


def enriched_call_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full enrichment as a single plan, from raw messages to fact rows with phone numbers."""
    read = parquet_tables(spark, data_dir)
    calls = steps.with_call_timestamp(
        steps.calls_from_lines(read("cdr_messages")), "arrived_at"
    )
    attempts = enrich(calls, lookups.Lookups.from_dimensions(read))
    return fact_rows(attempts, "orig_number", "term_number", "message_id")
