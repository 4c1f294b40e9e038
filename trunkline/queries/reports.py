"""Reports over the warehouse's fact table and call records."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.calls import calls_from_records
from trunkline.queries.inputs import read_calls
from trunkline.reports import (
    answer_ratios,
    capacity,
    causes,
    failover,
    numbers,
    performance,
    traffic,
)
from trunkline.sources.warehouse import read_table, read_tables
from trunkline.workspace import new_job_folder, materialize_to_parquet


def vendor_asr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute ASR per vendor trunk, with network-wide ASR to isolate trunk-specific problems."""
    return answer_ratios.vendor_asr(
        *read_tables(spark, data_dir, "cdr_fact", "vendor_dim")
    )


def customer_asr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ASR and average call duration per customer trunk and 15-minute window."""
    return answer_ratios.customer_asr(
        *read_tables(spark, data_dir, "cdr_fact", "customer_dim")
    )


def adjusted_asr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ASR per trunk and 15-minute window, with and without user-side failures."""
    return answer_ratios.adjusted_asr(read_calls(spark, data_dir))


def asr_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours in which a vendor trunk's ASR dropped sharply, so it can be removed from routing."""
    return answer_ratios.asr_drop_alerts(read_table(spark, data_dir, "cdr_fact"))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series per vendor trunk with rolling ASR and prior-week traffic."""
    return answer_ratios.dashboard_series(read_table(spark, data_dir, "cdr_fact"))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, answers, talk time and delay per customer, vendor and local 15-minute window."""
    return performance.route_performance(
        *read_tables(spark, data_dir, "cdr_fact", "date_dim")
    )


def best_vendors_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vendor trunks by ASR for each destination, as a proposed routing order."""
    return performance.best_vendors_per_destination(
        *read_tables(spark, data_dir, "cdr_fact", "geography_dim")
    )


def pdd_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily post-dial delay percentiles per vendor trunk, for SLA checks."""
    return performance.pdd_percentiles(read_table(spark, data_dir, "cdr_fact"))


def approx_pdd_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail post-dial delay per destination country."""
    return performance.approx_pdd_quantiles(
        *read_tables(spark, data_dir, "cdr_fact", "geography_dim")
    )


def media_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily packet loss, jitter and latency per vendor trunk, for comparing voice quality."""
    return performance.media_quality(
        read_calls(spark, data_dir), read_table(spark, data_dir, "vendor_dim")
    )


def release_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor trunk's failures by release cause, compared with the network-wide distribution."""
    return causes.release_cause_mix(
        *read_tables(spark, data_dir, "cdr_fact", "release_code_dim")
    )


def release_cause_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the switch maps vendor release causes to customer release causes."""
    return causes.release_cause_translation(
        *read_tables(spark, data_dir, "cdr_fact", "release_code_dim")
    )


def route_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls, answers and post-dial delay per customer trunk and number of attempts."""
    return failover.route_depth(read_table(spark, data_dir, "cdr_fact"))


def vendor_failover_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failover counts between vendor trunks, showing which fallbacks get calls answered."""
    return failover.vendor_failover_matrix(read_calls(spark, data_dir))


def top_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common paths of rerouted calls per customer trunk."""
    return failover.top_route_paths(read_calls(spark, data_dir))


def routing_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that tried the same vendor trunk more than once, a sign of a routing loop."""
    return failover.routing_loops(read_calls(spark, data_dir))


def worst_window_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed attempts in each vendor trunk's worst 15-minute window, for trouble tickets."""
    return failover.worst_window_drilldown(
        read_calls(spark, data_dir), read_table(spark, data_dir, "vendor_dim")
    )


def failover_answer_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a call offered to each vendor trunk is answered, including failovers."""
    return failover.failover_answer_chance(read_calls(spark, data_dir))


def trunk_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load in erlangs per customer trunk and 15-minute window, for tracking utilisation."""
    return capacity.trunk_occupancy(read_calls(spark, data_dir))


def busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor trunk's daily busy hour, for capacity planning."""
    return capacity.busy_hour(read_table(spark, data_dir, "cdr_fact"))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent calls per customer trunk, i.e. the number of channels it needed."""
    return capacity.peak_concurrent_calls(read_calls(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic by day, customer, vendor and country with all subtotals, for dashboards."""
    tables = read_tables(
        spark, data_dir, "cdr_fact", "customer_dim", "vendor_dim", "geography_dim"
    )
    return traffic.traffic_cube(*tables)


def traffic_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily calls, answers and talk time per one-degree grid cell, for traffic maps."""
    return traffic.traffic_map_grid(
        *read_tables(spark, data_dir, "cdr_fact", "geography_dim")
    )


def origin_destination_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state-to-state matrix of domestic call volume and distance."""
    geography_dim = read_table(spark, data_dir, "geography_dim")
    return traffic.origin_destination_traffic(
        read_calls(spark, data_dir), geography_dim
    )


def international_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic spikes per customer trunk and foreign country, which may indicate a hijacked line."""
    return traffic.international_traffic_spikes(
        *read_tables(spark, data_dir, "cdr_fact", "geography_dim")
    )


def customer_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and month-to-date domestic and international minutes per customer trunk."""
    return traffic.customer_usage_statement(
        *read_tables(spark, data_dir, "cdr_fact", "geography_dim")
    )


def top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten callers by call count per customer trunk, to help identify autodiallers."""
    records = read_table(spark, data_dir, "call_records")
    # Fill null dialled numbers first, or they would default to "0" and count as a dialled number.
    return numbers.top_callers(calls_from_records(records.fillna({"dn": ""})))


def heavy_called_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dialled numbers that receive a large share of all calls, to identify mass-calling targets."""
    return numbers.heavy_called_numbers(read_calls(spark, data_dir))


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers per customer trunk from stored daily sketches."""
    sketches = numbers.daily_caller_sketches(read_calls(spark, data_dir))
    return numbers.distinct_callers(
        materialize_to_parquet(sketches, new_job_folder(spark, "caller-sketches"))
    )


def ported_number_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ported number's routing numbers with their validity periods."""
    return numbers.ported_number_history(read_calls(spark, data_dir))


def calling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of numbers connected by answered calls, to help detect artificial calling rings."""
    return numbers.calling_groups(read_calls(spark, data_dir))
