"""Route performance reports: answers, post-dial delay and voice quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
)

from trunkline.functions.measures import fact_totals, or_unknown, percent
from trunkline.functions.times import (
    LOCAL_ZONE,
    date_key,
    local_date,
    local_time,
    quarter_of_day,
)
from trunkline.operators.joins import broadcast_if_small, with_attributes
from trunkline.operators.lookups import date_lookup, vendor_lookup, with_surrogate_key
from trunkline.operators.ranking import exact_percentiles, top_n_per_group, value_counts
from trunkline.operators.sketches import coalesce_for_sketches

_PDD_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}


def route_performance(
    facts: DataFrame, date_dim: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate attempts, answers, talk time and mean delays per customer, vendor and local 15-minute window.

    Delays are averaged over final attempts only, since earlier attempts record a delay of 0.
    """
    group_keys = ["call_date", "time_id", "cust_id", "vend_id"]
    totals = (
        facts.withColumn("wall_clock", local_time("call_ts", timezone))
        .withColumns(
            {
                "call_date": col("wall_clock").cast("date"),
                "time_id": quarter_of_day("wall_clock"),
            }
        )
        .groupBy(*group_keys)
        .agg(
            *fact_totals("seizures", "answers", "calls", "talk_seconds"),
            expr("avg(i_pdd) FILTER (WHERE early_event = 0) AS avg_i_pdd"),
            expr("avg(e_pdd) FILTER (WHERE early_event = 0) AS avg_e_pdd"),
        )
    )
    with_date_id = with_surrogate_key(
        totals, date_lookup(date_dim), date_key("call_date"), "date_id"
    )
    return with_date_id.select(
        *group_keys, "date_id", *totals.columns[len(group_keys) :]
    )


def best_vendors_per_destination(
    facts: DataFrame, geography_dim: DataFrame, top_n: int = 3, min_seizures: int = 20
) -> DataFrame:
    """Return the top vendor trunks by ASR per country and state, among those meeting ``min_seizures``."""
    destination_cols = ["country_name", "state_name"]
    destinations = geography_dim.select("geo_id", *destination_cols).fillna(
        "", destination_cols
    )
    candidates = (
        facts.filter("vend_id <> 0")
        .join(broadcast_if_small(destinations), "geo_id")
        .groupBy(*destination_cols, "vend_id")
        .agg(*fact_totals("seizures", "answers"))
        .filter(col("seizures") >= min_seizures)
        .withColumn("asr", percent("answers", "seizures"))
    )
    order_by = [desc("asr"), desc("seizures"), "vend_id"]
    ranked = top_n_per_group(
        candidates, destination_cols, order_by, top_n, "route_rank"
    )
    return ranked.select(
        *destination_cols, "route_rank", "vend_id", "seizures", "answers", "asr"
    )


def pdd_percentiles(facts: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Compute exact daily post-dial delay percentiles per vendor trunk, excluding unknown delays."""
    group_keys = ["vend_id", "call_date"]
    delays = facts.filter("early_event = 0 AND e_pdd > 0").withColumn(
        "call_date", local_date("call_ts", timezone)
    )
    percentiles = exact_percentiles(
        value_counts(delays, group_keys, "e_pdd"), group_keys, _PDD_PERCENTILES
    )
    return percentiles.withColumnRenamed("total", "calls")


def approx_pdd_quantiles(
    facts: DataFrame,
    geography_dim: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate caller-side post-dial delay quantiles per destination country using bounded, mergeable sketches."""
    delays = with_attributes(
        facts.filter("early_event = 0 AND i_pdd > 0"),
        geography_dim,
        "geo_id",
        "country_name",
    )
    quantiles = percentile_approx(
        "i_pdd", [rank / 100 for rank in percentiles], int(1 / rank_error)
    )
    rank_value_pairs = arrays_zip(
        lit(list(percentiles)).alias("percentile_rank"), "i_pdd_ms"
    )
    return (
        coalesce_for_sketches(delays)
        .groupBy(or_unknown("country_name"))
        .agg(expr("count(*) AS calls"), quantiles.alias("i_pdd_ms"))
        .select("country_name", "calls", inline(rank_value_pairs))
        .select("country_name", "percentile_rank", "calls", "i_pdd_ms")
    )


def media_quality(
    calls: DataFrame, vendor_dim: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute daily packet loss, jitter and latency for each vendor trunk's answered calls.

    The switch writes a negative value for a missing measurement. Such calls are included in the
    call count but excluded from the quality metrics.
    """
    answered_calls = calls.filter("answered AND i_iam_t IS NOT NULL")
    is_measured = "e_packet_received >= 0 AND e_packet_lost >= 0 AND e_jitter >= 0 AND e_latency >= 0 AND packets > 0"
    lost, sent = (
        expr(f"sum({name}) FILTER (WHERE measured)")
        for name in ("e_packet_lost", "packets")
    )
    return (
        with_surrogate_key(
            answered_calls, vendor_lookup(vendor_dim), "e_tg_id", "vend_id"
        )
        .withColumn("packets", expr("bigint(e_packet_received) + e_packet_lost"))
        .withColumn("measured", expr(is_measured))
        .groupBy("vend_id", local_date("i_iam_t", timezone).alias("call_date"))
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(measured) AS measured_calls"),
            percent(lost, sent).alias("loss_percent"),
            expr("avg(e_jitter) FILTER (WHERE measured) AS avg_jitter_ms"),
            expr("avg(e_latency) FILTER (WHERE measured) AS avg_latency_ms"),
        )
    )
