"""Answer-seizure ratios (ASR) over time.

Every report first aggregates traffic to counts per trunk and time bucket. Window functions and joins
run on these aggregates, whose size depends on the time range and trunk count, not on traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trunkline.functions.measures import (
    USER_SIDE_CAUSES,
    answer_ratios,
    fact_totals,
    percent,
    seizure_totals,
)
from trunkline.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    WEEK,
    floor_micros,
    floor_time,
    from_epoch_micros,
)
from trunkline.operators.calls import attempts_from_calls
from trunkline.operators.joins import with_attributes
from trunkline.workspace import materialize


def vendor_asr(
    facts: DataFrame, vendor_dim: DataFrame, window_micros: int = QUARTER_HOUR
) -> DataFrame:
    """Compute ASR per vendor trunk and window, plus network-wide ASR, which counts each call once."""
    totals = facts.groupBy(
        floor_time("call_ts", window_micros).alias("window_start"), "vend_id"
    ).agg(
        *fact_totals("seizures", "answers", "calls"),
        expr("count_if(early_event = 0 AND connected = 1) AS answered_calls"),
    )
    network_window = Window.partitionBy("window_start")
    return with_attributes(totals, vendor_dim, "vend_id", "vendor_name").select(
        "window_start",
        "vend_id",
        "vendor_name",
        "seizures",
        "answers",
        percent("answers", "seizures").alias("asr"),
        percent(
            F.sum("answered_calls").over(network_window),
            F.sum("calls").over(network_window),
        ).alias("network_asr"),
    )


def customer_asr(
    facts: DataFrame, customer_dim: DataFrame, window_micros: int = QUARTER_HOUR
) -> DataFrame:
    """Compute ASR and average call duration per customer trunk and window, using final attempts only."""
    totals = (
        facts.filter("early_event = 0")
        .groupBy(floor_time("call_ts", window_micros).alias("window_start"), "cust_id")
        .agg(
            *fact_totals("calls", "answers"),
            expr("avg(call_duration_cust) FILTER (WHERE connected = 1) AS acd_seconds"),
        )
    )
    return with_attributes(totals, customer_dim, "cust_id", "customer_name").select(
        "window_start",
        "cust_id",
        "customer_name",
        "calls",
        "answers",
        percent("answers", "calls").alias("asr"),
        "acd_seconds",
    )


def adjusted_asr(
    calls: DataFrame,
    window_micros: int = QUARTER_HOUR,
    excluded_causes: Sequence[int] = USER_SIDE_CAUSES,
) -> DataFrame:
    """Compute raw and adjusted ASR for customer and vendor trunks in a single pass.

    Reads calls rather than facts because the adjustment needs the raw release causes.
    """
    seizures = attempts_from_calls(calls.filter("i_iam_t IS NOT NULL")).selectExpr(
        "i_iam_t",
        "connected",
        "early_event",
        """stack(2, 'vendor', e_tg_id, e_rel_cause, 'customer', i_tg_id, i_rel_cause)
           AS (trunk_side, trunk_id, cause)""",
    )
    return (
        seizures.filter("trunk_side = 'vendor' OR NOT early_event")
        .groupBy(
            "trunk_side",
            "trunk_id",
            floor_time("i_iam_t", window_micros).alias("window_start"),
        )
        .agg(*seizure_totals("cause", excluded_causes))
        .select("trunk_side", "trunk_id", "window_start", *answer_ratios())
    )


def asr_drop_alerts(
    facts: DataFrame, min_seizures: int = 5, min_baseline_seizures: int = 20
) -> DataFrame:
    """Return hours in which a vendor trunk's ASR was below half its ASR over the preceding 24 hours."""
    baseline_window = (
        Window.partitionBy("vend_id").orderBy("hour").rangeBetween(-DAY, -HOUR)
    )
    # Cross-multiply in decimal arithmetic so a ratio of exactly one half never raises an alert.
    below_half_baseline = (
        "2BD * answers * baseline_seizures < 1BD * baseline_answers * seizures"
    )
    return (
        facts.groupBy("vend_id", floor_micros("call_ts", HOUR).alias("hour"))
        .agg(*fact_totals("seizures", "answers"))
        .withColumns(
            {
                f"baseline_{name}": F.sum(name).over(baseline_window)
                for name in ("seizures", "answers")
            }
        )
        .filter(
            f"seizures >= {min_seizures} AND baseline_seizures >= {min_baseline_seizures} AND {below_half_baseline}"
        )
        .select(
            "vend_id",
            from_epoch_micros("hour").alias("hour_start"),
            "seizures",
            percent("answers", "seizures").alias("asr"),
            "baseline_seizures",
            percent("baseline_answers", "baseline_seizures").alias("baseline_asr"),
        )
    )


def gap_filled_vendor_series(
    facts: DataFrame, *agg_exprs: Column, silent_days: int = 0
) -> DataFrame:
    """Compute ``agg_exprs`` for every vendor trunk and 15-minute bucket of each day with traffic.

    Gaps of up to ``silent_days`` days between days with traffic are also included. ``quarter`` is
    the bucket start in epoch microseconds. Empty buckets are filled with 0.
    """
    totals = materialize(
        facts.groupBy(
            "vend_id", floor_micros("call_ts", QUARTER_HOUR).alias("quarter")
        ).agg(*agg_exprs)
    )
    active_days = totals.selectExpr(
        f"sort_array(collect_set(quarter - pmod(quarter, {DAY}))) AS days"
    )
    fill_end = f"IF(get(days, place + 1) - day <= {(silent_days + 1) * DAY}, days[place + 1] - {DAY}, day)"
    days = active_days.selectExpr(
        f"flatten(transform(days, (day, place) -> sequence(day, {fill_end}, {DAY})))"
    )
    time_spine = (
        totals.select("vend_id")
        .distinct()
        .select("vend_id", days.scalar().alias("days"))
        .selectExpr("vend_id", "explode(days) AS day")
        .selectExpr(
            "vend_id",
            f"explode(sequence(day, day + {DAY - QUARTER_HOUR}, {QUARTER_HOUR})) AS quarter",
        )
    )
    return time_spine.join(totals, ["vend_id", "quarter"], "left").fillna(0)


def dashboard_series(facts: DataFrame) -> DataFrame:
    """Build a gap-filled 15-minute time series per vendor trunk, so idle trunks show as zeros."""
    vendor_window = Window.partitionBy("vend_id").orderBy("quarter")
    last_hour = vendor_window.rangeBetween(QUARTER_HOUR - HOUR, 0)
    week_ago = vendor_window.rangeBetween(-WEEK, -WEEK)
    return gap_filled_vendor_series(facts, *fact_totals("seizures", "answers")).select(
        "vend_id",
        from_epoch_micros("quarter").alias("window_start"),
        "seizures",
        "answers",
        percent(
            F.sum("answers").over(last_hour), F.sum("seizures").over(last_hour)
        ).alias("hour_asr"),
        F.sum("seizures").over(week_ago).alias("seizures_week_before"),
    )
