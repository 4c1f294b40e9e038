"""Trunk load and capacity reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from trunkline.functions.measures import fact_totals
from trunkline.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    SECOND,
    epoch_micros,
    floor_micros,
    from_epoch_micros,
)


def _holding_times(calls: DataFrame) -> DataFrame:
    """Return each call's customer trunk seizure and release times, dropping invalid durations (<= 0 or > 1 day)."""
    spans = calls.select(
        "i_tg_id",
        epoch_micros("i_iam_t").alias("seized"),
        epoch_micros("i_rel_t").alias("released"),
    )
    return spans.filter(f"released - seized BETWEEN 1 AND {DAY}")


def trunk_occupancy(calls: DataFrame, window_micros: int = QUARTER_HOUR) -> DataFrame:
    """Compute load in erlangs per customer trunk and window, counting a call in every window it overlaps."""
    window_starts = f"sequence(seized - pmod(seized, {window_micros}), released - 1, {window_micros})"
    # Sum whole seconds and remainders separately to stay exact and avoid overflow at any volume.
    busy_seconds = f"sum(overlap DIV {SECOND}) + sum(overlap % {SECOND}) / {SECOND}"
    return (
        _holding_times(calls)
        .withColumn("opens", explode(expr(window_starts)))
        .withColumn(
            "overlap",
            expr(f"least(released, opens + {window_micros}) - greatest(seized, opens)"),
        )
        .groupBy("i_tg_id", from_epoch_micros("opens").alias("window_start"))
        .agg(expr("count(*) AS active_calls"), expr(f"{busy_seconds} AS busy_seconds"))
        .withColumn("erlangs", col("busy_seconds") / (window_micros / SECOND))
    )


def busy_hour(facts: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per vendor trunk and UTC day, aligned to 15-minute boundaries."""
    bucket_totals = facts.groupBy(
        "vend_id", floor_micros("call_ts", QUARTER_HOUR).alias("quarter")
    ).agg(*fact_totals("seizures"))
    # A bucket falls in up to four sliding windows, so only the latest adds it to the daily total.
    window_totals = (
        bucket_totals.withColumn("day", expr(f"quarter - pmod(quarter, {DAY})"))
        .withColumn("latest", expr(f"least(quarter, day + {DAY - HOUR})"))
        .withColumn("earliest", expr(f"greatest(quarter - {HOUR - QUARTER_HOUR}, day)"))
        .withColumn(
            "start", expr(f"explode(sequence(earliest, latest, {QUARTER_HOUR}))")
        )
        .groupBy("vend_id", "day", "start")
        .agg(
            expr("sum(seizures) AS in_span"),
            expr("sum(seizures) FILTER (WHERE start = latest) AS in_day"),
        )
    )
    return (
        window_totals.groupBy(
            "vend_id", from_epoch_micros("day").cast("date").alias("utc_date")
        )
        .agg(
            from_epoch_micros(expr("max_by(start, struct(in_span, -start))")).alias(
                "busy_start"
            ),
            expr("max(in_span) AS busy_seizures"),
            expr("sum(in_day) AS day_seizures"),
        )
        .withColumn("concentration", expr("busy_seizures / day_seizures"))
    )


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Return each customer trunk's peak concurrent call count and when it was first reached.

    A single running sum of start and end events would put a busy trunk's whole history in one task.
    To avoid that skew, sum within 15-minute buckets first, then over one summary row per bucket.
    """
    deltas = (
        _holding_times(calls)
        .selectExpr("i_tg_id", "stack(2, seized, 1, released, -1) AS (instant, change)")
        .withColumn("quarter", expr(f"instant DIV {QUARTER_HOUR}"))
        # This aggregation barely reduces the data, so share one shuffle with the running sum and summary.
        .repartition("i_tg_id", "quarter")
        .groupBy("i_tg_id", "quarter", "instant")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS calls"))
    )
    bucket_window = Window.partitionBy("i_tg_id", "quarter").orderBy("instant")
    bucket_summaries = (
        deltas.withColumn("rise", F.sum("change").over(bucket_window))
        .groupBy("i_tg_id", "quarter")
        .agg(
            expr("sum(calls) AS calls"),
            expr("sum(change) AS change"),
            expr("max(rise) AS rise"),
            expr("max_by(instant, struct(rise, -instant)) AS instant"),
        )
    )
    active_at_start = F.sum("change").over(
        Window.partitionBy("i_tg_id").orderBy("quarter")
    ) - col("change")
    return (
        bucket_summaries.withColumn("level", active_at_start + col("rise"))
        .groupBy("i_tg_id")
        .agg(
            expr("sum(calls) AS calls"),
            expr("max(level) AS peak_calls"),
            from_epoch_micros(expr("max_by(instant, struct(level, -instant))")).alias(
                "peak_at"
            ),
        )
    )
