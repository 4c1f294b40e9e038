"""Day-ahead forecasts of each customer trunk's hourly calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, hour, try_divide

from trunkline.functions.measures import fact_totals
from trunkline.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    floor_micros,
    from_epoch_micros,
    is_weekend,
)
from trunkline.workspace import materialize

# 48 seasonal slots: 24 hours each for weekdays and weekends.
_SLOT = ["weekend", "hour_of_day"]

# Corrections as (grouping columns, pseudo-count), from coarse to fine. The pseudo-count is the number
# of calls at which the trunk's own history starts to outweigh the previous estimate.
_CORRECTIONS = ((["weekend"], 5), (["hour_of_day"], 5), (_SLOT, 20))


def hourly_calls(facts: DataFrame) -> DataFrame:
    """Aggregate ``calls`` by ``cust_id`` and ``hour`` (epoch microseconds), omitting hours with no fact rows."""
    return facts.groupBy("cust_id", floor_micros("call_ts", HOUR).alias("hour")).agg(
        *fact_totals("calls")
    )


def forecast_day(hourly: DataFrame, start: int, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute ``forecast_calls`` for the 24 hours from ``start``, using only earlier data.

    The baseline is the network-wide mean for that hour of a weekday or weekend, scaled by the
    trunk's share of all calls. It is then corrected for the trunk's historical deviation by day type
    and hour of day. Hours with no calls anywhere in the network are treated as missing data.
    """
    slots = _calls_per_slot(
        _with_slot(hourly.filter(f"hour < {start} AND calls > 0"), zone)
    )
    for group_cols, prior in _CORRECTIONS:
        correction = (_trunk_total("calls", *group_cols) + prior) / (
            _trunk_total("expected", *group_cols) + prior
        )
        slots = slots.withColumn("expected", col("expected") * correction)
    rate = coalesce(
        try_divide("expected", "hours_seen"),
        try_divide(
            _trunk_total("expected", "hour_of_day"),
            _trunk_total("hours_seen", "hour_of_day"),
        ),
        _trunk_total("expected") / _trunk_total("hours_seen"),
    )
    next_24_hours = _with_slot(
        hourly.sparkSession.range(start, start + DAY, HOUR, 1).toDF("hour"), zone
    )
    rates = slots.withColumn("forecast_calls", rate)
    return rates.join(broadcast(next_24_hours), _SLOT).select(
        "cust_id", "hour", "forecast_calls"
    )


def backtest_last_day(facts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Forecast the last 24 complete hours from earlier data and return forecasts alongside actuals."""
    hourly = materialize(hourly_calls(facts))
    start = (hourly.agg(F.max("hour")).first()[0] or 0) - DAY
    return (
        forecast_day(hourly, start, zone)
        .join(hourly.filter(col("hour") >= start), ["cust_id", "hour"], "left")
        .select(
            "cust_id",
            from_epoch_micros("hour").alias("hour_start"),
            expr("coalesce(calls, 0) AS actual_calls"),
            "forecast_calls",
        )
    )


def _calls_per_slot(history: DataFrame) -> DataFrame:
    """Return each trunk's ``calls`` in all 48 slots and the count ``expected`` from the network-wide distribution."""
    network_totals = history.groupBy(*_SLOT).agg(
        expr("sum(calls) AS network_calls"), expr("count(DISTINCT hour) AS hours_seen")
    )
    trunk_totals = history.groupBy("cust_id", *_SLOT).agg(expr("sum(calls) AS calls"))
    return (
        trunk_totals.select("cust_id")
        .distinct()
        .withColumn("weekend", expr("explode(array(false, true))"))
        .withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
        .join(trunk_totals, ["cust_id", *_SLOT], "left")
        .join(broadcast(network_totals), _SLOT, "left")
        .fillna(0)
        .withColumn(
            "expected",
            col("network_calls")
            * (_trunk_total("calls") / _trunk_total("network_calls")),
        )
    )


def _trunk_total(col_name: str, *group_cols: str) -> Column:
    return F.sum(col_name).over(Window.partitionBy("cust_id", *group_cols))


def _with_slot(hours: DataFrame, zone: str) -> DataFrame:
    hour_start = from_epoch_micros("hour")
    return hours.withColumns(
        {"weekend": is_weekend(hour_start, zone), "hour_of_day": hour(hour_start)}
    )
