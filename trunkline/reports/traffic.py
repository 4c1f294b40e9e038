"""Traffic volume reports by customer, vendor and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, grouping_id, lit, trunc

from trunkline.functions import phone
from trunkline.functions.distance import great_circle_km
from trunkline.functions.measures import (
    call_totals,
    fact_totals,
    or_unknown,
    percent,
    sum_columns,
)
from trunkline.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    epoch_micros,
    floor_micros,
    from_epoch_micros,
    local_date,
)
from trunkline.operators.geography import build_domestic_dial_plan, lookup_geography
from trunkline.operators.joins import broadcast_if_small, with_attributes


def traffic_cube(
    facts: DataFrame,
    customer_dim: DataFrame,
    vendor_dim: DataFrame,
    geography: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate traffic by day, customer, vendor and country, including all subtotals.

    ``total_mask`` is the grouping ID, with a bit set for each rolled-up column. Facts are
    pre-aggregated so that the cube's 16x row expansion does not apply to the raw fact rows.
    """
    measures = ("seizures", "calls", "answers", "talk_seconds")
    dimension_cols = ("customer_name", "vendor_name", "country_name")
    base_totals = (
        with_attributes(facts, geography, "geo_id", "country_name")
        .groupBy(
            local_date("call_ts", zone).alias("call_date"),
            "cust_id",
            "vend_id",
            "country_name",
        )
        .agg(*fact_totals(*measures))
    )
    base_totals = with_attributes(base_totals, customer_dim, "cust_id", "customer_name")
    base_totals = with_attributes(base_totals, vendor_dim, "vend_id", "vendor_name")
    return (
        base_totals.select("call_date", *map(or_unknown, dimension_cols), *measures)
        .cube("call_date", *dimension_cols)
        .agg(grouping_id().cast("int").alias("total_mask"), *sum_columns(*measures))
        .select(
            "total_mask",
            "call_date",
            *dimension_cols,
            *measures,
            percent("answers", "seizures").alias("asr"),
        )
    )


def traffic_map_grid(
    facts: DataFrame, geography: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate calls by day and one-degree grid cell. Calls without valid coordinates share a null cell."""
    valid_locations = geography.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    cell_cols = (
        expr("int(floor(latitude)) AS cell_lat"),
        expr("int(floor(longitude)) AS cell_lon"),
    )
    location_totals = (
        facts.filter("early_event = 0")
        .groupBy(local_date("call_ts", zone).alias("call_date"), "geo_id")
        .agg(*fact_totals("calls", "answers", "talk_seconds"))
    )
    return (
        with_attributes(location_totals, valid_locations, "geo_id", *cell_cols)
        .groupBy("call_date", "cell_lat", "cell_lon")
        .agg(
            *sum_columns("calls", "answers", "talk_seconds"), expr("count(*) AS places")
        )
    )


def origin_destination_traffic(calls: DataFrame, geography: DataFrame) -> DataFrame:
    """Aggregate domestic calls by origin and destination state, with the mean great-circle distance."""
    dial_plan = build_domestic_dial_plan(
        geography.withColumnRenamed("state_name", "state"),
        "state",
        "latitude",
        "longitude",
    )
    domestic_calls = calls.filter(col("call_class") == phone.DOMESTIC)
    for side in ("orig", "term"):
        domestic_calls = lookup_geography(
            domestic_calls,
            dial_plan,
            phone.area_and_exchange(f"{side}_number"),
            label=f"{side}_",
        )
    distance = great_circle_km(
        "orig_latitude", "orig_longitude", "term_latitude", "term_longitude"
    )
    return domestic_calls.groupBy(
        or_unknown("orig_state"), or_unknown("term_state")
    ).agg(*call_totals(), avg(distance).alias("avg_distance_km"))


def international_traffic_spikes(
    facts: DataFrame, geography: DataFrame, min_calls: int = 10
) -> DataFrame:
    """Find hours in which a customer trunk's calls to a country exceed its total for the preceding 24 hours.

    The first 24 hours of data are excluded because they have no complete baseline.
    """
    is_international = (
        phone.dial_code_class("dial_code") == phone.INTERNATIONAL
    ) & col("country_name").isNotNull()
    lookback_window = (
        Window.partitionBy("cust_id", "country_name")
        .orderBy("hour")
        .rangeBetween(-DAY, -HOUR)
    )
    first_call_micros = facts.agg(epoch_micros(F.min("call_ts"))).scalar()
    return (
        facts.filter("early_event = 0")
        .join(
            broadcast_if_small(
                geography.filter(is_international).select("geo_id", "country_name")
            ),
            "geo_id",
        )
        .groupBy("cust_id", "country_name", floor_micros("call_ts", HOUR).alias("hour"))
        .agg(*fact_totals("calls", "talk_seconds"))
        .withColumn(
            "previous_calls", coalesce(F.sum("calls").over(lookback_window), lit(0))
        )
        .filter(f"calls >= {min_calls} AND calls > previous_calls")
        .filter(col("hour") >= first_call_micros + DAY)
        .withColumn("hour", from_epoch_micros("hour"))
        .withColumnRenamed("hour", "hour_start")
    )


def customer_usage_statement(
    facts: DataFrame, geography: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate answered calls and minutes by customer trunk, call class and day, with month-to-date minutes."""
    call_class = phone.dial_code_class("dial_code").alias("call_class")
    mtd_window = Window.partitionBy(
        "cust_id", "call_class", trunc("call_date", "month")
    ).orderBy("call_date")
    return (
        with_attributes(facts.filter("connected = 1"), geography, "geo_id", call_class)
        .groupBy(
            "cust_id",
            or_unknown("call_class"),
            local_date("call_ts", zone).alias("call_date"),
        )
        .agg(
            *fact_totals("answers"),
            expr("sum(call_duration_cust) / 60 AS talk_minutes"),
        )
        .withColumn("month_to_date_minutes", F.sum("talk_minutes").over(mtd_window))
    )
