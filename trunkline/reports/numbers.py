"""Reports on individual phone numbers. Traffic is heavily skewed towards a few numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from trunkline.functions.measures import call_totals, sum_columns
from trunkline.functions.phone import DOMESTIC, UNKNOWN_NUMBER, national_number
from trunkline.functions.times import HOUR, floor_micros
from trunkline.operators.components import connected_components
from trunkline.operators.ranking import top_n_per_group
from trunkline.operators.runs import merge_runs
from trunkline.operators.sketches import coalesce_for_sketches

# 2^14 registers: about 8 kB per sketch and a standard error below 1%.
_HLL_PRECISION = 14


def top_callers(
    calls: DataFrame, top_n: int = 10, short_call_seconds: float = 6
) -> DataFrame:
    """Return the top callers per customer trunk. Many short calls to many numbers suggest an autodialler."""
    callee_totals = (
        calls.filter(col("orig_number") != UNKNOWN_NUMBER)
        .groupBy("i_tg_id", "orig_number", "dn")
        .agg(
            *call_totals(),
            expr(
                f"count_if(answered AND call_duration_cust <= {short_call_seconds}) AS short_answers"
            ),
        )
    )
    caller_totals = callee_totals.groupBy("i_tg_id", "orig_number").agg(
        *sum_columns("calls", "answers", "short_answers"),
        expr("count_if(dn <> '') AS distinct_dialled"),
    )
    ranked = top_n_per_group(
        caller_totals, ["i_tg_id"], [desc("calls"), "orig_number"], top_n, "caller_rank"
    )
    return ranked.select("i_tg_id", "caller_rank", *caller_totals.columns[1:])


def heavy_called_numbers(calls: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return dialled numbers that receive at least ``min_share`` of all calls to known numbers.

    A frequent-items sketch yields at most ``1 / min_share`` candidates with no false negatives. A second
    pass counts only those, so the long tail of numbers is never shuffled and the counts are exact.
    """
    dialled = calls.filter(~col("dn").isin("", UNKNOWN_NUMBER)).select("dn")
    candidates = (
        coalesce_for_sketches(dialled)
        .freqItems(["dn"], min_share)
        .selectExpr("explode(dn_freqItems) AS suspect")
    )
    counts = (
        dialled.join(broadcast(candidates), expr("dn = suspect"), "left")
        .groupBy("suspect")
        .agg(expr("count(*) AS calls"))
    )
    return (
        counts.selectExpr(
            "collect_list(struct(suspect AS dn, calls AS estimated_calls)) AS counted",
            "sum(calls) AS total_calls",
        )
        .selectExpr("inline(counted)", "total_calls")
        .filter(
            col("dn").isNotNull()
            & (col("estimated_calls") / col("total_calls") >= min_share)
        )
    )


def daily_caller_sketches(calls: DataFrame) -> DataFrame:
    """Compute the call count and a HyperLogLog sketch of callers per customer trunk and UTC day."""
    return (
        calls.filter(
            (col("orig_number") != UNKNOWN_NUMBER) & col("i_iam_t").isNotNull()
        )
        .groupBy("i_tg_id", col("i_iam_t").cast("date").alias("day"))
        .agg(
            expr("count(*) AS calls"),
            hll_sketch_agg("orig_number", _HLL_PRECISION).alias("sketch"),
        )
    )


def distinct_callers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct callers per trunk, daily and overall (``all``), using only the sketches."""
    return (
        sketches.withColumn("day_label", expr("explode(array(string(day), 'all'))"))
        .groupBy("i_tg_id", "day_label")
        .agg(
            *sum_columns("calls"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("callers"),
        )
    )


def ported_number_history(calls: DataFrame) -> DataFrame:
    """Derive each ported number's routing numbers and their validity periods from observed traffic."""
    is_ported = (
        (col("call_class") == DOMESTIC)
        & (col("r_lrn") != "")
        & col("i_iam_t").isNotNull()
    )
    observations = (
        calls.filter(is_ported)
        .withColumn("dialled_number", national_number("dn"))
        .filter("dialled_number IS NOT NULL")
        .select(
            "dialled_number",
            "i_iam_t",
            "r_lrn",
            floor_micros("i_iam_t", HOUR).alias("hour"),
        )
        # This aggregation barely reduces the data, so share one shuffle with the first merge.
        .repartition("dialled_number", "hour")
        .groupBy("dialled_number", "hour", "i_iam_t")
        .agg(expr("max(r_lrn) AS r_lrn"))
        .selectExpr(
            "dialled_number",
            "hour",
            "r_lrn",
            "i_iam_t AS first",
            "i_iam_t AS last",
            "1L AS sightings",
        )
    )
    periods = merge_runs(
        observations,
        ["dialled_number"],
        [col("hour")],
        alike=["r_lrn"],
        totals=["sightings"],
    )
    return periods.selectExpr(
        "dialled_number",
        "first AS valid_from",
        "next_first AS valid_to",
        "r_lrn",
        "sightings",
    )


def calling_groups(calls: DataFrame) -> DataFrame:
    """Find connected components in the graph of answered domestic calls; closed rings form small components."""
    edges = calls.filter(col("answered") & (col("call_class") == DOMESTIC)).select(
        national_number("cpn").cast("bigint"), national_number("dn").cast("bigint")
    )
    return connected_components(edges).selectExpr(
        "lpad(string(node), 10, '0') AS phone_number",
        "lpad(string(component), 10, '0') AS group_number",
        "size AS group_size",
    )
