"""Reconstruct calls from the fact table's attempt rows, which have no call id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lag, when, xxhash64

from trunkline.functions.times import MINUTE, SECOND, epoch_micros, floor_micros
from trunkline.sources.warehouse import FACT_VALUES

_TIME_BUCKET_LENGTH = 2 * MINUTE
# Rows take about ten times their Parquet size in memory, and each task sorts them twice.
_TASKS_PER_SPLIT = 20
_TASKS_PER_SHUFFLE_PARTITION = 4
# Caps the size of each task's top-k sketch and of the list collected to the driver.
_MAX_SKEWED_GROUPS = 10_000


def rebuild_calls(facts: DataFrame, copy_within: int = 10 * SECOND) -> DataFrame:
    """Return one row per call, with a ``complete`` flag and a ``copy_of`` reference for likely duplicates.

    A call's rows share a timestamp and customer, with consecutive descending ids and ascending routes. A complete
    call is a duplicate if the previous call with identical attempts is at most ``copy_within`` microseconds earlier.

    A single shuffle by customer and time bucket co-locates a call's rows and its duplicates. Skewed groups are
    shuffled by call and then by content hash instead; detecting them requires an initial scan.
    """
    bucket_length = max(_TIME_BUCKET_LENGTH, copy_within)
    num_tasks = _estimate_task_count(facts)
    bucketed = _with_time_buckets(facts, bucket_length, copy_within)
    key = xxhash64("cust_id", "slice")
    hot_keys = _find_skewed_groups(bucketed.select(key.alias("group")), num_tasks)
    non_skewed = bucketed.filter(~key.isin(hot_keys)).repartition(
        num_tasks, "cust_id", "slice"
    )
    calls = _mark_duplicates(_aggregate_calls(non_skewed), copy_within)
    if hot_keys:
        calls = calls.unionByName(
            _mark_duplicates(
                _aggregate_calls(bucketed.filter(key.isin(hot_keys))), copy_within
            )
        )
    return calls.filter(col("slice") == floor_micros("call_ts", bucket_length)).drop(
        "slice"
    )


def _with_time_buckets(facts: DataFrame, length: int, copy_within: int) -> DataFrame:
    """Add each row's time bucket as ``slice``, replicating rows near the end of a bucket into the next one."""
    micros = epoch_micros("call_ts")
    start = floor_micros("call_ts", length)
    buckets = when(
        micros + copy_within >= start + length, array(start, start + length)
    ).otherwise(array(start))
    return facts.withColumn("slice", explode(buckets))


def _find_skewed_groups(df: DataFrame, num_tasks: int) -> list[int]:
    """Return ``group`` keys with over about half a task's share of rows. The estimate only affects performance."""
    top_k = min(2 * num_tasks, _MAX_SKEWED_GROUPS)
    total_rows, top_groups = df.selectExpr(
        "count(*)", f"approx_top_k(group, {top_k}, {10 * top_k})"
    ).first()
    return [key for key, row_count in top_groups if row_count * top_k > total_rows]


def _estimate_task_count(facts: DataFrame) -> int:
    """Derive a task count from the plan's size estimate, capped by the shuffle setting as it can be far too high."""
    spark = facts.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    num_bytes = int(facts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    target = max(
        num_bytes * _TASKS_PER_SPLIT // conf.filesMaxPartitionBytes(),
        spark.sparkContext.defaultParallelism,
    )
    return min(target, _TASKS_PER_SHUFFLE_PARTITION * conf.numShufflePartitions())


def _aggregate_calls(facts: DataFrame) -> DataFrame:
    """Aggregate attempts into calls. ``id + route`` is constant within a call, so no global sort is needed."""
    group_keys = ["call_ts", "cust_id", "slice", "diagonal"]
    by_route = Window.partitionBy(*group_keys).orderBy("route")
    is_same_call = (lag("early_event").over(by_route) == 1) & (
        lag("id").over(by_route) - 1 == col("id")
    )
    # Adding zero normalizes -0.0 to 0.0 so that both hash the same.
    hash_exprs = (
        "call_duration_cust + 0" if name == "call_duration_cust" else name
        for name in FACT_VALUES[1:]
    )
    return (
        facts.withColumn("diagonal", col("id").cast("decimal(20)") + col("route"))
        .withColumn("starting_id", when(is_same_call, None).otherwise(col("id")))
        .withColumn("first_id", F.min("starting_id").over(by_route))
        .groupBy("first_id", *group_keys)
        .agg(
            expr("min_by(vend_id, route) AS first_vend_id"),
            expr("max_by(vend_id, route) AS last_vend_id"),
            expr("int(count(*)) AS attempts"),
            expr("max_by(connected, route) AS connected"),
            expr("max_by(call_duration_cust, route) AS call_duration_cust"),
            expr("min(route) = 1 AND max_by(early_event, route) = 0 AS complete"),
            expr(
                f"unhex(sha2(string(sort_array(collect_list(struct({', '.join(hash_exprs)})))), 256)) AS content"
            ),
        )
        .drop("diagonal")
    )


def _mark_duplicates(calls: DataFrame, copy_within: int) -> DataFrame:
    """Set ``copy_of`` on duplicates. Partitioning by customer and time bucket avoids skew on common content hashes."""
    micros = epoch_micros("call_ts")
    by_content = Window.partitionBy("content", "cust_id", "slice").orderBy(
        "call_ts", desc("first_id")
    )
    is_duplicate = col("complete") & (
        micros - lag(micros).over(by_content) <= copy_within
    )
    return calls.withColumn(
        "copy_of", when(is_duplicate, lag("first_id").over(by_content))
    ).drop("content")
