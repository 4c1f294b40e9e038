"""Top-N rows and exact percentiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

_BUCKET_BITS = 12


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def value_counts(
    df: DataFrame, keys: Sequence[Column | str], value: Column | str
) -> DataFrame:
    """Count the rows for each ``value`` in each group, returning the count as ``occurrences``."""
    value = col(value) if isinstance(value, str) else value
    return df.groupBy(*keys, value.alias("value")).agg(expr("count(*) AS occurrences"))


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's nearest-rank percentiles and ``total`` from ``value_counts`` of non-null integers.

    ``percentiles`` maps output column names to integer percentages; 100 gives the maximum. To avoid
    sorting an entire group, counts are aggregated into buckets of 4,096 values, and only the buckets
    that contain a requested rank are sorted.
    """
    ranks = {
        name: f"(total * {percent} + 99) DIV 100"
        for name, percent in percentiles.items()
    }
    bucketed = counts.withColumn("_band", shiftright("value", _BUCKET_BITS))
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(expr("sum(occurrences) AS _size"))
        .withColumns(
            {
                "total": F.sum("_size").over(group_window),
                "_below": F.sum("_size").over(group_window.orderBy("_band"))
                - col("_size"),
            }
        )
        .filter(
            " OR ".join(
                f"{rank} - _below BETWEEN 1 AND _size" for rank in ranks.values()
            )
        )
    )
    # Null-safe equality preserves null group keys and lets both sides reuse one shuffle of the counts.
    join_condition = " AND ".join(
        f"band.`{name}` <=> counted.`{name}`" for name in (*keys, "_band")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("value")
    return (
        target_buckets.alias("band")
        .join(bucketed.alias("counted"), expr(join_condition))
        .select("band.*", "value", "occurrences")
        .withColumn(
            "_reached", col("_below") + F.sum("occurrences").over(bucket_window)
        )
        .groupBy(*keys, "total")
        .agg(
            *(
                expr(f"min(value) FILTER (WHERE _reached >= {rank}) AS `{name}`")
                for name, rank in ranks.items()
            )
        )
    )
