"""Helpers for sketch aggregations, which merge one partial sketch per partition."""

from pyspark.sql import DataFrame

_MAX_SKETCH_PARTITIONS = 20_000


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    A single task merges all of a group's sketches, so their number must not grow with the input size.
    """
    return df.coalesce(_MAX_SKETCH_PARTITIONS)
