"""Helpers for joins where one side is usually, but not always, small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Broadcast thresholds: estimated compressed file size, and row count for integer keys.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
BROADCAST_LIMIT_KEYS = 2_000_000

_ESTIMATED_COMPRESSION_RATIO = 10


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the broadcast threshold.

    A table without statistics is treated as too large.
    """
    statistics = table._jdf.queryExecution().optimizedPlan().stats()
    return int(statistics.sizeInBytes()) <= BROADCAST_LIMIT_BYTES


def fits_broadcast(uncompressed_bytes: int) -> bool:
    """Return whether a table of this uncompressed size is small enough to broadcast."""
    return uncompressed_bytes <= _ESTIMATED_COMPRESSION_RATIO * BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast the right side of a join if it is small; otherwise rebalance it.

    AQE splits a skewed partition on the left side only if the right side also reads directly from
    the join's own shuffle. The rebalance hint ensures this when that side was just grouped by the key.
    """
    return broadcast(table) if is_broadcastable(table) else table.hint("rebalance")


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast materialized integer keys if their row count is within the threshold."""
    return (
        broadcast(keys)
        if keys.count() <= BROADCAST_LIMIT_KEYS
        else keys.distinct().hint("rebalance")
    )


def with_attributes(
    df: DataFrame, dimension: DataFrame, key: str, *attributes: Column | str
) -> DataFrame:
    """Left join dimension attributes on the surrogate key; unmatched rows get nulls."""
    return df.join(broadcast_if_small(dimension.select(key, *attributes)), key, "left")


class BatchKeyFilter:
    """Filters existing rows by the keys of a materialized batch, without shuffling those rows.

    Keys are compared by 64-bit hash, so ``within`` returns every row whose key is in the batch, plus
    rare false positives from hash collisions. ``outside`` returns the exact complement.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[Column | str]):
        key_hash = xxhash64(*keys)
        self._digests = broadcast_keys_if_small(batch.select(key_hash.alias("_digest")))
        self._touches = key_hash == col("_digest")

    def within(self, existing: DataFrame) -> DataFrame:
        return existing.join(self._digests, self._touches, "left_semi")

    def outside(self, existing: DataFrame) -> DataFrame:
        return existing.join(self._digests, self._touches, "left_anti")
