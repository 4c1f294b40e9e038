"""A blocked Bloom filter as a table, built and probed with built-in functions.

A key sets one bit in each of the eight 64-bit words of a single block, so a probe reads one row
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

import functools
import math
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from trunkline.llm.frames import ScratchStorage, temp_column_name
from trunkline.operators.joins import is_broadcastable

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# 64 MiB of bits. This bounds the broadcast; a longer list only lets more false positives through.
MAX_BLOCKS = 1 << 20


class BloomFilter(NamedTuple):
    """One row (``block``, ``words``) for each block that has a bit set."""

    table: DataFrame
    blocks: int

    def probe(self, rows: DataFrame, key: str, answer: str) -> DataFrame:
        """Add the column ``answer``: false if the key is null or surely absent, else true. Shuffles nothing."""
        block = temp_column_name()
        words = temp_column_name()
        digest = temp_column_name()
        hashed = rows.withColumn(digest, xxhash64(key))
        table = broadcast(self.table.toDF(block, words))
        found = hashed.join(table, pmod(digest, lit(self.blocks)) == col(block), "left")
        bits_set = (
            col(words)[place].bitwiseAND(bit) != 0
            for place, bit in enumerate(_bit_masks(col(digest)))
        )
        possible = functools.reduce(
            operator.and_, bits_set, col(words).isNotNull() & col(key).isNotNull()
        )
        return found.withColumn(answer, possible).drop(block, words, digest)


def build_bloom_filter(
    keys: DataFrame, bits_per_key: float, scratch: ScratchStorage
) -> BloomFilter:
    """The filter of a one-column table. Sixteen bits per key pass about one absent key in a thousand."""
    blocks = min(
        max(math.ceil(keys.count() * bits_per_key / _BLOCK_BITS), 1), MAX_BLOCKS
    )
    digest = col("digest")
    table = (
        keys.toDF("key")
        .select(xxhash64("key").alias("digest"))
        .groupBy(pmod(digest, lit(blocks)).alias("block"))
        .agg(array(*map(bit_or, _bit_masks(digest))).alias("words"))
    )
    return BloomFilter(scratch.keep("bloom", table), blocks)


class PrefilterResult(NamedTuple):
    """The rows whose key may be listed and those whose key is not. If ``exact``, no suspect is a false one."""

    suspects: DataFrame
    clear: DataFrame
    exact: bool


def prefilter_by_keys(
    rows: DataFrame,
    key: str,
    listed: DataFrame,
    scratch: ScratchStorage,
    bits_per_key: float = 16,
) -> PrefilterResult:
    """Divide wide rows by a one-column table of keys without shuffling them, so that a join moves only suspects.

    A short list is broadcast itself, a longer one as its Bloom filter.
    """
    if is_broadcastable(listed):
        keys = broadcast(listed.toDF(key))
        return PrefilterResult(
            rows.join(keys, key, "left_semi"),
            rows.join(keys, key, "left_anti"),
            exact=True,
        )
    possible = temp_column_name()
    probed = build_bloom_filter(listed, bits_per_key, scratch).probe(
        rows, key, possible
    )
    suspects, clear = (
        probed.filter(side).drop(possible) for side in (col(possible), ~col(possible))
    )
    return PrefilterResult(suspects, clear, exact=False)


def _bit_masks(digest: Column) -> list[Column]:
    """One bit for each word, placed by six bits of a second hash."""
    places = xxhash64(digest)
    one = lit(1).cast("long")
    return [
        call_function(
            "shiftleft", one, shiftright(places, 6 * word).bitwiseAND(63).cast("int")
        )
        for word in range(_WORDS_PER_BLOCK)
    ]
