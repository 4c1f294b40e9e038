"""Gap detection in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from trunkline.operators.runs import merge_runs

# Even for sparse sequences, a task receives at most two runs from each of 65,536 finer slices.
_SLICE_BITS = (16, 32, 48)


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the bounds and length of each gap between existing ``sequence_col`` values, per key.

    Values are packed into 64-bit bitmaps before the shuffle. If the input is roughly sorted,
    this makes the shuffle about 64 times smaller.
    """
    bitmaps = df.groupBy(*keys, expr(f"`{sequence_col}` & ~63L AS base")).agg(
        expr(f"bit_or(shiftleft(1L, int(`{sequence_col}` & 63))) AS present")
    )

    def decode_bitmap(bitmap_expr: str) -> str:
        return f"filter(sequence(base, base + 63), (_, place) -> bit_get({bitmap_expr}, place) = 1)"

    intervals = bitmaps.selectExpr(
        *keys,
        f"{decode_bitmap('present & ~shiftleft(present, 1)')} AS first",
        f"{decode_bitmap('present & ~shiftrightunsigned(present, 1)')} AS last",
    ).selectExpr(*keys, "inline(arrays_zip(first, last))")
    runs = merge_runs(
        intervals,
        keys,
        slices=[shiftright("first", bits) for bits in _SLICE_BITS],
        adjacent=lambda last, first: first - 1 == last,
        keep="next_first IS NOT NULL",
    )
    return runs.selectExpr(
        *keys,
        "last + 1 AS first_missing",
        "next_first - 1 AS last_missing",
        "next_first - 1 - last AS missing",
    )
