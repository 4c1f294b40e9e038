"""Merge adjacent intervals into runs (gaps and islands) without sorting all of a key's rows in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lag, lead, lit, when

AdjacencyPredicate = Callable[[Column, Column], Column]


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    slices: Sequence[Column],
    adjacent: AdjacencyPredicate | None = None,
    alike: Sequence[str] = (),
    totals: Sequence[str] = (),
    keep: str = "true",
) -> DataFrame:
    """Merge each key's adjacent intervals into maximal runs and return those matching the ``keep`` predicate.

    An interval spans ``first`` to ``last``, and intervals with the same key must not overlap. An interval
    extends the previous one if their ``alike`` columns are equal and ``adjacent(previous last, first)``
    is true. The output contains the keys, ``alike``, ``first``, ``last``, the summed ``totals`` and
    ``next_first``, the start of the key's next run.

    ``slices`` are partitioning expressions ordered from finest to coarsest, each non-decreasing in
    ``first``. Intervals are first merged within the finest slices, which spreads a skewed key across many
    tasks. Only the first and last runs of a slice can cross its boundaries, so only those are promoted
    to the next coarser slice and finally merged across the entire key.
    """

    def merge_within_slices(df: DataFrame) -> DataFrame:
        """Keep the last interval of each run within a slice (``_lane``) and extend it to span the run."""
        window = Window.partitionBy(*keys, "_level", "_lane").orderBy("last")
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_start = lead("first").over(window)
        run_continues = col("next_first").isNull() & next_start.isNotNull()
        if adjacent:
            run_continues &= adjacent(col("last"), next_start)
        for name in alike:
            run_continues &= lead(name).over(window).eqNullSafe(col(name))
        run_ends = df.withColumns(
            {
                "_continued": run_continues,
                "_following": next_start,
                "_lane_first": first("first").over(cumulative_window),
                **{name: F.sum(name).over(cumulative_window) for name in totals},
            }
        ).filter("NOT _continued")
        run_start = lag("_following").over(window)
        return run_ends.withColumns(
            {
                "first": coalesce(run_start, "_lane_first"),
                "next_first": coalesce("next_first", "_following"),
                "_at_edge": col("_at_edge")
                & (run_start.isNull() | col("_following").isNull()),
                **{
                    name: col(name) - lag(name, default=0).over(window)
                    for name in totals
                },
            }
        )

    typed_null = lit(None).cast(intervals.schema["first"].dataType)
    runs = intervals.withColumns(
        {
            "_level": lit(0),
            "_lane": slices[0],
            "_at_edge": lit(True),
            "next_first": typed_null,
        }
    )
    for coarser_slice in (*slices[1:], lit(0)):
        next_level_cols = {
            "_level": expr("_level + int(_at_edge)"),
            "_lane": when(col("_at_edge"), coarser_slice).otherwise(col("_lane")),
        }
        runs = (
            merge_within_slices(runs)
            .filter(f"_at_edge OR ({keep})")
            .withColumns(next_level_cols)
        )
    return (
        merge_within_slices(runs)
        .filter(keep)
        .select(*keys, *alike, "first", "last", *totals, "next_first")
    )
