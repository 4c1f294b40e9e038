"""Tables of running totals per time window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trunkline.deliveries import BatchIdentifier
from trunkline.functions.measures import sum_columns
from trunkline.sinks.table import TableLayout, VersionedTable
from trunkline.workspace import materialize


@dataclass(frozen=True)
class TotalsLayout:
    """DDL definitions of the grouping keys (excluding ``window_start``) and names of the counter columns."""

    keys: tuple[str, ...]
    counters: tuple[str, ...]


class TotalsTable(VersionedTable):
    """An aggregate table with one row of counters per ``window_start`` and key, partitioned by day.

    The table itself stores the aggregation state, and updates rewrite only the affected partitions.
    No watermark is needed to bound memory, so late-arriving records are always counted.
    """

    def __init__(self, spark: SparkSession, root: str, totals: TotalsLayout):
        columns = [
            "window_start timestamp_ntz",
            *totals.keys,
            *(f"{name} bigint" for name in totals.counters),
        ]
        super().__init__(
            spark, root, TableLayout(", ".join(columns), "date(window_start)")
        )
        self._counters = totals.counters

    def add(self, deltas: DataFrame, batch_id: BatchIdentifier | None = None) -> None:
        """Merge deltas, which may be negative, into the totals and drop rows whose counters are all 0."""
        if self.holds(batch_id):
            return
        dates = []
        if self.partitions():
            # Materialize the deltas because they are used twice: to find the affected dates and to merge.
            deltas = materialize(deltas)
            dates = self.partitions_of(deltas)
        existing_df = self.read(dates)
        keys = [name for name in existing_df.columns if name not in self._counters]
        merged_df = (
            existing_df.unionByName(deltas)
            .groupBy(*keys)
            .agg(*sum_columns(*self._counters))
        )
        self.write(
            merged_df.filter(" OR ".join(f"{name} <> 0" for name in self._counters)),
            batch_id,
            replacing=dates,
        )
