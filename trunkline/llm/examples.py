"""Distributed storage for training examples. Only aggregates are collected to the driver."""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    struct,
)

from trunkline.llm.frames import ScratchStorage

_EXAMPLES_PER_BLOCK = 1024
_EXAMPLES_PER_TASK = 1 << 16
# Means are accumulated as integer multiples of this unit, so they do not depend on task order.
_FIXED_POINT_UNIT = 2.0**-44


def build_example_blocks(examples: DataFrame, expected_rows: int) -> DataFrame:
    """Deduplicate ``examples`` (hash ``lot``, ``features``) and group them into blocks independent of partitioning.

    ``expected_rows`` only determines the number of blocks.
    """
    ordered = array_sort(collect_list(struct("lot", "features")))
    blocks = examples.distinct().groupBy(
        pmod("lot", lit(expected_rows // _EXAMPLES_PER_BLOCK + 1)).alias("block")
    )
    return blocks.agg(
        count("*").alias("size"), flatten(ordered["features"]).alias("features")
    ).drop("block")


class StoredExamples:
    """Examples stored from one ``build_example_blocks`` result per class. ``sizes`` holds the count per class."""

    def __init__(self, class_dfs: Sequence[DataFrame]):
        blocks = functools.reduce(
            DataFrame.union,
            (df.withColumn("kind", lit(i)) for i, df in enumerate(class_dfs)),
        )
        blocks = ScratchStorage(blocks.sparkSession, "examples").keep_wide(
            "blocks", blocks
        )
        sizes = dict(blocks.groupBy("kind").sum("size").collect())
        self.sizes = [sizes.get(label, 0) for label in range(len(class_dfs))]
        self._blocks = blocks.coalesce(sum(self.sizes) // _EXAMPLES_PER_TASK + 1)

    def means(self, sum_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return one row of per-example means for each class. ``sum_block`` computes the sums for one block."""
        sizes = self.sizes

        def aggregate(label: int, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            values = np.rint(sum_block(block) / sizes[label] / _FIXED_POINT_UNIT)
            return np.arange(len(values)), values

        return self._totals(aggregate) * _FIXED_POINT_UNIT

    def histograms(self, assign_bins: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return one histogram row per class, covering all observed integer bins in ascending order."""
        return self._totals(lambda _, block: np.unique_counts(assign_bins(block)))

    def _totals(
        self, aggregate: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for size, features, label in zip(
                    batch["size"], batch["features"], batch["kind"], strict=True
                ):
                    keys, values = aggregate(
                        label.as_py(),
                        features.values.to_numpy().reshape(size.as_py(), -1),
                    )
                    columns = np.array(
                        [np.full(len(keys), label.as_py()), keys, values], np.int64
                    )
                    yield pa.record_batch(list(columns), ["kind", "key", "amount"])

        partial_sums = self._blocks.mapInArrow(
            aggregate_blocks, "kind bigint, key bigint, amount bigint"
        )
        labels, keys, values = map(
            np.asarray,
            partial_sums.groupBy("kind", "key").sum("amount").toArrow().columns,
        )
        keys, columns = np.unique_inverse(keys)
        totals = np.zeros((len(self.sizes), len(keys)), np.int64)
        totals[labels, columns] = values
        return totals
