"""Chosen Path trees over MinHash signatures, built in Spark.

Each node samples random signature positions and assigns each of its sets to one child per position,
keyed by the set's token at that position. Two sets share that child with probability equal to their Jaccard
similarity, so similar sets end up in a common node while node sizes shrink quickly (Christiani, Pagh and
Sivertsen, "Scalable and robust set similarity join", 2018).
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, when

from trunkline.llm.frames import ScratchStorage
from trunkline.llm.shingles import SIGNATURE_TOKENS, signature_matrix
from trunkline.llm.words import segment_positions, mix64, salt_hashes
from trunkline.operators.joins import broadcast_if_small

# Number of tree levels to expand before recomputing node sizes.
LEVELS_PER_STEP = 4
# Expected number of children shared by a pair at the threshold. Above 1, recall barely drops with depth.
_EXPECTED_SHARED_CHILDREN = 1.2
# A split is only worth its cost if each level retains at most this fraction of a node's pairs.
_SPLIT_PAIR_RATIO_THRESHOLD = 0.8
# Nodes that shrink at that rate are small by this depth, even with 10^10 sets.
_MAX_DEPTH = 60
_SKETCH_BITS = 64
_ROOTS_PER_BATCH = 16_384


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the number of independent trees for a pair at the threshold to share a leaf with probability ``recall``."""
    match_counts = np.arange(SIGNATURE_TOKENS + 1)
    binomial_coeffs = np.array(
        [math.comb(SIGNATURE_TOKENS, k) for k in match_counts], float
    )
    likelihood = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** match_counts[::-1]
    )
    min_children, p_extra_child = divmod(_EXPECTED_SHARED_CHILDREN / threshold, 1)
    p_miss = np.zeros(len(match_counts))
    for _ in range(_MAX_DEPTH):
        p_child_miss = 1 - match_counts / SIGNATURE_TOKENS * (1 - p_miss)
        p_miss = p_child_miss**min_children * (
            1 - p_extra_child + p_extra_child * p_child_miss
        )
    for n_trees in range(1, 200):
        if likelihood @ p_miss**n_trees <= 1 - recall:
            return n_trees
    raise ValueError(
        f"{SIGNATURE_TOKENS} min-wise tokens cannot give a recall of {recall} at similarity {threshold}"
    )


def build_leaf_buckets(
    sets: DataFrame,
    threshold: float,
    n_trees: int,
    leaf_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return the members (``set_id``) of all non-singleton leaves, keyed by the leaf's minimum id (``cell``).

    A node becomes a leaf when it has at most ``leaf_size`` members, or when their mean similarity is so high
    that splitting would replicate them rather than separate them. All other nodes shrink by a constant factor
    per level, so the number of steps is logarithmic. Leaves with the same minimum id are merged, which
    preserves all pairs and avoids comparing a group of duplicates once per tree. No text is shuffled.
    """
    fanout = _EXPECTED_SHARED_CHILDREN / threshold
    signatures = sets.select("set_id", "signature")
    # The first step yields many rows, nearly all in singleton nodes; recomputing is cheaper than materializing.
    members = _expand_frontier(
        signatures.withColumn("nodes", expr(f"sequence(1L, {n_trees})")), fanout
    )
    leaves = []
    while True:
        sizes = members.groupBy("node").agg(
            count("*").alias("size"), F.min("set_id").alias("cell")
        )
        nodes = broadcast_if_small(scratch.keep("nodes", sizes.filter("size > 1")))
        sketch = when(col("size") > leaf_size, col("sketch")).alias("sketch")
        assignments = scratch.keep(
            "members",
            members.join(nodes, "node").select("node", "cell", "set_id", sketch),
        )
        oversized = (
            assignments.filter("sketch IS NOT NULL")
            .groupBy("node")
            .agg(_mean_similarity().alias("similarity"))
        )
        to_split = scratch.keep(
            "splitting",
            oversized.filter(col("similarity") * fanout < _SPLIT_PAIR_RATIO_THRESHOLD),
        )
        leaves.append(
            assignments.join(broadcast_if_small(to_split), "node", "left_anti").select(
                "cell", "set_id"
            )
        )
        if to_split.isEmpty():
            return reduce(DataFrame.union, leaves).distinct()
        pending = assignments.join(broadcast_if_small(to_split), "node", "left_semi")
        frontier = pending.groupBy("set_id").agg(collect_list("node").alias("nodes"))
        members = scratch.keep(
            "children", _expand_frontier(frontier.join(signatures, "set_id"), fanout)
        )


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity in a single pass over its 1-bit MinHash sketches.

    Two bits match by chance half of the time, so the squared imbalance at a position estimates the fraction
    of pairs with equal tokens at that position.
    """
    imbalances = (
        f"pow(2 * sum(bit_get(sketch, {bit})) / count(*) - 1, 2)"
        for bit in range(_SKETCH_BITS)
    )
    return expr(
        f"aggregate(array({', '.join(imbalances)}), 0D, (total, one) -> total + one) / {_SKETCH_BITS}"
    )


def _expand_frontier(frontier: DataFrame, fanout: float) -> DataFrame:
    """Expand each set's nodes by ``LEVELS_PER_STEP`` levels, seeding position sampling with the node id."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = signature_matrix(batch["signature"])
            roots = batch["nodes"].flatten().to_numpy().view(np.uint64)
            sketches = np.packbits(tokens[:, :_SKETCH_BITS] & 1, axis=1).view(np.int64)[
                :, 0
            ]
            rows = np.repeat(np.arange(len(batch)), batch["nodes"].value_lengths())
            for offset in range(0, len(roots), _ROOTS_PER_BATCH):
                root_indices = np.arange(
                    offset, min(offset + _ROOTS_PER_BATCH, len(roots))
                )
                nodes = mix64(roots[root_indices])
                for _ in range(LEVELS_PER_STEP):
                    n_children = (fanout + nodes / 2.0**64).astype(np.int64)
                    child_seeds = mix64(
                        salt_hashes(
                            np.repeat(nodes, n_children),
                            segment_positions(n_children) + 1,
                        )
                    )
                    root_indices = np.repeat(root_indices, n_children)
                    positions = (child_seeds % np.uint64(SIGNATURE_TOKENS)).view(
                        np.int64
                    )
                    nodes = mix64(
                        salt_hashes(child_seeds, tokens[rows[root_indices], positions])
                    )
                members = {
                    "set_id": batch["set_id"].take(rows[root_indices]),
                    "sketch": sketches[rows[root_indices]],
                }
                yield pa.record_batch({"node": nodes.view(np.int64), **members})

    return frontier.mapInArrow(
        expand_batches, "node bigint, set_id bigint, sketch bigint"
    )
