"""Connected components of a large graph with integer node ids.

The graph is contracted level by level. Each task contracts its local edges into star graphs, and the
roots of stars that share a node form the next, much smaller graph. Roots are chosen by pseudo-random
rank, so even a long path shrinks by a constant factor per level (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from itertools import batched, count
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lag, lit, pmod, xxhash64

from trunkline.operators.joins import broadcast_if_small
from trunkline.workspace import new_job_folder, materialize_to_parquet

_NUM_SALTS = 512
_ARROW_BATCHES_PER_CHUNK = 200
_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node id) and ``size`` for a two-column edge list.

    Edge direction, duplicate edges and self-loops are ignored.
    """
    return _with_component_id_and_size(find_component_roots(edges, edges_per_task))


def find_component_roots(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its component's root (``centre``), an arbitrary node of that component."""
    folder = new_job_folder(edges.sparkSession, "components")
    graph = edges.toDF("a", "b").filter("a <> b").selectExpr("bigint(a)", "bigint(b)")
    levels = []
    for level in count():
        stars = materialize_to_parquet(
            _with_min_root(_contract_local_components(graph, level)),
            f"{folder}/stars-{level}",
        )
        levels.append(stars.filter("centre = chosen").select("node", "centre"))
        root_edges = stars.filter("centre <> chosen").selectExpr(
            "stack(2, centre, chosen, chosen, centre) AS (a, b)"
        )
        num_partitions = ceil(root_edges.count() / edges_per_task)
        if not num_partitions:
            break
        if num_partitions == 1:
            graph = root_edges.coalesce(1)
        else:
            # Range partitioning co-locates the edges of most nodes but splits those of high-degree nodes.
            graph = (
                root_edges.distinct()
                .repartitionByRange(num_partitions, "a", "b")
                .sortWithinPartitions("a")
            )

    node_roots = levels.pop()
    while levels:
        final_roots = materialize_to_parquet(
            node_roots.toDF("centre", "final"), f"{folder}/final-{len(levels)}"
        )
        node_roots = levels.pop().join(
            broadcast_if_small(final_roots), "centre", "left"
        )
        node_roots = node_roots.selectExpr("node", "coalesce(final, centre) AS centre")
    return node_roots


def _with_min_root(stars: DataFrame) -> DataFrame:
    """Deduplicate each node's roots and add their minimum as ``chosen``.

    Window partitions stay small because even a high-degree node has only one root per chunk.
    """
    window = Window.partitionBy("node").orderBy("centre")
    annotated = stars.withColumns(
        {"chosen": first("centre").over(window), "before": lag("centre").over(window)}
    )
    return annotated.filter("before IS DISTINCT FROM centre").drop("before")


def _with_component_id_and_size(node_roots: DataFrame) -> DataFrame:
    """Add ``component`` and ``size``. Keys are salted because one component often holds most of the nodes."""
    salted = node_roots.withColumn("salt", pmod(xxhash64("node"), lit(_NUM_SALTS)))
    window = Window.partitionBy("centre")
    components = (
        salted.groupBy("centre", "salt")
        .agg(expr("min(node) AS component"), expr("count(*) AS size"))
        .withColumns(
            {
                "component": F.min("component").over(window),
                "size": F.sum("size").over(window),
            }
        )
    )
    return salted.join(components, ["centre", "salt"]).select(
        "node", "component", "size"
    )


def _contract_local_components(graph: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each bounded chunk of edges, mapping every ``node`` to its local root (``centre``)."""
    # Multiplying by an odd number permutes the 64-bit integers, so ranks never collide.
    multiplier = Random(seed).getrandbits(64) | 1

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ranks = endpoints.view(np.uint64) * np.uint64(multiplier)
            _, first_indices, inverse_indices = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            parent = np.arange(len(first_indices))
            left, right = np.split(inverse_indices, 2)
            while len(left):
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(parent, grandparent := parent[parent]):
                    parent = grandparent
                roots_differ = parent[left] != parent[right]
                left = parent[left[roots_differ]]
                right = parent[right[roots_differ]]
            yield pa.record_batch({"node": nodes, "centre": nodes[parent]})

    return graph.mapInArrow(contract_partition, "node bigint, centre bigint")
