"""Near-duplicate detection using a Chosen Path similarity join on word shingles.

1. Deduplicate texts with identical shingle sets.
2. Recursively bucket the sets by MinHash tokens in independent trees until the nodes are small (``chosen_path``).
3. Compare all pairs within each leaf, filtering by signature and then verifying on the full sets. Only
   candidate texts are shuffled, and each task emits a spanning forest instead of all matching pairs.
4. Split leaves that are too large for one task into blocks. Comparing within each block connects a cluster
   of duplicates in linear time. Members that remain disconnected are then compared with every block.
5. Compute the connected components of the resulting edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from trunkline.llm.bloom import prefilter_by_keys
from trunkline.llm.chosen_path import build_leaf_buckets, trees_for_recall
from trunkline.llm.frames import (
    ScratchStorage,
    temp_column_name,
    text_hash,
    to_valid_utf8,
    with_text_metrics,
)
from trunkline.llm.shingles import (
    flag_link_candidates,
    shingle_sets,
    signature_matrix,
    compute_minhash_signatures,
    find_spanning_edges,
)
from trunkline.operators.components import find_component_roots
from trunkline.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and partitioning settings for near-duplicate detection.

    Two texts match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. ``recall`` is the minimum probability of finding a pair exactly at the threshold; more
    similar pairs are missed far less often, and there are no false positives. A block holds about
    ``block_sets`` sets or ``block_shingles`` shingles, and a task holds two blocks at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    block_sets: int = 512
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words >= 1
        ):
            raise ValueError(f"no search is possible with {self}")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the row's connected component, and that document is marked
    ``kept``. Null or empty texts have no shingles and never match. Long texts are not truncated.

    Each row is evaluated on its own text, even when ids are not unique, and duplicate rows get identical
    results. Null ids sort last. If different texts share the smallest id, the text hash breaks the tie.
    Other columns are ignored. Empty input produces empty output.
    """
    assignments = _assign_canonical_rows(
        docs,
        similarity,
        id_col,
        text_col,
        ScratchStorage(docs.sparkSession, "near-duplicates"),
    )
    return assignments.select(
        col("row.id").alias(id_col),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("row") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all input columns regardless of name.

    Rows with the same id and text are deduplicated to one. Rows that the Bloom filter rules out as
    duplicates are not shuffled.
    """
    scratch = ScratchStorage(docs.sparkSession, "near-duplicates")
    assignments = _assign_canonical_rows(docs, similarity, id_col, text_col, scratch)
    key_counts = assignments.groupBy(
        "row", (col("row") == col("keeper")).alias("kept")
    ).count()
    duplicate_keys = scratch.keep("doubled", key_counts.filter("NOT kept OR count > 1"))
    key_col = temp_column_name()
    prefiltered = prefilter_by_keys(
        docs.withColumn(key_col, _row_key(id_col, text_col)),
        key_col,
        duplicate_keys.select("row"),
        scratch,
    )
    if prefiltered.exact and duplicate_keys.filter("kept").isEmpty():
        return prefiltered.clear.drop(key_col)
    keys_to_drop = broadcast_if_small(
        duplicate_keys.filter("NOT kept").select(col("row").alias(key_col))
    )
    # Deduplicate before joining so that Catalyst cannot push a shuffle join below the Bloom filter.
    remaining = prefiltered.suspects.dropDuplicates([key_col]).join(
        keys_to_drop, key_col, "left_anti"
    )
    return prefiltered.clear.drop(key_col).union(remaining.drop(key_col))


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids and sorts by id, nulls last."""
    id_is_null = when(col(id_col).isNull(), True)
    return struct(
        id_is_null.alias("no_id"),
        col(id_col).alias("id"),
        text_hash(col(text_col)).alias("text"),
    )


def _assign_canonical_rows(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return each row's key (``row``), ``n_shingles`` and the key of its canonical row (``keeper``)."""
    texts = docs.select(
        _row_key(id_col, text_col).alias("row"), to_valid_utf8(text_col).alias("text")
    )
    sketches = scratch.keep(
        "sketches", _compute_sketches(texts, similarity.shingle_words)
    )
    identical_sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    sets = identical_sets.agg(F.min("row").alias("row"), count("*").alias("copies"))
    sets = scratch.keep(
        "sets", sets.withColumn("set_id", monotonically_increasing_id())
    )

    clustered_sets = sets.join(
        _cluster_sets(sets, texts, similarity, scratch), "set_id", "left"
    )
    duplicate_sets = clustered_sets.filter("copies > 1 OR component IS NOT NULL")
    members = scratch.keep(
        "grouped",
        duplicate_sets.selectExpr(
            "digest", "row", "coalesce(component, set_id) AS component"
        ),
    )
    # Rebalance so that AQE can split skewed partitions in the next join when one cluster dominates the corpus.
    canonical_rows = (
        members.groupBy("component").agg(F.min("row").alias("keeper")).hint("rebalance")
    )
    assignments = sketches.join(
        members.join(canonical_rows, "component").select("digest", "keeper"),
        "digest",
        "left",
    )
    return assignments.select(
        "row", "n_shingles", coalesce("keeper", "row").alias("keeper")
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        sets = list(shingle_sets(batch, shingle_words))
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": compute_minhash_signatures(sets),
        }

    output_types = {"n_shingles": "bigint", "digest": "binary", "signature": "binary"}
    return with_text_metrics(texts, "text", output_types, sketch_batch).drop("text")


def _cluster_sets(
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return ``set_id`` and ``component`` for each set that matches at least one other set."""

    def compute_components(edges: DataFrame) -> DataFrame:
        return scratch.keep(
            "components", find_component_roots(edges).toDF("set_id", "component")
        )

    n_trees = trees_for_recall(similarity.threshold, similarity.recall)
    leaves = build_leaf_buckets(
        sets, similarity.threshold, n_trees, similarity.leaf_size, scratch
    )
    leaves = scratch.keep(
        "leaves", leaves.join(sets.select("set_id", "n_shingles"), "set_id")
    )
    block_counts = leaves.groupBy("cell").agg(
        _blocks(count("*"), F.sum("n_shingles"), similarity).alias("blocks")
    )
    large_leaves = scratch.keep("large", block_counts.filter("blocks > 1"))
    block_members = leaves.join(
        broadcast_if_small(large_leaves), "cell", "left"
    ).fillna({"blocks": 1})
    block_members = block_members.withColumn(
        "block", pmod(xxhash64("cell", "set_id"), col("blocks"))
    )
    intra_block_tiles = block_members.selectExpr(
        "xxhash64(cell, block) AS tile", "set_id", "set_id AS side"
    )
    # Replicate each leaf's lowest-id member to all of the leaf's blocks to connect duplicates across blocks.
    replicas = block_members.filter("set_id = cell AND blocks > 1").withColumn(
        "other", expr("explode(sequence(0, blocks - 1))")
    )
    replicas = replicas.filter("other <> block").selectExpr(
        "xxhash64(cell, other)", "set_id", "set_id"
    )
    components = compute_components(
        _compare(intra_block_tiles.union(replicas), sets, texts, similarity, scratch)
    )

    if large_leaves.isEmpty():
        return components
    large_leaf_members = block_members.filter("blocks > 1").select(
        "cell", "set_id", "n_shingles"
    )
    tiles = _cross_component_block_pairs(
        large_leaf_members, components, similarity, scratch
    )
    new_edges = _compare(tiles, sets, texts, similarity, scratch)
    return (
        components
        if new_edges.isEmpty()
        else compute_components(components.union(new_edges))
    )


def _blocks(n_sets: Column, n_shingles: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of blocks needed for the given set and shingle counts."""
    load_factor = greatest(
        n_sets / similarity.block_sets, n_shingles / similarity.block_shingles
    )
    return least(ceil(load_factor), n_sets)


def _cross_component_block_pairs(
    members: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Build block pairs that cover every pair of a leaf's members that is not yet connected.

    Blocks of a leaf's largest component need not be compared with each other. The cost is therefore the leaf
    size times the number of members outside that component, and zero for a leaf with a single component.
    """
    labelled = members.join(components, "set_id", "left")
    labelled = scratch.keep(
        "labelled", labelled.withColumn("side", coalesce("component", "set_id"))
    )
    component_sizes = labelled.groupBy("cell", "side").agg(
        count("*").alias("sets"), F.sum("n_shingles").alias("shingles")
    )
    largest_component = F.max(struct("sets", "shingles", "side"))
    remaining_counts = (
        F.sum(name) - largest_component[name] for name in ("sets", "shingles")
    )
    layouts = component_sizes.groupBy("cell").agg(
        largest_component["side"].alias("main"),
        _blocks(*remaining_counts, similarity).alias("n_outer"),
        _blocks(
            largest_component["sets"], largest_component["shingles"], similarity
        ).alias("n_main"),
    )
    members_with_layout = labelled.join(
        broadcast_if_small(scratch.keep("layouts", layouts.filter("n_outer > 0"))),
        "cell",
    )
    # Blocks outside the largest component are numbered first and paired with every block.
    # The largest component's blocks are paired only with those first blocks.
    hash_expr = "xxhash64(cell, set_id)"
    block_pairs = members_with_layout.selectExpr(
        "*",
        f"IF(side = main, n_outer + pmod({hash_expr}, n_main), pmod({hash_expr}, n_outer)) AS own",
        "explode(sequence(0, n_outer + IF(side = main, 0, n_main) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
        "set_id",
        "side",
    )


def _compare(
    tiles: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all similar sets with the same ``tile`` and a different ``side``."""
    threshold = similarity.threshold
    shingle_words = similarity.shingle_words

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = flag_link_candidates(
            signature_matrix(tile["signature"]), tile["side"].to_numpy(), threshold
        )
        return tile.drop_columns("signature").filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        full_sets = list(shingle_sets(tile["text"].combine_chunks(), shingle_words))
        endpoints = np.array(
            find_spanning_edges(full_sets, tile["side"].to_numpy(), threshold), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "a": tile["set_id"].take(endpoints[:, 0]),
                "b": tile["set_id"].take(endpoints[:, 1]),
            }
        )

    with_signatures = tiles.join(sets.select("set_id", "row", "signature"), "set_id")
    candidates = scratch.keep(
        "suspects",
        with_signatures.groupBy("tile").applyInArrow(
            filter_candidates, with_signatures.drop("signature").schema
        ),
    )
    candidate_texts = prefilter_by_keys(
        texts, "row", candidates.select("row"), scratch
    ).suspects.dropDuplicates(["row"])
    edges = (
        candidate_texts.join(candidates, "row")
        .drop("row")
        .groupBy("tile")
        .applyInArrow(verify_candidates, "a bigint, b bigint")
    )
    return scratch.keep("links", edges)
