from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import bfs_connected_components
from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import collect_by_id, documents, tokenize
from trunkline.llm import bloom, near_duplicates
from trunkline.llm.chosen_path import trees_for_recall
from trunkline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from trunkline.operators import joins


def brute_force_components(texts, shingle_words):
    tokenized = [tokenize(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words, 0) + 1)
        }
        - {()}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 5 * len(left & right) >= 4 * len(left | right)
    ]
    component_ids = {
        node: component for node, component, _ in bfs_connected_components(edges)
    }
    return [component_ids.get(doc_id, doc_id) for doc_id in range(len(texts))]


def test_jaccard_threshold_is_inclusive(spark):
    def make_pair(pair_id, n_shared):
        shared_words = [f"s{pair_id}-{i}" for i in range(n_shared)]
        return [
            " ".join([*shared_words, *(f"{side}{pair_id}-{i}" for i in range(10))])
            for side in "ab"
        ]

    texts = [
        text
        for pair_id in range(400)
        for text in make_pair(pair_id, 80 if pair_id < 300 else 79)
    ]
    component_ids = collect_by_id(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(shingle_words=1)
        ),
        "component_id",
    )
    assert component_ids == [doc_id - doc_id % 2 for doc_id in range(600)] + list(
        range(600, 800)
    )


def test_large_clusters_are_split_across_tasks_and_match_brute_force(
    spark, writer, monkeypatch
):
    similar, borderline, chain, passage = (
        " ".join(writer.words(120)) for _ in range(4)
    )
    texts = [writer.reword(similar, 1) for _ in range(150)]
    texts += [writer.reword(borderline, 2 + i % 5) for i in range(150)]
    texts += [f"{passage} {' '.join(writer.words(10 + i))}" for i in range(100)]
    texts += [chain := writer.reword(chain, 5) for _ in range(40)]
    writer.random.shuffle(texts)
    original_compare = near_duplicates._compare
    tile_sizes = []

    def spy_compare(tiles, *args):
        tile_sizes.append(tiles.groupBy("tile").count().agg(F.max("count")).first()[0])
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    components_df = find_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(shingle_words=2, leaf_size=8, block_sets=24),
    )
    assert collect_by_id(components_df, "component_id") == brute_force_components(
        texts, 2
    )
    assert len(tile_sizes) == 2 and max(tile_sizes) < 80


def test_deduplicates_when_duplicates_exceed_broadcast_limit(
    spark, writer, monkeypatch, session_settings
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    # A Bloom filter this small has a false positive rate of about 50%.
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [None, "", *(writer.text(15) for _ in range(300))]
    texts += [writer.reword(text, 1) for text in texts[2:152]]
    docs = documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id % 50 = 0")))
    assert to_sorted_tuples(deduplicated_df) == [
        (doc_id, texts[doc_id])
        for doc_id in sorted(set(brute_force_components(texts, 5)))
    ]


def test_higher_recall_needs_more_trees_and_invalid_config_is_rejected():
    assert (
        trees_for_recall(0.8, 0.9)
        < trees_for_recall(0.8, 0.999)
        < trees_for_recall(0.8, 0.9999)
    )
    with pytest.raises(ValueError, match="no search"):
        SimilarityConfig(threshold=0)


def test_handles_edge_case_rows(spark, writer):
    long_text = " ".join(writer.words(100_000))
    other_text = writer.text()
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (3, " "),
        (None, "Two WORDS"),
        (5, "two\twords"),
        (6, "two"),
        (None, "alone"),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, writer.reword(long_text, 500)),
        (9, f"{long_text[:300_000]} {other_text}"),
        (8, other_text),
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string, row int, kept int, digest int",
        [(*row, 1, 2) for row in rows],
    )
    assert to_sorted_tuples(
        find_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 5, False),
        *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 3, 5, 6, 7, 7)),
        (8, 7, False),
        (8, 8, True),
        (9, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert to_sorted_tuples(deduplicated_df, "doc_id", "row", "kept") == [
        (doc_id, 1, 2) for doc_id in (None, 1, 2, 3, 5, 6, 7, 8, 9)
    ]
