"""Validate the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tests.brute_force import bfs_connected_components
from tests.builders import write_stream_input, make_df, to_sorted_tuples
from trunkline.operators import joins
from trunkline.operators.components import connected_components
from trunkline.operators.gaps import find_missing_ranges
from trunkline.operators.prefixes import PrefixTable
from trunkline.operators.ranking import exact_percentiles, value_counts
from trunkline.operators.runs import merge_runs
from trunkline.sources.replay import stream_folder
from trunkline.streaming.batches import Schedule

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)
text_strategy = st.text("47 😀", max_size=5)
class_strategy = st.sampled_from(["a", "b"])
delay_strategy = st.integers(-3, 3) | st.integers(-300_000, 300_000)


@pytest.mark.parametrize(
    "broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1], ids=["broadcast", "shuffle"]
)
@fast_settings
@given(
    prefixes=st.sets(
        st.tuples(class_strategy, text_strategy.filter(bool)), min_size=12
    ),
    probes=st.lists(st.tuples(class_strategy, st.none() | text_strategy), min_size=25),
)
@example(prefixes=set(), probes=[("a", "44")])
@example(
    prefixes={("a", "4" * length) for length in range(1, 40)},
    probes=[("a", "4" * 30 + "7"), ("a", "")],
)
def test_longest_prefix_join(spark, broadcast_limit, prefixes, probes):
    def find_longest_prefix(kind, probe):
        matches = (
            prefix
            for prefix_kind, prefix in prefixes
            if prefix_kind == kind and (probe or "").startswith(prefix)
        )
        return max(matches, key=len, default=None)

    probes_df = make_df(spark, "kind string, probe string", probes)
    prefixes_df = make_df(spark, "kind string, key string", prefixes)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        joined_df = PrefixTable(prefixes_df, "key", on=["kind"]).join(
            probes_df, col("probe")
        )
    assert Counter(to_sorted_tuples(joined_df)) == Counter(
        (*probe, find_longest_prefix(*probe)) for probe in probes
    )


@pytest.mark.parametrize(
    "broadcast_limit",
    [joins.BROADCAST_LIMIT_BYTES, 500],
    ids=["broadcast", "too-large"],
)
def test_streaming_prefix_join_handles_many_prefix_lengths(
    spark, tmp_path, monkeypatch, session_settings, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prefix_table = PrefixTable(
        make_df(spark, "key string", [("4" * length,) for length in range(1, 41)]),
        "key",
    )
    write_stream_input(
        tmp_path / "input",
        "probe string",
        [("4" * length + "7",) for length in range(45)],
    )
    joined_df = prefix_table.join(
        stream_folder(spark, str(tmp_path / "input"), "probe string"), col("probe")
    )
    Schedule(str(tmp_path / "state")).apply(joined_df.writeStream).start(
        str(tmp_path / "output")
    ).awaitTermination()
    actual = dict(spark.read.parquet(str(tmp_path / "output")).collect())
    assert actual == {
        "4" * length + "7": "4" * min(length, 40) or None for length in range(45)
    }


def test_finds_gaps_in_sparse_ids_and_across_bucket_boundaries(spark):
    rng = Random(4)
    ids = {
        rng.getrandbits(bits) - 2**20 for bits in (20, 36, 52, 62) for _ in range(500)
    }
    ids |= {
        boundary + offset
        for boundary in (0, 2**16, 2**32, 2**48, -(2**48))
        for offset in range(-70, 70)
    }
    gaps_df = find_missing_ranges(
        make_df(spark, "id bigint", [(number,) for number in ids]), [], "id"
    )
    assert to_sorted_tuples(gaps_df) == [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(ids)) if b - a > 1
    ]


def test_table_of_unknown_size_is_not_broadcastable(spark):
    assert joins.is_broadcastable(spark.range(10))
    assert not joins.is_broadcastable(spark.range(10**9))
    assert not joins.is_broadcastable(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    )


@pytest.mark.parametrize(
    "key_limit", [joins.BROADCAST_LIMIT_KEYS, 0], ids=["broadcast", "shuffle"]
)
def test_batch_key_filter_splits_matched_and_unmatched_rows(
    spark, monkeypatch, key_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_KEYS", key_limit)
    existing_df = make_df(
        spark, "a int, b string", [(1, "x"), (1, "x"), (1, "y"), (2, "x")]
    )
    key_filter = joins.BatchKeyFilter(
        make_df(spark, "a int, b string", [(1, "x"), (1, "x"), (3, "z")]), ["a", "b"]
    )
    assert to_sorted_tuples(key_filter.within(existing_df)) == [(1, "x"), (1, "x")]
    assert to_sorted_tuples(key_filter.outside(existing_df)) == [(1, "y"), (2, "x")]


@pytest.mark.parametrize("slice_width", [1, 3, 10, 1000])
def test_merge_runs_is_independent_of_bucket_width(spark, slice_width):
    rng = Random(slice_width)
    points = [
        (key, position, rng.random() < 0.85)
        for key in (None, 1)
        for position in range(150)
        if rng.random() < 0.7
    ]
    expected = []
    for key, group in groupby(points, key=lambda point: point[0]):
        runs = []
        for _, position, label in group:
            if runs and runs[-1][0] == label and position - runs[-1][1][-1] <= 2:
                runs[-1][1].append(position)
            else:
                runs.append((label, [position]))
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        expected += [
            (key, run[0], run[-1], label, len(run), start)
            for (label, run), start in zip(runs, next_starts)
        ]

    segments_df = make_df(
        spark, "key int, first int, label boolean", points
    ).selectExpr("*", "first AS last", "1 AS size")
    bucket_col = expr(f"first DIV {slice_width}")
    runs = merge_runs(
        segments_df,
        ["key"],
        [bucket_col],
        lambda last, first: first - last <= 2,
        ["label"],
        ["size"],
    )
    assert (
        to_sorted_tuples(runs, "key", "first", "last", "label", "size", "next_first")
        == expected
    )


@fast_settings
@given(st.lists(st.tuples(st.sampled_from([None, 1]), delay_strategy), min_size=30))
def test_exact_percentiles(spark, rows):
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append(value)
    percentiles = {"low": 1, "middle": 50, "high": 95, "top": 100}
    expected = {
        (
            key,
            len(values),
            *(
                values[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    }
    counts_df = value_counts(
        make_df(spark, "key int, delay bigint", rows), ["key"], "delay"
    )
    assert (
        set(to_sorted_tuples(exact_percentiles(counts_df, ["key"], percentiles)))
        == expected
    )


def test_connected_components_across_partitions(spark):
    rng = Random(1)
    chain = rng.sample(range(1000, 3000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(5000, 6000)),
        (7, 7),
        (8, None),
        (-1, 2),
        (2, -1),
    ]
    edges += [(rng.randrange(100, 500), rng.randrange(100, 500)) for _ in range(220)]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges).repartition(8), edges_per_task=100
    )
    assert to_sorted_tuples(components_df) == bfs_connected_components(
        (a, b) for a, b in edges if b is not None
    )
