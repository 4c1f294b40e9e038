from collections import Counter, defaultdict

import pytest

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import TextGenerator, tokenize
from trunkline.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    with_piece_texts,
    count_sampled_words,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"hot": 1.0, "mid": 2.0, "scarce": 6.0, "small": 3.0, None: 1.0}
BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator()
    sources = (
        ["hot"] * 120 + ["mid"] * 50 + ["scarce"] * 3 + ["small"] * 25 + [None] * 30
    )
    return [
        (doc_id, source, generator.text(1 + doc_id % 6))
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    weights_df = make_df(spark, "source string, weight double", WEIGHTS.items())
    return lambda partitions=3, **options: plan_mix(
        make_df(spark, DOCS_SCHEMA, rows).repartition(partitions),
        weights_df,
        block_words=BLOCK_WORDS,
        **options,
    )


@pytest.fixture(scope="module")
def mix(plan):
    return plan()


@pytest.fixture(scope="module")
def pieces(spark, mix, rows):
    return sorted(
        with_piece_texts(mix, make_df(spark, DOCS_SCHEMA, rows)).collect(),
        key=lambda row: (row.slot, row.position),
    )


def reference_capped_targets(source_sizes):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_each_source_is_sampled_to_its_capped_target(mix, rows):
    source_sizes = Counter()
    sampled_words = Counter()
    documents = count_sampled_words(mix).collect()
    for _, source, text in rows:
        source_sizes[source] += len(tokenize(text))
    for document in documents:
        sampled_words[document.source] += document.taken
        assert document.taken <= 3 * document.size
    targets = reference_capped_targets(source_sizes)
    assert [targets[source] for source in ("scarce", "small")] == [
        3 * source_sizes["scarce"],
        3 * source_sizes["small"],
    ]
    assert {
        document.source: document.target for document in documents
    } == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_slots_are_fixed_size_single_source_blocks_with_expected_text(pieces, rows):
    slots = defaultdict(list)
    for piece in pieces:
        assert piece.position == sum(previous.taken for previous in slots[piece.slot])
        assert (
            tokenize(piece.text)
            == tokenize(rows[piece.doc_id][2])[piece.first_word :][: piece.taken]
        )
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    assert all(len({piece.source for piece in slot}) == 1 for slot in slots.values())
    partial_block_counts = Counter(
        slot[0].source
        for slot in slots.values()
        if sum(piece.taken for piece in slot) != BLOCK_WORDS
    )
    assert max(partial_block_counts.values()) == 1
    assert len(
        {(piece.doc_id, piece.epoch, piece.first_word) for piece in pieces}
    ) == len(pieces)


def test_every_prefix_approximates_overall_source_proportions(pieces):
    slot_sources = list({piece.slot: piece.source for piece in pieces}.values())
    totals = Counter(slot_sources)
    prefix_counts = Counter()
    for length, source in enumerate(slot_sources, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - length * total / len(slot_sources)) < 4
            for name, total in totals.items()
        )


def test_plan_depends_on_seed_but_not_on_partitioning(plan, mix):
    assert (
        to_sorted_tuples(plan(partitions=7).pieces)
        == to_sorted_tuples(mix.pieces)
        != to_sorted_tuples(plan(seed=1).pieces)
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_df(
        spark, "source string", [("b",), (None,), ("é",), ("B",), ("",), ("b",)]
    )
    assert dict(assign_cyclic_weights(docs).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "a b"),
        (1, None, None),
        (2, "blank", " "),
        (3, "x", "c d"),
        (3, "x", "c d"),
        (3, "x", "e f"),
    ]
    docs = make_df(
        spark,
        f"{DOCS_SCHEMA}, size int, slot int, weight int",
        [*rows, (4, "unweighted", "g " * 100_000)],
    )
    weights = [(None, 1), ("x", 1), ("x", 1), ("blank", 1), ("unweighted", None)]
    mix = plan_mix(docs, make_df(spark, "source string, weight double", weights))
    assert to_sorted_tuples(count_sampled_words(mix)) == [
        (None, 2, 2, 6.0, 6, None),
        (1, 0, 2, 6.0, 0, None),
        (2, 0, 0, 0.0, 0, "blank"),
        *[(3, 2, 4, 12.0, 6, "x")] * 2,
        (4, 100_000, 100_000, 0.0, 0, "unweighted"),
    ]
    assert Counter(piece.text for piece in with_piece_texts(mix, docs).collect()) == {
        "a b": 3,
        "c d": 3,
        "e f": 3,
    }
