"""Validate sketch-based and iterative reports against exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.brute_force import bfs_connected_components
from tests.builders import make_df, to_sorted_tuples
from tests.comparison import run_sql
from trunkline.operators import chains
from trunkline.queries import reports
from trunkline.queries.plain_sql import prepend_ctes
from trunkline.reports import numbers


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return [
        tuple(row.values()) for row in run_sql(data_dir, prepend_ctes(sql)).to_pylist()
    ]


def test_approx_distinct_callers_are_within_five_percent(spark, data_dir):
    sql = """-- uses: records.files, calls
        SELECT i_tg_id, coalesce(day, 'all'), count(*), count(DISTINCT orig_number)
        FROM (SELECT *, i_iam_t::DATE::VARCHAR AS day FROM calls WHERE orig_number <> '0' AND day IS NOT NULL)
        GROUP BY i_tg_id, ROLLUP (day) ORDER BY ALL"""
    estimates = to_sorted_tuples(reports.approx_distinct_callers(spark, data_dir))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact(data_dir, sql)
    ]


def test_caller_sketch_size_is_bounded_at_high_cardinality(spark):
    calls_df = spark.range(300_000).selectExpr(
        "1 AS i_tg_id",
        "string(id % 200000 + 1) AS orig_number",
        "make_timestamp_ntz(2024, 11, 1 + id % 3, 0, 0, 0) AS i_iam_t",
    )
    sketches_df = numbers.daily_caller_sketches(calls_df)
    assert all(len(row.sketch) < 20_000 for row in sketches_df.collect())
    assert to_sorted_tuples(numbers.distinct_callers(sketches_df))[-1] == (
        1,
        "all",
        300_000,
        pytest.approx(200_000, rel=0.03),
    )


def test_approx_pdd_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT coalesce(country_name, 'unknown'), list(i_pdd ORDER BY i_pdd)
        FROM cdr_fact LEFT JOIN geography_dim USING (geo_id) WHERE early_event = 0 AND i_pdd > 0 GROUP BY 1"""
    delays = dict(exact(data_dir, sql))
    estimates = to_sorted_tuples(reports.approx_pdd_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (country, percentile, len(delays[country]))
        for country in sorted(delays)
        for percentile in (50, 90, 99)
    ]
    for country, percentile, count, delay in estimates:
        lower = math.floor((percentile - 0.5) / 100 * count)
        upper = math.ceil((percentile + 0.5) / 100 * count)
        assert delay in delays[country][max(lower - 1, 0) : upper]


def test_calling_groups_match_bfs_connected_components(spark, data_dir):
    sql = """
        SELECT right(cpn, 10), right(dn, 10) FROM call_records
        WHERE call_status = 'S' AND addr_nature = '3'
            AND regexp_full_match(cpn, '1?[0-9]{10}') AND regexp_full_match(dn, '1?[0-9]{10}')"""
    assert to_sorted_tuples(
        reports.calling_groups(spark, data_dir)
    ) == bfs_connected_components(exact(data_dir, sql))


def test_failover_answer_probabilities_satisfy_markov_chain_equations(spark, data_dir):
    sql = """-- uses: records.files, calls, segments, attempts
        SELECT e_tg_id, connected, lead(e_tg_id) OVER (PARTITION BY call_no ORDER BY route) FROM attempts"""
    outcomes = defaultdict(list)
    for trunk, *outcome in exact(data_dir, sql):
        outcomes[trunk].append(outcome)
    rows_by_trunk = {
        row.e_tg_id: row
        for row in reports.failover_answer_chance(spark, data_dir).collect()
    }
    assert rows_by_trunk.keys() == outcomes.keys()
    for trunk, row in rows_by_trunk.items():
        successors = [
            rows_by_trunk[next_trunk]
            for _, next_trunk in outcomes[trunk]
            if next_trunk is not None
        ]
        assert (row.attempts, row.answers) == (
            len(outcomes[trunk]),
            sum(answered for answered, _ in outcomes[trunk]),
        )
        assert row.answer_chance * row.attempts == pytest.approx(
            row.answers + sum(s.answer_chance for s in successors)
        )
        assert row.expected_attempts == pytest.approx(
            1 + sum(s.expected_attempts for s in successors) / row.attempts
        )


@pytest.mark.parametrize(("size", "rounds"), [(3, 1), (3000, 6)])
def test_solver_handles_large_chains_and_high_probability_cycles_in_few_rounds(
    spark, monkeypatch, size, rounds
):
    rng = np.random.default_rng(0)
    transition_matrix = np.zeros((size, size))
    for state in range(2, size):
        transition_matrix[state, rng.choice(size, 3, replace=False)] = rng.dirichlet(
            [1] * 4
        )[:3]
    # States 0 and 1 form a cycle that takes about 500 transitions on average to exit.
    transition_matrix[0, 1], transition_matrix[1, 0] = 1, 249 / 250
    rewards = rng.random(size)
    states_df = make_df(spark, "state int, reward double", enumerate(rewards))
    transition_rows = [
        (*edge, transition_matrix[*edge]) for edge in np.argwhere(transition_matrix)
    ]
    transitions_df = make_df(
        spark, "state int, next_state int, chance double", transition_rows
    )
    original_eliminate, pivots = chains._eliminate, []
    monkeypatch.setattr(
        chains,
        "_eliminate",
        lambda *args: pivots.append(args[1]) or original_eliminate(*args),
    )
    actual = [
        total
        for _, total in to_sorted_tuples(
            chains.expected_total_rewards(states_df, transitions_df, ["reward"])
        )
    ]
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(size) - transition_matrix, rewards), rel=1e-9
    )
    assert len(pivots) == rounds
