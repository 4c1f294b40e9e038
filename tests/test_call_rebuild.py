"""Test rebuilding calls from CDR fact rows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import at, fact, make_df, to_sorted_tuples
from trunkline.functions.times import MINUTE
from trunkline.quality.calls import rebuild_calls
from trunkline.sources.warehouse import read_table


def make_rerouted_facts(first_id, **overrides):
    return [
        fact(first_id, early_event=1, connected=0, vend_id=6, **overrides),
        fact(first_id - 1, route=2, **overrides),
    ]


@pytest.fixture(params=[0, 5000], ids=["alone", "amid other traffic"])
def rebuilt(spark, request):
    """Rebuild calls from rows that form the whole table (skewing their time buckets) or only a small part of it."""
    background_rows = [
        fact(-i, cust_id=9, call_ts=at(minutes=i)) for i in range(request.param)
    ]

    def rebuild(rows, **options):
        calls_df = rebuild_calls(
            make_df(spark, "cdr_fact", rows + background_rows), **options
        )
        return to_sorted_tuples(
            calls_df.filter("first_id > 0"),
            "first_id",
            "attempts",
            "complete",
            "copy_of",
        )

    return rebuild


def test_facts_are_shuffled_once(spark, sample_dir):
    calls_df = rebuild_calls(read_table(spark, sample_dir, "cdr_fact"))
    assert (
        calls_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_skewed_customer_parallelism_scales_with_input_splits(spark, session_settings):
    facts_df = make_df(
        spark, "cdr_fact", [fact(i, call_ts=at(minutes=i)) for i in range(2000)]
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "1k"})
    partition_sizes = rebuild_calls(facts_df).groupBy(spark_partition_id()).count()
    assert max(to_sorted_tuples(partition_sizes, "count")) < (2000 / 16,)


def test_customer_burst_at_one_timestamp_is_spread_across_partitions(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    burst_rows = [fact(i, i_pdd=i) for i in range(2000)]
    later_rows = [fact(-i, call_ts=at(minutes=i)) for i in range(10, 110)]
    calls_df = rebuild_calls(make_df(spark, "cdr_fact", burst_rows + later_rows))
    partition_sizes = [
        size
        for (size,) in to_sorted_tuples(
            calls_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 2100
    assert max(partition_sizes) < 500


def test_detects_duplicates_across_time_bucket_boundary(rebuilt):
    seconds_by_id = {100: 105, 90: 110, 80: 120, 70: 130, 60: 140.001}
    rows = [
        row
        for first_id, seconds in seconds_by_id.items()
        for row in make_rerouted_facts(first_id, call_ts=at(seconds=seconds))
    ]
    rows += make_rerouted_facts(50, call_ts=at(seconds=121), cust_id=2)
    original_ids = {50: None, 60: None, 70: 80, 80: 90, 90: 100, 100: None}
    assert rebuilt(rows) == [
        (first_id, 2, True, original_id)
        for first_id, original_id in original_ids.items()
    ]


def test_detects_duplicates_when_lookback_exceeds_default_time_bucket(rebuilt):
    rows = [fact(9), fact(7, call_ts=at(minutes=5)), fact(5, call_ts=at(minutes=11))]
    assert rebuilt(rows, copy_within=5 * MINUTE) == [
        (5, 1, True, None),
        (7, 1, True, 9),
        (9, 1, True, None),
    ]


def test_keeps_null_customers_and_drops_null_timestamps(rebuilt):
    rows = [
        *make_rerouted_facts(20, cust_id=None),
        *make_rerouted_facts(10, cust_id=None),
        fact(5, call_ts=None),
        fact(3, route=None),
    ]
    assert rebuilt(rows) == [(3, 1, None, None), (10, 2, True, 20), (20, 2, True, None)]


def test_rows_with_duplicate_id_count_as_attempts_of_one_call(rebuilt):
    rows = [*make_rerouted_facts(10, call_ts=at(seconds=119)), fact(5)] * 2
    assert rebuilt(rows) == [
        (5, 2, True, None),
        (9, 2, False, None),
        (10, 2, False, None),
    ]


def test_empty_input_produces_no_calls(rebuilt):
    assert rebuilt([]) == []
