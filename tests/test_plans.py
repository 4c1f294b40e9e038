"""Check the physical plan properties that determine how queries scale on a large cluster."""

import re

import pytest

from tests.comparison import assert_same_rows, run_sql
from trunkline.functions.times import MINUTE
from trunkline.operators import joins
from trunkline.operators.lookups import vendor_lookup, with_surrogate_key
from trunkline.queries import plain_sql
from trunkline.queries.catalog import QUERIES
from trunkline.streaming.callbacks import callback_pairs


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operators_to_scan(plan: str, table: str) -> str:
    """Return the plan text from the root to the scan of ``table``, assumed to be on the left side of any join."""
    return plan[: plan.index(f"{table}.parquet")]


@pytest.fixture(autouse=True)
def only_checked_broadcasts(session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("enriched_call_facts", "cdr_messages"),
        ("call_geography", "call_records"),
        ("attempt_dimension_keys", "call_records"),
        ("call_time_buckets", "call_records"),
        ("pdd_model", "cdr_fact"),
        ("routing_loops", "call_records"),
        ("worst_window_drilldown", "call_records"),
    ],
)
def test_traffic_tables_avoid_shuffles_and_python_udfs(spark, sample_dir, name, table):
    operators = get_operators_to_scan(
        get_executed_plan(QUERIES[name](spark, sample_dir)), table
    )
    assert not re.search("Exchange|NestedLoop|Cartesian|SortMerge|Python", operators)


@pytest.fixture
def small_skew_thresholds(session_settings):
    session_settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.mark.usefixtures("small_skew_thresholds")
def test_callback_pairs_uses_skew_join_for_duplicate_missed_calls(spark):
    calls_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS message_id",
        "IF(id = 0, 'b', 'a') AS caller",
        "IF(id = 0, 'a', 'b') AS callee",
        "make_timestamp_ntz(2024, 11, 4, 0, IF(id = 0, 1, 0), 0) AS began",
        "false AS answered",
    )
    pairs_df = callback_pairs(calls_df, calls_df, within=10 * MINUTE)
    assert len(pairs_df.collect()) == 39_999
    assert "skew=true" in get_executed_plan(pairs_df)


@pytest.mark.usefixtures("small_skew_thresholds")
def test_non_broadcast_lookup_uses_skew_join_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    vendors = vendor_lookup(
        spark.range(100).selectExpr("id AS vend_id", "id AS vendor_trunk_id")
    )
    attempts_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "IF(id % 4 = 0, id, 7) AS e_tg_id"
    )
    enriched_df = with_surrogate_key(attempts_df, vendors, "e_tg_id", "vend_id")
    assert len(enriched_df.collect()) == 40_000
    assert "skew=true" in get_executed_plan(enriched_df)


def test_each_line_is_split_once(spark, sample_dir):
    assert (
        get_executed_plan(QUERIES["enriched_call_facts"](spark, sample_dir)).count(
            "split(raw_line"
        )
        == 1
    )


def test_codegen_methods_stay_under_jit_size_limit(
    spark, sample_dir, session_settings, capsys
):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    QUERIES["enriched_call_facts"](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(QUERIES["trunk_occupancy"](spark, sample_dir))
    assert "In(call_status, [S,U])" in plan
    assert (
        "ReadSchema: struct<call_status:string,i_tg_id:int,i_iam_t:timestamp_ntz,i_rel_t:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["top_callers", "top_route_paths", "best_vendors_per_destination"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["pdd_percentiles", "release_cause_mix", "adjusted_asr", "unmatched_keys"]
)
def test_multi_branch_reports_scan_traffic_table_once(spark, sample_dir, name):
    report_df = QUERIES[name](spark, sample_dir)
    report_df.collect()
    final_plan = re.sub(
        r"(?s)( *)\+- == Initial Plan ==.*?(?=\n(?!\1 )|\Z)",
        "",
        get_executed_plan(report_df),
    )
    assert (
        len(re.findall(r"FileScan.*(?:cdr_fact|call_records)\.parquet", final_plan))
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "enriched_call_facts",
        "fact_upsert",
        "latest_call_versions",
        "worst_window_drilldown",
        "traffic_cube",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_KEYS", -1)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(awkward_dir, plain_sql.load_statements()[name]),
    )
