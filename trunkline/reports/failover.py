"""Failover reports for calls rejected by a vendor.

Call records have no unique key, so each call's attempts are read as an array within its row. This
keeps related attempts together without needing a key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, broadcast, desc, explode, expr

from trunkline.functions.measures import call_totals, fact_totals, sum_columns
from trunkline.functions.routing import may_be_rerouted, trunk_path
from trunkline.functions.times import QUARTER_HOUR, floor_time
from trunkline.operators.calls import attempts_from_calls
from trunkline.operators.chains import expected_total_rewards
from trunkline.operators.joins import is_broadcastable
from trunkline.operators.lookups import vendor_lookup, with_surrogate_key
from trunkline.operators.ranking import top_n_per_group
from trunkline.workspace import materialize


def _rerouted_calls(calls: DataFrame) -> DataFrame:
    """Return calls that may have multiple attempts, with a ``path`` column listing the trunks tried.

    Exploding a single-element array stops Catalyst from inlining the attempt-parsing expression
    into downstream filters.
    """
    return calls.filter(may_be_rerouted()).withColumn(
        "path", explode(array(trunk_path()))
    )


def _count_transitions(calls_with_path: DataFrame) -> DataFrame:
    """Count attempts by ``from_trunk`` and ``to_trunk``, which is null for a call's final attempt."""
    attempts = calls_with_path.selectExpr(
        "answered", "path", "posexplode(path) AS (place, from_trunk)"
    )
    return attempts.groupBy("from_trunk", expr("get(path, place + 1) AS to_trunk")).agg(
        expr("count(*) AS attempts"),
        expr("count_if(answered AND place = size(path) - 1) AS answers"),
        expr("count_if(answered AND place = size(path) - 2) AS rescued"),
    )


def route_depth(facts: DataFrame) -> DataFrame:
    """Aggregate calls, answers and average post-dial delay per customer trunk and number of attempts."""
    customer_window = Window.partitionBy("cust_id")
    cumulative_share = F.sum("calls").over(customer_window.orderBy("route")) / F.sum(
        "calls"
    ).over(customer_window)
    return (
        facts.filter("early_event = 0")
        .groupBy("cust_id", "route")
        .agg(
            *fact_totals("calls", "answers"),
            expr("avg(i_pdd) FILTER (WHERE i_pdd > 0) AS avg_i_pdd"),
        )
        .select(
            "cust_id",
            "route",
            "calls",
            "answers",
            cumulative_share.alias("cumulative_share"),
            "avg_i_pdd",
        )
    )


def vendor_failover_matrix(calls: DataFrame) -> DataFrame:
    """Count failovers between each pair of vendor trunks and how many the fallback trunk answered."""
    return (
        _count_transitions(_rerouted_calls(calls))
        .filter("to_trunk IS NOT NULL")
        .selectExpr(
            "from_trunk",
            "to_trunk",
            "attempts AS handovers",
            "rescued",
            "attempts / sum(attempts) OVER (PARTITION BY from_trunk) AS share",
        )
    )


def top_route_paths(calls: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most common vendor trunk sequences among each customer trunk's rerouted calls."""
    path_totals = (
        _rerouted_calls(calls)
        .filter("size(path) > 1")
        .groupBy(
            "i_tg_id",
            expr("array_join(CAST(path AS array<string>), '>') AS route_path"),
        )
        .agg(*call_totals())
    )
    ranked = top_n_per_group(
        path_totals, ["i_tg_id"], [desc("calls"), "route_path"], top_n, "path_rank"
    )
    return ranked.select("i_tg_id", "path_rank", "route_path", "calls", "answers")


def routing_loops(calls: DataFrame) -> DataFrame:
    """Return calls offered to the same known vendor trunk more than once, with the first repeat's position.

    ``array_distinct`` keeps first occurrences in order, so the first repeat is the first mismatch between
    the known trunks and their deduplicated array. This stays linear even for thousands of attempts.
    """
    known_routes = "filter(sequence(1, size(path)), route -> path[route - 1] <> 0)"
    first_mismatch = "array_position(zip_with(known, first_seen, (tried, fresh) -> tried <=> fresh), false)"
    return (
        _rerouted_calls(calls)
        .selectExpr("cdr_seq", "path", "array_remove(path, 0) AS known")
        .withColumn("first_seen", array_distinct("known"))
        .filter("size(first_seen) < size(known)")
        .withColumn(
            "first_repeat_route",
            expr(f"element_at({known_routes}, int({first_mismatch}))"),
        )
        .withColumn("loop_trunk", expr("element_at(path, first_repeat_route)"))
        .selectExpr(
            "cdr_seq",
            "size(path) AS attempts",
            "size(first_seen) AS distinct_trunks",
            "first_repeat_route",
            "loop_trunk",
            "size(path) - size(array_remove(path, loop_trunk)) AS loop_trunk_attempts",
        )
    )


def worst_window_drilldown(
    calls: DataFrame, vendor_dim: DataFrame, window_micros: int = QUARTER_HOUR
) -> DataFrame:
    """Return failed attempts, including phone numbers, from each vendor's window with the most failures.

    The first pass only counts failures. The second filters calls to the few worst windows before
    expanding their attempts, so no attempt rows are shuffled.
    """
    vendors = vendor_lookup(vendor_dim)
    windowed_calls = calls.filter("i_iam_t IS NOT NULL").withColumn(
        "window_start", floor_time("i_iam_t", window_micros)
    )

    def get_failures(df: DataFrame) -> DataFrame:
        failed = attempts_from_calls(df).filter("NOT connected")
        return with_surrogate_key(
            failed, vendors, "e_tg_id", "vend_id", default=None
        ).filter("vend_id IS NOT NULL")

    worst_windows = materialize(
        get_failures(windowed_calls)
        .groupBy("vend_id", "window_start")
        .count()
        .groupBy("vend_id")
        .agg(expr("min_by(window_start, struct(-count, window_start)) AS window_start"))
    )
    # At most one row per vendor, so this is safe to broadcast whenever the vendor dimension is.
    worst_windows = (
        broadcast(worst_windows) if is_broadcastable(vendors) else worst_windows
    )
    failures = get_failures(
        windowed_calls.join(worst_windows, "window_start", "left_semi")
    ).join(worst_windows, ["vend_id", "window_start"])
    return failures.select(
        "vend_id",
        "window_start",
        "cdr_seq",
        "i_iam_t",
        "route",
        "e_rel_cause",
        "orig_number",
        "term_number",
    )


def failover_answer_chance(calls: DataFrame) -> DataFrame:
    """Compute the eventual answer probability and expected attempts for a call offered to each trunk.

    Models failover as a Markov chain with trunks as states and observed failovers as transitions.
    """
    transitions = materialize(
        _count_transitions(calls.withColumn("path", trunk_path())).withColumnRenamed(
            "from_trunk", "state"
        )
    )
    trunk_totals = transitions.groupBy("state").agg(*sum_columns("attempts", "answers"))
    rewards = trunk_totals.selectExpr(
        "state", "answers / attempts AS answer_chance", "1D AS expected_attempts"
    )
    transition_probs = transitions.selectExpr(
        "state",
        "to_trunk AS next_state",
        "attempts / sum(attempts) OVER (PARTITION BY state) AS chance",
    ).filter("next_state IS NOT NULL")
    expected_rewards = expected_total_rewards(
        rewards, transition_probs, ["answer_chance", "expected_attempts"]
    )
    return trunk_totals.join(expected_rewards, "state").selectExpr(
        "state AS e_tg_id",
        "attempts",
        "answers",
        "least(greatest(answer_chance, answers / attempts), 1D) AS answer_chance",
        "greatest(expected_attempts, 1D) AS expected_attempts",
    )
