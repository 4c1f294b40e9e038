"""Checks on how well the dimensions and the dial plan cover the traffic."""

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, expr, lit, substring, when

from trunkline.functions import phone
from trunkline.functions.measures import call_totals
from trunkline.operators.calls import explode_attempts, with_failed_attempts
from trunkline.operators.geography import (
    destination_lookup_key,
    dial_plan,
    build_domestic_dial_plan,
    lookup_geography,
)
from trunkline.operators.lookups import Lookups, with_surrogate_key
from trunkline.operators.prefixes import all_prefixes

_REPORTED_FOREIGN_DIGITS = 3


def unmatched_keys(calls: DataFrame, lookups: Lookups) -> DataFrame:
    """Find the trunks, release causes and prefixes with no matching dimension row, in a single pass.

    Vendor-side misses are counted per attempt and all others per call. Unmatched international numbers
    are grouped by their leading digits.
    """
    attempts = explode_attempts(
        lookup_geography(with_failed_attempts(calls), lookups.dial_plan)
    )
    is_final = ~col("early_event")
    is_domestic = col("call_class") == phone.DOMESTIC
    prefix = when(is_domestic, destination_lookup_key()).otherwise(
        substring("term_number", 1, _REPORTED_FOREIGN_DIGITS)
    )
    checks = [(col("call_class"), prefix, is_final & col("dial_prefix").isNull())]
    for name, lookup, key, should_count in (
        ("customer", lookups.customers, "i_tg_id", is_final),
        ("customer_release", lookups.releases, "i_rel_cause", is_final),
        ("vendor", lookups.vendors, "e_tg_id", lit(True)),
        ("vendor_release", lookups.releases, "e_rel_cause", lit(True)),
    ):
        attempts = with_surrogate_key(attempts, lookup, key, f"{name}_id", default=None)
        checks.append(
            (
                lit(name),
                col(key).cast("string"),
                should_count & col(f"{name}_id").isNull(),
            )
        )
    missing_keys = create_map(
        *chain.from_iterable(
            (name, when(is_miss, key)) for name, key, is_miss in checks
        )
    )
    return (
        attempts.filter(reduce(or_, (is_miss for *_, is_miss in checks)))
        .select("i_iam_t", explode(missing_keys).alias("lookup_name", "lookup_key"))
        .filter("lookup_key IS NOT NULL")
        .groupBy("lookup_name", "lookup_key")
        .agg(
            expr("count(*) AS misses"),
            expr("min(i_iam_t) AS first_seen"),
            expr("max(i_iam_t) AS last_seen"),
        )
    )


def dial_prefix_usage(calls: DataFrame, geography: DataFrame) -> DataFrame:
    """Count the calls that each dial prefix matches, and those for which it is the longest match.

    Every matching prefix is itself a prefix of the longest match, so calls are matched only once and
    coverage is derived from the longest-match counts.
    """
    plan = dial_plan(geography)
    matches = (
        lookup_geography(calls, plan)
        .groupBy("call_class", col("dial_prefix").alias("winner"))
        .count()
    )
    usage = (
        matches.withColumn("dial_prefix", explode(all_prefixes("winner")))
        .groupBy("call_class", "dial_prefix")
        .agg(
            expr("sum(count) AS covered_calls"),
            expr("sum(count) FILTER (WHERE dial_prefix = winner) AS won_calls"),
        )
    )
    return plan.rows().join(usage, ["call_class", "dial_prefix"], "left").fillna(0)


def legacy_geography_difference(calls: DataFrame, geography: DataFrame) -> DataFrame:
    """Aggregate domestic calls whose geography differs under the legacy number rule, by legacy and current id."""
    is_domestic = col("call_class") == phone.DOMESTIC
    plan = build_domestic_dial_plan(geography)
    current_key = phone.area_and_exchange("term_number")
    legacy_key = phone.legacy_area_and_exchange("term_number")
    calls_with_geo = lookup_geography(
        calls.filter(is_domestic & (current_key != legacy_key)), plan, current_key
    )
    return (
        lookup_geography(calls_with_geo, plan, legacy_key, label="legacy_")
        .filter("legacy_geo_id <> geo_id")
        .groupBy("legacy_geo_id", "geo_id")
        .agg(*call_totals())
    )
