"""Geography lookup for calls by longest dial prefix match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, lit, min_by, when

from trunkline.functions import phone
from trunkline.operators.prefixes import PrefixTable

UNMATCHED_ID = 0

_MIN_LOOKUP_KEY_LENGTH = 2
_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def dial_prefixes(geography_dim: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per ``call_class`` and ``dial_prefix`` with the requested geography attributes.

    Domestic prefixes are an area code with an optional exchange; international prefixes are the dial code.
    Duplicate prefixes resolve to the smallest ``geo_id``, and ``candidates`` counts the rows per prefix.
    """
    call_class = phone.dial_code_class("dial_code")
    prefix = when(call_class == phone.DOMESTIC, col("npanxx")).otherwise(
        col("dial_code")
    )
    return (
        geography_dim.filter(call_class.isNotNull() & prefix.rlike(_NON_BLANK_PATTERN))
        .groupBy(call_class.alias("call_class"), prefix.alias("dial_prefix"))
        .agg(
            expr("CAST(min(geo_id) AS bigint) AS geo_id"),
            expr("count(*) AS candidates"),
            *(min_by(name, "geo_id").alias(name) for name in attributes),
        )
    )


def build_dial_plan(prefixes: DataFrame) -> PrefixTable:
    """Build a dial plan for ``lookup_geography`` from the output of ``dial_prefixes``."""
    return PrefixTable(prefixes.drop("candidates"), "dial_prefix", on=["call_class"])


def dial_plan(geography_dim: DataFrame, *attributes: str) -> PrefixTable:
    """Build a dial plan for ``lookup_geography`` from the dimension, including the given attributes."""
    return build_dial_plan(dial_prefixes(geography_dim, *attributes))


def build_domestic_dial_plan(geography_dim: DataFrame, *attributes: str) -> PrefixTable:
    """Build a domestic-only dial plan, avoiding joins for the many international prefix lengths."""
    return dial_plan(
        geography_dim.filter(col("dial_code") == phone.HOME_DIAL_CODE), *attributes
    )


def destination_lookup_key(legacy_number_rule: bool = False) -> Column:
    """Return the part of the called number to match against the dial plan for the call's class."""
    get_domestic_key = (
        phone.legacy_area_and_exchange
        if legacy_number_rule
        else phone.area_and_exchange
    )
    return when(
        col("call_class") == phone.DOMESTIC, get_domestic_key("term_number")
    ).otherwise(col("term_number"))


def lookup_geography(
    calls: DataFrame, plan: PrefixTable, key: Column | None = None, label: str = ""
) -> DataFrame:
    """Add the ``dial_prefix``, ``geo_id`` and attributes of each call's longest prefix match.

    Both call classes are looked up in one pass to avoid reading a stream twice. Unmatched calls get
    ``geo_id`` 0 and nulls in the other added columns. ``key`` defaults to the destination lookup key,
    and ``label`` is prepended to the added column names.
    """
    key = destination_lookup_key() if key is None else key
    joined = plan.join(calls, when(length(key) >= _MIN_LOOKUP_KEY_LENGTH, key), label)
    return joined.withColumn(
        f"{label}geo_id", coalesce(f"{label}geo_id", lit(UNMATCHED_ID))
    )
