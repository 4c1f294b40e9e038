"""Surrogate key lookups for trunks, release causes and dates.

A *lookup* is a dimension deduplicated to one ``dim_id`` per ``lookup_key``, so joining it never drops or
fans out rows. Duplicate keys resolve to the smallest id, and ``candidates`` counts the rows per key.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    substring_index,
    when,
)

from trunkline.functions.phone import DOMESTIC, INTERNATIONAL
from trunkline.operators.geography import (
    UNMATCHED_ID,
    build_dial_plan,
    dial_plan,
    dial_prefixes,
)
from trunkline.operators.joins import broadcast_if_small
from trunkline.operators.prefixes import PrefixTable
from trunkline.sources.warehouse import DIMENSION_KEYS, TableReader

MALFORMED_DATE_ID = -1

ENRICHMENT_DIMENSIONS = (
    "customer_dim",
    "vendor_dim",
    "release_code_dim",
    "geography_dim",
)


def _build_id_lookup(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    return (
        dimension.selectExpr(
            f"{natural_key} AS lookup_key", f"CAST({surrogate_key} AS bigint) AS dim_id"
        )
        .filter("lookup_key IS NOT NULL")
        .groupBy("lookup_key")
        .agg(expr("min(dim_id) AS dim_id"), expr("count(*) AS candidates"))
    )


def customer_lookup(customer_dim: DataFrame) -> DataFrame:
    """Build the lookup from customer trunk to ``cust_id``."""
    return _build_id_lookup(customer_dim, "customer_trunk_id", "cust_id")


def vendor_lookup(vendor_dim: DataFrame) -> DataFrame:
    """Build the lookup from vendor trunk to ``vend_id``."""
    return _build_id_lookup(vendor_dim, "vendor_trunk_id", "vend_id")


def release_lookup(release_code_dim: DataFrame) -> DataFrame:
    """Build the lookup from release cause to ``rel_code_id``, used for both call legs."""
    return _build_id_lookup(release_code_dim, "release_code_number", "rel_code_id")


def date_lookup(date_dim: DataFrame) -> DataFrame:
    """Build the lookup from ``year-day`` key to ``date_id``."""
    return _build_id_lookup(
        date_dim, "string(year_val) || '-' || string(day_of_year)", "date_id"
    )


_NAMED_LOOKUPS = {
    "customer_dim": ("customer", customer_lookup),
    "vendor_dim": ("vendor", vendor_lookup),
    "release_code_dim": ("release", release_lookup),
    "date_dim": ("date", date_lookup),
}


def union_lookups(
    read_table: TableReader, dimensions: Iterable[str] = tuple(DIMENSION_KEYS)
) -> DataFrame:
    """Union the lookups for the given dimensions, with ``lookup_name`` as the discriminator column."""

    def load_lookup(dimension: str) -> DataFrame:
        if dimension == "geography_dim":
            return dial_prefixes(read_table(dimension)).toDF(
                "lookup_name", "lookup_key", "dim_id", "candidates"
            )
        name, build_lookup = _NAMED_LOOKUPS[dimension]
        return build_lookup(read_table(dimension)).selectExpr(
            f"'{name}' AS lookup_name",
            "string(lookup_key) AS lookup_key",
            "dim_id",
            "candidates",
        )

    return reduce(DataFrame.unionByName, map(load_lookup, dimensions))


@dataclass(frozen=True)
class Lookups:
    """Dimension lookups required for enrichment."""

    customers: DataFrame
    vendors: DataFrame
    releases: DataFrame
    dial_plan: PrefixTable

    @classmethod
    def from_dimensions(cls, read_table: TableReader) -> "Lookups":
        """Build lookups that are recomputed from the dimension tables by each query that uses them."""
        return cls(
            customer_lookup(read_table("customer_dim")),
            vendor_lookup(read_table("vendor_dim")),
            release_lookup(read_table("release_code_dim")),
            dial_plan(read_table("geography_dim")),
        )

    @classmethod
    def from_stacked(cls, combined: DataFrame) -> "Lookups":
        """Split the output of ``union_lookups`` back into individual lookups."""

        def extract_int_lookup(name: str) -> DataFrame:
            entries = combined.filter(f"lookup_name = '{name}'")
            return entries.selectExpr(
                "try_cast(lookup_key AS int) AS lookup_key", "dim_id"
            )

        prefixes = combined.filter(
            f"lookup_name IN ('{DOMESTIC}', '{INTERNATIONAL}')"
        ).selectExpr(
            "lookup_name AS call_class", "lookup_key AS dial_prefix", "dim_id AS geo_id"
        )
        return cls(
            extract_int_lookup("customer"),
            extract_int_lookup("vendor"),
            extract_int_lookup("release"),
            build_dial_plan(prefixes),
        )


def with_surrogate_key(
    df: DataFrame,
    lookup: DataFrame,
    join_key: Column | str,
    output_col: str,
    default: int | None = UNMATCHED_ID,
) -> DataFrame:
    """Add ``output_col`` with the surrogate key for ``join_key``, or ``default`` if there is no match."""
    join_key = col(join_key) if isinstance(join_key, str) else join_key
    ids = broadcast_if_small(lookup.selectExpr("lookup_key AS _key", "dim_id AS _id"))
    return (
        df.join(ids, join_key == col("_key"), "left")
        .withColumn(output_col, coalesce("_id", lit(default)))
        .drop("_key", "_id")
    )


def with_customer_ids(
    calls: DataFrame, customers: DataFrame, releases: DataFrame
) -> DataFrame:
    """Add ``cust_id`` and ``cust_rel_id``, which all attempts of a call share."""
    calls = with_surrogate_key(calls, customers, "i_tg_id", "cust_id")
    return with_surrogate_key(calls, releases, "i_rel_cause", "cust_rel_id")


def with_vendor_ids(
    attempts: DataFrame, vendors: DataFrame, releases: DataFrame
) -> DataFrame:
    """Add ``vend_id`` and ``vend_rel_id`` for each attempt."""
    attempts = with_surrogate_key(attempts, vendors, "e_tg_id", "vend_id")
    return with_surrogate_key(attempts, releases, "e_rel_cause", "vend_rel_id")


def with_date_id(df: DataFrame, dates: DataFrame, date_key: str) -> DataFrame:
    """Add ``date_id`` for a ``year-day`` key, using 0 if unmatched and -1 if the key has no day part."""
    year, day = (
        substring_index(substring_index(date_key, "-", position), "-", -1)
        .try_cast("int")
        .cast("string")
        for position in (1, 2)
    )
    date_id = when(col(date_key).contains("-"), col("date_id")).otherwise(
        MALFORMED_DATE_ID
    )
    return with_surrogate_key(
        df, dates, concat(year, lit("-"), day), "date_id"
    ).withColumn("date_id", date_id)
