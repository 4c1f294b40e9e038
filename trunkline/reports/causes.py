"""Reports on failed attempts by release cause."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank

from trunkline.operators.joins import with_attributes


def release_cause_mix(facts: DataFrame, release_code_dim: DataFrame) -> DataFrame:
    """Rank release causes by failure count per vendor trunk, with each cause's network-wide share."""
    failures = (
        facts.filter("connected = 0")
        .groupBy("vend_id", "vend_rel_id")
        .agg(expr("count(*) AS failures"))
    )
    vendor_window = Window.partitionBy("vend_id")
    cause_window = Window.partitionBy("vend_rel_id")
    total_failures = failures.agg(F.sum("failures")).scalar()
    causes = release_code_dim.withColumnRenamed("rel_code_id", "vend_rel_id")
    return with_attributes(
        failures, causes, "vend_rel_id", "release_code_number", "cause_name"
    ).select(
        "vend_id",
        "vend_rel_id",
        "release_code_number",
        "cause_name",
        "failures",
        (col("failures") / F.sum("failures").over(vendor_window)).alias("share"),
        (F.sum("failures").over(cause_window) / total_failures).alias("network_share"),
        rank().over(vendor_window.orderBy(desc("failures"))).alias("cause_rank"),
    )


def release_cause_translation(
    facts: DataFrame, release_code_dim: DataFrame
) -> DataFrame:
    """Count failed calls by vendor release cause and the cause returned to the customer."""
    cause_pairs = (
        facts.filter("early_event = 0 AND connected = 0")
        .groupBy("vend_rel_id", "cust_rel_id")
        .agg(expr("count(*) AS calls"))
    )
    for join_key, cause_col in (
        ("vend_rel_id", "vendor_cause"),
        ("cust_rel_id", "customer_cause"),
    ):
        release_codes = release_code_dim.selectExpr(
            f"rel_code_id AS {join_key}", f"release_code_number AS {cause_col}"
        )
        cause_pairs = with_attributes(cause_pairs, release_codes, join_key, cause_col)
    return cause_pairs.selectExpr(
        "vend_rel_id",
        "cust_rel_id",
        "vendor_cause",
        "customer_cause",
        "vendor_cause <> customer_cause AS translated",
        "calls",
        "calls / sum(calls) OVER (PARTITION BY vend_rel_id) AS share",
    )
