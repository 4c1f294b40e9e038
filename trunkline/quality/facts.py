"""Data quality checks for the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from trunkline.functions.measures import fact_totals
from trunkline.operators.gaps import find_missing_ranges
from trunkline.operators.joins import broadcast_if_small
from trunkline.sources.warehouse import FACT_VALUES


def load_control_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per UTC date and vendor. A row count above the distinct id count means duplicate ids."""
    return facts.groupBy(expr("date(call_ts) AS load_date"), "vend_id").agg(
        expr("count(*) AS fact_rows"),
        expr("count(DISTINCT id) AS distinct_ids"),
        *fact_totals("calls", "answers", "talk_seconds"),
    )


def classify_upsert_outcomes(
    before: DataFrame, after: DataFrame, writes: DataFrame
) -> DataFrame:
    """Classify each upserted row as ``inserted``, ``updated`` or ``unchanged``."""
    values = struct(*FACT_VALUES)
    original = col("original")
    matched = before.join(
        broadcast_if_small(writes.select("id").distinct()), "id", "left_semi"
    )
    outcome = (
        when(original.isNull(), "inserted")
        .when(original == values, "unchanged")
        .otherwise("updated")
    )
    return (
        after.filter("write_seq IS NOT NULL")
        .join(matched.select("id", values.alias("original")), "id", "left")
        .select("id", "write_seq", outcome.alias("outcome"), *FACT_VALUES)
    )


def fact_id_gaps(facts: DataFrame) -> DataFrame:
    """Find ranges of ids that were assigned but are missing from the table.

    Ids are assigned consecutively, so each gap indicates a lost write or a deletion.
    """
    return find_missing_ranges(facts, [], "id").withColumnRenamed(
        "missing", "missing_rows"
    )
