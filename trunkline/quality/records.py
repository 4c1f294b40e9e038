"""Checks on typed switch records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count_if, explode, expr

from trunkline.functions.routing import may_be_rerouted, skip_reasons
from trunkline.functions.times import SECOND, epoch_micros
from trunkline.operators.gaps import find_missing_ranges
from trunkline.operators.joins import BatchKeyFilter
from trunkline.workspace import materialize, materialize_to_parquet

_VERSION_ORDER_COLUMNS = ("update_t", "cdr_seq", "call_duration_cust")


def latest_call_versions(records: DataFrame) -> DataFrame:
    """The latest whole record of each call id, with its ``deliveries`` and different ``versions``.

    Most calls are delivered once. A pass over the ids alone finds the others, and only their records
    are compared. That is done by aggregates, so a call sent very often is reduced before a shuffle.
    Columns beyond the precedence break remaining ties, so input order never matters.
    """
    identified = records.filter("gc_id <> ''")
    repeated = BatchKeyFilter(
        materialize(identified.groupBy("gc_id").count().filter("count > 1")), ["gc_id"]
    )
    others = [
        name
        for name in records.columns
        if name not in ("gc_id", *_VERSION_ORDER_COLUMNS)
    ]
    latest = (
        repeated.within(identified)
        .groupBy(*records.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy("gc_id")
        .agg(
            expr(
                f"max(struct({', '.join([*_VERSION_ORDER_COLUMNS, *others])})) AS latest"
            ),
            expr("sum(copies) AS deliveries"),
            expr("count(*) AS versions"),
        )
        .select("gc_id", "latest.*", "deliveries", "versions")
    )
    return (
        repeated.outside(identified)
        .selectExpr("*", "1L AS deliveries", "1L AS versions")
        .unionByName(latest)
    )


def write_latest_versions(
    records: DataFrame, table_folder: str, side_folder: str
) -> DataFrame:
    """Store the latest versions, and records without a call id beside them; return the former."""
    records.filter("gc_id IS NULL OR gc_id = ''").write.parquet(side_folder)
    return materialize_to_parquet(latest_call_versions(records), table_folder)


def sequence_gaps(records: DataFrame) -> DataFrame:
    """The holes in each switch's running numbers: records lost on the way to the warehouse."""
    gaps = find_missing_ranges(
        records.filter("i_cce_id IS NOT NULL"), ["i_cce_id"], "cdr_seq"
    )
    return gaps.withColumnRenamed("missing", "missing_records")


def signalling_audit(calls: DataFrame) -> DataFrame:
    """Per switch, the calls whose times, status and duration contradict each other.

    ``calls`` must not have defaults filled in, or a missing duration would count as 0 seconds.
    """
    talk_micros = epoch_micros("i_rel_t") - epoch_micros("i_anm_t")
    duration_off = (
        F.abs(col("call_duration_cust").cast("double") * SECOND - talk_micros) > SECOND
    )
    out_of_order = """
        i_acm_t < i_iam_t OR i_anm_t < greatest(i_iam_t, i_acm_t)
        OR i_rel_t < greatest(i_iam_t, i_acm_t, i_anm_t)"""
    return calls.groupBy("i_cce_id").agg(
        expr("count(*) AS calls"),
        expr("count_if(i_iam_t IS NULL OR i_rel_t IS NULL) AS missing_times"),
        expr(f"count_if({out_of_order}) AS out_of_order"),
        expr("count_if(answered = (i_anm_t IS NULL)) AS answer_mismatch"),
        expr("count_if(call_duration_cust < 0) AS negative_duration"),
        count_if(duration_off).alias("duration_mismatch"),
    )


def skipped_attempt_report(calls: DataFrame) -> DataFrame:
    """Per switch and reason, the embedded attempts that loads leave out as unreadable."""
    return (
        calls.filter(may_be_rerouted())
        .select("i_cce_id", skip_reasons().alias("reasons"))
        .withColumn("reason", explode(array_distinct("reasons")))
        .groupBy("i_cce_id", "reason")
        .agg(
            expr(
                "sum(size(reasons) - size(array_remove(reasons, reason))) AS segments"
            ),
            expr("count(*) AS calls"),
        )
    )
