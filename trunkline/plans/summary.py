"""Incrementally maintained 15-minute vendor summary that avoids re-aggregating the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from trunkline.deliveries import BatchIdentifier
from trunkline.functions.times import QUARTER_HOUR, floor_time
from trunkline.operators.joins import broadcast_if_small
from trunkline.sinks.totals import TotalsLayout, TotalsTable

_SUMMARY_LAYOUT = TotalsLayout(
    ("vend_id bigint",), ("seizures", "answers", "calls", "e_pdd_total")
)
_SUMMARY_INPUT_STRUCT = "struct(call_ts, vend_id, connected, early_event, e_pdd)"


class VendorSummary(TotalsTable):
    """Seizures, answers, calls and total egress post-dial delay per 15-minute window and vendor trunk."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _SUMMARY_LAYOUT)

    def add_facts(
        self, facts: DataFrame, batch_id: BatchIdentifier | None = None
    ) -> None:
        """Add fact rows that are not yet included in the summary."""
        self.add(_weighted_totals(facts.withColumn("weight", lit(1))), batch_id)

    def merge_writes(
        self,
        existing: DataFrame,
        writes: DataFrame,
        batch_id: BatchIdentifier | None = None,
    ) -> None:
        """Apply upserts to the summary by subtracting the replaced rows and adding the latest versions.

        ``existing`` holds the fact rows currently reflected in the summary. Without a ``batch_id``, the
        batch is identified by a content hash, so merging the same writes again is a no-op.
        """
        if "write_seq" not in existing.columns:
            existing = existing.withColumn("write_seq", lit(None).cast("bigint"))
        replaced = existing.join(
            broadcast_if_small(writes.select("id").distinct()), "id", "left_semi"
        )
        versions = replaced.selectExpr(
            "id", "write_seq", f"{_SUMMARY_INPUT_STRUCT} AS fact", "true AS stored"
        ).union(writes.selectExpr("id", "write_seq", _SUMMARY_INPUT_STRUCT, "false"))
        changes = (
            versions.groupBy("id")
            .agg(
                expr("max(fact) FILTER (WHERE stored) AS old"),
                expr("max_by(fact, struct(write_seq)) AS new"),
            )
            .selectExpr("stack(2, old, -1, new, 1) AS (fact, weight)")
            .filter("fact IS NOT NULL")
            .select("fact.*", "weight")
        )
        self.add(
            _weighted_totals(changes), batch_id or _delivery_from_content_hash(writes)
        )


def _weighted_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        floor_time("call_ts", QUARTER_HOUR).alias("window_start"), "vend_id"
    ).agg(
        expr("sum(weight) AS seizures"),
        expr("sum(IF(connected = 1, weight, 0)) AS answers"),
        expr("sum(IF(early_event = 0, weight, 0)) AS calls"),
        expr("sum(weight * e_pdd) AS e_pdd_total"),
    )


def _delivery_from_content_hash(writes: DataFrame) -> BatchIdentifier:
    """Derive a deterministic batch identifier that ignores row order and duplicates from retries."""
    write_keys = writes.select("write_seq", "id").distinct()
    key_count, digest = write_keys.selectExpr(
        "count(*)", "bit_xor(xxhash64(write_seq, id))"
    ).first()
    return BatchIdentifier(f"writes:{key_count}:{digest}", 0)
