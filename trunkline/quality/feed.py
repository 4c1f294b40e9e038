"""Data quality checks for the raw message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size, when

from trunkline.functions.fields import build_cast_sql
from trunkline.functions.measures import sum_columns
from trunkline.functions.times import HOUR, MILLISECOND, epoch_millis, floor_time
from trunkline.operators.ranking import exact_percentiles, value_counts
from trunkline.sources.delimited import (
    first_unparseable_position,
    parse_records,
    split_fields,
)
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.sources.warehouse import MESSAGE_SCHEMA
from trunkline.workspace import materialize

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def validate_lines(
    messages: DataFrame, layout: RecordLayout = SWITCH_RECORD
) -> DataFrame:
    """Validate each line, adding a failure ``reason`` (null if valid), ``field_count`` and ``bad_position``."""
    has_expected_field_count = col("field_count") == len(layout.fields)
    reason = (
        when(col("field_count") == 0, "empty")
        .when(~has_expected_field_count, "field_count")
        .when(col("bad_position").isNotNull(), "bad_value")
    )
    return (
        split_fields(messages, layout)
        .withColumn("field_count", expr("IF(raw_line <> '', size(fields), 0)"))
        .withColumn(
            "bad_position",
            when(has_expected_field_count, first_unparseable_position(layout)),
        )
        .select(
            *messages.columns, reason.alias("reason"), "field_count", "bad_position"
        )
    )


def write_validated_lines(
    messages: DataFrame, root: str, layout: RecordLayout = SWITCH_RECORD
) -> None:
    """Write each message to the ``verdict=accepted`` or ``verdict=quarantined`` partition of a new folder."""
    verdict = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    validate_lines(messages, layout).withColumn("verdict", verdict).write.partitionBy(
        "verdict"
    ).parquet(root)


def read_validated_lines(spark: SparkSession, root: str, verdict: str) -> DataFrame:
    """Read either the accepted or the quarantined messages, pruning the other partition."""
    schema = f"{MESSAGE_SCHEMA}, reason string, field_count int, bad_position int, verdict string"
    return (
        spark.read.schema(schema)
        .parquet(root)
        .filter(col("verdict") == verdict)
        .drop("verdict")
    )


def count_line_occurrences(messages: DataFrame) -> DataFrame:
    """Count how often each line was published, for reconciling a topic with its source files."""
    return messages.groupBy("raw_line").agg(expr("count(*) AS copies"))


def record_field_profile(
    messages: DataFrame, layout: RecordLayout = SWITCH_RECORD
) -> DataFrame:
    """Count empty, parseable and unparseable values per field, over lines with the expected field count."""
    indices_by_type: dict[tuple[str, str], list[str]] = {}
    for field in layout.fields:
        indices_by_type.setdefault((field.type, field.time_format), []).append(
            str(field.position - 1)
        )
    cast_checks = " ".join(
        f"WHEN place IN ({', '.join(indices)}) THEN ({build_cast_sql('text', *type_spec)}) IS NOT NULL"
        for type_spec, indices in indices_by_type.items()
    )
    field_stats = (
        split_fields(messages, layout)
        .filter(size("fields") == len(layout.fields))
        .selectExpr("posexplode(fields) AS (place, text)")
        .groupBy("place")
        .agg(
            expr("count(*) AS all_values"),
            expr("count_if(text = '') AS empty_values"),
            expr(
                f"count_if(CASE WHEN text = '' THEN false {cast_checks} END) AS readable_values"
            ),
            expr("max(length(text)) AS max_length"),
        )
    )
    declared_types = messages.sparkSession.tvf.posexplode(
        lit([field.type for field in layout.fields])
    )
    return (
        declared_types.toDF("place", "field_type")
        .join(field_stats, "place", "left")
        .fillna(0)
        .selectExpr(
            "place + 1 AS field_position",
            "field_type",
            "empty_values",
            "readable_values",
            "all_values - empty_values - readable_values AS unreadable_values",
            "max_length",
        )
    )


def arrival_lag_report(
    messages: DataFrame,
    layout: RecordLayout = SWITCH_RECORD,
    late_after_ms: int = HOUR // MILLISECOND,
) -> DataFrame:
    """Report the lag from call release to record arrival, per topic partition and hour."""
    keys = ["topic_partition", "hour_start"]
    parsed = parse_records(messages, layout.keeping("i_rel_t"))
    hourly = parsed.withColumn("hour_start", floor_time("arrived_at", HOUR))
    lags = materialize(
        value_counts(hourly, keys, epoch_millis("arrived_at") - epoch_millis("i_rel_t"))
    )
    totals = (
        lags.selectExpr(
            *keys,
            "occurrences AS messages",
            "IF(value IS NOT NULL, occurrences, 0) AS timed_messages",
            f"IF(value > {late_after_ms}, occurrences, 0) AS late_messages",
        )
        .groupBy(*keys)
        .agg(*sum_columns("messages", "timed_messages", "late_messages"))
    )
    percentiles = exact_percentiles(
        lags.filter("value IS NOT NULL"), keys, {"median_lag_ms": 50, "max_lag_ms": 100}
    )
    return totals.join(percentiles.drop("total"), keys, "left")
