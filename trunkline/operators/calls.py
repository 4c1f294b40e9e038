"""Per-call enrichment transformations. All are shuffle-free and support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, posexplode, when

from trunkline.functions import phone, times
from trunkline.functions.routing import failed_attempts
from trunkline.sources.delimited import fill_defaults, parse_records
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout

# Statuses of a completed call. Other statuses indicate in-progress calls or switch events.
ANSWERED = "S"
UNANSWERED = "U"

_START_FIELDS = (
    "call_status",
    "cpn",
    "cn",
    "dn",
    "addr_nature",
    "i_tg_id",
    "i_iam_t",
    "r_lrn",
)
_MAX_DURATION_SECONDS = 1_000_000_000


def filter_completed_calls(records: DataFrame) -> DataFrame:
    """Filter to completed calls and add ``answered``, ``orig_number``, ``term_number`` and ``call_class``.

    When present, the charge number takes precedence for the caller, and the routing number of a
    ported line (LRN) takes precedence for the callee.
    """
    status = col("call_status")
    return records.filter(status.isin(ANSWERED, UNANSWERED)).withColumns(
        {
            "answered": status == ANSWERED,
            "orig_number": phone.coalesce_phone_number("cn", "cpn"),
            "term_number": phone.coalesce_phone_number("r_lrn", "dn"),
            "call_class": phone.address_class("addr_nature"),
        }
    )


def calls_from_records(records: DataFrame) -> DataFrame:
    """Fill defaults in typed switch records and return the completed calls."""
    return filter_completed_calls(fill_defaults(records))


def calls_from_lines(
    lines: DataFrame, layout: RecordLayout = SWITCH_RECORD
) -> DataFrame:
    """Parse the ``raw_line`` column and return the completed calls."""
    return filter_completed_calls(parse_records(lines, layout))


def parse_call_starts(
    lines: DataFrame, layout: RecordLayout = SWITCH_RECORD
) -> DataFrame:
    """Return completed calls that have a start time, parsing only their parties and customer trunk.

    These fields come early in the record, so most of each line does not need to be split.
    """
    return calls_from_lines(lines, layout.keeping(*_START_FIELDS)).filter(
        "i_iam_t IS NOT NULL"
    )


def parse_calls_without_start(
    lines: DataFrame, layout: RecordLayout = SWITCH_RECORD
) -> DataFrame:
    """Return completed calls with a null start time, which ``parse_call_starts`` excludes."""
    return calls_from_lines(lines, layout.keeping(*_START_FIELDS)).filter(
        "i_iam_t IS NULL"
    )


def split_by_class(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split calls into domestic and international DataFrames with the same schema."""
    is_domestic = col("call_class") == phone.DOMESTIC
    return calls.filter(is_domestic), calls.filter(~is_domestic)


def union_call_classes(domestic: DataFrame, international: DataFrame) -> DataFrame:
    """Union the domestic and international calls without deduplicating."""
    return domestic.unionByName(international)


def with_call_timestamp(calls: DataFrame, timestamp_col: str | None) -> DataFrame:
    """Add ``call_ts`` from ``timestamp_col`` (or the current time if None), truncated to milliseconds."""
    timestamp = (
        times.as_utc(current_timestamp()) if timestamp_col is None else timestamp_col
    )
    return calls.withColumn("call_ts", times.floor_time(timestamp, times.MILLISECOND))


def with_time_buckets(calls: DataFrame, timezone: str = times.LOCAL_ZONE) -> DataFrame:
    """Add ``call_end``, plus its 15-minute bucket ``time_id`` and its ``date_key`` in local time."""
    duration = col("call_duration_cust")
    seconds = when(
        F.abs(duration) <= _MAX_DURATION_SECONDS, duration.cast("bigint")
    ).otherwise(0)
    call_end = times.from_epoch_micros(
        times.epoch_micros("i_iam_t") + seconds * times.SECOND
    )
    local_end = times.local_time("call_end", timezone)
    return calls.withColumn("call_end", call_end).withColumns(
        {
            "time_id": times.quarter_of_day(local_end),
            "date_key": times.date_key(local_end),
        }
    )


def with_post_dial_delay(calls: DataFrame) -> DataFrame:
    """Add ``i_pdd`` and ``e_pdd``, the ingress and egress post-dial delays in milliseconds.

    If a call never rang, the delay is measured to the next available event.
    """
    return calls.withColumns(
        {
            "i_pdd": times.elapsed_millis("i_iam_t", "i_acm_t", "e_setup_t", "i_rel_t"),
            "e_pdd": times.elapsed_millis("e_setup_t", "e_acm_t", "e_rel_t"),
        }
    )


def with_failed_attempts(calls: DataFrame) -> DataFrame:
    """Add the post-dial delays and the ``failed_attempts`` array required by ``explode_attempts``."""
    return with_post_dial_delay(calls).withColumn("failed_attempts", failed_attempts())


def explode_attempts(calls: DataFrame) -> DataFrame:
    """Explode each call into one row per routing attempt: failed attempts in order, then the final one.

    ``e_tg_id`` and ``e_rel_cause`` are overwritten with the attempt's values. Duration and delays are
    kept on the final row and set to 0 on the others, so sums over attempts do not double-count calls.
    """
    routes = expr(
        "array_append(failed_attempts, named_struct('trunk', e_tg_id, 'cause', e_rel_cause))"
    )
    return (
        calls.select("*", posexplode(routes).alias("_place", "_attempt"))
        .withColumn("early_event", expr("_place < size(failed_attempts)"))
        .withColumns(
            {
                "route": expr("_place + 1"),
                "e_tg_id": expr("_attempt.trunk"),
                "e_rel_cause": expr("_attempt.cause"),
                "connected": expr("answered AND NOT early_event"),
                "call_duration_cust": expr("IF(early_event, 0F, call_duration_cust)"),
                "i_pdd": expr("IF(early_event, 0, i_pdd)"),
                "e_pdd": expr("IF(early_event, 0, e_pdd)"),
            }
        )
        .drop("failed_attempts", "_place", "_attempt")
    )


def attempts_from_calls(calls: DataFrame) -> DataFrame:
    """Return one row per routing attempt of each completed call."""
    return explode_attempts(with_failed_attempts(calls))
