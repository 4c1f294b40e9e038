"""Traffic metrics shared by reports and dashboards.

A *seizure* is one attempt to route a call over a trunk. The answer-seizure ratio (ASR) is the
percentage of seizures that were answered.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr, lit, try_divide, try_multiply

UNKNOWN = "unknown"

# ITU-T Q.850 cause codes attributed to the calling or called party rather than the network:
# unallocated number, busy, not responding, no answer, invalid number format.
USER_SIDE_CAUSES = (1, 17, 18, 19, 28)

_FACT_TOTALS = {
    "seizures": "count(*)",
    "calls": "count_if(early_event = 0)",
    "answers": "count_if(connected = 1)",
    "talk_seconds": "sum(call_duration_cust)",
}


def fact_totals(*names: str) -> list[Column]:
    """Return the named fact aggregates: ``seizures``, ``calls``, ``answers`` or ``talk_seconds``."""
    return [expr(f"{_FACT_TOTALS[name]} AS {name}") for name in names]


def call_totals() -> list[Column]:
    """Return the ``calls`` and ``answers`` aggregates for completed calls."""
    return [expr("count(*) AS calls"), expr("count_if(answered) AS answers")]


def seizure_totals(
    cause_col: str, excluded_causes: Sequence[int] = USER_SIDE_CAUSES
) -> list[Column]:
    """Return the ``seizures``, ``answers`` and ``adjusted_seizures`` aggregates for attempts.

    The adjusted count omits failures with an excluded cause, so that a trunk is not penalized
    for busy, unanswered or misdialled numbers.
    """
    is_adjusted_seizure = col("connected") | ~col(cause_col).isin(list(excluded_causes))
    return [
        expr("count(*) AS seizures"),
        expr("count_if(connected) AS answers"),
        count_if(is_adjusted_seizure).alias("adjusted_seizures"),
    ]


def answer_ratios() -> list[Column | str]:
    """Return the ``seizure_totals`` columns along with the raw and adjusted ASR."""
    return [
        "seizures",
        "answers",
        percent("answers", "seizures").alias("asr"),
        "adjusted_seizures",
        percent("answers", "adjusted_seizures").alias("adjusted_asr"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, preserving its name, to roll up partial aggregates."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in names]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def or_unknown(name: str) -> Column:
    """Replace nulls in a label column with ``unknown``."""
    return expr(f"coalesce(`{name}`, '{UNKNOWN}') AS `{name}`")
