"""Parse the routing attempts that a switch embeds as text in ``early_events``.

The text resembles XML but is often truncated, so parsing relies on markers: each failed attempt is a
segment such as ``<G N="HC" TG="5120" Loc="0" Cause="34"/>``. Results are kept as arrays in the
call's row, so per-call analysis does not require a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_append, col, expr

# Start markers for an attempt, its vendor trunk and its release cause in the switch's event text.
_ATTEMPT_MARKER = '<G N="HC"'
_TRUNK_MARKER = 'TG="'
_CAUSE_MARKER = 'Cause="'

_SEGMENTS = (
    f"filter(split(early_events, '{_ATTEMPT_MARKER}'), (segment, place) -> place > 0)"
)


def _extract_int_after(marker: str) -> str:
    return (
        f"""try_cast(regexp_extract(segment, '{marker}(?:([+-]?[0-9]+)")?') AS int)"""
    )


def _empty_unless_rerouted(array_sql: str) -> Column:
    """Evaluate ``array_sql`` only for rerouted calls; most calls need one attempt and can skip parsing."""
    return expr(
        f"IF(contains(early_events, '{_ATTEMPT_MARKER}'), {array_sql}, array())"
    )


def may_be_rerouted() -> Column:
    """Return a cheap prefilter that matches every call with a failed attempt."""
    return col("early_events").contains(_ATTEMPT_MARKER)


def failed_attempts() -> Column:
    """Return the parseable failed attempts as ``array<struct<trunk, cause>>``, in attempt order."""
    attempts_sql = f"""transform({_SEGMENTS}, segment -> named_struct(
        'trunk', {_extract_int_after(_TRUNK_MARKER)}, 'cause', {_extract_int_after(_CAUSE_MARKER)}))"""
    return _empty_unless_rerouted(
        f"filter({attempts_sql}, tried -> tried.trunk IS NOT NULL AND tried.cause IS NOT NULL)"
    )


def trunk_path() -> Column:
    """Return the attempted vendor trunks in order, ending with the record's egress trunk."""
    return array_append(failed_attempts()["trunk"], col("e_tg_id"))


def skip_reasons() -> Column:
    """Return the parse failure reason for each segment that ``failed_attempts`` skips."""
    reasons_sql = f"""transform({_SEGMENTS}, segment -> CASE
        WHEN segment NOT RLIKE '{_TRUNK_MARKER}[^"]*"' THEN 'missing_trunk'
        WHEN segment NOT RLIKE '{_CAUSE_MARKER}[^"]*"' THEN 'missing_cause'
        WHEN {_extract_int_after(_TRUNK_MARKER)} IS NULL THEN 'bad_trunk'
        WHEN {_extract_int_after(_CAUSE_MARKER)} IS NULL THEN 'bad_cause' END)"""
    return _empty_unless_rerouted(
        f"filter({reasons_sql}, reason -> reason IS NOT NULL)"
    )
