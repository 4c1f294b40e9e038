"""SQL expressions that strictly cast string fields to typed values.

Spark's casts are lenient: they trim whitespace and accept ``1e3`` or a date without a time. Switches
never emit these forms, so each conversion validates the format first and returns null on a mismatch.
"""

import re

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_NUMBER_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _DECIMAL,
    "double": _DECIMAL,
}

FIELD_TYPES = ("string", "timestamp", *_NUMBER_PATTERNS)

_ISO_LIKE_FORMAT = re.compile(r"yyyy-MM-dd(?P<separator>[+_ ])HH:mm:ss(?:\.S+)?")


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_cast_sql(expr: str, field_type: str, time_format: str = "") -> str:
    """Build SQL that casts ``expr`` to ``field_type``, returning null for empty or malformed values."""
    if field_type == "string":
        return f"CASE WHEN {expr} <> '' THEN {expr} END"
    if field_type == "timestamp":
        return _build_timestamp_sql(expr, time_format)
    pattern = quote_sql_string(_NUMBER_PATTERNS[field_type])
    return f"CASE WHEN {expr} RLIKE {pattern} THEN try_cast({expr} AS {field_type}) END"


def _build_timestamp_sql(expr: str, time_format: str) -> str:
    """Build SQL to parse a timestamp. Fractional seconds match 0 to 6 digits, since precision varies by switch."""
    iso_match = _ISO_LIKE_FORMAT.fullmatch(time_format)
    if iso_match:
        # A cast is several times faster than the general date parser.
        separator = re.escape(iso_match["separator"])
        pattern = quote_sql_string(
            rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z"
        )
        iso_expr = f"replace({expr}, {quote_sql_string(iso_match['separator'])}, 'T')"
        return f"CASE WHEN {expr} RLIKE {pattern} THEN try_cast({iso_expr} AS timestamp_ntz) END"
    zoned_format = quote_sql_string(re.sub(r"\.S+$", "[.SSSSSS]", time_format) + " X")
    return f"to_timestamp_ntz(try_to_timestamp({expr} || ' Z', {zoned_format}), {zoned_format})"
