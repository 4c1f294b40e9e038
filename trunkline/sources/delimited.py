"""Parsing of delimited switch records for batch and streaming jobs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, split

from trunkline.functions.fields import quote_sql_string, build_cast_sql
from trunkline.sources.layout import SWITCH_RECORD, Field, RecordLayout
from trunkline.sources.replay import NO_FILE_AGE_LIMIT_OPTIONS

# Records can contain embedded carriage returns, so only a line feed terminates a record.
_LINE_END = "\n"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the lines of the given files or directories into a ``raw_line`` column."""
    return spark.read.text(paths, lineSep=_LINE_END, recursiveFileLookup=True).toDF(
        "raw_line"
    )


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of existing and new files under ``path`` into a ``raw_line`` column.

    Files are read regardless of age. A leading byte-order mark is treated as the file's encoding
    signature and excluded from the first line; U+FEFF anywhere else is preserved.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.text(path, lineSep=_LINE_END, recursiveFileLookup=True).toDF(
        "raw_line"
    )


def split_fields(
    lines: DataFrame, layout: RecordLayout, through: int | None = None
) -> DataFrame:
    """Split ``raw_line`` on the delimiter into a ``fields`` array, without quote handling or trimming.

    If ``through`` is set, text after that field position is not split. The split is wrapped in a
    single-element ``explode`` because Catalyst would otherwise inline it into each filter on a parsed
    field and evaluate it several times per line.
    """
    tokens = split(
        "raw_line", re.escape(layout.delimiter), through + 1 if through else -1
    )
    return lines.withColumn("fields", explode(array(tokens)))


def field_text(field: Field) -> str:
    """Build SQL that extracts a field's raw text from ``fields``, or null if the line has too few fields."""
    return f"get(fields, {field.position - 1})"


def _field_value(field: Field) -> str:
    return build_cast_sql(field_text(field), field.type, field.time_format)


def _value_or_default(field: Field) -> str:
    if not field.default:
        return _field_value(field)
    return f"coalesce({_field_value(field)}, CAST({quote_sql_string(field.default)} AS {field.type}))"


def parse_records(lines: DataFrame, layout: RecordLayout = SWITCH_RECORD) -> DataFrame:
    """Parse ``raw_line`` and add a typed column for each of the layout's selected fields.

    A missing, empty or malformed field falls back to its default, or null if it has none, without
    affecting other fields. No rows are dropped.
    """
    selected_fields = layout.kept_fields()
    field_exprs = [
        f"{_value_or_default(field)} AS `{field.name}`" for field in selected_fields
    ]
    return (
        split_fields(lines, layout, selected_fields[-1].position)
        .selectExpr("*", *field_exprs)
        .drop("fields")
    )


def first_unparseable_position(layout: RecordLayout) -> Column:
    """Return the position of the first selected field in ``fields`` that is non-empty but fails to parse."""
    when_clauses = [
        f"WHEN {field_text(field)} <> '' AND ({_field_value(field)}) IS NULL THEN {field.position}"
        for field in layout.kept_fields()
        if field.type != "string"
    ]
    return expr(
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS int)"
    )


def fill_defaults(
    records: DataFrame, layout: RecordLayout = SWITCH_RECORD
) -> DataFrame:
    """Fill nulls in already typed records with the same defaults that parsing applies."""
    existing_cols = set(records.columns)
    return records.withColumns(
        {
            field.name: expr(
                f"coalesce(`{field.name}`, CAST({quote_sql_string(field.default)} AS {field.type}))"
            )
            for field in layout.fields
            if field.default and field.name in existing_cols
        }
    )
