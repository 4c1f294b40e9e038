"""Builders for small test inputs. All calls, numbers and names are synthetic."""

import os
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trunkline.sources.layout import SWITCH_RECORD
from trunkline.sources.warehouse import TRAFFIC_SCHEMAS

NOON = datetime(2024, 11, 4, 12)

SCHEMAS = {
    **TRAFFIC_SCHEMAS,
    "customer_dim": "cust_id bigint, customer_trunk_id int, customer_name string",
    "vendor_dim": "vend_id bigint, vendor_trunk_id int, vendor_name string",
    "release_code_dim": "rel_code_id bigint, release_code_number int, cause_name string",
    "date_dim": "date_id bigint, year_val int, day_of_year int",
    "geography_dim": """geo_id bigint, dial_code string, npanxx string, country_name string, state_name string,
        place_name string, latitude double, longitude double""",
}

DIMENSIONS = {
    "customer_dim": [{"cust_id": 1, "customer_trunk_id": 100}],
    "vendor_dim": [
        {"vend_id": 5, "vendor_trunk_id": 500},
        {"vend_id": 6, "vendor_trunk_id": 600},
    ],
    "release_code_dim": [
        {"rel_code_id": 3, "release_code_number": 16},
        {"rel_code_id": 4, "release_code_number": 34},
    ],
    "geography_dim": [
        {"geo_id": 7, "dial_code": "1", "npanxx": "212555", "country_name": "Homeland"}
    ],
}

_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL string; columns missing from a row are null."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_warehouse(directory: Path, tables: Mapping[str, list]) -> str:
    directory.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_stream_input(
    directory: Path, schema: str, rows: Iterable[Mapping | Sequence], days_old: int = 0
) -> None:
    """Add one Parquet file to a streaming source directory."""
    directory.mkdir(exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table(schema, rows), directory / f"_{name}")
    backdate(directory / f"_{name}", days_old).rename(directory / name)


def backdate(path: Path, days: int) -> Path:
    os.utime(path, (time.time() - days * 86_400,) * 2)
    return path


def make_early_events(*attempts: tuple[object, object]) -> str:
    """Build an ``early_events`` value with one segment per ``(trunk, cause)`` pair."""
    return (
        "<E>"
        + "".join(
            f'<G N="HC" TG="{trunk}" Loc="0" Cause="{cause}"/>'
            for trunk, cause in attempts
        )
        + "</E>"
    )


def make_call_record(**changes: object) -> dict:
    """Build a call record, defaulting to an answered domestic call."""
    return {
        "cdr_seq": 1,
        "call_status": "S",
        "cpn": "3105550100",
        "dn": "2125550199",
        "addr_nature": "3",
        "i_tg_id": 100,
        "e_tg_id": 500,
        "i_rel_cause": 16,
        "e_rel_cause": 16,
        "i_iam_t": NOON,
        **changes,
    }


def make_raw_line(**changes: object) -> str:
    """Serialize a ``make_call_record`` result in the switch's raw line format."""

    def format_value(value: object) -> str:
        return (
            value.isoformat("+")
            if isinstance(value, datetime)
            else "" if value is None else str(value)
        )

    record = make_call_record(**changes)
    return ";".join(
        format_value(record.get(field.name)) for field in SWITCH_RECORD.fields
    )


def make_message(
    message_id: int, arrived_at: datetime = NOON, **changes: object
) -> dict:
    raw_line = (
        changes["raw_line"] if "raw_line" in changes else make_raw_line(**changes)
    )
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "arrived_at": arrived_at,
        "raw_line": raw_line,
    }


def fact(row_id: int, **changes: object) -> dict:
    """Build a fact row, defaulting to an answered call with a single attempt."""
    ids = {
        "id": row_id,
        "geo_id": 7,
        "cust_id": 1,
        "vend_id": 5,
        "cust_rel_id": 3,
        "vend_rel_id": 3,
    }
    outcome = {
        "route": 1,
        "connected": 1,
        "early_event": 0,
        "call_duration_cust": 60.0,
        "i_pdd": 900,
        "e_pdd": 800,
    }
    return {**ids, "call_ts": NOON, **outcome, **changes}
