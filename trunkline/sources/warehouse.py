"""Schemas and readers for warehouse tables stored as ``<warehouse_dir>/<table>.parquet`` files or directories."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition int, arrived_at timestamp_ntz, raw_line string"
)

CALL_RECORD_SCHEMA = """
    cdr_seq bigint, file_seq bigint, gc_id string, update_t timestamp_ntz, call_status string,
    cpn string, cn string, dn string, addr_nature string, i_cce_id int, i_tg_id int,
    i_iam_t timestamp_ntz, i_acm_t timestamp_ntz, i_anm_t timestamp_ntz, r_lrn string,
    i_rel_t timestamp_ntz, i_rel_cause int, e_tg_id int, e_setup_t timestamp_ntz,
    e_acm_t timestamp_ntz, e_rel_t timestamp_ntz, e_rel_cause int, i_jip string,
    e_packet_received int, e_packet_lost int, e_jitter int, e_latency int, early_events string,
    call_duration_cust float"""

# Fact table columns, in table order. The grain is one row per routing attempt.
FACT_TYPES = {
    "id": "bigint",
    "call_ts": "timestamp_ntz",
    "geo_id": "bigint",
    "cust_id": "bigint",
    "vend_id": "bigint",
    "cust_rel_id": "bigint",
    "vend_rel_id": "bigint",
    "route": "int",
    "connected": "tinyint",
    "early_event": "tinyint",
    "call_duration_cust": "double",
    "i_pdd": "bigint",
    "e_pdd": "bigint",
}
FACT_COLUMNS = tuple(FACT_TYPES)
FACT_VALUES = FACT_COLUMNS[1:]
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_TYPES.items())
FACT_WRITE_SCHEMA = f"write_seq bigint, {FACT_SCHEMA}"

TRAFFIC_SCHEMAS = {
    "cdr_messages": MESSAGE_SCHEMA,
    "call_records": CALL_RECORD_SCHEMA,
    "cdr_fact": FACT_SCHEMA,
    "fact_writes": FACT_WRITE_SCHEMA,
}

# Key columns that a load requires in each dimension table.
DIMENSION_KEYS = {
    "customer_dim": ("cust_id", "customer_trunk_id"),
    "vendor_dim": ("vend_id", "vendor_trunk_id"),
    "release_code_dim": ("rel_code_id", "release_code_number"),
    "geography_dim": ("geo_id", "dial_code", "npanxx"),
    "date_dim": ("date_id", "year_val", "day_of_year"),
}

TableReader = Callable[[str], DataFrame]


class DimensionError(RuntimeError):
    """Raised when a dimension is unreadable or incomplete, since continuing would assign all traffic to ID 0."""


def open_dimension(name: str, reader: TableReader) -> DataFrame:
    """Read a dimension table, raising ``DimensionError`` with its name if it is unreadable or lacks a key column."""
    try:
        dimension = reader(name)
    except (PySparkException, Py4JJavaError) as error:
        raise DimensionError(
            f"cannot read {name}: {str(error).splitlines()[0]}"
        ) from error
    missing_cols = [
        column
        for column in DIMENSION_KEYS[name]
        if column not in map(str.lower, dimension.columns)
    ]
    if missing_cols:
        raise DimensionError(f"{name} has no column {', '.join(missing_cols)}")
    return dimension


def parquet_tables(spark: SparkSession, warehouse_dir: str) -> TableReader:
    """Return a function that reads tables by name from a warehouse directory."""

    def read(name: str) -> DataFrame:
        path = f"{warehouse_dir}/{name}.parquet"
        if name in DIMENSION_KEYS:
            return open_dimension(name, lambda _: spark.read.parquet(path))
        return spark.read.schema(TRAFFIC_SCHEMAS[name]).parquet(path)

    return read


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read one table from a warehouse directory."""
    return parquet_tables(spark, warehouse_dir)(name)


def read_tables(
    spark: SparkSession, warehouse_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named tables from a warehouse directory, in the order given."""
    return [read_table(spark, warehouse_dir, name) for name in names]
