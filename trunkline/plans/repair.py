"""Add missing trunks and release causes to the dimensions and re-key the fact rows that defaulted to id 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
)

from trunkline.folders import Folder
from trunkline.operators.calls import attempts_from_calls, calls_from_lines
from trunkline.operators.geography import UNMATCHED_ID
from trunkline.operators.lookups import (
    ENRICHMENT_DIMENSIONS,
    Lookups,
    with_customer_ids,
    with_vendor_ids,
)
from trunkline.operators.numbering import SMALLEST_ID, with_descending_ids
from trunkline.sinks.fact_table import FactTable
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.sources.warehouse import DIMENSION_KEYS, TableReader, parquet_tables
from trunkline.workspace import materialize

# Maps each fact id column to the natural key column and dimension used to look it up.
_LOOKUP_BY_ID_COLUMN = {
    "cust_id": ("i_tg_id", "customer_dim"),
    "vend_id": ("e_tg_id", "vendor_dim"),
    "cust_rel_id": ("i_rel_cause", "release_code_dim"),
    "vend_rel_id": ("e_rel_cause", "release_code_dim"),
}
_NATURAL_KEYS = [key for key, _ in _LOOKUP_BY_ID_COLUMN.values()]
_ATTEMPT_KEY = ["message_id", "route"]


def repair_unmatched(
    table: FactTable,
    messages: DataFrame,
    dimensions_dir: str,
    versions_dir: str,
    layout: RecordLayout = SWITCH_RECORD,
) -> DataFrame:
    """Repair unmatched fact rows loaded from ``messages`` and return the updated rows with their natural keys.

    Each missing natural key other than 0 gets a placeholder dimension row (an inferred member). The extended
    dimensions are published atomically as a new numbered warehouse folder under ``versions_dir`` for later
    loads to use. Each run starts from the latest version, falling back to ``dimensions_dir``, so reruns are
    idempotent and never assign a second id to a key.
    """
    spark = table.spark
    versions = Folder(table.spark, versions_dir)
    unmatched = table.loaded_rows().filter(
        array_contains(array(*_LOOKUP_BY_ID_COLUMN), UNMATCHED_ID)
    )
    attempts = attempts_from_calls(calls_from_lines(messages, layout)).select(
        *_ATTEMPT_KEY, *_NATURAL_KEYS
    )
    unmatched_with_keys = materialize(attempts.join(unmatched, _ATTEMPT_KEY))

    def get_latest_dimensions() -> TableReader:
        version_names = versions.names()
        return parquet_tables(
            spark,
            f"{versions_dir}/{version_names[-1]}" if version_names else dimensions_dir,
        )

    _publish_extended_dimensions(unmatched_with_keys, get_latest_dimensions(), versions)
    updates = materialize(
        _build_repair_writes(
            unmatched_with_keys, Lookups.from_dimensions(get_latest_dimensions())
        )
    )
    if not updates.isEmpty():
        table.upsert(updates)
    columns = (
        name
        for id_col, (key, _) in _LOOKUP_BY_ID_COLUMN.items()
        for name in (key, id_col)
    )
    return (
        table.rows_around(updates)
        .join(updates.select("id", *_NATURAL_KEYS), "id")
        .select(*_ATTEMPT_KEY, *columns)
    )


def _publish_extended_dimensions(
    unmatched: DataFrame, read_table: TableReader, versions: Folder
) -> None:
    tables = {name: read_table(name) for name in ENRICHMENT_DIMENSIONS}
    num_added = 0
    for name in {dimension for _, dimension in _LOOKUP_BY_ID_COLUMN.values()}:
        id_col, key_col = DIMENSION_KEYS[name]
        keys = explode(
            array(
                *(
                    key
                    for key, dimension in _LOOKUP_BY_ID_COLUMN.values()
                    if dimension == name
                )
            )
        )
        missing = (
            unmatched.select(keys.alias(key_col))
            .filter(col(key_col) != 0)
            .subtract(tables[name].select(key_col))
        )
        max_id = max(tables[name].agg(F.max(id_col)).first()[0] or 0, 0)
        numbered = with_descending_ids(
            missing, first_id=-max_id - 1, order_by=[key_col]
        )
        new_rows = numbered.rows.select(key_col, (-col("id")).alias(id_col))
        tables[name] = tables[name].unionByName(new_rows, allowMissingColumns=True)
        num_added += numbered.size

    def write_dimensions(folder: str) -> None:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")

    if num_added:
        versions.publish_folder(
            f"{max(map(int, versions.names()), default=0) + 1:06d}", write_dimensions
        )


def _build_repair_writes(unmatched: DataFrame, lookups: Lookups) -> DataFrame:
    """Build upserts for rows where a previously unmatched id (0) now has a match.

    Each upsert gets the next ``write_seq``, so it supersedes only the row's current version.
    """
    with_old_ids = unmatched.withColumn("stored", struct(*_LOOKUP_BY_ID_COLUMN))
    resolved = with_vendor_ids(
        with_customer_ids(with_old_ids, lookups.customers, lookups.releases),
        lookups.vendors,
        lookups.releases,
    )
    merged = resolved.withColumns(
        {
            name: expr(f"IF(stored.{name} = {UNMATCHED_ID}, {name}, stored.{name})")
            for name in _LOOKUP_BY_ID_COLUMN
        }
    )
    next_write_seq = coalesce(col("write_seq") + 1, lit(SMALLEST_ID))
    return merged.filter(struct(*_LOOKUP_BY_ID_COLUMN) != col("stored")).withColumn(
        "write_seq", next_write_seq
    )
