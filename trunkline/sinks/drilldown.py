"""Drill-down table of enriched call attempts with phone numbers, partitioned by local date."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from trunkline.deliveries import BatchIdentifier
from trunkline.folders import Folder
from trunkline.functions.fields import quote_sql_string
from trunkline.functions.times import LOCAL_ZONE, local_date
from trunkline.sources.warehouse import FACT_TYPES, FACT_VALUES

PHONE_COLUMNS = ("orig_number", "term_number")

_NUM_SALTS = 64

_LIVE_TYPES = {
    "message_id": "bigint",
    **FACT_TYPES,
    **{"connected": "boolean", "early_event": "boolean", "call_duration_cust": "float"},
    **dict.fromkeys(PHONE_COLUMNS, "string"),
    "call_date": "date",
}
_LIVE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _LIVE_TYPES.items())


def drilldown_rows(attempts: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Select the drill-down columns from enriched attempts of typed records, dated by call start time."""
    dated_df = attempts.withColumns(
        {"call_date": local_date("i_iam_t", zone), "call_ts": attempts["i_iam_t"]}
    )
    return dated_df.select("call_date", "cdr_seq", *FACT_VALUES, *PHONE_COLUMNS)


def write_drilldown(df: DataFrame, table: str, path: str) -> DataFrame:
    """Overwrite the date partitions present in ``df`` in the catalog table at ``path``, and return the table.

    Other partitions are unchanged. The salted rebalance spreads a skewed date across many tasks and
    bounds the number of files for sparse dates whose rows are scattered across the input tasks.
    """
    spark = df.sparkSession
    observation = Observation()
    table_exists = spark.catalog.tableExists(table)
    output_df = (
        df.withColumn(
            "salt", pmod(F.hash("cdr_seq", spark_partition_id()), lit(_NUM_SALTS))
        )
        .hint("rebalance", "call_date", "salt")
        .drop("salt")
    )
    if table_exists:
        output_df = output_df.observe(
            observation, expr("collect_set(array(string(call_date))) AS dates")
        )
    output_df.write.partitionBy("call_date").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
    if table_exists:
        _add_date_partitions(spark, table, (day for (day,) in observation.get["dates"]))
    else:
        _register_table(spark, table, df.schema.toNullable().toDDL(), path)
    return spark.table(table).select(*df.columns)


class LiveDrilldown:
    """An append-only Parquet catalog table partitioned by ``call_date``.

    Each batch is written in full to a staging directory, then its files are moved into their partitions.
    A retry after a crash reuses the staged batch and moves only the remaining files, so rows are never
    duplicated. New batches are visible to ``spark`` immediately; other sessions need ``REFRESH TABLE``.
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        self._spark = spark
        self._root = Folder(spark, root)
        self.table = table
        if not spark.catalog.tableExists(table):
            self._root.create()
            _register_table(spark, table, _LIVE_SCHEMA, root)
        location = (
            spark.sql(f"DESCRIBE EXTENDED {table}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        if location != self._root.qualified_path():
            raise FileExistsError(f"there is already a table {table} at {location}")

    def add(
        self, attempts: DataFrame, batch_id: BatchIdentifier, zone: str = LOCAL_ZONE
    ) -> None:
        """Append timestamped, enriched attempts with their ``message_id`` and optional fact ``id``."""
        staging = Folder(self._spark, f"{self._root.path}/_flushes")
        batch_name = f"{batch_id.writer}-{batch_id.sequence}"
        if not staging.has(batch_name):
            with_id_df = (
                attempts
                if "id" in attempts.columns
                else attempts.withColumn("id", lit(None))
            )
            dated_df = with_id_df.withColumn("call_date", local_date("call_ts", zone))
            output_df = dated_df.select(
                *(col(column).cast(dtype) for column, dtype in _LIVE_TYPES.items())
            )
            staging.publish_folder(
                batch_name, output_df.write.partitionBy("call_date").parquet
            )
        partitions = staging.names(batch_name)
        for partition in partitions:
            for file in staging.names(f"{batch_name}/{partition}"):
                self._root.move_in(
                    f"{staging.path}/{batch_name}/{partition}/{file}",
                    f"{partition}/{file}",
                )
        _add_date_partitions(
            self._spark,
            self.table,
            (partition.partition("=")[2] for partition in partitions),
        )

    def read(self) -> DataFrame:
        """Read the table by name through Spark SQL."""
        return self._spark.sql(f"SELECT * FROM {self.table}")


def _register_table(spark: SparkSession, table: str, schema: str, path: str) -> None:
    """Register an external table at ``path`` and recover its existing partitions."""
    location = quote_sql_string(Folder(spark, path).qualified_path())
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY (call_date) LOCATION {location}"
    )
    spark.catalog.recoverPartitions(table)


def _add_date_partitions(
    spark: SparkSession, table: str, dates: Iterable[str | None]
) -> None:
    """Register the given date partitions and refresh the table, without listing other partitions."""
    if partitions := " ".join(
        f"PARTITION (call_date = {quote_sql_string(day) if day else 'NULL'})"
        for day in dates
    ):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        spark.catalog.refreshTable(table)
