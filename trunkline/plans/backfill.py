"""Backfill the fact table from a folder of record files in a single batch."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trunkline.deliveries import BatchIdentifier
from trunkline.folders import Folder, escape_glob_path
from trunkline.operators.calls import (
    calls_from_lines,
    parse_calls_without_start,
    with_call_timestamp,
)
from trunkline.operators.lookups import Lookups
from trunkline.plans.enrichment import enrich, fact_rows
from trunkline.sinks.fact_table import FactTable, add_facts
from trunkline.sources.delimited import read_lines
from trunkline.sources.layout import SWITCH_RECORD, RecordLayout
from trunkline.sources.warehouse import FACT_COLUMNS


def backfill_folder(
    table: FactTable,
    input_folder: str,
    lookups: Lookups,
    reject_folder: str,
    layout: RecordLayout = SWITCH_RECORD,
) -> DataFrame:
    """Load the files in ``input_folder`` that have not been loaded yet and return the inserted rows.

    Files have no arrival time, so each call's start time is used as its timestamp. Raw lines of calls
    without a start time are written to a subfolder of ``reject_folder``, where they can be repaired
    and reloaded. Both outputs come from a single scan of the files.

    Each run stores a manifest of its files with the table, which takes effect only once the run's rows
    are committed. The job is therefore safe to rerun after a failure or when new files arrive.
    """
    spark = table.spark
    manifests = Folder(spark, f"{table.root}/backfills")
    committed_runs = [
        name for name in manifests.names() if table.holds(BatchIdentifier(name, 0))
    ]
    lines = read_lines(spark, input_folder)
    pending_files = input_files = sorted(unquote(path) for path in lines.inputFiles())
    if committed_runs:
        loaded_files = read_lines(
            spark, [f"{manifests.path}/{name}" for name in committed_runs]
        )
        new_files = spark.createDataFrame(input_files, "string").subtract(loaded_files)
        pending_files = sorted(path for (path,) in new_files.collect())
    if not pending_files:
        return table.read(partitions=[]).select(*FACT_COLUMNS)
    if pending_files != input_files:
        lines = read_lines(spark, [escape_glob_path(path) for path in pending_files])
    manifest = "\n".join(pending_files)
    run_id = f"files-{hashlib.sha256(manifest.encode()).hexdigest()[:16]}"
    if run_id not in manifests.names():
        manifests.publish_text(run_id, manifest)

    def write_rejects(attempts: DataFrame) -> None:
        rejects = Folder(spark, reject_folder)
        if run_id not in rejects.names():
            rejected_calls = parse_calls_without_start(
                attempts.filter("route = 1").select("raw_line"), layout
            )
            rejects.publish_folder(run_id, rejected_calls.select("raw_line").write.text)

    calls = with_call_timestamp(calls_from_lines(lines, layout), "i_iam_t")
    # Keep the raw line only for calls that will be rejected.
    calls = calls.withColumn("raw_line", expr("IF(call_ts IS NULL, raw_line, NULL)"))
    add_facts(
        table,
        fact_rows(enrich(calls, lookups), "raw_line"),
        BatchIdentifier(run_id, 0),
        set_aside=write_rejects,
    )
    return table.read_last_write(run_id).select(*FACT_COLUMNS)
