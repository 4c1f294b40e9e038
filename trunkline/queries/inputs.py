"""Shared helpers that prepare inputs for the built-in queries from the warehouse folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.calls import calls_from_records
from trunkline.settings import Settings
from trunkline.sinks.fact_table import FactTable
from trunkline.sources.replay import write_replay_files
from trunkline.sources.warehouse import read_table
from trunkline.workspace import new_job_folder

REPLAY_BATCHES = 3


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the completed calls from ``call_records``, with defaults filled in."""
    return calls_from_records(read_table(spark, data_dir, "call_records"))


def table_name(folder: str) -> str:
    """Derive a catalog table name from the job folder's unique name."""
    return folder.rpartition("/")[2].replace("-", "_")


def prepare_sandbox_settings(
    spark: SparkSession, data_dir: str, job_name: str
) -> Settings:
    """Copy the fact table to a new job folder and return settings for loading the warehouse's messages into it."""
    folder = new_job_folder(spark, job_name)
    FactTable.create(read_table(spark, data_dir, "cdr_fact"), f"{folder}/facts")
    return Settings(
        state_folder=f"{folder}/state",
        topic_folder=f"{data_dir}/cdr_messages.parquet",
        dimension_folder=data_dir,
        fact_folder=f"{folder}/facts",
        archive_folder=f"{folder}/archive",
        drilldown_folder=f"{folder}/drilldown",
        drilldown_table=table_name(folder),
        dashboard_folder=f"{folder}/dashboard",
    )


def with_flush_count(
    spark: SparkSession, settings: Settings, num_batches: int = REPLAY_BATCHES
) -> Settings:
    """Write the topic's messages to replay files and return settings that read them in several micro-batches."""
    topic_folder = settings.state("replayed_topic")
    files_per_batch = write_replay_files(
        settings.topic().read(spark), topic_folder, num_batches
    )
    return replace(settings, topic_folder=topic_folder, files_per_batch=files_per_batch)
