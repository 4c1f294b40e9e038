"""Raw archive that stores every message unmodified, so any load can be replayed.

The stream writes one partition per date through Spark's file sink. Compaction does not modify those files or
the sink's metadata log, so it can run alongside the stream. It atomically adds a numbered directory under the
partition's ``_merged`` directory, containing the compacted files and a manifest of the files they replace.
"""

import json
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import partial
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trunkline.folders import Folder, escape_glob_path
from trunkline.sources.warehouse import MESSAGE_SCHEMA
from trunkline.streaming.batches import Schedule

TARGET_FILE_BYTES = 128 * 1024 * 1024

_SCHEMA = f"{MESSAGE_SCHEMA}, ingest_date date"
_COMPACTED_DIR = "_merged"
_REPLACED_MANIFEST = "_replaced.json"


class DatePartitionFiles(NamedTuple):
    """A date partition's live files and the files replaced by compaction, as paths relative to ``folder``."""

    folder: Folder
    live: list[str]
    replaced: list[str]
    merges: int


def start_archive(messages: DataFrame, root: str, schedule: Schedule) -> StreamingQuery:
    """Write raw messages exactly once, partitioned by ``ingest_date``."""
    dated_messages = messages.withColumn("ingest_date", col("arrived_at").cast("date"))
    return schedule.apply(
        dated_messages.writeStream.format("parquet").partitionBy("ingest_date")
    ).start(root)


def read_archive(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """Read archived messages, pruning to one partition if ``day`` is given. Replaced files are never opened."""
    folder = Folder(spark, root)
    archive = _read_stream_output(spark, root)
    days = (
        [name.partition("=")[2] for name in folder.names()]
        if day is None
        else [day.isoformat()]
    )
    if compacted_days := [
        iso_date
        for iso_date in days
        if folder.names(f"ingest_date={iso_date}/{_COMPACTED_DIR}")
    ]:
        partitions = list_files_by_date(spark, root, compacted_days).values()
        paths = (
            escape_glob_path(f"{files.folder.path}/{name}")
            for files in partitions
            for name in files.live
        )
        compacted = spark.read.schema(_SCHEMA).option("basePath", root).parquet(*paths)
        is_compacted = col("ingest_date").cast("string").isin(compacted_days)
        archive = archive.filter(~is_compacted.eqNullSafe(True)).union(compacted)
    return archive if day is None else archive.filter(col("ingest_date") == day)


def list_files_by_date(
    spark: SparkSession, root: str, days: Iterable[str] | None = None
) -> dict[str, DatePartitionFiles]:
    """List files for the given ISO dates (default: all), excluding uncommitted batch or compaction output."""
    stream_files = defaultdict(set)
    for file in _read_stream_output(spark, root).inputFiles():
        partition, name = map(unquote, file.split("/")[-2:])
        stream_files[partition.partition("=")[2]].add(name)
    selected_days = sorted(stream_files if days is None else days)
    return {
        day: _resolve_compacted_files(
            Folder(spark, f"{root.rstrip('/')}/ingest_date={day}"), stream_files[day]
        )
        for day in selected_days
    }


def compact_archive(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact small files to about ``target_bytes`` in every partition but the latest, without a shuffle.

    Returns the ISO dates that were rewritten. A partition is compacted only if the stream has added small
    files since its last compaction. Files of at least half the target size are skipped unless the whole
    partition fits in one file. The job is safe to interrupt or rerun. If two jobs compact a partition
    concurrently, the second raises ``FileExistsError`` and has no effect. No files are deleted; see
    ``list_replaced_files``.
    """
    if target_bytes < 1:
        raise ValueError(f"the target file size must be positive, not {target_bytes}")
    compacted_days = []
    for day, files in list(list_files_by_date(spark, root).items())[:-1]:
        if not _has_stream_files(files.live):
            continue
        sizes = {name: files.folder.size(name) for name in files.live}
        size_threshold = (
            target_bytes if sum(sizes.values()) < target_bytes else target_bytes / 2
        )
        small_files = [name for name, size in sizes.items() if size < size_threshold]
        n_files = ceil(sum(sizes[name] for name in small_files) / target_bytes)
        if n_files < len(small_files) and _has_stream_files(small_files):
            write = partial(_write_merged, spark, files.folder, small_files, n_files)
            files.folder.publish_folder(
                f"{_COMPACTED_DIR}/{files.merges + 1:06d}", write
            )
            compacted_days.append(day)
    return compacted_days


def list_replaced_files(spark: SparkSession, root: str) -> list[str]:
    """List files that were replaced by compaction but still exist, for a retention job to delete.

    Once any is deleted, the archive must be read with ``read_archive``, as the sink's log still references it.
    """
    partitions = list_files_by_date(spark, root).values()
    return [
        f"{files.folder.path}/{name}"
        for files in partitions
        for name in files.replaced
        if files.folder.has(name)
    ]


def _read_stream_output(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(root)


def _has_stream_files(names: Iterable[str]) -> bool:
    return any(not name.startswith(_COMPACTED_DIR) for name in names)


def _resolve_compacted_files(
    folder: Folder, stream_files: set[str]
) -> DatePartitionFiles:
    compaction_dirs = [
        f"{_COMPACTED_DIR}/{version}" for version in folder.names(_COMPACTED_DIR)
    ]
    compacted = {
        f"{subdir}/{name}"
        for subdir in compaction_dirs
        for name in folder.names(subdir)
    }
    replaced = {
        name
        for subdir in compaction_dirs
        for name in json.loads(folder.read_text(f"{subdir}/{_REPLACED_MANIFEST}"))
    }
    return DatePartitionFiles(
        folder,
        sorted((stream_files | compacted) - replaced),
        sorted(replaced),
        len(compaction_dirs),
    )


def _write_merged(
    spark: SparkSession, folder: Folder, names: list[str], n_files: int, target: str
) -> None:
    paths = (escape_glob_path(f"{folder.path}/{name}") for name in names)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
        *paths, recursiveFileLookup=True
    )
    messages.coalesce(n_files).write.parquet(target)
    Folder(spark, target).publish_text(_REPLACED_MANIFEST, json.dumps(names))
