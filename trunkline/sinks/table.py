"""Versioned Parquet tables with atomic, idempotent writes.

Spark's built-in overwrite deletes a partition before moving in its replacement, and cannot detect
whether a batch was written before a crash. Here, each write goes to a new directory under ``data`` and
becomes visible once a versioned file under ``commits`` references it. Files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from trunkline.deliveries import BatchIdentifier
from trunkline.folders import Folder

_PARTITION_COLUMN = "part"
_APPENDS_PER_MERGE = 32
_SMALL_FOLDER_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class TableLayout:
    """A table's DDL schema and SQL partition expression."""

    schema: str
    partition: str


@dataclass(frozen=True)
class _Commit:
    """Commit metadata: each partition's folders, and each writer's latest sequence number and output folders."""

    folders: Mapping[str, list[str]] = field(default_factory=dict)
    sequences: Mapping[str, int] = field(default_factory=dict)
    last_writes: Mapping[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A snapshot of a table, taken when it is opened and advanced only by this instance's writes.

    Concurrent writers are not supported. If another job has committed since the snapshot, a write
    raises ``FileExistsError`` and has no effect.
    """

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self._commits = Folder(spark, f"{self.root}/commits")
        self.version, self._commit = _read_latest_commit(self._commits)

    def holds(self, batch_id: BatchIdentifier | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id is not None and batch_id.sequence <= self._commit.sequences.get(
            batch_id.writer, -1
        )

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return list(self._commit.folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, whether or not they exist in the table."""
        return df.selectExpr(f"collect_set(string({self.layout.partition}))").first()[0]

    def folders_with(
        self, files: Collection[str], partitions: Collection[str]
    ) -> list[str]:
        """Return the folders in ``partitions`` that contain any of ``files`` (paths as reported by Spark).

        Pass these to ``read`` or ``write`` in place of partitions to read or replace only those folders.
        """
        parents = {"/".join(unquote(file).split("/")[-4:-1]) for file in files}
        return [folder for folder in self._folders(partitions) if folder in parents]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or prune the scan to the given partitions."""
        return self._scan(
            self._folders(self.partitions() if partitions is None else partitions)
        )

    def read_last_write(self, writer: str) -> DataFrame:
        """Read the writer's most recently committed batch."""
        return self._scan(self._commit.last_writes.get(writer, []))

    def write(
        self,
        df: DataFrame,
        batch_id: BatchIdentifier | None = None,
        replacing: Collection[str] = (),
        rebalance: bool = True,
        keeping: DataFrame | None = None,
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and append ``df``.

        Columns are matched by name, and missing columns are filled with null. Already committed
        batches are skipped. ``rebalance`` shuffles the rows into evenly sized files; disable it if
        each task's rows already span few partitions. ``keeping`` contains rows to retain from the
        dropped partitions. They are rebalanced and written to separate folders, so that replacing
        them later does not rewrite ``df``.
        """
        if self.holds(batch_id):
            return
        rewritten_folders = (
            None if keeping is None else self._write_files(keeping, rebalance=True)
        )
        new_folders = self._write_files(df, rebalance)
        self._publish(
            new_folders, self._folders(replacing), batch_id, rewritten_folders
        )
        for partition in new_folders:
            if len(self._commit.folders[partition]) % _APPENDS_PER_MERGE == 0:
                self._merge_small_folders(partition)

    def _merge_small_folders(self, partition: str) -> None:
        """Compact the small files left by frequent appends, without rewriting large folders."""
        root = Folder(self.spark, self.root)
        small_folders = [
            path
            for path in self._commit.folders[partition]
            if root.size(path) < _SMALL_FOLDER_BYTES
        ]
        if len(small_folders) > 1:
            self._publish(
                self._write_files(self._scan(small_folders), rebalance=True),
                small_folders,
                None,
            )

    def _folders(self, partitions: Collection[str]) -> list[str]:
        folders_by_path = {
            path: [path] for paths in self._commit.folders.values() for path in paths
        }
        folder_lookup = {**folders_by_path, **self._commit.folders}
        return [folder for name in partitions for folder in folder_lookup.get(name, [])]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.layout.schema).limit(0)
        return self.spark.read.schema(self.layout.schema).parquet(
            *(f"{self.root}/{name}" for name in folders)
        )

    def _write_files(self, df: DataFrame, rebalance: bool) -> dict[str, str]:
        """Write uncommitted data files and return a mapping of partition value to folder."""
        target = f"data/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        conformed_df = df.to(StructType.fromDDL(self.layout.schema))
        output_df = conformed_df.withColumn(
            _PARTITION_COLUMN, expr(self.layout.partition)
        )
        if rebalance:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{target}")
        partition_folders = Folder(self.spark, f"{self.root}/{target}").names()
        return {
            unquote(name.partition("=")[2]): f"{target}/{name}"
            for name in partition_folders
        }

    def _publish(
        self,
        new_folders: Mapping[str, str],
        removed_folders: Collection[str],
        batch_id: BatchIdentifier | None,
        rewritten_folders: Mapping[str, str] | None = None,
    ) -> None:
        removed = set(removed_folders)
        retained = {
            name: [path for path in paths if path not in removed]
            for name, paths in self._commit.folders.items()
        }
        folders = {name: paths for name, paths in retained.items() if paths}
        for name, folder in (*(rewritten_folders or {}).items(), *new_folders.items()):
            folders.setdefault(name, []).append(folder)
        sequences = dict(self._commit.sequences)
        last_writes = dict(self._commit.last_writes)
        if batch_id:
            sequences[batch_id.writer], last_writes[batch_id.writer] = (
                batch_id.sequence,
                list(new_folders.values()),
            )
        commit = _Commit(folders, sequences, last_writes)
        if _latest_version(self._commits) != self.version:
            raise FileExistsError(
                f"another job has written to {self.root} in the meantime"
            )
        self._commits.publish_text(
            _commit_name(self.version + 1), json.dumps(asdict(commit))
        )
        self.version, self._commit = self.version + 1, commit


def _commit_name(version: int) -> str:
    """Return a commit's relative path, bucketed 100 per folder so finding the latest needs no full listing."""
    return f"v{version // 10_000:06d}/{version // 100 % 100:02d}/{version:010d}.json"


def _iter_commit_names(commits: Folder, under: str = "") -> Iterator[str]:
    """Yield commit paths from newest to oldest, listing folders lazily."""
    for name in reversed(commits.names(under)):
        yield from (
            [under + name]
            if name.endswith(".json")
            else _iter_commit_names(commits, f"{under}{name}/")
        )


def _parse_version(name: str) -> int:
    return int(name.rpartition("/")[2].removesuffix(".json"))


def _latest_version(commits: Folder) -> int:
    """Return the latest committed version, or 0 if the table has no commits."""
    return next(map(_parse_version, _iter_commit_names(commits)), 0)


def _read_latest_commit(commits: Folder) -> tuple[int, _Commit]:
    name = next(_iter_commit_names(commits), None)
    return (
        (_parse_version(name), _Commit(**json.loads(commits.read_text(name))))
        if name
        else (0, _Commit())
    )


def list_superseded_paths(spark: SparkSession, root: str) -> list[str]:
    """List old commits and data folders unreferenced by the current version, for a retention job to expire.

    In-progress writes are excluded.
    """
    commits = Folder(spark, f"{root}/commits")
    data = Folder(spark, f"{root}/data")
    version, commit = _read_latest_commit(commits)
    referenced_paths = {
        path
        for paths in (*commit.folders.values(), *commit.last_writes.values())
        for path in paths
    }
    old_commits = [
        f"commits/{name}"
        for name in _iter_commit_names(commits)
        if _parse_version(name) < version
    ]
    finished_writes = [
        write for write in data.names() if int(write.partition("-")[0]) <= version
    ]
    data_paths = [
        f"data/{write}/{partition}"
        for write in finished_writes
        for partition in data.names(write)
    ]
    return [
        f"{root}/{path}"
        for path in (*old_commits, *data_paths)
        if path not in referenced_paths
    ]
