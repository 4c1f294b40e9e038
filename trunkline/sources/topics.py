"""Topics of raw switch messages, backed by Kafka or a directory of Parquet files.

Both backends stream ``message_id``, ``topic_partition``, ``arrived_at`` and ``raw_line``. A query
starts from the earliest message on its first run and resumes from its checkpoint afterwards.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
)

from trunkline.deliveries import BatchIdentifier
from trunkline.folders import Folder, escape_glob_path
from trunkline.functions.times import as_utc
from trunkline.sources.replay import FILES_PER_BATCH, stream_folder
from trunkline.sources.warehouse import MESSAGE_SCHEMA

MESSAGES_PER_BATCH = 1_000_000

# Producer defaults: leader-only acknowledgement, one retry and Snappy compression.
_PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "1",
    "kafka.compression.type": "snappy",
}

_PARTITION_BITS = 16


class Topic(Protocol):
    """Backend-independent interface for reading and publishing messages."""

    def stream(self, spark: SparkSession, with_segment: bool = False) -> DataFrame:
        """Return the messages as a streaming DataFrame, optionally with a ``segment`` column.

        Within a partition and segment, a message is never read after one with a higher ID.
        """

    def read(self, spark: SparkSession, with_segment: bool = False) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""

    def publish(self, lines: DataFrame, batch_id: BatchIdentifier) -> None:
        """Publish one message per ``raw_line``."""

    def backlog(self, spark: SparkSession, reader_state: "ReaderState") -> int | None:
        """Return the consumer lag in messages, excluding the current batch, or None if not yet known."""


@dataclass(frozen=True)
class ReaderState:
    """A streaming job's total and current-batch message counts, and its latest progress report."""

    total: int = 0
    in_batch: int = 0
    progress: Mapping | None = None


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` (e.g. security settings)."""

    servers: str
    name: str
    group_id: str | None = None
    parallelism: int | None = None
    messages_per_batch: int = MESSAGES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.messages_per_batch,
            "groupIdPrefix": self.group_id,
            "minPartitions": self.parallelism,
            **self.options,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
            **self.options,
        }

    def stream(self, spark: SparkSession, with_segment: bool = False) -> DataFrame:
        return kafka_messages(
            spark.readStream.format("kafka").options(**self.reader_options()).load(),
            with_segment,
        )

    def read(self, spark: SparkSession, with_segment: bool = False) -> DataFrame:
        return kafka_messages(
            spark.read.format("kafka").options(**self.reader_options()).load(),
            with_segment,
        )

    def publish(self, lines: DataFrame, batch_id: BatchIdentifier) -> None:
        """Publish lines with at-least-once semantics: a batch retried after a crash is sent again."""
        lines.selectExpr("raw_line AS value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def backlog(self, spark: SparkSession, reader_state: ReaderState) -> int | None:
        """Estimate consumer lag from the previous batch's offsets; messages published since are not counted."""
        source = reader_state.progress["sources"][0] if reader_state.progress else {}
        latest = source.get("latestOffset")
        consumed = source.get("endOffset")
        if not (latest and consumed):
            return None
        lag = sum(
            offset - consumed[self.name].get(partition, 0)
            for partition, offset in latest[self.name].items()
        )
        return max(lag - reader_state.in_batch, 0)


def kafka_messages(records: DataFrame, with_segment: bool = False) -> DataFrame:
    """Convert Kafka records to messages, with IDs derived from offset and partition and one segment per partition.

    The record timestamp is used as the arrival time, so the topic should use ``LogAppendTime``.
    """
    return records.select(
        expr(f"shiftleft(`offset`, {_PARTITION_BITS}) + `partition` AS message_id"),
        col("partition").alias("topic_partition"),
        as_utc("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("raw_line"),
        *([lit("").alias("segment")] if with_segment else []),
    )


@dataclass
class _MessageStats:
    files: set[str] = field(default_factory=set)
    messages: int = 0


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files under ``path``, for reloads and deployments without a broker."""

    path: str
    files_per_batch: int = FILES_PER_BATCH
    _counted: _MessageStats = field(
        default_factory=_MessageStats, init=False, repr=False, compare=False
    )

    def stream(self, spark: SparkSession, with_segment: bool = False) -> DataFrame:
        return _with_file_segments(
            stream_folder(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch),
            with_segment,
        )

    def read(self, spark: SparkSession, with_segment: bool = False) -> DataFrame:
        return _with_file_segments(
            spark.read.schema(MESSAGE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            ),
            with_segment,
        )

    def publish(self, lines: DataFrame, batch_id: BatchIdentifier) -> None:
        """Publish a batch as one subfolder, atomically and idempotently. Message IDs increase but may have gaps.

        This must be the only writer to the topic directory.
        """
        spark = lines.sparkSession
        suffix = f"-{batch_id.writer}-{batch_id.sequence}"
        folder = Folder(spark, self.path)
        published_batches = folder.names()
        if any(name.endswith(suffix) for name in published_batches):
            return
        first_id = (
            self._first_id_after(spark, published_batches[-1])
            if published_batches
            else 0
        )
        messages = lines.select(
            (monotonically_increasing_id() + first_id).alias("message_id"),
            spark_partition_id().alias("topic_partition"),
            as_utc(current_timestamp()).alias("arrived_at"),
            "raw_line",
        )
        folder.publish_folder(f"{first_id:019d}{suffix}", messages.write.parquet)

    def size(self, spark: SparkSession) -> int:
        """Return the total number of published messages, scanning only files added since the last call."""
        if new_files := set(self.read(spark).inputFiles()) - self._counted.files:
            paths = (escape_glob_path(unquote(file)) for file in new_files)
            self._counted.messages += (
                spark.read.schema(MESSAGE_SCHEMA).parquet(*paths).count()
            )
            self._counted.files |= new_files
        return self._counted.messages

    def backlog(self, spark: SparkSession, reader_state: ReaderState) -> int:
        return max(self.size(spark) - reader_state.total, 0)

    def _first_id_after(self, spark: SparkSession, subfolder: str) -> int:
        max_id = (
            FolderTopic(f"{self.path}/{subfolder}")
            .read(spark)
            .agg(F.max("message_id"))
            .first()[0]
        )
        return (int(subfolder.partition("-")[0]) if max_id is None else max_id) + 1


def _with_file_segments(messages: DataFrame, with_segment: bool) -> DataFrame:
    """Optionally add the file path as ``segment``. Files are read whole, so each is a segment regardless of IDs."""
    file_path = regexp_replace("_metadata.file_path", ":/+", ":/")
    return messages.withColumn("segment", file_path) if with_segment else messages
