"""File stream sources for replaying historical data through streaming jobs."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor
from pyspark.sql.types import StructType

from trunkline.folders import Folder
from trunkline.functions.times import epoch_micros

FILES_PER_BATCH = 1_000

# By default, a file stream silently skips files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files under ``path``."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_replay_files(df: DataFrame, path: str, num_batches: int) -> int:
    """Write several files per task and return the files per batch needed for about ``num_batches`` batches."""
    target_file_count = num_batches * max(1, df.rdd.getNumPartitions())
    df.write.option("maxRecordsPerFile", ceil(df.count() / target_file_count)).parquet(
        path
    )
    return ceil(len(Folder(df.sparkSession, path).names()) / num_batches)


class OrderedReplay:
    """Replays rows as a stream, in batches ordered by the integer expression ``batch_expr``.

    A file stream does not guarantee ordering among files discovered together, so each batch is staged
    outside the source directory until it is released.
    """

    def __init__(self, df: DataFrame, batch_expr: Column, path: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._waiting = Folder(self._spark, f"{path}/waiting")
        self._released = Folder(self._spark, f"{path}/released")
        df.withColumn("batch", batch_expr).write.partitionBy("batch").parquet(
            self._waiting.path
        )
        self._released.create()

    @classmethod
    def by_time(
        cls, df: DataFrame, time_col: str, num_batches: int, path: str
    ) -> "OrderedReplay":
        """Create a replay whose batches cover equal intervals of ``time_col``."""
        micros = epoch_micros(time_col)
        min_micros, max_micros = (
            bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first()
        )
        return cls(
            df,
            floor((micros - min_micros) / (max_micros - min_micros + 1) * num_batches),
            path,
        )

    @property
    def folder(self) -> str:
        """The stream's source directory, containing the released batches."""
        return self._released.path

    def stream(self) -> DataFrame:
        """Stream the released rows with no per-trigger file limit, so a batch never spans micro-batches."""
        return stream_folder(
            self._spark, self.folder, self._schema, files_per_batch=None
        )

    def waiting(self) -> list[int]:
        """Return the pending batch numbers in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self._waiting.names())

    def release(self, batch_number: int) -> None:
        """Move an entire staged batch into the stream's source directory."""
        self._released.move_in(
            f"{self._waiting.path}/batch={batch_number}", f"batch-{batch_number}"
        )
