"""DataFrame utilities shared by the corpus operators."""

import functools
import itertools
import json
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from trunkline.llm.words import iter_chunk_slices
from trunkline.workspace import new_job_folder, materialize_to_parquet

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_setting_lock = threading.Lock()


def to_valid_utf8(col_name: str) -> Column:
    """Convert a column to valid UTF-8 strings, as required by Arrow."""
    return make_valid_utf8(col(col_name).cast("string"))


def text_hash(text: Column) -> Column:
    """Hash the text to distinguish rows that share an id. Returns null for null input.

    The hash is nullable, so its type survives a write and read, and joins on it need no cast or extra shuffle.
    """
    return when(text.isNotNull(), xxhash64(text))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` into every filter and expression that references it."""
    return explode(array(value))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a limit.

    At Spark's default size, an executor's native allocator retains hundreds of megabytes of buffers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3900k")


def with_text_metrics(
    df: DataFrame,
    text_col: str,
    types: Mapping[str, str],
    metrics_fn: Callable[[pa.Array], Mapping[str, ArrayLike]],
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes for each chunk of texts. Only the text column leaves the JVM."""
    limit_arrow_batch_size(df.sparkSession)
    names = list(types)

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in types.items()))
    def measure_batch(texts: pa.Array) -> pa.Array:
        results = (metrics_fn(texts[chunk]) for chunk in iter_chunk_slices(texts))
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays([metrics[n] for n in names], names)
                for metrics in results
            ]
        )

    return with_struct_fields(df, measure_batch(to_valid_utf8(text_col)), names)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, prevent_inlining(struct))
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def filter_documents(
    docs: DataFrame,
    annotate: Callable[[DataFrame], DataFrame],
    predicate: Column,
    text_col: str = "text",
) -> DataFrame:
    """Filter rows by a ``predicate`` on the columns added by ``annotate``, returning only the original columns.

    ``annotate`` receives the text as ``text``. The input columns get temporary names so it cannot overwrite them.
    """
    temp_cols = [temp_column_name() for _ in docs.columns]
    renamed = docs.select("*", col(text_col).alias(temp_column_name())).toDF(
        *temp_cols, "text"
    )
    return annotate(renamed).filter(predicate).select(temp_cols).toDF(*docs.columns)


def hash_sample_predicate(key: str, fraction: float | Column) -> Column:
    """Return a predicate that samples about ``fraction`` of the keys by hash, independent of partitioning."""
    return xxhash64(key) / 2.0**64 + 0.5 <= fraction


def bounded_sample(
    df: DataFrame,
    size: int,
    key: str,
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sample up to ``size`` distinct rows, selecting those with the smallest key hashes.

    Rows are prefiltered before the ordered limit, which would otherwise take ``size`` rows from every task.
    ``reduce`` can replace wide columns of the prefiltered rows with narrow ones before the shuffle.
    """
    hash_col = temp_column_name()
    sampled = df.filter(
        hash_sample_predicate(key, (1.2 * size + 100) / max(df.count(), 1))
    )
    return (
        reduce(sampled.withColumn(hash_col, xxhash64(key)))
        .distinct()
        .orderBy(hash_col)
        .limit(size)
        .drop(hash_col)
    )


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    section: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per key, without sorting all rows of a key in a single task.

    ``section`` must be non-decreasing in ``order_by`` order. Each section is summed independently and then
    offset by the totals of the preceding sections.
    """
    df = df.withColumn("_section", section)
    section_keys = [*keys, "_section"]

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount).over(window) - amount

    totals = df.groupBy(*section_keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *section_keys, sum_preceding(col("_total"), keys, "_section").alias("_shift")
    )
    summed = df.withColumn(
        output_col, sum_preceding(value, section_keys, *order_by)
    ).join(offsets, section_keys)
    return summed.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_section", "_shift"
    )


class Shared[Value]:
    """Broadcast variable for a bounded-size value, using cloudpickle so workers need not import its class."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @functools.cached_property
    def value(self) -> Value:
        return cloudpickle.loads(self._broadcast.value)


class ScratchStorage:
    """Intermediate tables for one run, written to shared storage so they survive executor loss."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_job_folder(spark, job)
        self._numbers = itertools.count()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage and providing size statistics."""
        return materialize_to_parquet(df, self._path(name))

    def keep_wide(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``keep``, but for rows of up to several megabytes, using row groups small enough to decode at once.

        Shuffle files are cleaned up as soon as the write finishes rather than at a later garbage collection.
        """
        path, conf = self._path(name), self._spark.conf
        write_options = {
            "parquet.block.size": 8 << 20,
            "parquet.page.size.row.check.min": 1,
        }
        with _cleanup_setting_lock:
            previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
            conf.set(_SHUFFLE_CLEANUP_KEY, True)
            try:
                df.write.options(**write_options).parquet(path, compression="zstd")
            finally:
                conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{next(self._numbers)}-{name}"
