"""Make whole-file gzip WARC archives seekable and read their records through offset indexes.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start. The
normaliser decompresses it once, writes each record as a separate gzip member and indexes the member offsets.
This allows random access to records and parallel reads of a single archive.

Tasks stream files through ``pyarrow.fs``, so folders may be on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, nullif, regexp_extract

from trunkline.folders import Folder
from trunkline.workspace import materialize_to_parquet

RECORD_END = b"\r\n\r\n"
INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
_REPORT_SCHEMA = "source string, archive string, records bigint, error string"
_INDEXED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
# Size of the contiguous byte ranges assigned to tasks, and the flush threshold for output batches.
_RANGE_BYTES = 2 << 20
_TASK_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """The decompressed stream is not a sequence of complete WARC records."""


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite every ``*.gz`` under ``source`` into the new folder ``target`` and return a per-archive report.

    Each task streams one archive at a time in bounded memory, regardless of archive or record size.
    Record bytes and order are preserved, including duplicates. Files are moved to their final paths only
    when complete, with the index last, so task retries are idempotent.

    The report has ``source``, ``archive``, ``records`` and ``error``. For a corrupt archive, the records
    before the corruption are kept and ``error`` describes the failure. An empty input produces an empty
    archive. Multi-member gzip input is also supported.
    """
    if Folder(spark, target).names():
        raise FileExistsError(f"{target} is not empty")
    target = Folder(spark, target).qualified_path()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                archive, record_count, error = _normalise_archive(path, target, level)
                errors = pa.array([error], pa.string())
                yield pa.record_batch(
                    {
                        "source": [path],
                        "archive": [archive],
                        "records": [record_count],
                        "error": errors,
                    }
                )

    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    ).select("path")
    return materialize_to_parquet(
        files.mapInArrow(normalise_partition, _REPORT_SCHEMA), f"{target}/report"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: ``archive``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``url``."""
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", concat(lit(f"{Folder(spark, folder).qualified_path()}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the ``header`` text and binary ``block`` of each record in a full or filtered index.

    Rows are partitioned by archive and byte range, and only the requested gzip members are read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for record in _read_gzip_members(batch.to_pylist()):
                header, block = re.split(rb"\r?\n\r?\n", record, maxsplit=1)
                records.append(
                    {
                        "header": header.decode(errors="replace"),
                        "block": block.removesuffix(RECORD_END),
                    }
                )
                buffered_bytes += len(record)
                if buffered_bytes >= _RANGE_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    # Adaptive query execution would size partitions by the index, which is far smaller than the record data.
    num_partitions = (index.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES + 1
    range_id = expr(f"offset div {_RANGE_BYTES}")
    partitioned = index.select("archive", "offset", "length").repartition(
        num_partitions, "archive", range_id
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, "header string, block binary"
    )


def header_field(name: str) -> Column:
    """Extract a field's value from the ``header`` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _read_gzip_members(entries: list[dict]) -> Iterator[bytes]:
    for archive, archive_entries in groupby(
        entries, key=lambda entry: entry["archive"]
    ):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            for entry in archive_entries:
                yield zlib.decompress(
                    file.read_at(entry["length"], entry["offset"]), wbits=31
                )


def _normalise_archive(
    source: str, target: str, level: int
) -> tuple[str, int, str | None]:
    """Rewrite and index one archive; return the output name, record count and corruption error, if any."""
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    (source_fs, source_path), (target_fs, folder) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    record_count, error = 0, None
    with (
        source_fs.open_input_stream(source_path, compression=None) as compressed,
        gzip.open(compressed) as stream,
        target_fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as archive,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, buffer_size=_BUFFER_BYTES
        ) as index,
    ):
        try:
            while header := _read_header(stream):
                fields, offset = _parse_header(header), archive.tell()
                _write_gzip_member(
                    header, stream, int(fields["content-length"]), archive, level
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in _INDEXED_HEADERS.items()
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = f"after {record_count} records: {exc}"
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{folder}/{name}{suffix}")
    return name, record_count, error


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line; return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        is_blank = line in (b"\r\n", b"\n")
        if header or not is_blank:
            header += line
            if not header.startswith(b"WARC/") or len(header) >= _MAX_HEADER_BYTES:
                raise CorruptArchiveError("no WARC header where a record should begin")
            if is_blank:
                return bytes(header)
    if header:
        raise CorruptArchiveError("the archive ends within a header")
    return b""


def _parse_header(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no valid Content-Length")
    return fields


def _write_gzip_member(
    header: bytes, stream: BinaryIO, length: int, archive: pa.NativeFile, level: int
) -> None:
    """Write one record as a gzip member. A truncated record's member is still finalised, but never indexed."""
    compressor = zlib.compressobj(level, wbits=31)
    try:
        archive.write(compressor.compress(header))
        while length:
            chunk = stream.read(min(length, _BUFFER_BYTES))
            if not chunk:
                raise CorruptArchiveError("the archive ends within a record")
            archive.write(compressor.compress(chunk))
            length -= len(chunk)
        if stream.readline(len(RECORD_END)).strip(b"\r\n"):
            raise CorruptArchiveError(
                "a record does not end where its Content-Length says"
            )
        archive.write(compressor.compress(RECORD_END))
    finally:
        archive.write(compressor.flush())
