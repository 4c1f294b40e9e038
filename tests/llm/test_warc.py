"""Test WARC reading and writing. All archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
from pathlib import Path
from random import Random

import pytest

from tests.builders import make_df, to_sorted_tuples
from trunkline.llm.page_archive import (
    list_archived_pages,
    with_payloads,
    write_page_archives,
)
from trunkline.llm.warc import (
    _normalise_archive,
    header_field,
    normalise_archives,
    read_index,
    read_records,
)

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload int, sha1 int, original int"
)


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\ncontent-length: {len(block)}"
    return b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)


def digest(payload: str) -> str:
    return base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()


@pytest.fixture
def normalise(spark, tmp_path):
    def run(archives):
        for name, content in archives.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(content)
        report_df = normalise_archives(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        report_by_name = {
            row.source.partition("/in/")[2]: row for row in report_df.collect()
        }
        return report_by_name, read_index(spark, str(tmp_path / "out"))

    return run


@pytest.fixture
def round_trip(spark, tmp_path):
    def run(rows, **options):
        write_page_archives(
            make_df(spark, PAGES_SCHEMA, rows), str(tmp_path / "whole"), **options
        )
        report_df = normalise_archives(
            spark, str(tmp_path / "whole"), str(tmp_path / "seekable")
        )
        assert report_df.filter("error IS NOT NULL").isEmpty()
        return read_records(read_index(spark, str(tmp_path / "seekable")))

    return run


def test_each_record_is_written_as_an_independent_gzip_member(normalise):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n\r\n",
        Random(0).randbytes(5 << 20),
        b"same",
        b"same",
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    _, index_df = normalise({"100% [a].warc.gz": gzip.compress(b"".join(records), 1)})
    entries = index_df.orderBy("offset").collect()
    content = Path(entries[0].archive.removeprefix("file:")).read_bytes()
    assert [
        gzip.decompress(content[entry.offset : entry.offset + entry.length])
        for entry in entries
    ] == records
    assert gzip.decompress(content) == b"".join(records)
    assert sorted(row.block for row in read_records(index_df).collect()) == sorted(
        blocks
    )
    assert to_sorted_tuples(
        read_records(index_df.filter("record_id = '<urn:test:1>'")), "block"
    ) == [(blocks[1],)]


def test_reports_corruption_and_keeps_preceding_records(normalise):
    valid_record = make_warc_record(0, b"good")
    large_record = make_warc_record(1, Random(0).randbytes(300_000))
    report, index_df = normalise(
        {
            "cut.gz": gzip.compress(valid_record + large_record)[:-1000],
            "short.gz": gzip.compress(valid_record + large_record[:-1000]),
            "long.gz": gzip.compress(
                valid_record + valid_record.replace(b"length: 4", b"length: 2")
            ),
            "no-length.gz": gzip.compress(
                valid_record + valid_record.replace(b"length: 4", b"length: -4")
            ),
            "noise.gz": gzip.compress(valid_record + b"noise\r\n"),
            "plain.gz": valid_record,
            "empty.gz": gzip.compress(b""),
            "a/twin.gz": gzip.compress(valid_record) + gzip.compress(valid_record),
            "b/twin.gz": gzip.compress(valid_record),
        }
    )
    assert {name: (row.records, row.error is None) for name, row in report.items()} == {
        **dict.fromkeys(
            ["cut.gz", "short.gz", "long.gz", "no-length.gz", "noise.gz"], (1, False)
        ),
        **{
            "plain.gz": (0, False),
            "empty.gz": (0, True),
            "a/twin.gz": (2, True),
            "b/twin.gz": (1, True),
        },
    }
    assert to_sorted_tuples(read_records(index_df), "block") == [(b"good",)] * 8


def test_task_retry_is_idempotent_and_existing_output_is_rejected(normalise, tmp_path):
    report, _ = normalise({"one.gz": gzip.compress(make_warc_record(0, b"good"))})
    files_before = {file: file.read_bytes() for file in (tmp_path / "out").glob("*.*")}
    _normalise_archive(report["one.gz"].source, f"file:{tmp_path}/out", 6)
    assert {
        file: file.read_bytes() for file in (tmp_path / "out").glob("*.*")
    } == files_before
    with pytest.raises(FileExistsError):
        normalise({})


def test_round_trip_preserves_page_bytes(round_trip, writer):
    html_pages = ["", "\ufeffé😀\x00", "\r\n\r\nWARC/1.1\r\n\r\n", writer.text(20_000)]
    records_df = round_trip(
        [
            (page_id, "http://a.example/x\r\nPage-ID: 9", html)
            for page_id, html in enumerate(html_pages)
        ]
    )
    payloads_df = with_payloads(records_df).select(
        header_field("Page-ID"), header_field("WARC-Target-URI"), "payload"
    )
    escaped_url = "http://a.example/x%0D%0APage-ID: 9"
    assert to_sorted_tuples(payloads_df) == [
        (str(page_id), escaped_url, html.encode())
        for page_id, html in enumerate(html_pages)
    ]


def test_handles_edge_case_rows(round_trip):
    rows = [
        (None, None, "é"),
        (1, "", "é"),
        *[(5, "u", "é")] * 2,
        (2, None, None),
        (3, "u", ""),
        (None, "u", "x"),
    ]
    assert to_sorted_tuples(list_archived_pages(round_trip(rows))) == [
        (None, 1, digest("x"), "response", None),
        (None, 2, digest("é"), "revisit", 5),
        (1, 2, digest("é"), "revisit", 5),
        (2, 0, digest(""), "revisit", 3),
        (3, 0, digest(""), "response", None),
        *[(5, 2, digest("é"), "response", None)] * 2,
    ]


def test_payloads_below_min_shared_bytes_are_not_deduplicated(round_trip):
    records_df = round_trip(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        min_shared_bytes=3,
    )
    assert to_sorted_tuples(
        list_archived_pages(records_df), "page_id", "refers_to"
    ) == [(1, None), (2, None), (3, 4), (4, None)]


def test_empty_input_produces_no_records(round_trip):
    assert list_archived_pages(round_trip([])).isEmpty()
