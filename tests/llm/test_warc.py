"""Tests for WARC binary layout, round trips and revisit records, using synthetic pages."""

from __future__ import annotations

import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from objectframe.llm import jobs
from objectframe.llm.warc import WarcArchive, resolve_revisits, write_archive
from tests.llm.support import random_text, read_rows, sha256, with_conflicting_columns
from tests.support import assert_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archived(spark, export, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    return archive_dir, jobs.warc_round_trip(spark, export, str(archive_dir))


def test_job_round_trips_sample_corpus(export, archived):
    pages = read_rows(export, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), sha256(html), "response", None)
        for page_id, html in pages
    ]
    assert_rows(archived[1], expected)


def test_each_record_is_a_zstd_frame_compressed_with_header_dictionary(spark, archived):
    archive_dir = archived[0]
    size_with_dict = 0
    size_without_dict = 0
    for entry in WarcArchive(spark, str(archive_dir)).index.collect():
        data = (archive_dir / "data" / entry.file).read_bytes()
        magic, dict_size = struct.unpack("<II", data[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + dict_size])
        )
        compressed = data[entry.offset : entry.offset + entry.length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            compressed, allow_extra_data=False
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert body.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
        size_with_dict += len(compressed)
        size_without_dict += len(zstandard.compress(record, 6))
    assert size_with_dict < 0.8 * size_without_dict


def test_single_records_are_fetched_through_the_index(spark, export, archived):
    archive = WarcArchive(spark, str(archived[0]))
    fetched_df = archive.fetch(archive.index.where("page_id IN (3, 77)"))
    pages = dict(read_rows(export, "pages", "page_id", "html"))
    assert_rows(
        fetched_df.select("page_id", "payload"),
        [(n, pages[n].encode()) for n in (3, 77)],
    )


def test_handles_edge_case_pages_and_revisit_records(frame, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "s" * 99
    long_text = random_text(1, 200_000)
    injection = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0"
    pages = [
        (None, "http://a/0", at_threshold),
        (5, "http://a/5", at_threshold),
        (2, "http://a/2", at_threshold),
        (2, "http://a/2", at_threshold),
        (6, None, below_threshold),
        (7, "", below_threshold),
        (8, "http://a/ é\r\nWARC-Type: x", injection),
        (9, "http://a/9", None),
        (9, "http://a/9", ""),
        (-1, "http://a/long", long_text),
    ]
    pages_df = with_conflicting_columns(frame(PAGE_SCHEMA, *pages))
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    archive = write_archive(
        pages_df, str(tmp_path), captured_at=captured_at, file_bytes=1
    )
    resolved_df = resolve_revisits(archive.records(), "payload")
    assert_rows(
        resolved_df.selectExpr(
            "page_id", "url", "string(payload)", "record_type", "refers_to"
        ),
        [
            (None, "http://a/0", at_threshold, "revisit", 2),
            (5, "http://a/5", at_threshold, "revisit", 2),
            (2, "http://a/2", at_threshold, "response", None),
            (2, "http://a/2", at_threshold, "revisit", 2),
            (6, "about:blank", below_threshold, "response", None),
            (7, "about:blank", below_threshold, "response", None),
            (8, "http://a/%20%C3%A9%0D%0AWARC-Type:%20x", injection, "response", None),
            *[(9, "http://a/9", "", "response", None)] * 2,
            (-1, "http://a/long", long_text, "response", None),
        ],
    )
    assert len(list((tmp_path / "data").iterdir())) == len(pages)


def test_ignores_orphaned_files_and_raises_on_truncated_file(frame, tmp_path):
    archive = write_archive(frame(PAGE_SCHEMA, (1, "http://a/", "<p>x")), str(tmp_path))
    (entry,) = archive.index.collect()
    warc_path = Path(tmp_path, "data", entry.file)
    # Both files are corrupted on purpose.
    warc_path.with_name("000000-lost.warc.zst").write_bytes(warc_path.read_bytes()[:-9])
    assert rows(archive.records().select("payload")) == [(b"<p>x",)]
    warc_path.write_bytes(warc_path.read_bytes()[: entry.offset])
    with pytest.raises(PythonException, match="0 of its 1 records"):
        archive.records().collect()


def test_handles_empty_input(frame, tmp_path):
    assert (
        rows(
            resolve_revisits(write_archive(frame(PAGE_SCHEMA), str(tmp_path)).records())
        )
        == []
    )
