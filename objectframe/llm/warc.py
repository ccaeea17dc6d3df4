"""Write and read archives of web pages as dictionary-compressed WARC files.

An archive is a folder with the WARC files in ``data/`` and a Parquet table ``index`` that stores
each record's file, offset and length. The index is written last and determines which files belong
to the archive.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from objectframe.llm.frames import AliasedFrame, bounded_sample, encode_utf8
from objectframe.llm.storage import TaskFolder, attempt_name
from objectframe.llm.warc_format import (
    Record,
    RecordReader,
    RecordWriter,
    build_http_headers,
    train_dictionary,
)
from objectframe.operators.joins import join_to_one
from objectframe.sources.files import Folder
from objectframe.sources.scratch import stage

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_SAMPLE_BYTES = 16 << 10
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "file": "string",
        "offset": "int64",
        "length": "int64",
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "record_id": "string",
        "refers_to_record": "string",
        "payload_digest": "string",
        "payload": "binary",
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 110 << 10,
    dictionary_records: int = 2000,
    level: int = 6,
    file_bytes: int = 1 << 30,
) -> WarcArchive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the rest get revisit records. Null ids sort last, and a duplicate row
    revisits its first occurrence. Null HTML becomes an empty payload. A missing URL is stored as
    ``about:blank``, and characters that are invalid in a URI are percent-encoded. Other columns
    are ignored. Empty input produces an empty index.

    The compression dictionary is trained on at most ``dictionary_records`` pages, using the first
    16 KiB of each payload. The writer rolls over to a new file after reaching ``file_bytes``.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_pages = _add_digest_and_key(pages)
    page_metadata = stage(
        keyed_pages.withColumn("size", F.length("payload")).drop("payload")
    )

    sample_keys = bounded_sample(
        page_metadata, F.col("key"), dictionary_records
    ).select("key")
    sample = keyed_pages.join(F.broadcast(sample_keys), "key", "left_semi")
    sample = sample.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
    sample = sample.distinct().toArrow().sort_by("key").to_pylist()
    records = [_build_page_record(page, 0, date).serialized() for page in sample]
    dictionary = train_dictionary(records, dictionary_bytes, level)

    # Shuffle the payloads only once, on a key that spreads out pages with identical payloads.
    writer = _PartitionWriter(
        _data_uri(spark, folder), dictionary, level, date, file_bytes
    )
    index = (
        keyed_pages.repartition("key")
        .join(
            stage(_find_revisit_targets(page_metadata, min_revisit_bytes)),
            "key",
            "left",
        )
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: writer.pages(batches), from_arrow_schema(_INDEX_SCHEMA)
        )
    )
    index.write.parquet(f"{folder}/index")
    return WarcArchive(spark, folder)


class WarcArchive:
    """Reader for the output of ``write_archive``. Reads fail on a payload digest mismatch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.index = spark.read.parquet(f"{folder}/index")
        self._uri = _data_uri(spark, folder)

    def records(self) -> DataFrame:
        """Scan all files and return every page's record. Revisits have a null ``payload``."""
        files = stage(self.index.groupBy("file").count())
        files = files.repartitionByRange(max(files.count(), 1), "file")
        return files.mapInArrow(
            partial(_scan_files, self._uri), from_arrow_schema(_RECORD_SCHEMA)
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Fetch the records for the given ``index`` rows, reading only their frames."""
        entries = entries.select("file", "offset", "length").sortWithinPartitions(
            "file", "offset"
        )
        return entries.mapInArrow(
            partial(_fetch_frames, self._uri), from_arrow_schema(_RECORD_SCHEMA)
        )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols`` and the page id (as ``refers_to``) from each revisit's response."""
    records = stage(records)
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    targets = responses.select(
        "record_id", F.struct("page_id", *inherited_cols).alias("response")
    )
    resolved = join_to_one(
        revisits, targets, "refers_to_record", "record_id", "left"
    ).withColumns(
        {"refers_to": F.col("response.page_id")}
        | {name: F.col("response")[name] for name in inherited_cols}
    )
    return resolved.drop("response").unionByName(responses, allowMissingColumns=True)


def _data_uri(spark: SparkSession, folder: str) -> str:
    return Folder(spark, f"{folder}/data").uri()


def _add_digest_and_key(pages: DataFrame) -> DataFrame:
    """Add the payload ``digest`` and a ``key`` that is shared only by duplicate rows."""
    aliased = AliasedFrame(pages)
    return (
        aliased.frame.select(
            aliased["page_id"].cast("long").alias("page_id"),
            aliased["url"].alias("url"),
            encode_utf8(aliased["html"]).alias("payload"),
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "key", F.md5(F.concat_ws(" ", "digest", "page_id", F.lit("@"), "url"))
        )
    )


def _find_revisit_targets(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``key`` with a duplicated payload to the page that gets the response record."""
    eligible = page_metadata.where(F.col("size") >= min_bytes)
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "key", "url")
    )
    groups = eligible.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("n")
    )
    dupes = join_to_one(
        eligible.select("key", "digest"), groups.where("n > 1"), "digest", "digest"
    )
    return dupes.select("key", "original").distinct()


def _record_id(key: str, occurrence: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}.{occurrence}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _build_page_record(page: dict, occurrence: int, date: str) -> Record:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["key"], occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = build_http_headers(len(page["payload"]))
    original = page.get("original")
    if original is None or (original["key"] == page["key"] and not occurrence):
        return Record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original["key"]),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, http_headers)


def _build_warcinfo_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: objectframe\r\nformat: WARC File Format 1.1\r\n")


@dataclass(frozen=True)
class _PartitionWriter:
    uri: str
    dictionary: bytes
    level: int
    date: str
    file_bytes: int

    def pages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream pages to WARC files and yield their index rows. Input must be sorted by key."""
        records = (
            _build_page_record(page, occurrence, self.date)
            for _, group in groupby(_iter_rows(batches), itemgetter("key"))
            for occurrence, page in enumerate(group)
        )
        entries_per_file = (
            self._write_file(chain([first], records)) for first in records
        )
        return _iter_batches(chain.from_iterable(entries_per_file), _INDEX_SCHEMA)

    def _write_file(self, records: Iterator[Record]) -> Iterator[dict]:
        filename = f"{attempt_name()}.warc.zst"
        with TaskFolder(self.uri).create(filename) as file:
            writer = RecordWriter(file, self.dictionary, self.level)
            writer.write(_build_warcinfo_record(filename, self.date))
            for record in records:
                offset, length = writer.write(record)
                page_id, url = (
                    record.fields["WARC-Page-ID"],
                    record.fields["WARC-Target-URI"],
                )
                yield dict(
                    page_id=page_id,
                    url=url,
                    file=filename,
                    offset=offset,
                    length=length,
                )
                if offset + length >= self.file_bytes:
                    break


def _scan_files(uri: str, batches: Iterator[pa.RecordBatch]):
    for entry in _iter_rows(batches):
        num_read = 0
        with TaskFolder(uri).open(entry["file"]) as file:
            pages = (
                rec
                for rec in RecordReader(file)
                if rec.fields["WARC-Type"] != "warcinfo"
            )
            for batch in _iter_batches(map(_record_to_row, pages), _RECORD_SCHEMA):
                num_read += len(batch)
                yield batch
        if num_read != entry["count"]:
            raise ValueError(
                f"{entry['file']} holds {num_read} of its {entry['count']} records"
            )


def _fetch_frames(uri: str, batches: Iterator[pa.RecordBatch]):
    for filename, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with TaskFolder(uri).open(filename) as file:
            reader = RecordReader(file)
            records = (reader.at(entry["offset"], entry["length"]) for entry in entries)
            yield from _iter_batches(map(_record_to_row, records), _RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = record.http_payload() if fields["WARC-Type"] == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
