"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import datetime as dt
import json
import random
from contextlib import contextmanager, nullcontext
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from objectframe.jobs import get_all_jobs
from objectframe.jobs.sql import expected_results
from objectframe.sources.responses import PAGE_SCHEMA
from objectframe.sources.tables import StoredTable
from objectframe.streaming.lookups import track_daily_totals, track_keys
from objectframe.streaming.pages import (
    publish_completed_requests,
    completed_requests_table,
    flatten_pages,
    read_quarantined_pages,
)
from objectframe.streaming.runner import read_stream
from tests.support import (
    NO_BROADCAST_SETTINGS,
    TABLES,
    assert_matches_sql,
    assert_rows,
    rows,
    measure_scan_rows,
    settings,
    crash_before_commit,
)

# Maps each stream to its source table and the last stored table it commits in a micro-batch.
STREAMS = {
    "stream_flatten_pages": ("response_pages", None),
    "stream_complete_responses": ("response_pages", "/complete"),
    "stream_upsert_records": ("record_lines", "/records"),
    "stream_lookup_keys": ("key_lists", "/matches"),
    "stream_listed_activity": ("activities", "/totals"),
}


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_after_reordering_replay_and_crash(
    spark, awkward_export, tmp_path, name
):
    source, last_table = STREAMS[name]
    input_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    (input_dir / f"{source}.parquet").mkdir(parents=True)
    for table in set(TABLES) - {source}:
        (input_dir / f"{table}.parquet").symlink_to(f"{awkward_export}/{table}.parquet")
    data = pq.read_table(f"{awkward_export}/{source}.parquet")
    indices = random.Random(4).sample(range(len(data)), len(data))

    def write_part_and_run(part: int):
        pq.write_table(
            data.take(indices[part::3]), input_dir / f"{source}.parquet/{part}.parquet"
        )
        return get_all_jobs()[name](spark, str(input_dir), str(output_dir))

    write_part_and_run(0)
    uncommit_last_batch(output_dir)
    expectation = (
        pytest.raises(StreamingQueryException) if last_table else nullcontext()
    )
    with crash_before_commit(last_table or "nothing"), expectation:
        write_part_and_run(1)
    assert_matches_sql(write_part_and_run(2), expected_results()[name], awkward_export)


def test_missing_source_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_stream(spark, str(tmp_path / "missing"), PAGE_SCHEMA)


def make_page(page_id: int, page_no: int, hour: int, body: dict | str) -> tuple:
    payload = body if isinstance(body, str) else json.dumps({"records": [], **body})
    return page_id, 1, page_no, "Contact", dt.datetime(2024, 1, 1, hour), payload


def test_request_is_published_when_last_missing_page_arrives(spark, frame, tmp_path):
    input_dir = tmp_path / "pages"
    input_dir.mkdir()
    pages_df = read_stream(spark, str(input_dir), PAGE_SCHEMA)
    stream = publish_completed_requests(
        pages_df, str(tmp_path / "output"), every="0 seconds"
    )

    def process_pages(*pages):
        frame(PAGE_SCHEMA, *pages).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
        stream.query.processAllAvailable()
        return [
            (count, completed_at.hour) for _, count, completed_at in rows(stream.read())
        ]

    try:
        initial_pages = [
            make_page(1, 3, 1, {"done": True}),
            make_page(2, 1, 2, {}),
            make_page(3, 1, 3, {}),
        ]
        assert (
            process_pages(
                *initial_pages, make_page(4, 2, 4, "<html>"), make_page(5, 0, 4, {})
            )
            == []
        )
        assert process_pages(make_page(6, 2, 9, {})) == [(3, 9)]
        assert process_pages(make_page(7, 2, 5, {"done": True})) == [(2, 5)]
    finally:
        stream.query.stop()
    assert_rows(
        completed_requests_table(spark, str(tmp_path / "output")).read(),
        rows(stream.read()),
    )


def test_redelivered_page_appends_only_new_records(spark, frame, tmp_path):
    input_dir = str(tmp_path / "pages")
    output_dir = str(tmp_path / "output")
    deliveries = [
        make_page(1, 1, 1, {"records": [{"Id": "a"}, {}]}),
        make_page(
            2,
            1,
            2,
            {"records": [{"Id": "a"}, {"Id": None}, {"Id": "b", "Up": {"N": 1}}]},
        ),
        make_page(3, 1, 3, "<html>"),
    ]
    frame(PAGE_SCHEMA, *deliveries).repartitionByRange(3, "page_id").write.parquet(
        input_dir
    )
    pages_df = read_stream(spark, input_dir, PAGE_SCHEMA, bytes_per_batch=1)
    stream = flatten_pages(pages_df, "Id string, Up struct<N int>", output_dir)
    assert_rows(stream.result(), [(1, "a", None), (1, None, None), (1, "b", 1)])
    assert len(stream.query.recentProgress) == 3
    assert rows(read_quarantined_pages(spark, output_dir)) == [(3, 1, "<html>")]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "plans", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "salted"]
)
def test_redelivered_rows_are_counted_once_after_key_is_added(
    spark, frame, tmp_path, plans
):
    schema = "Id string, Account string, At date"
    input_dir = str(tmp_path / "rows")
    day = dt.date(2024, 1, 1)
    for keys in ("A", "AB"):
        frame(schema, ("1", "A", day), ("2", "B", day)).write.mode("append").parquet(
            input_dir
        )
        with settings(spark, plans):
            df, keys_df = read_stream(spark, input_dir, schema), frame(
                "key string", *zip(keys)
            )
            stream = track_daily_totals(
                df, "Account", keys_df, "At", {}, str(tmp_path / "output")
            )
            assert_rows(stream.result(), [(key, day, 1) for key in keys])


@contextmanager
def rows_read_for(table_name: str, path: str):
    """Yield a list recording how many rows each merge into ``table_name`` scans from ``path``."""
    original_merge = StoredTable.merge
    scan_counts = []

    def merge_spy(table, source_df, load):
        if table.path.endswith(table_name):
            scan_counts.append(sum(measure_scan_rows(source_df, path)))
        original_merge(table, source_df, load)

    with mock.patch.object(StoredTable, "merge", merge_spy):
        yield scan_counts


SMALL_PAGE_SETTINGS = {"parquet.page.row.count.limit": "100"}


def test_small_key_batch_avoids_full_scan_of_prepared_records(spark, frame, tmp_path):
    schema = "entry_id bigint, key_value string, listed_at date"
    input_dir = str(tmp_path / "keys")
    leads_dir = str(tmp_path / "leads")
    spark.range(5000).selectExpr("id AS Id", "'Mail' || id AS Email").write.parquet(
        leads_dir
    )
    for entry in [(1, "MAIL7", None), (2, "mail4321", None)]:
        frame(schema, entry).coalesce(1).write.mode("append").parquet(input_dir)
    with settings(spark, SMALL_PAGE_SETTINGS), rows_read_for(
        "/matches", ""
    ) as scan_counts:
        keys_df = read_stream(spark, input_dir, schema, bytes_per_batch=1)
        stream = track_keys(
            keys_df, spark.read.parquet(leads_dir), "Email", str(tmp_path), True
        )
        assert_rows(stream.result().select("Id", "last_entry_id"), [(7, 1), (4321, 2)])
    assert len(scan_counts) == 2 and all(0 < count <= 500 for count in scan_counts)


def test_late_page_avoids_full_scan_of_earlier_pages(spark, frame, tmp_path):
    input_dir = str(tmp_path / "pages")
    output_dir = str(tmp_path)
    ts = dt.datetime(2024, 1, 1)
    last_pages = [
        (i, i, 2, "Case", ts, '{"done":true,"records":[]}') for i in range(5000)
    ]
    with settings(spark, SMALL_PAGE_SETTINGS), rows_read_for(
        "/complete", "/arrived/"
    ) as scan_counts:
        for pages in (last_pages, [(5000, 77, 1, "Case", ts, '{"records":[]}')]):
            frame(PAGE_SCHEMA, *pages).write.mode("append").parquet(input_dir)
            completed_df = publish_completed_requests(
                read_stream(spark, input_dir, PAGE_SCHEMA), output_dir
            ).result()
    assert rows(completed_df) == [(77, 2, ts)]
    assert 0 < scan_counts[-1] <= 500
