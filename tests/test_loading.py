"""Tests that stored table writes and loads are atomic, idempotent and resumable."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from objectframe import ObjectStore
from objectframe.jobs.records import OPPORTUNITY_RULES, upsert_records
from objectframe.loading.export import export_objects
from objectframe.loading.landing import land_by_object
from objectframe.loading.upsert import ObjectReplica
from objectframe.loading.validation import validate_lines
from objectframe.operators.json_flatten import JsonLayout
from objectframe.sources.files import Folder, folder_name
from objectframe.sources.responses import PAGE_SCHEMA
from objectframe.sources.scratch import get_shared_folder, stage
from objectframe.sources.tables import LoadId, StoredTable
from tests.support import SimulatedCrash, assert_rows, rows, crash_before_commit, values


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_folder_name_prevents_path_traversal_and_collisions():
    names = [
        "Case",
        "../Case",
        "a/b",
        "a-2f-b",
        "_hidden",
        ".",
        "",
        "-",
        "*",
        "é",
        "é" * 99,
    ]
    segments = [folder_name(name) for name in names]
    assert segments[0] == "Case" and len(set(segments)) == len(names)
    assert max(map(len, segments)) <= 255
    assert not any(
        set(segment) & set("./*") or segment[0] == "_" for segment in segments
    )


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "other")
    assert (folder.names(), folder.read("1.json")) == (["1.json"], "é")


def test_reads_are_isolated_from_failed_and_later_writes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id")
        )
    with pytest.raises(RuntimeError, match="expected 6"):
        table.replace(spark.range(5), expected_rows=6)
    assert values(table.read()) == [0, 1, 2]

    table.replace(spark.range(1))
    assert (values(table.read()), values(snapshot_df)) == ([0], [0, 1, 2])
    (active_part,) = set((tmp_path / "parts").iterdir()) - set(
        map(Path, table.unused_parts())
    )
    assert all(str(active_part) in file for file in table.read().inputFiles())


def test_merge_is_idempotent_and_compacts_without_rewriting_large_part(
    spark, frame, tmp_path
):
    def sum_by_key(counts_df):
        return counts_df.groupBy("key").agg(F.sum("n").alias("n"))

    def open_table():
        return StoredTable(spark, str(tmp_path), sum_by_key, max_parts=3)

    def get_active_parts():
        return {Path(file).parent for file in open_table().read().inputFiles()}

    open_table().merge(
        spark.range(20_000).selectExpr("id AS key", "0L AS n"), LoadId("bulk")
    )
    bulk_parts, part_counts = get_active_parts(), []
    for batch_id in (0, 1, 1, 2, 0, 3):
        open_table().merge(
            frame("key bigint, n bigint", (9, 1), (batch_id, 1)),
            LoadId("feed", batch_id),
        )
        part_counts.append(len(get_active_parts()))
    assert_rows(
        open_table().read().where("n > 0"), [(9, 4), (0, 1), (1, 1), (2, 1), (3, 1)]
    )
    assert open_table().loads() == {"bulk": 0, "feed": 3}
    assert part_counts == [2, 3, 3, 2, 2, 3] and bulk_parts < get_active_parts()
    with pytest.raises(ValueError, match="combine"):
        StoredTable(spark, str(tmp_path)).read()


def test_merge_rejects_schema_mismatch(spark, frame, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_parts=3)
    table.merge(frame("key int, n int", (1, 1)), LoadId("first"))
    with pytest.raises(ValueError, match="n:string"):
        table.merge(frame("key int, n string", (2, "x")), LoadId("second"))
    assert rows(table.read()) == [(1, 1)]


def test_resumed_export_retries_only_uncommitted_objects(spark, frame, tmp_path):
    entities_df = frame(
        "QualifiedApiName string, Label string", *[("A", "x"), ("A", "y"), ("B", None)]
    )
    records_df = frame(
        "Id int, attributes struct<t int>, Up struct<n int>", *[(1, (2,), (3,))] * 2
    )
    store = ObjectStore(
        spark,
        {
            "EntityDefinition": entities_df,
            "A": records_df,
            "B": records_df,
            "Unlisted": records_df,
        },
    )
    with crash_before_commit("/B"), pytest.raises(SimulatedCrash):
        export_objects(store, str(tmp_path))
    assert not StoredTable(spark, f"{tmp_path}/B").exists()

    for _ in range(2):
        tables = export_objects(store, str(tmp_path))
        assert {name: rows(table.read()) for name, table in tables.items()} == {
            "A": [(1, 3)] * 2,
            "B": [(1, 3)] * 2,
        }
    assert [len(list((tmp_path / name / "parts").iterdir())) for name in "AB"] == [1, 2]


def test_landing_rerun_overwrites_tables(spark, frame, tmp_path):
    responses = [
        ("Case", '{"records":[{"Id":"a","id":1,"Up":{"N":null}},{"Up":null}]}'),
        ("../odd", '{"records":[{"Up":{"N":1}},{"Up":"plain"}]}'),
        ("Empty", '{"records":[]}'),
        ("Case", "<html>"),
    ]
    pages_df = frame(
        PAGE_SCHEMA,
        *((n, 1, 1, obj, None, body) for n, (obj, body) in enumerate(responses)),
    )
    for _ in range(2):
        tables = land_by_object(pages_df, str(tmp_path))
    assert {name: table.read().columns for name, table in tables.items()} == {
        "../odd": ["Up", "Up.N"],
        "Case": ["Id", "id", "Up.N"],
    }
    assert_rows(tables["Case"].read(), [("a", 1, None), (None, None, None)])
    assert_rows(tables["../odd"].read(), [(None, 1), ("plain", None)])
    assert values(StoredTable(spark, f"{tmp_path}/quarantine").read()) == [3]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["objects", "quarantine"]


def test_landing_rerun_truncates_table_when_object_has_no_records(
    spark, frame, tmp_path
):
    initial_page = (1, 1, 1, "Case", None, '{"records":[{"Id":"a"}]}')
    table = land_by_object(frame(PAGE_SCHEMA, initial_page), str(tmp_path))["Case"]
    assert values(table.read()) == ["a"]
    empty_page = (2, 1, 1, "Case", None, '{"records":[]}')
    assert (
        land_by_object(frame(PAGE_SCHEMA, initial_page, empty_page), str(tmp_path))
        == {}
    )
    assert (table.read().columns, values(table.read())) == (["Id"], [])


def test_landing_infers_schema_separately_for_each_wide_object(frame, tmp_path):
    records = {
        f"O{n}": {f"f{n}_{field}": field for field in range(150)} for n in range(6)
    }
    responses = (
        (name, json.dumps({"records": [record]})) for name, record in records.items()
    )
    pages_df = frame(
        PAGE_SCHEMA,
        *((n, n, 1, obj, None, body) for n, (obj, body) in enumerate(responses)),
    )
    with mock.patch.object(
        JsonLayout, "from_types", wraps=JsonLayout.from_types
    ) as from_types_spy:
        tables = land_by_object(pages_df, str(tmp_path))
    assert [len(call.args[0]) for call in from_types_spy.call_args_list] == [150] * 6
    assert {
        name: table.read().first().asDict() for name, table in tables.items()
    } == records


def test_validation_quarantines_raw_lines_with_first_failed_rule(frame, tmp_path):
    valid_record = {
        "Id": "a",
        "LastModifiedDate": "2024-03-01T10:00:00.000+0000",
        "Amount": None,
    }
    invalid_fields = {
        "bad_id": {"Id": "", "Amount": "1"},
        "bad_amount": {"Amount": "1", "CloseDate": 1},
    }
    line_by_reason = {
        reason: json.dumps(valid_record | overrides)
        for reason, overrides in invalid_fields.items()
    }
    line_by_reason["not_object"] = None
    invalid_rows = [
        (n, line, reason) for n, (reason, line) in enumerate(line_by_reason.items())
    ]
    lines_df = frame(
        "line_id int, line string",
        (9, json.dumps(valid_record)),
        *(row[:2] for row in invalid_rows),
    )
    accepted_df, rejected_df = validate_lines(
        lines_df, OPPORTUNITY_RULES, str(tmp_path)
    )
    types = [data_type for _, data_type in accepted_df.dtypes[1:]]
    assert types == ["string", "timestamp_ntz", "double", "date"]
    assert values(accepted_df) == [9]
    assert_rows(rejected_df, invalid_rows)


def test_replica_handles_late_arriving_data_replays_and_crashes(spark, frame, tmp_path):
    def make_batch(*versions):
        keys = ("Id", "LastModifiedDate", "IsDeleted")
        lines = (
            (n, json.dumps({**dict(zip(keys, fields)), "N": n}))
            for n, *fields in versions
        )
        return frame("line_id bigint, line string", *lines)

    def open_replica():
        return ObjectReplica(spark, str(tmp_path), "N int")

    def read_live_records():
        return {row.Id: row.N for row in open_replica().live_records().collect()}

    first_df = make_batch(
        (1, "kept", "5"), (2, "gone", "5", True), (3, "back", "5", True), (4, None, "5")
    )
    second_df = make_batch(
        (5, "kept", "4"), (6, "gone", "4"), (7, "back", "6"), (8, "new", "1"), (9, "x")
    )
    open_replica().apply(first_df, LoadId("first"))
    with crash_before_commit("/records"), pytest.raises(SimulatedCrash):
        open_replica().apply(second_df, LoadId("second"))
    assert read_live_records() == {"kept": 1}

    for load_name, batch_df in [
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
    ]:
        open_replica().apply(batch_df, LoadId(load_name))
    assert read_live_records() == {"kept": 1, "back": 7, "new": 8}
    assert values(open_replica().quarantine.read()) == [4, 9]
    assert list(open_replica().records.loads()) == ["first", "second"]


def test_incremental_upsert_ingests_new_lines_without_rewriting_large_part(
    spark, frame, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "copy")

    def append_and_upsert(*versions):
        lines = (
            (
                n,
                dt.date(2024, 12, 1),
                json.dumps({"Id": record_id, "LastModifiedDate": modified_at}),
            )
            for n, record_id, modified_at in versions
        )
        batch_df = frame("line_id bigint, run_date date, line string", *lines)
        batch_df.write.mode("append").parquet(f"{landing_dir}/record_lines.parquet")
        return upsert_records(spark, landing_dir, output_dir)

    initial_files = set(
        append_and_upsert(*((n, f"r{n}", "1") for n in range(500))).inputFiles()
    )
    with crash_before_commit("/records"), pytest.raises(SimulatedCrash):
        append_and_upsert((500, "r0", "2"), (501, None, "2"))
    updated_df = append_and_upsert((502, "new", "1"), (503, None, "2"))

    current_line_ids = {row.Id: row.line_id for row in updated_df.collect()}
    assert current_line_ids == {f"r{n}": n for n in range(500)} | {
        "r0": 500,
        "new": 502,
    }
    assert values(StoredTable(spark, f"{output_dir}/quarantine").read()) == [501, 503]
    assert initial_files < set(updated_df.inputFiles())
    assert (
        spark.read.parquet(*set(updated_df.inputFiles()) - initial_files).count() == 2
    )
    assert set(upsert_records(spark, landing_dir, output_dir).inputFiles()) == set(
        updated_df.inputFiles()
    )
