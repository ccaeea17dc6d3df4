"""Tests for parsing, casting and flattening JSON. The malformed inputs are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from objectframe import Metadata, flatten
from objectframe.functions.json_values import as_schema, parse_json_object, cast_fields
from objectframe.functions.text import parse_strict_date, parse_strict_timestamp
from objectframe.operators.json_cells import unpivot_json
from objectframe.operators.json_flatten import flatten_json, flatten_json_fields
from objectframe.sources.json_lines import (
    parse_lines,
    read_json_lines,
    write_json_lines,
)
from objectframe.sources.responses import PAGE_SCHEMA, unpack_responses
from objectframe.sources.tables import StoredTable
from tests.support import assert_rows, rows, values


def load_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize(
    "shape",
    [None, "id variant", "id bigint, up struct<tags array<int>>, list struct<x int>"],
)
def test_parser_accepts_only_valid_json_objects(frame, shape):
    valid_json = '{"id":"a\\u00e9\\n","up":{"tags":[1,-2.5e3,null],"yes":true},"list":[{"x":1},{}]}'
    rng = random.Random(2)
    inputs = [
        valid_json[start:stop]
        for start in range(len(valid_json))
        for stop in range(start, len(valid_json) + 1)
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        mutation = rng.choice([*"{}[],:\"'\\ \t0x", ""])
        inputs.append(
            valid_json[:offset] + mutation + valid_json[offset + rng.randrange(2) :]
        )
    inputs += [valid_json * 2, f"{valid_json},{valid_json}", f"[{valid_json}]"]
    inputs += ['{"id":NaN}', '{"id":1,}', '{"id":1}//', "null"]
    parsed_df = frame("text string", *zip(inputs)).select(
        "text", parse_json_object("text", shape and as_schema(shape)).alias("record")
    )
    assert_rows(
        parsed_df.select("text", F.col("record").isNotNull()),
        [(text, load_object(text) is not None) for text in inputs],
    )


@pytest.mark.parametrize(
    ("data_type", "kept", "refused"),
    [
        ("string", {'"1"': "1", '""': ""}, ["1", "true", '["a"]', "{}"]),
        ("double", {"1": 1.0, "-2.5e3": -2500.0}, ['"1"', '"NaN"', "true"]),
        ("bigint", {str(2**53 + 1): 2**53 + 1, "2.0": 2}, ["1.5", '"1"', "1e30"]),
        ("boolean", {"false": False}, ['"true"', "1"]),
        ("date", {'"2024-02-29"': dt.date(2024, 2, 29)}, ['"2023-02-29"', "1"]),
        ("array<string>", {"[]": [], '["a",null]': ["a", None]}, ['["a",1]', '"a"']),
        ("array<double>", {"[1,null,2.5]": [1.0, None, 2.5]}, ['[1,"2"]', "{}"]),
        ("array<struct<x int>>", {'[{"x":1},{"x":"y"}]': [(1,), (None,)]}, ["[1]"]),
        (
            "struct<x int>",
            {'{"x":1,"y":2}': (1,), '{"X":1}': (None,)},
            ["[{}]", '""', "1"],
        ),
    ],
)
def test_type_mismatch_yields_null_without_affecting_other_fields(
    frame, data_type, kept, refused
):
    expected = {**kept, **dict.fromkeys([*refused, "null"])}
    lines_df = frame(
        "line string", *((f'{{"value":{text},"after":"ok"}}',) for text in expected)
    )
    schema = as_schema(f"value {data_type}, after string")
    actual_df = parse_lines(lines_df, schema).select(
        *cast_fields(F.col("record"), schema)
    )
    assert_rows(actual_df, [(value, "ok") for value in expected.values()])


def test_strict_parsers_reject_invalid_dates_and_timestamps(frame):
    invalid_dates = [
        "2023-02-29",
        "2024-3-01",
        "0000-01-01",
        "2024-03-01\n",
        "２０２４-03-01",
        "",
    ]
    invalid_times = [
        "23:59:60.000+0000",
        "24:00:00.000+0000",
        "10:00:00+0000",
        "10:00:00.000+0100",
    ]
    inputs = ["2024-02-29", "2024-02-29T23:59:59.999+0000", *invalid_dates]
    inputs += [f"2024-02-29T{time}" for time in invalid_times]
    text_col = F.col("text")
    parsed_df = frame("text string", *zip(inputs)).select(
        parse_strict_date(text_col), parse_strict_timestamp(text_col)
    )
    assert_rows(
        parsed_df.toDF("day", "time").dropna("all"),
        [
            (dt.date(2024, 2, 29), None),
            (None, dt.datetime(2024, 2, 29, 23, 59, 59, 999000)),
        ],
    )


def test_json_lines_are_written_verbatim_and_malformed_lines_quarantined(
    spark, frame, tmp_path
):
    lines = [
        ' {"Id":"é","Up":{"Name":"x"}} ',
        "{}",
        "{}",
        "",
        " \t",
        '{"Id":',
        "[]",
        None,
    ]
    landing_dir = tmp_path / "lines"
    write_json_lines(frame("line string", *zip(lines)), str(landing_dir))
    written = [
        line
        for file in landing_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(written) == sorted(lines[:-1])

    schema = "Up struct<Name string>, Id string"
    for quarantine_dir in (None, str(tmp_path)):
        records_df, rejected_df = read_json_lines(
            spark, str(landing_dir), schema, quarantine_in=quarantine_dir
        )
        assert_rows(records_df, [("é", "x"), (None, None), (None, None)])
        assert values(rejected_df.select("line")) == ["[]", '{"Id":']
    assert_rows(StoredTable(spark, f"{tmp_path}/quarantine").read(), rows(rejected_df))


def test_unpack_responses_uses_latest_valid_response_per_page(spark, frame, tmp_path):
    record = {
        "attributes": {"type": "T"},
        "Id": "new",
        "Up": {"attributes": {"type": "U"}, "N": 1},
    }
    bodies = [
        json.dumps({"records": [{"Id": "old"}]}),
        json.dumps(
            {"totalSize": 1, "records": [record, {"Up": {"N": "many"}, "Id": "odd"}]}
        ),
        '{"records": [{"Id": "cut"}',
        '{"error": "expired"}',
        None,
    ]
    pages_df = frame(
        PAGE_SCHEMA, *((n, 1, 1, "Case", None, body) for n, body in enumerate(bodies))
    )
    metadata_ddl = "attributes struct<type string>"
    schema = f"{metadata_ddl}, Id string, Up struct<{metadata_ddl}, N int>"

    records_df, rejected_df = unpack_responses(pages_df, schema)
    assert_rows(records_df, [(1, 1, 1, "new", 1), (1, 1, 2, "odd", None)])
    assert values(rejected_df) == [2, 3, 4]

    records_df, _ = unpack_responses(pages_df, schema, Metadata.KEEP_OWN, str(tmp_path))
    assert records_df.columns[3:] == ["Id", "attributes.type", "Up.N"]
    assert_rows(StoredTable(spark, f"{tmp_path}/quarantine").read(), rows(pages_df)[2:])


def test_flatten_json_infers_lossless_schema_from_all_records(frame):
    records = [
        {
            "n": 1,
            "x": 1,
            "big": 2**53 + 1,
            "mixed": 1,
            "up": None,
            "never": None,
            "tags": [],
        },
        {
            "x": 1.5,
            "big": 0.5,
            "mixed": "1",
            "up": {"attributes": {"a": 1}, "b": {"c": True}},
        },
        {"tags": ["a"], "empty": {}, "attributes": {"type": "T"}},
    ]
    flat_df = flatten_json(
        frame("id int, text string", *enumerate(map(json.dumps, records))), "text"
    )
    assert flat_df.dtypes == [
        ("id", "int"),
        ("big", "variant"),
        ("mixed", "variant"),
        ("n", "bigint"),
        ("never", "string"),
        ("tags", "array<string>"),
        ("x", "double"),
        ("up.b.c", "boolean"),
    ]
    assert_rows(
        flat_df.select(F.to_json("big"), F.to_json("mixed"), "`up.b.c`"),
        [(str(2**53 + 1), "1", None), ("0.5", '"1"', True), (None, None, None)],
    )


def test_flatten_json_fields_prefixes_with_source_column_name(frame):
    input_df = frame(
        "id int, a string, b string", (1, '{"x":{"y":2}}', '{"x":"z"}'), (2, "[]", None)
    )
    flat_df = flatten_json_fields(input_df, ["a", "b"])
    assert flat_df.columns == ["id", "a.x.y", "b.x"]
    assert_rows(flat_df, [(1, 2, "z"), (2, None, None)])


def test_json_keys_do_not_trigger_sql_variable_substitution(frame):
    key = "${spark.app.name}"
    flat_df = flatten(
        flatten_json(frame("text string", (json.dumps({key: {key: 1}}),)), "text")
    )
    assert (flat_df.columns, rows(flat_df)) == ([f"{key}.{key}"], [(1,)])


@pytest.mark.parametrize(
    ("metadata", "kept"),
    [
        ("drop", ["Up.ExtraAttributes"]),
        ("drop_substring", []),
        ("keep_own", ["Up.ExtraAttributes", "attributes.url"]),
        ("keep_own_drop_substring", ["attributes.url"]),
        ("keep", ["Up.ExtraAttributes", "Up.attributes.url", "attributes.url"]),
    ],
)
def test_schemaless_flatten_supports_all_metadata_modes(frame, metadata, kept):
    nested = {"attributes": {"url": "b"}, "ExtraAttributes": "c"}
    text = json.dumps({"Id": "x", "attributes": {"url": "a"}, "Up": nested})
    flat_df = flatten_json(frame("text string", (text,)), "text", metadata)
    assert flat_df.columns == ["Id", *kept] and None not in flat_df.first()


def test_rejects_trailing_text_after_forged_end_sentinel(frame):
    # Synthetic adversarial input.
    forged_json = '{"Id":"d"},{"objectframe.end":true}]} junk'
    assert rows(
        flatten_json(frame("text string", (forged_json,), ('{"Id":"e"}',)), "text")
    ) == [("e",)]


KEYS = st.sampled_from(["a", "A", "b", "", "attributes", "` $['\"]", "text", "id"])
SCALARS = st.none() | st.booleans() | st.integers() | st.text(max_size=3)
NUMBERS = st.floats(allow_nan=False, allow_infinity=False)
VALUES = st.recursive(
    SCALARS | NUMBERS,
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(KEYS, inner),
)


def iter_cells(value, path: tuple = ()):
    if isinstance(value, dict):
        for key in value.keys() - {"attributes"}:
            yield from iter_cells(value[key], (*path, key))
    elif isinstance(value, list):
        yield ".".join(path), "array", None, len(value)
    elif isinstance(value, bool):
        yield ".".join(path), "boolean", json.dumps(value), None
    elif isinstance(value, str):
        yield ".".join(path), "string", value, None
    elif value is not None:
        yield ".".join(path), "number", None, float(value)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.dictionaries(KEYS, VALUES), min_size=6, max_size=12))
def test_flattened_table_round_trip_preserves_leaf_values(
    spark, frame, tmp_path_factory, records
):
    lines_df = frame("id int, text string", *enumerate(map(json.dumps, records)))
    table = StoredTable(spark, str(tmp_path_factory.mktemp("wide")))
    table.replace(flatten_json(lines_df, "text"))
    expected = [
        (n, *cell) for n, record in enumerate(records) for cell in iter_cells(record)
    ]
    assert_rows(unpivot_json(table.read()), expected)
