"""Tests for flatten, deduplicate, union and explode operations."""

from __future__ import annotations

import pytest

from objectframe import Metadata, flatten, underscored
from objectframe.operators.flatten import detect_nested_columns
from objectframe.operators.reshape import (
    collect_ordered,
    explode_aligned,
    keep_last,
    union_batches,
)
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def nested(frame):
    return frame(
        """attributes struct<type string>, Id string,
           Account struct<
               attributes struct<type string>,
               Owner struct<Name string, MyATTRIBUTES struct<x int>>,
               `odd. ``name` string, ExtraAttributes string
           >,
           Tags array<struct<attributes string>>, OwnAttributes string""",
        (None, "c1", None, None, None),
        (("T",), "c2", (("A",), ("Kim", (1,)), "odd", "x"), [("t",)], "y"),
    )


@pytest.mark.parametrize(
    ("metadata", "dropped"),
    [
        (Metadata.KEEP, []),
        ("keep_own", ["Account.attributes.type"]),
        (Metadata.DROP, ["attributes.type", "Account.attributes.type"]),
        (
            Metadata.DROP_SUBSTRING,
            [
                "attributes.type",
                "Account.attributes.type",
                "Account.ExtraAttributes",
                "Account.Owner.MyATTRIBUTES.x",
            ],
        ),
    ],
)
def test_metadata_rules(nested, metadata, dropped):
    leaf_cols = [
        "Id",
        "Tags",
        "OwnAttributes",
        "attributes.type",
        "Account.odd. `name",
        "Account.ExtraAttributes",
        "Account.attributes.type",
        "Account.Owner.Name",
        "Account.Owner.MyATTRIBUTES.x",
    ]
    assert flatten(nested, metadata).columns == [
        name for name in leaf_cols if name not in dropped
    ]


def test_flatten_preserves_values_and_is_idempotent(nested):
    flat_df = flatten(nested)
    assert_rows(
        flat_df, [("c1", *[None] * 6), ("c2", [("t",)], "y", "odd", "x", "Kim", 1)]
    )
    assert flatten(flat_df).dtypes == flat_df.dtypes
    assert_rows(flatten(flat_df), rows(flat_df))


def test_only_structs_are_detected_as_nested(nested):
    assert [
        name for name, is_nested in detect_nested_columns(nested).items() if is_nested
    ] == [
        "attributes",
        "Account",
    ]


def test_metadata_matching_is_case_sensitive(frame):
    assert flatten(frame("Attributes string, Id string")).columns == [
        "Attributes",
        "Id",
    ]


def test_rejects_column_name_collisions(frame):
    with pytest.raises(ValueError, match="a.b"):
        flatten(frame("`a.b` int, a struct<b int>"))
    with pytest.raises(ValueError, match="a_b"):
        underscored(frame("`a.b` int, a_b int"))


def test_keep_last_distinguishes_null_from_empty_and_is_idempotent(frame):
    entries_df = frame(
        "at int, key string",
        (1, None),
        (5, None),
        (2, ""),
        (4, "a"),
        (3, "a"),
        (0, "A"),
    )
    deduped_df = keep_last(entries_df.repartition(3), ["key"], ["at"])
    assert_rows(deduped_df, [(5, None), (2, ""), (4, "a"), (0, "A")])
    assert_rows(keep_last(deduped_df, ["key"], ["at"]), rows(deduped_df))


def test_collect_and_explode_round_trip(frame):
    df = frame(
        "key string, at int, name string", ("a", 2, None), ("a", 1, "z"), ("b", 3, "y")
    )
    arrays_df = collect_ordered(df, ["key"], {"ats": "at", "names": "name"}, ["at"])
    assert_rows(arrays_df, [("a", [1, 2], ["z", None]), ("b", [3], ["y"])])
    exploded_df = explode_aligned(arrays_df, {"at": "ats", "name": "names"}, "place")
    assert_rows(exploded_df.drop("place"), rows(df))


def test_explode_aligned_pads_shorter_arrays(frame):
    arrays_df = frame(
        "id int, a array<string>, b array<int>", (1, ["x"], [7, 8]), (2, None, [])
    )
    assert_rows(
        explode_aligned(arrays_df, {"x": "a", "y": "b"}, "place"),
        [(1, 1, "x", 7), (1, 2, None, 8), (2, None, None, None)],
    )


def test_union_batches_aligns_columns_by_name(frame):
    df1 = frame("a int, `p.q` string", (1, "x"))
    df2 = frame("c int, a double", (3, 2.5))
    union_df = union_batches([df1, df2, df1])
    assert union_df.columns == ["a", "p.q", "c"]
    assert_rows(union_df, [(1.0, "x", None), (2.5, None, 3), (1.0, "x", None)])


def test_union_batches_reports_column_with_string_type_mismatch(frame):
    with pytest.raises(TypeError, match="Amount"):
        union_batches([frame("Amount int"), frame("Amount string")])
