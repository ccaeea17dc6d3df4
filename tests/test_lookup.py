"""Tests for exact, case-insensitive, typed and fuzzy key lookups. All addresses are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import string
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from objectframe import lookup
from objectframe.functions.record_ids import repair_id
from objectframe.functions.text import escape_like, fold_case, like
from objectframe.operators.lookup import batch_keys, classify_key_matches, lookup_as_of
from objectframe.operators.near import one_edit_pairs
from tests.support import assert_rows, rows, values


@pytest.fixture(scope="module")
def accounts(frame):
    return frame(
        "Id string, Email string, Number bigint, Small int, Created timestamp_ntz",
        ("id1", "Ana@Example.com", 2**53, 1, dt.datetime(2024, 1, 1)),
        ("id2", "ana@example.com", 2**53 + 1, 2, dt.datetime(2024, 1, 2)),
        ("id3", None, None, None, None),
        ("7", "o'neil@example.com", 7, 0, None),
    )


@pytest.mark.parametrize(
    ("on", "keys", "ids"),
    [
        ("Id", [], []),
        ("Id", ["id1"], ["id1"]),
        ("Id", ("id1", "id1", "absent", "ID2", "id3 "), ["id1"]),
        ("Id", {"id1", *map(str, range(100, 400))}, ["id1"]),
        ("Id", ["id1", *map(str, range(100, 2000))], ["id1"]),
        ("Id", pd.Series(["id2", None, float("nan")]), ["id2"]),
        ("Id", [7], ["7"]),
        ("Id", [7, "id1"], ["7", "id1"]),
        ("Email", [None, "o'neil@example.com", "ANA@EXAMPLE.COM"], ["7"]),
        ("Number", [str(2**53 + 1), "7.0", "7e0", "1" * 30, "x"], ["id2"]),
        ("Number", [" +007\n"], ["7"]),
        ("Number", pd.Series([7, None]), ["7"]),
        ("Number", [10**30, 7], ["7"]),
        ("Number", [7.0, 2**53 + 1], ["7", "id2"]),
        ("Small", [2**32 + 1, 2], ["id2"]),
        ("Small", [1.5, 2.0, float("inf")], ["id2"]),
        ("Created", [dt.datetime(2024, 1, 2)], ["id2"]),
        ("Created", ["2024-01-01", "soon"], ["id1"]),
    ],
)
def test_lookup_with_key_collection(accounts, on, keys, ids):
    result_df = lookup(accounts, on, keys)
    assert (result_df.columns, values(result_df)) == (accounts.columns, ids)
    assert sorted(ids + values(lookup(accounts, on, keys, exclude=True))) == values(
        accounts
    )


@pytest.mark.parametrize(
    ("data_type", "stored", "exact", "inexact"),
    [
        ("decimal(5, 1)", Decimal("7.1"), "7.10", ["7.06", "7.14"]),
        ("date", dt.date(2024, 1, 1), "2024-01-01", ["2024", "2024-01-01 or so"]),
    ],
)
def test_string_keys_do_not_match_via_lossy_cast(
    frame, data_type, stored, exact, inexact
):
    df = frame(f"value {data_type}", (stored,))
    assert values(lookup(df, "value", [exact])) == [stored]
    assert values(lookup(df, "value", inexact)) == []


@pytest.mark.parametrize("count", [0, 1, 301])
def test_lookup_with_key_dataframe(accounts, frame, count):
    keys_df = frame("key string", *[("id1",), (None,), ("absent",)] * count)
    assert values(lookup(accounts, "Id", keys_df)) == ["id1"][:count]


@pytest.mark.parametrize("keys", ["id1", pd.DataFrame({"Id": ["id1"]})])
def test_rejects_string_or_pandas_dataframe_as_keys(accounts, keys):
    with pytest.raises(TypeError):
        lookup(accounts, "Id", keys)


def test_key_dataframe_requires_single_column(accounts):
    with pytest.raises(ValueError, match="one column"):
        lookup(accounts, "Id", accounts)


def test_ignore_case_does_not_trim_whitespace(accounts):
    keys = ["ANA@EXAMPLE.COM", " o'neil@example.com"]
    assert values(lookup(accounts, "Email", keys, ignore_case=True)) == ["id1", "id2"]


def test_case_folding_is_locale_independent(spark, frame):
    texts = ["IÉ", "İSTANBUL", "ΟΔΟΣ", "ẞ"]
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        folded = rows(frame("text string", *zip(texts)).select(fold_case("text")))
    finally:
        locale.setDefault(original_locale)
    assert folded == [(text.lower(),) for text in texts]


def test_escaped_like_patterns_match_literally(frame):
    df = frame("text string", *zip(["a%_\\b", "A%_\\B", "axy\\b", None]))
    pattern = f"%{escape_like('%_' + chr(92))}b"
    assert values(df.where(like(F.col("text"), pattern))) == ["a%_\\b"]
    assert len(values(df.where(like(F.col("text"), pattern, ignore_case=True)))) == 2


def test_duplicate_keys_do_not_inflate_match_counts(accounts, frame):
    keys_df = frame(
        "key string", *zip(["ANA@example.com"] * 3 + ["o'neil@example.com", "", None])
    )
    assert_rows(
        classify_key_matches(accounts, "Email", keys_df, ignore_case=True),
        [
            ("ana@example.com", 3, 2, "ambiguous"),
            ("o'neil@example.com", 1, 1, "single"),
            ("", 1, 0, "missing"),
        ],
    )


def test_repairs_malformed_ids(frame):
    rng = random.Random(6)
    expected = dict.fromkeys([None, "", "None", "a" * 16, "a" * 15 + "AA9", "é" * 15])
    for _ in range(50):
        short = "".join(rng.choices("aAzZiI09", k=15))
        chunks = (short[start : start + 5] for start in (0, 5, 10))
        case_masks = (
            sum(c.isupper() << bit for bit, c in enumerate(chunk)) for chunk in chunks
        )
        full = short + "".join(
            (string.ascii_uppercase + string.digits)[n] for n in case_masks
        )
        expected |= dict.fromkeys(
            [full, short, full.lower(), full.upper(), f" '{full}',\n"], full
        )
    repaired_df = frame("key string", *zip(expected)).select("key", repair_id("key"))
    assert_rows(repaired_df, expected.items())


def test_batch_keys_orders_by_last_occurrence(frame):
    entries_df = frame("at int, key string", *enumerate(["a", "b", None, "c", "A", ""]))
    assert_rows(
        batch_keys(entries_df, "key", "at", size=3, ignore_case=True),
        [("b", 1, 1), ("c", 3, 1), ("a", 4, 1), ("", 5, 2)],
    )


def test_as_of_lookup_returns_latest_record_at_or_before_timestamp(frame):
    entries_df = frame(
        "n int, key string, at int",
        *[
            (1, "k", 4),
            (2, "k", 5),
            (3, "k", 99),
            (4, "k", None),
            (5, None, 99),
            (6, "other", 99),
        ],
    )
    records_df = frame(
        "Id string, key string, at int",
        *[
            ("a", "k", 5),
            ("b", "k", 5),
            ("c", "k", 7),
            ("d", "k", None),
            ("e", None, 1),
        ],
    )
    join_keys = (F.col("key"), F.col("key"))
    result_df = lookup_as_of(
        entries_df, records_df, join_keys, ("at", "at"), "Id", ["Id"], "found"
    )
    expected = [None, "b", "c", None, None, None]
    assert_rows(result_df.select("n", "found.Id"), enumerate(expected, start=1))


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(frame, large_data):
    rng = random.Random(3)
    short = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("a😀 ", repeat=size)
    ]
    longer = ["".join(rng.choices("aé", k=rng.randrange(5, 11))) for _ in range(500)]
    left = {*short, *longer[:250], "x" * 3000 + "y"}
    right = {*short, *longer[200:], "x" * 3000, "x" * 2999 + "yx"}
    pairs_df = one_edit_pairs(
        frame("a string", *zip(left)), "a", frame("b string", *zip(right)), "b"
    )
    assert_rows(
        pairs_df, [(a, b) for a in left for b in right if is_one_edit_apart(a, b)]
    )
