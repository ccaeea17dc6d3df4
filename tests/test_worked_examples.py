"""Job test cases with hand-computed expected rows, one per rule. All records are synthetic."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from objectframe.jobs import get_all_jobs
from tests.awkward_export import write_export

MARCH, APRIL, AUGUST = (dt.date(2024, month, 1) for month in (3, 4, 8))


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(days=day - 1)


def make_page(
    request_id: int, page_no: int, *records: dict, day: int = 1, **envelope
) -> dict:
    body = envelope.pop("body", None) or json.dumps({"records": records, **envelope})
    return {
        "request_id": request_id,
        "page_no": page_no,
        "fetched_at": at(day),
        "body": body,
    }


def pages(*page_rows: dict, of: str = "Contact") -> dict:
    indexed = enumerate(page_rows)
    return {
        "response_pages": [
            {"page_id": i, "object_name": of, **page} for i, page in indexed
        ]
    }


def version(
    record_id: str, modified_at: int, run_date: dt.date = MARCH, **fields
) -> tuple:
    return run_date, {"Id": record_id, "LastModifiedDate": str(modified_at), **fields}


def make_record_lines(*records: tuple) -> dict:
    lines = (
        (date, rec if isinstance(rec, str) else json.dumps(rec))
        for date, rec in records
    )
    rows = [
        {"line_id": i, "run_date": date, "line": line}
        for i, (date, line) in enumerate(lines)
    ]
    return {"record_lines": rows}


def table(name: str, columns: str, *rows: tuple) -> dict:
    return {name: [dict(zip(columns.split(), row)) for row in rows]}


def fields(*rows: tuple) -> dict:
    columns = "ordinal object_name QualifiedApiName Label DataType"
    return table(
        "field_definitions", columns, *((i, *row) for i, row in enumerate(rows))
    )


EXAMPLES = {
    "missing_pages: gaps before and between pages are closed ranges": (
        pages(make_page(1, 3), make_page(1, 7, done=True), make_page(2, 1, done=True)),
        [(1, 1, 2), (1, 4, 6)],
    ),
    "missing_pages: without a last page the end is open": (
        pages(make_page(1, 1)),
        [(1, 2, None)],
    ),
    "missing_pages: an unreadable delivery neither fills nor opens a gap": (
        pages(
            make_page(1, 1, body="<html>"),
            make_page(2, 1, done=True),
            make_page(2, 1, body="{"),
        ),
        [(1, 1, None)],
    ),
    "pull_changes: a record is judged against all earlier pulls": (
        make_record_lines(
            *(version(key, 5) for key in "abc"),
            *(version(key, ts, APRIL) for key, ts in zip("abcd", (6, 5, 3, 1))),
            version("c", 4, AUGUST),
        ),
        [
            (MARCH, 3, 0, 3, 0, 0, 0),
            (APRIL, 4, 0, 1, 1, 1, 1),
            (AUGUST, 1, 0, 0, 0, 0, 1),
        ],
    ),
    "pull_changes: lines count each time, records once": (
        make_record_lines(
            version("a", 1), version("a", 2), (MARCH, {"Id": "b"}), (MARCH, "[")
        ),
        [(MARCH, 4, 2, 1, 0, 0, 0)],
    ),
    "record_history: a state that returns starts a new period": (
        make_record_lines(
            *(version("a", ts, StageName=stage) for ts, stage in enumerate("XXYX"))
        ),
        [
            ("a", "0", "2", "X", None, False),
            ("a", "2", "3", "Y", None, False),
            ("a", "3", None, "X", None, False),
        ],
    ),
    "record_history: of equal stamps the last line counts, and numbers compare by value": (
        make_record_lines(
            version("a", 1, Amount=9),
            version("a", 1, Amount=2),
            version("a", 2, Amount=2.0),
        ),
        [("a", "1", None, None, 2.0, False)],
    ),
    "record_history: only JSON true deletes, and quoted digits are no amount": (
        make_record_lines(
            version("a", 1, IsDeleted="true", Amount="7"),
            version("a", 2, IsDeleted=True),
        ),
        [("a", "1", "2", None, None, False), ("a", "2", None, None, None, True)],
    ),
    "snapshot_diff: deletes remove and revivals add": (
        make_record_lines(
            version("gone", 1),
            version("gone", 2, AUGUST, IsDeleted=True),
            version("back", 1, IsDeleted=True),
            version("back", 2, AUGUST),
            version("brief", 2, AUGUST, IsDeleted=True),
        ),
        [("gone", "removed", None), ("back", "added", None)],
    ),
    "snapshot_diff: changed fields are named in a fixed order": (
        make_record_lines(
            version("a", 1, Amount=1),
            version("a", 2, AUGUST, StageName="", Owner={"Name": "K"}),
        ),
        [("a", "changed", "Amount,Owner.Name,StageName")],
    ),
    "snapshot_diff: late old versions and other fields change nothing": (
        make_record_lines(
            version("a", 5),
            version("a", 4, AUGUST, Amount=3),
            version("a", 6, AUGUST, Name="N"),
        ),
        [],
    ),
    "opportunity_stage_trend: records carry forward through a pull without versions": (
        make_record_lines(
            version("a", 1, StageName="X", Amount=2), version("b", 1), (APRIL, "{")
        ),
        [
            (MARCH, "X", 1, 1, 2.0),
            (MARCH, None, 1, 1, None),
            (APRIL, "X", 1, 0, 2.0),
            (APRIL, None, 1, 0, None),
        ],
    ),
    "opportunity_stage_trend: a revived record enters again, a late old version does not": (
        make_record_lines(
            version("a", 2),
            version("a", 3, APRIL, IsDeleted=True),
            version("a", 4, AUGUST),
            version("a", 1, AUGUST, StageName="X"),
        ),
        [(MARCH, None, 1, 1, None), (AUGUST, None, 1, 1, None)],
    ),
    "merge_partial_records: null clears a field and absence does not": (
        pages(
            make_page(
                1, 1, {"Id": "a", "Email": "e", "Phone": "p"}, {"Title": "no id"}
            ),
            make_page(2, 1, {"Id": "a", "Email": None}, day=2),
        ),
        [("a", None, None, "p", None, 2, at(2))],
    ),
    "merge_partial_records: the time of fetching comes before the order of delivery": (
        pages(
            make_page(
                1,
                1,
                {"Id": "a", "Title": "first"},
                {"Id": "a", "Title": "second"},
                day=2,
            ),
            make_page(2, 1, {"Id": "a", "Title": "superseded"}, day=3),
            make_page(2, 1, {"Id": "a", "Title": "older"}),
        ),
        [("a", None, None, None, "second", 3, at(2))],
    ),
    "response_completeness: the first page's total must match records and ids": (
        pages(
            make_page(1, 1, {"Id": "a"}, totalSize=2),
            make_page(1, 2, {"Id": "A"}, totalSize=9, done=True),
            make_page(2, 1, {"Id": "a"}, {"Id": "a"}, totalSize=2, done=True),
            make_page(3, 1, done=True),
        ),
        [
            (1, 2, 2, 2, 2, 2, "complete"),
            (2, 1, 1, 2, 1, 2, "miscounted"),
            (3, 1, 1, 0, 0, None, "miscounted"),
        ],
    ),
    "response_completeness: a gap or an unfinished last page is incomplete": (
        pages(
            make_page(1, 2, done=True),
            make_page(2, 1, done=True),
            make_page(2, 1),
            make_page(3, 1, body="[]"),
        ),
        [
            (1, 1, 1, 0, 0, None, "incomplete"),
            (2, 2, 1, 0, 0, None, "incomplete"),
            (3, 1, 0, 0, 0, None, "unreadable"),
        ],
    ),
    "child_records: places count cases without comments, and totals limit nothing": (
        pages(
            make_page(1, 1, {"Comments": {"records": [{"Id": "superseded"}]}}),
            make_page(
                1,
                1,
                {},
                {"Id": "c", "Comments": {"totalSize": 1, "records": [{}, {"Id": "x"}]}},
            ),
            of="Case",
        ),
        [(1, 1, 2, 1, None, None, None, "c"), (1, 1, 2, 2, "x", None, None, "c")],
    ),
    "schema_drift: only nulls differ from absence": (
        make_record_lines(
            (MARCH, {"old": None, "same": 1}), (AUGUST, {"new": None, "same": 2.5})
        ),
        [(AUGUST, "old", "", None), (AUGUST, "new", None, "")],
    ),
    "schema_drift: kinds are listed in order, against the nearest run with an object": (
        make_record_lines(
            (MARCH, {"f": 1}), (APRIL, "[]"), (AUGUST, {"f": "1"}), (AUGUST, {"f": []})
        ),
        [(AUGUST, "f", "number", "array,string")],
    ),
    "catalog_conformance: the last declaration decides what fits": (
        make_record_lines(
            *((MARCH, {"f": value, "attributes": {}}) for value in (1, "1", "2", None))
        )
        | fields(
            ("Opportunity", "f", None, "Text(9)"),
            ("Opportunity", "f", None, "Currency"),
        ),
        [("f", True, "Currency", 3, 2)],
    ),
    "catalog_conformance: undeclared and unused fields both appear": (
        make_record_lines((MARCH, {"F": 1}))
        | fields(("Opportunity", "f", None, "Date"), ("Case", "F")),
        [("F", False, None, 1, 0), ("f", True, "Date", 0, 0)],
    ),
    "data_dictionary: the greatest version gives the least of its labels": (
        table(
            "entity_definitions",
            "QualifiedApiName Version Label",
            *[
                ("A", None, "0"),
                ("A", 1, "1"),
                ("A", 2, None),
                ("A", 2, "b"),
                ("A", 2, "Z"),
            ],
        ),
        [("A", "Z", True, 0, 0, 0)],
    ),
    "data_dictionary: a field counts once, as last delivered": (
        fields(
            ("A", "f", "L", "Text"),
            ("A", "f", None, "Lookup(B)"),
            ("A", "g", "L", "lookup(B)"),
        ),
        [("A", None, False, 2, 1, 1)],
    ),
    "label_collisions: a numbered label clashes with one that is written so, in any case": (
        fields(("A", "a", "É"), ("A", "b", "É"), ("A", "C", "é2"), ("B", "d", "É2")),
        [("A", "é2", 2, ["C", "b"])],
    ),
    "label_collisions: a relabelled field leaves its clash, and nulls never clash": (
        fields(
            ("A", "a", "X"), ("A", "b", "x"), ("A", "b", "x "), ("A", "c"), ("A", "d")
        ),
        [],
    ),
    "grouped_query: copies count once, and unknown accounts have no industry": (
        table("accounts", "Id Industry", ("a", "Retail"))
        | table(
            "activities",
            "Id AccountId CreatedDate DurationSeconds",
            *[
                ("1", "a", at(9), 5),
                ("1", "a", at(9), 5),
                ("2", "a", at(40), 2),
                ("3", "gone"),
            ],
        ),
        [
            ("month", "Retail", MARCH, 1, 1, 5),
            ("month", "Retail", APRIL, 1, 1, 2),
            ("month", None, None, 1, 1, None),
            ("industry", "Retail", None, 2, 1, 7),
            ("industry", None, None, 1, 1, None),
            ("total", None, None, 3, 2, 7),
        ],
    ),
    "accounts_with_children: the five newest, ties by id and undated ones last": (
        table("accounts", "Id Name", ("a", "Busy"), ("b", "Idle"))
        | table(
            "activities",
            "Id AccountId CreatedDate",
            *[
                ("0", "a"),
                ("1", "a"),
                ("2", "a", at(1)),
                ("3", "a", at(5)),
                ("4", "a", at(5)),
            ],
            *[("5", "a", at(9)), ("5", "a", at(9)), ("6", "A", at(9))],
        ),
        [("a", "Busy", 6, ["5", "3", "4", "2", "0"]), ("b", "Idle", 0, [])],
    ),
    "duplicate_leads: the earliest dated lead survives, whatever the case and padding": (
        table(
            "leads",
            "Id Email CreatedDate",
            ("1", "é@x"),
            ("2", " É@x ", at(2)),
            ("3", "é@x\t"),
        ),
        [("1", "é@x", "2", 2), ("2", "é@x", "2", 2)],
    ),
    "duplicate_leads: blanks and placeholders are no addresses": (
        table(
            "leads", "Id Email", *zip("123456", [None, " ", "NONE@unknown.invalid"] * 2)
        ),
        [],
    ),
    "account_overview: a contact belongs to the account that was last stated": (
        table("accounts", "Id Name", ("a", "N"))
        | pages(
            make_page(
                1,
                1,
                *({"Id": key, "Account": {"Id": "a"}} for key in ("stays", "leaves")),
            ),
            make_page(2, 1, {"Id": "stays"}, {"Id": "leaves", "Account": None}, day=2),
        )
        | make_record_lines(
            version("won", 1, AccountId="a", StageName="Won", Amount=3),
            version("open", 1, AccountId="a", Amount=5),
            version(
                "gone", 1, AccountId="a", StageName="Won", Amount=7, IsDeleted=True
            ),
        ),
        [("a", "N", 0, 0, 1, 2, 3.0)],
    ),
}


def test_field_profile_counts_code_points_and_breaks_ties_by_min_value(
    spark, export, tmp_path
):
    subjects = zip("112345", ["b", "b", "B", "B", "😀😀", None])
    export_dir = write_export(
        tmp_path, export, table("activities", "Id Subject", *subjects, ("6", ""))
    )
    profile = {
        row[0]: row[1:]
        for row in get_all_jobs()["field_profile"](spark, export_dir).collect()
    }
    assert profile["Subject"] == (1, 6, 4, 2, "B", 2)
    assert profile["Campaign.Owner.Name"] == (7, 0, 0, None, None, 0)
