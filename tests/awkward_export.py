"""Generate a small export covering the edge cases that the tables' data contracts allow.

All data is synthetic, including the deliberately corrupted JSON. Values are sampled from short
lists so that ties, duplicates and nulls are common. Keys are skewed: one value of each accounts
for about a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

NUM_ROWS = 2400
ABSENT = object()

TEXTS = [
    None,
    "",
    " ",
    "Call",
    "call",
    "Call2",
    "O'Neil",
    "o'neil",
    "Émile",
    "訪問",
    "😀",
    "�",
]
LABELS = [None, "", "Name", "NAME", "Name2", "name_email", "a.b", "`x`", "País", "PAÍS"]
EMAILS = [
    None,
    "",
    " ",
    "none@unknown.invalid",
    "NONE@unknown.invalid ",
    "É@x.example",
    "😀",
    "a",
]
NOTES = [
    None,
    "",
    "a\nREFUND",
    "refund\n",
    "re\nquote",
    "re😀quote",
    "requote",
    "10%",
    "100",
]
DATA_TYPES = [
    None,
    "Text(8)",
    "text",
    "Number",
    "Checkbox",
    "Date/Time",
    "Lookup(User)",
    "Lookup",
]
TIMES = [
    None,
    dt.datetime(1969, 12, 31, 23, 59, 59),
    dt.datetime(2018, 11, 4, 0, 30),
    dt.datetime(2024, 6, 30, 23, 59, 59, 999999),
    dt.datetime(2024, 7, 1),
]
NUMBERS = [None, 0, 7, 8, 77, 2**53, 2**53 + 1, 2**63 - 1, -(2**63)]
NUMBER_KEYS = [
    *("9007199254740993", " +007\t", "-0", "7.0", "7e0", "7 ", "٧", "7 7", "+", "nan"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 30 + "8",
    ),
]
NON_OBJECT_LINES = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    '[{"Id":"a"}]',
    '{"Id":',
    "<html>",
    "{'Id':'a'}",
]
JSON_VALUES = [
    ABSENT,
    None,
    "",
    "1",
    1,
    1.0,
    2.5,
    True,
    False,
    [],
    ["a", None],
    [1],
    {},
    {"x": 1},
]


def write_export(
    folder: Path, template_dir: str, rows_by_table: dict[str, list[dict]]
) -> str:
    """Write each table as a Parquet directory, with the schemas from ``template_dir``."""
    for name in TABLES:
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        rows = rows_by_table.get(name, [])
        path = folder / f"{name}.parquet"
        path.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema), path / f"{part}.parquet"
            )
    return str(folder)


def permute_index(index: int) -> int:
    """Map each index to a unique number in permuted order, using a prime modulus."""
    return index * 7919 % 100_003


class EdgeCaseGenerator(random.Random):
    """Generate rows for every table from a single seed."""

    def tables(self) -> dict[str, list[dict]]:
        row_counts = {
            "crm_users": 6,
            "record_types": 3,
            "entity_definitions": 60,
            "response_pages": 600,
        }
        return {
            name: [
                getattr(self, name)(index)
                for index in range(row_counts.get(name, NUM_ROWS))
            ]
            for name in TABLES
        }

    def accounts(self, index: int) -> dict:
        # The hierarchy includes a five-account cycle, a self-reference and a forty-level chain.
        fixed_parents = {
            **{n: n % 5 + 1 for n in range(1, 6)},
            6: 6,
            **{n: n + 1 for n in range(10, 50)},
        }
        geo = self.choice([None, {}, {"latitude": -0.5, "longitude": 1e300}])
        parent_id = (
            f"a{fixed_parents[index]}"
            if index in fixed_parents
            else self.link("a", NUM_ROWS)
        )
        return {
            "Id": f"a{index}",
            "Name": self.choice(TEXTS),
            "AccountNumber": self.choice(NUMBERS),
            "ParentId": parent_id if index else None,
            "OwnerId": self.link("u", 6),
            "RecordTypeId": self.link("r", 3),
            "BillingAddress": self.choice(
                [None, {"country": self.choice(TEXTS), "geo": geo}]
            ),
            "Industry": self.choice([None, "", "Retail", "retail"]),
            "Tags": self.choice([None, [], [None], ["a", "a"]]),
            "CreatedDate": self.time(),
        }

    def leads(self, index: int) -> dict:
        phones = [
            None,
            "1234567",
            "١٢٣٤٥٦٧٨",
            f"+1 (000) {self.randrange(NUM_ROWS):04d}",
        ]
        return {
            "Id": f"l{index}",
            "FirstName": self.choice(TEXTS),
            "Email": self.email(),
            "Phone": self.choice([*phones, f"1000{self.randrange(NUM_ROWS):04d}"]),
            "Company": self.choice(TEXTS),
            "LeadSource": self.choice(
                [None, "Web", "web", "Web ", "Owner's Network", "None"]
            ),
            "Rating": self.choice([None, "Hot", "hot"]),
            "NumberOfEmployees": self.choice([None, -1, 0, 500, 2**63 - 1]),
            "Products": self.choice([None, [], [None], ["a", None, "a"]]),
            "Quantities": self.choice([None, [], [None, 2]]),
            "OwnerId": self.link("u", 6),
            "CreatedDate": self.time(),
            "IsConverted": self.choice([None, True, False]),
            "ConvertedAccountId": self.link("a", NUM_ROWS),
        }

    def activities(self, index: int) -> dict:
        # Rows with the same ID must be exact duplicates, so seed the row's generator with its ID.
        activity_id = self.choice([0, index, index, self.randrange(NUM_ROWS)])
        rng = EdgeCaseGenerator(activity_id)
        owner = rng.choice(
            [None, {"Name": rng.choice(TEXTS), "attributes": {"type": "User"}}]
        )
        return {
            "Id": f"t{activity_id}",
            "AccountId": rng.link("a", NUM_ROWS),
            "LeadId": rng.link("l", NUM_ROWS),
            "OwnerId": rng.link("u", 6),
            "Campaign": rng.choice(
                [None, {"Owner": owner, "Name": rng.choice(TEXTS), "Tags": []}]
            ),
            "Subject": rng.choice(["Call"] * 60 + TEXTS),
            "Channel": rng.choice([None, "", "Phone"]),
            "Status": rng.choice([None, "Open", "open", "Completed", "Deferred"]),
            "Priority": rng.choice([None, "High", "High "]),
            "DurationSeconds": rng.choice([None, -5, 0, rng.randrange(10**12)]),
            "DueDate": rng.choice([None, dt.date(1500, 1, 1), dt.date(2024, 7, 1)]),
            "Description": rng.choice([*NOTES, "x" * 3000 + "refund"]),
            "CreatedDate": rng.time(),
        }

    def crm_users(self, index: int) -> dict:
        is_active = [None, True, False][(index + 1) % 3]
        return {"Id": f"u{index}", "Name": self.choice(TEXTS), "IsActive": is_active}

    def record_types(self, index: int) -> dict:
        return {"Id": f"r{index}", "Name": self.choice(TEXTS)}

    def key_lists(self, index: int) -> dict:
        keys = {
            "buyer_emails": self.email(),
            "account_ids": self.link("a", NUM_ROWS),
            "account_numbers": self.choice([None, "", *NUMBER_KEYS]),
            "Buyer_Emails": self.email(),
        }
        list_name = self.choice(["buyer_emails", *keys])
        return {
            "entry_id": index * 3 - 50,
            "list_name": list_name,
            "key_value": keys[list_name],
            "listed_at": self.time(),
        }

    def response_pages(self, index: int) -> dict:
        request_id = self.choice([0, self.randrange(200), self.randrange(200)])
        object_name = ["Contact", "Case"][request_id % 2]
        records = [
            self.response_record(object_name) for _ in range(self.choice([0, 1, 1, 3]))
        ]
        body = self.fields(
            totalSize=self.choice([ABSENT, None, 2, len(records), len(records)]),
            done=self.choice([ABSENT, None, False, True, True]),
            records=self.choice([ABSENT, None, {}, "", *[records] * 30]),
        )
        return {
            "page_id": permute_index(index),
            "request_id": request_id,
            "page_no": self.choice([0, 1, 1, 1, 1, 2, 2, 3]),
            "object_name": object_name,
            "fetched_at": self.choice(TIMES[1:]),
            "body": self.json_text(body),
        }

    def response_record(self, object_name: str) -> dict:
        field_names = {
            "Contact": "LastName Email Phone Title",
            "Case": "Subject Status",
        }[object_name]
        record = self.text_fields(*field_names.split())
        record |= self.fields(
            Id=self.choice([ABSENT, None, "", "c0", f"c{self.randrange(80)}"])
        )
        if object_name == "Contact":
            account = self.text_fields("Id", "Name", "ExtraAttributes") | self.fields(
                Owner=self.maybe(self.text_fields("Name")), Tags=self.maybe(["a", None])
            )
            return record | self.fields(Account=self.maybe(account), Note=None)
        comments = [self.text_fields("Id", "Body") for _ in range(self.randrange(3))]
        return record | self.fields(
            Contact=self.maybe(self.text_fields("LastName", "Email")),
            Comments=self.maybe(self.fields(totalSize=1, records=self.maybe(comments))),
        )

    def record_lines(self, index: int) -> dict:
        def sample_with_noise(*values):
            return self.choice(values if self.random() < 0.85 else JSON_VALUES)

        timestamp = (
            f"2024-03-01T10:{self.randrange(60):02d}:{self.randrange(60):02d}.000+0000"
        )
        edge_case_timestamps = [
            *("2024-02-30T10:00:00.000+0000", "2024-03-01T24:00:00.000+0000"),
            *("2024-03-01T10:00:00.000+0000\n", "2024-03-01T10:00:00Z"),
        ]
        owner = self.text_fields("Name") | self.fields(
            Manager=sample_with_noise(self.text_fields("Name"))
        )
        record = self.text_fields("Name", "AccountId") | self.fields(
            Id=sample_with_noise("o0", f"o{self.randrange(300)}"),
            LastModifiedDate=sample_with_noise(
                *[timestamp] * 30, *edge_case_timestamps
            ),
            StageName=sample_with_noise("Won", "won"),
            Amount=sample_with_noise(100, 100.0, -2.5e-7, 1e40),
            CloseDate=sample_with_noise(
                *["2024-02-29"] * 6, "2023-02-29", "2024-3-1", " 2024-03-01"
            ),
            IsDeleted=sample_with_noise(False, False, True, "true"),
            Owner=sample_with_noise(owner),
            Tags=sample_with_noise(["a"], ["a", 1]),
            NAME=self.choice(JSON_VALUES),
            deep={"a": {"b": {"c": {"d": {"e": index, "attributes": {"f": 1}}}}}},
            **{"odd `key` ['\"]?": self.choice(JSON_VALUES)},
        )
        month_day = self.choice(
            [(1, 1), (6, 30), (7, 1), (9, 30), (10, 1), (12, 1 + index % 31)]
        )
        return {
            "line_id": permute_index(index),
            "run_date": dt.date(2024, *month_day),
            "landed_at": TIMES[-1],
            "line": self.json_text({} if month_day == (12, 24) else record),
        }

    def entity_definitions(self, index: int) -> dict:
        return {
            "QualifiedApiName": self.choice(
                ["Account", "lead", "User", f"X{index % 9}__c"]
            ),
            "Label": self.choice(LABELS),
            "Version": self.choice([None, 1, 2]),
            "IsQueryable": self.choice([None, True, False]),
        }

    def field_definitions(self, index: int) -> dict:
        field_names = "Id FirstName LastName Email Phone Name Amount IsDeleted Owner attributes".split()
        is_hot_key = index % 3 == 0
        object_names = ["Lead", "Opportunity", "lead", f"X{index % 13}__c"]
        return {
            "ordinal": permute_index(index),
            "object_name": "X0__c" if is_hot_key else self.choice(object_names),
            "Id": self.choice(TEXTS),
            "Label": "Name" if is_hot_key else self.choice(LABELS),
            "QualifiedApiName": self.choice(
                [*field_names, f"F{self.randrange(200)}__c"]
            ),
            "DataType": self.choice(DATA_TYPES),
        }

    def link(self, prefix: str, num_parents: int) -> str | None:
        valid_id = f"{prefix}{self.randrange(num_parents)}"
        invalid_id = self.choice(
            [None, None, "", "gone", valid_id.upper(), f"{valid_id} "]
        )
        return self.choice(
            [f"{prefix}0", f"{prefix}0", valid_id, valid_id, valid_id, invalid_id]
        )

    def email(self) -> str | None:
        address = f"p{self.randrange(NUM_ROWS)}@x.example"
        edge_case = self.choice(EMAILS)
        return self.choice(
            ["Hot@x.example", "hot@X.example", address, address.upper(), edge_case]
        )

    def time(self) -> dt.datetime | None:
        timestamp = dt.datetime(2024, 1, 1) + dt.timedelta(days=self.randrange(366))
        return self.choice([timestamp, timestamp, self.choice(TIMES)])

    def maybe(self, value):
        return self.choice([ABSENT, None, value, value, value])

    def fields(self, **values) -> dict:
        return {name: value for name, value in values.items() if value is not ABSENT}

    def text_fields(self, *names: str) -> dict:
        values = {name: self.choice([ABSENT, 'a "b"\n\\', *TEXTS]) for name in names}
        return self.fields(attributes=self.maybe({"type": "T", "url": "/t"}), **values)

    def json_text(self, value: dict) -> str | None:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        corrupted = [
            text[:-1],
            text + text,
            text + "}",
            f"{text},{text}",
            *NON_OBJECT_LINES,
        ]
        return (
            self.choice(corrupted)
            if self.random() < 0.1
            else self.choice([text, f" {text}\t"])
        )
