"""Tests for ``ObjectStore`` extracts, relationships, SQL queries and catalog metadata."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from objectframe import Metadata, ObjectStore, Relationship
from objectframe.operators.catalog import FIELD_SCHEMA
from objectframe.plans import dates
from tests.support import assert_rows, rows, settings, values

ACCOUNT_COLUMNS = [
    "Id",
    "Name",
    "ParentId",
    "OwnerId",
    "Created",
    "Site.city",
    "Site.geo.lat",
]


@pytest.fixture(scope="module")
def store(spark, frame):
    accounts_df = frame(
        """Id string, attributes struct<type string>,
           Site struct<geo struct<lat double>, city string>,
           Name string, ParentId string, OwnerId string, Created timestamp_ntz""",
        ("a1", ("Account",), None, "O'Brien", None, "u1", dt.datetime(2024, 1, 1, 12)),
        (
            "a2",
            ("Account",),
            ((1.5,), "Rome"),
            "Acme",
            "a1",
            "u2",
            dt.datetime(2024, 1, 2),
        ),
        ("a3", None, (None, "Oslo"), "FIELDS(ALL) = null", "a1", None, None),
        ("a4", None, None, None, "gone", "u1", dt.datetime(2024, 1, 4)),
    )
    users_df = frame(
        "Id string, Name string, IsActive boolean",
        ("u1", "Kim", True),
        ("u2", "Al", False),
    )
    labels = [
        ("Id", "Name"),
        ("Name", "Name"),
        ("ParentId", "Name2"),
        ("OwnerId", "stale"),
        ("OwnerId", "NAME"),
        ("Created", None),
        ("Site.city", "Town `or` city."),
    ]
    fields = [
        ("Account", i, "f", label, name, "Text")
        for i, (name, label) in enumerate(labels)
    ]
    fields.append(("User", 99, "f", "Name", "Id", "Id"))
    objects = {
        "Account": accounts_df,
        "User": users_df,
        "Empty": accounts_df.limit(0),
        "FieldDefinition": frame(FIELD_SCHEMA, *fields[::-1]),
    }
    relationships = [
        Relationship("Account", "Parent", "ParentId", "Account"),
        Relationship("Account", "Owner", "OwnerId", "User"),
    ]
    return ObjectStore(spark, objects, relationships)


@pytest.mark.parametrize("fields", [None, "", " , ", [], (), set()])
def test_empty_field_list_selects_all_columns(store, fields):
    assert store.extract("Account", fields).columns == ACCOUNT_COLUMNS


@pytest.mark.parametrize(
    ("fields", "columns"),
    [
        (("Id",), ["Id"]),
        ("Site.city ,Id", ["Site.city", "Id"]),
        (["Site.city", "Id"], ["Site.city", "Id"]),
        ({"Created", "Name", "Id"}, ["Id", "Name", "Created"]),
        ("id, ID, site.GEO.lat, owner.name", ["Id", "Site.geo.lat", "Owner.Name"]),
        ("Site, Id", ["Id", "Site.city", "Site.geo.lat"]),
        ("Site, Site.city", ["Site.city", "Site.geo.lat"]),
        ("Owner", ["Owner.Id", "Owner.Name", "Owner.IsActive"]),
    ],
)
def test_field_list_resolves_to_columns(store, fields, columns):
    assert store.extract("account", fields).columns == columns


@pytest.mark.parametrize("fields", ["Nope", "Site.nope", "Name.first", "Owner.Nope"])
def test_unknown_field_error_includes_name(store, fields):
    with pytest.raises(KeyError, match=fields):
        store.extract("Account", fields)


def test_unknown_object_error_includes_name(store):
    with pytest.raises(KeyError, match="Nope"):
        store.extract("Nope")


@pytest.mark.parametrize(
    ("where", "ids"),
    [
        (None, ["a1", "a2", "a3", "a4"]),
        ("  ", ["a1", "a2", "a3", "a4"]),
        ("Site.city = 'Oslo'", ["a3"]),
        (lambda: F.col("Name") == "O'Brien", ["a1"]),
        ("Parent.Owner.IsActive AND Name != 'Owner.Nope'", ["a2", "a3"]),
        ("Parent.Id IS NULL", ["a1", "a4"]),
    ],
)
def test_filter_can_reference_unselected_fields(store, where, ids):
    where = where() if callable(where) else where
    assert values(store.extract("Account", "Id", where)) == ids
    assert rows(store.total_size("Account", where)) == [(len(ids),)]


def test_unmatched_foreign_key_yields_null_ancestor_fields(store):
    assert_rows(
        store.extract("Account", "Id, Owner.Name, Parent.Name, Parent.Owner.Name"),
        [
            ("a1", "Kim", None, None),
            ("a2", "Al", "O'Brien", "Kim"),
            ("a3", None, "O'Brien", "Kim"),
            ("a4", "Kim", None, None),
        ],
    )


def test_order_by_applies_before_limit_and_accepts_any_field(store):
    for order_by in (["Owner.Name", F.desc("Id")], "Owner.Name ASC, id desc"):
        sorted_df = store.extract("Account", "Id", limit=3, order_by=order_by)
        assert rows(sorted_df) == [("a3",), ("a2",), ("a4",)]
    assert values(store.extract("Account", "Id", limit=1, order_by=F.desc("Id"))) == [
        "a4"
    ]


@pytest.mark.parametrize(("limit", "size"), [(None, 4), (0, 0), (3, 3), (9, 4)])
def test_limit_caps_row_count(store, limit, size):
    assert len(rows(store.extract("Account", limit=limit))) == size
    assert rows(store.total_size("Account", limit=limit)) == [(size,)]


def test_placeholder_row_is_added_only_to_empty_results(store):
    assert rows(store.extract("Empty")) == []
    assert rows(store.extract("Empty", placeholder=True)) == [
        (None,) * len(ACCOUNT_COLUMNS)
    ]
    assert values(store.extract("User", placeholder=True)) == ["u1", "u2"]


def test_keep_own_retains_metadata_columns(store):
    assert (
        "attributes.type"
        in store.extract("Account", metadata=Metadata.KEEP_OWN).columns
    )


def test_columns_do_not_depend_on_rows(store):
    assert store.columns("Empty") == store.columns("Account") == ACCOUNT_COLUMNS


def test_lookup_on_top_level_nested_and_parent_fields(store):
    assert values(store.lookup("Account", on="Site.city", keys=["Oslo"])) == ["a3"]
    df = store.lookup(
        "Account", "Id, Owner.Id", on="Owner.Name", keys=["KIM"], ignore_case=True
    )
    assert_rows(df, [("a1", "u1"), ("a4", "u1")])
    df = store.lookup(
        "Account", "Owner.Name", on="Id", keys=["a1", "a2"], where="Owner.IsActive"
    )
    assert values(df) == ["Kim"]


def test_bound_parameters_prevent_sql_injection(store):
    sql = "SELECT Id FROM Account WHERE Name = :name"
    assert values(store.query(sql, {"name": "O'Brien"})) == ["a1"]
    assert values(store.query(sql, {"name": "x' OR '1' = '1"})) == []
    assert values(store.query(sql.replace(":name", "?"), ["Acme"])) == ["a2"]


@pytest.mark.parametrize(
    "value", ["\\' OR true --", "${spark.app.name}", ":value ? {x}", "a\nb"]
)
def test_bound_parameters_preserve_special_characters(store, value):
    assert rows(store.query("SELECT :value AS same", {"value": value})) == [(value,)]


def test_query_supports_full_spark_sql_syntax(store):
    sql = """
        WITH owned AS (SELECT OwnerId, count(*) AS n FROM account GROUP BY 1) -- it's {fine}
        SELECT Name, n FROM `User` JOIN owned ON Id = OwnerId ORDER BY n DESC;
    """
    assert rows(store.query(sql)) == [("Kim", 2), ("Al", 1)]


def test_query_flattens_results_and_leaves_temp_views_unchanged(spark, store):
    spark.range(1).createTempView("Account")
    try:
        assert store.query("SELECT * FROM Account").columns == ACCOUNT_COLUMNS
        assert spark.table("Account").columns == ["id"]
        assert [table.name for table in spark.catalog.listTables()] == ["account"]
    finally:
        spark.catalog.dropTempView("Account")


def test_query_rejects_ddl_statements(store):
    with pytest.raises(ParseException):
        store.query("DROP VIEW Account")


def test_saved_query_fields_all_excludes_parent_filter_columns(store):
    df = store.saved_query("SELECT fields( all ) FROM Account WHERE Owner.Name = 'Al'")
    assert df.columns == ACCOUNT_COLUMNS
    assert values(df) == ["a2"]


def test_saved_query_names_columns_by_field_path(store):
    df = store.saved_query(
        "SELECT Name, a.Owner.Name, Parent.Owner.Name, Site.geo.lat, Parent.Name AS boss"
        " FROM Account a WHERE Id = 'a2'"
    )
    assert df.columns == [
        "Name",
        "Owner.Name",
        "Parent.Owner.Name",
        "Site.geo.lat",
        "boss",
    ]
    assert rows(df) == [("Acme", "Al", "Kim", 1.5, "O'Brien")]


def test_saved_query_groups_by_parent_field(store):
    sql = "SELECT Owner.Name, COUNT(Id) n FROM Account GROUP BY Owner.Name HAVING COUNT(Id) > 1"
    df = store.saved_query(sql)
    assert (df.columns, rows(df)) == (["Owner.Name", "n"], [("Kim", 2)])


def test_parent_field_does_not_shadow_child_field_with_same_name(store):
    sql = "SELECT Id, Parent.Name FROM Account ORDER BY Name DESC"
    assert [row.Id for row in store.saved_query(sql).collect()] == [
        "a1",
        "a3",
        "a2",
        "a4",
    ]


def test_field_path_can_be_qualified_with_object_name(spark, frame, store):
    relationships = [
        *store.relationships,
        Relationship("Task", "Account", "AccountId", "Account"),
    ]
    objects = {
        "Account": store.table("Account"),
        "Task": frame("AccountId string", ("a2",)),
    }
    sql = """SELECT Account.Name FROM Account
              WHERE Id IN (SELECT AccountId FROM Task WHERE Account.Name = 'Acme')"""
    assert values(ObjectStore(spark, objects, relationships).saved_query(sql)) == [
        "Acme"
    ]


def test_saved_query_filters_field_definitions_by_object(store):
    sql = "SELECT FIELDS(ALL) FROM FieldDefinition WHERE EntityDefinition.QualifiedApiName = :name"
    df = store.saved_query(sql, {"name": "User"})
    assert rows(df) == [("User", 99, "f", "Name", "Id", "Id")]


def test_saved_query_supports_count_and_count_distinct(store):
    counts_df = store.saved_query(
        "SELECT COUNT(), COUNT_DISTINCT(OwnerId) FROM Account"
    )
    assert rows(counts_df) == [(4, 2)]


@pytest.mark.parametrize(
    ("where", "ids"),
    [
        ("CALENDAR_YEAR(Created) = 2024 AND DAY_ONLY(Created) = 2024-01-01", ["a1"]),
        ("DAY_IN_WEEK(Created) = 2 AND HOUR_IN_DAY(Created) = 12", ["a1"]),
        ("DAY_IN_MONTH(Created) = 2 OR day_in_year(Created) = 4", ["a2", "a4"]),
        ("Name = null", ["a4"]),
        ("ParentId!=NULL AND OwnerId <> null", ["a2", "a4"]),
        ("Name = 'FIELDS(ALL) = null'", ["a3"]),
        (r"Name = 'O\'Brien'", ["a1"]),
        ("Created >= 2024-01-02", ["a2", "a4"]),
        ("Created = 2024-01-01T12:00:00Z", ["a1"]),
        ("Created = 2024-01-01T09:00:00.000-03:00", ["a1"]),
    ],
)
def test_saved_query_supports_date_functions_and_literals(spark, store, where, ids):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert values(store.saved_query(f"SELECT Id FROM Account WHERE {where}")) == ids


@pytest.mark.parametrize(
    "text",
    [
        "SELECT Id, (SELECT Id FROM Children) FROM Account",
        "SELECT Id FROM Account WHERE Created = LAST_FISCAL_YEAR",
    ],
)
def test_saved_query_raises_on_unsupported_syntax(store, text):
    with pytest.raises(AnalysisException):
        store.saved_query(text)


@pytest.mark.parametrize(
    ("where", "ids"),
    [
        ("OwnerId != 'u1'", "a2 a3"),
        ("NOT OwnerId = 'u1'", "a2 a3"),
        ("NOT (OwnerId = 'u1' OR Name = 'Acme') AND Id > 'a'", "a3"),
        ("(NOT Name LIKE '%e%')", "a3 a4"),
        ("Name NOT LIKE '%e%'", "a3 a4"),
        ("NOT Owner.IsActive", "a2 a3"),
        ("NOT Created < 2024-01-02T00:00:00Z", "a2 a3 a4"),
        ("Name IS NOT NULL AND NOT CALENDAR_YEAR(Created) = 2024", "a3"),
        ("OwnerId IN ('u2', null)", "a2 a3"),
        ("OwnerId IN ('u2', 'null')", "a2"),
        ("OwnerId NOT IN ('u1')", "a2 a3"),
        ("OwnerId NOT IN ('u1', null)", "a2"),
        ("Owner.Name NOT IN (null, 'Al (not) in')", "a1 a2 a4"),
        ("Id NOT IN (SELECT ParentId FROM Account)", "a2 a3 a4"),
        ("OwnerId NOT IN (SELECT Id FROM User WHERE Name IN ('Kim', ')'))", "a2 a3"),
        ("Parent.OwnerId IN (SELECT Id FROM User) OR Id = 'a4'", "a2 a3 a4"),
        (
            "ParentId IN (SELECT Id FROM Account WHERE OwnerId IN (SELECT Id FROM User))",
            "a2 a3",
        ),
    ],
)
def test_saved_query_uses_null_safe_comparisons(store, where, ids):
    df = store.saved_query(f"SELECT FIELDS(ALL) FROM Account WHERE {where}")
    assert (df.columns, values(df)) == (ACCOUNT_COLUMNS, ids.split())


def test_positional_parameters_bind_in_subquery(store):
    sql = "SELECT Id FROM Account WHERE Id > ? AND OwnerId IN (SELECT Id FROM User WHERE Name = ?)"
    assert values(store.saved_query(sql, ["a1", "Kim"])) == ["a4"]


@pytest.mark.parametrize(
    ("where", "ids"),
    [
        ("Created = TODAY", "a2"),
        ("Created != today", "a1 a3 a4"),
        ("NOT Created <= YESTERDAY", "a2 a3 a4"),
        ("Created < TODAY OR Name = 'Created = TODAY'", "a1"),
        ("Created >= TOMORROW", "a4"),
        ("Created > NEXT_N_DAYS:1", "a4"),
        ("Parent.Created = LAST_N_DAYS:1", "a2 a3"),
    ],
)
def test_relative_dates_resolve_against_as_of_date(store, where, ids):
    df = store.saved_query(
        f"SELECT Id FROM Account WHERE {where}", as_of=dt.date(2024, 1, 2)
    )
    assert values(df) == ids.split()


@pytest.mark.parametrize(
    ("words", "first", "after"),
    [
        ("LAST_N_DAYS:30", "2024-01-15", "2024-02-15"),
        ("NEXT_90_DAYS", "2024-02-15", "2024-05-15"),
        ("N_DAYS_AGO:14", "2024-01-31", "2024-02-01"),
        ("THIS_WEEK", "2024-02-12", "2024-02-19"),
        ("LAST_N_MONTHS:2", "2023-12-01", "2024-02-01"),
        ("NEXT_QUARTER", "2024-04-01", "2024-07-01"),
        ("LAST_YEAR", "2023-01-01", "2024-01-01"),
    ],
)
def test_relative_dates_resolve_to_half_open_ranges(words, first, after):
    assert tuple(map(str, dates.span(words, dt.date(2024, 2, 14)))) == (first, after)


def test_saved_query_selects_standard_and_custom_fields(spark, frame, store):
    site_store = ObjectStore(
        spark, {"Site": frame("Id int, Area__c int, Name int", (1, 2, 3))}
    )
    assert site_store.saved_query("SELECT FIELDS(STANDARD) FROM Site").columns == [
        "Id",
        "Name",
    ]
    assert site_store.saved_query("SELECT FIELDS(CUSTOM) FROM Site").columns == [
        "Area__c"
    ]
    assert store.saved_query("SELECT FIELDS(CUSTOM), Id FROM User").columns == ["Id"]


def test_field_definition_joins_to_latest_entity_definition(spark, frame, store):
    entity_df = frame(
        "QualifiedApiName string, Label string, Version int, IsQueryable boolean",
        *[
            ("User", "Old", 1, True),
            ("User", "Staff", 2, False),
            ("User", "Team", 2, True),
        ],
    )
    catalog_store = ObjectStore(
        spark,
        {
            "EntityDefinition": entity_df,
            "FieldDefinition": store.table("FieldDefinition"),
        },
    )
    sql = """SELECT EntityDefinition.QualifiedApiName, EntityDefinition.Label FROM FieldDefinition
              WHERE QualifiedApiName = 'Id' AND EntityDefinition.IsQueryable != true"""
    df = catalog_store.saved_query(sql)
    assert df.columns == ["EntityDefinition.QualifiedApiName", "EntityDefinition.Label"]
    assert_rows(df, [("Account", None), ("User", "Staff")])


def test_join_adds_numeric_suffix_to_duplicate_column_names(store):
    join_sql = (
        "FROM Account a JOIN User u ON u.Id = a.OwnerId WHERE a.Id = 'a2'; -- one row"
    )
    names_df = store.query(f"SELECT a.Name, u.name, 1 AS Name2 {join_sql}")
    assert (names_df.columns, rows(names_df)) == (
        ["Name", "name3", "Name2"],
        [("Acme", "Al", 1)],
    )
    joined_df = store.query(
        "SELECT * FROM Account a JOIN Account b ON b.Id = a.ParentId"
    )
    assert sorted(joined_df.columns) == sorted(
        c + n for c in ACCOUNT_COLUMNS for n in ("", "2")
    )
    assert_rows(joined_df.select("Id", "Id2"), [("a2", "a1"), ("a3", "a1")])


@pytest.mark.parametrize("limit", [0, 3, 5000])
def test_limit_pushdown_below_parent_joins_preserves_results(store, large_data, limit):
    fields = "Id, Site.city, Owner.Name, Parent.Owner.Name"
    all_rows = rows(store.extract("Account", fields, order_by="Name DESC"))
    top_n_df = store.extract("Account", fields, limit=limit, order_by="Name DESC")
    assert rows(top_n_df) == all_rows[:limit]
    unordered_rows = rows(store.extract("Account", fields, limit=limit))
    assert len(set(unordered_rows)) == min(limit, 4) and set(unordered_rows) <= set(
        all_rows
    )


def test_fields_are_sorted_by_ordinal_with_duplicate_labels_numbered(store):
    labels = [row.Label_index for row in store.fields("Account").collect()]
    assert labels == [
        "Name",
        "Name2",
        "Name2",
        "stale",
        "NAME",
        None,
        "Town `or` city.",
    ]


def test_labels_use_latest_field_definition(store):
    assert store.labels("Account", "OwnerId, Created") == {
        "Created": None,
        "OwnerId": "NAME",
    }
    assert store.labels("User") == {"Id": "Name"}
    assert store.labels("x' OR '1' = '1") == {}


def test_labelled_columns_are_unique_ignoring_case(store):
    labelled_df = store.extract("Account", labels=True)
    assert labelled_df.columns == [
        "Name",
        "Name2",
        "Name2_ParentId",
        "NAME_OwnerId",
        "Created",
        "Town `or` city.",
        "Site.geo.lat",
    ]
    assert_rows(labelled_df, rows(store.extract("Account")))


def test_store_without_catalog_infers_metadata_from_schema(spark, store):
    user_store = ObjectStore(spark, {"User": store.table("User")})
    assert rows(user_store.objects()) == [("User", None)]
    data_types = [row.DataType for row in user_store.fields("User").collect()]
    assert data_types == ["string", "string", "boolean"]
    assert user_store.extract("User", labels=True).columns == ["Id", "Name", "IsActive"]


def test_from_folder_loads_parquet_tables(spark, store, tmp_path):
    store.table("User").write.parquet(f"{tmp_path}/User.parquet")
    (tmp_path / "notes.txt").touch()
    loaded_store = ObjectStore.from_folder(spark, str(tmp_path))
    assert loaded_store.names == ("User",)
    assert values(loaded_store.extract("User")) == ["u1", "u2"]


def test_relationships_are_inferred_from_catalog(spark, frame, store):
    data_types = {
        "OwnerId": "Lookup(User)",
        "Deputy__c": "Lookup(User)",
        "CaseId": "Lookup(Case)",
    }
    fields = [
        ("Site__c", i, None, None, *field) for i, field in enumerate(data_types.items())
    ]
    objects = {
        "Site__c": frame("OwnerId string, Deputy__c string", ("u1", "u2")),
        "User": store.table("User"),
        "FieldDefinition": frame(FIELD_SCHEMA, *fields),
    }
    site_store = ObjectStore(spark, objects).with_catalog_relationships()
    assert [rel.name for rel in site_store.relationships] == ["Deputy__r", "Owner"]
    assert rows(site_store.extract("Site__c", "Owner.Name, Deputy__r.Name")) == [
        ("Kim", "Al")
    ]


def test_duplicate_parent_ids_are_reported(spark, frame):
    store = ObjectStore(spark, {"User": frame("Id string", ("u1",), ("u2",), ("u1",))})
    assert rows(store.repeated_ids("User")) == [("u1", 2)]
