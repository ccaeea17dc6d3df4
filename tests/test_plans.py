"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from objectframe import ObjectStore, Relationship
from objectframe.jobs import get_all_jobs
from objectframe.jobs.crm import open_store
from tests.support import plan, rows, measure_scan_rows, settings, measure_shuffle_rows

JOBS = get_all_jobs()


def get_plan_details(plan_text: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)$", plan_text, re.MULTILINE))


def find_shuffles_with_column(
    column: str, plan_text: str
) -> list[tuple[str, set[str]]]:
    """Return the first key and columns of each hash shuffle with ``column``, earliest first."""
    pattern = (
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)"
    )
    matches = re.findall(pattern, re.sub(r"#\d+L?", "", plan_text))
    shuffles = ((key, set(columns.split(", "))) for columns, key in matches)
    return [(key, columns) for key, columns in shuffles if column in columns]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("compose_extract", ["EqualTo(Status,Open)", "EqualTo(Priority,High)"]),
        ("filter_in", ["In(LeadSource"]),
        ("sql_query", ["StringContains(Name,O')"]),
        ("parent_filter", ["EqualTo(Industry,Retail)", "EqualTo(IsActive,true)"]),
        (
            "listed_accounts_open_activities",
            ["EqualTo(Status,Open)", "EqualTo(list_name,"],
        ),
        ("child_records", ["EqualTo(object_name,Case)"]),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, export, name, pushed):
    plan_text = plan(JOBS[name](spark, export))
    assert all(
        predicate in get_plan_details(plan_text, "PushedFilters")
        for predicate in pushed
    )
    assert not re.search(
        "Description|attributes", get_plan_details(plan_text, "ReadSchema")
    )


def test_prunes_unselected_nested_fields(spark, export):
    read_schema = get_plan_details(
        plan(JOBS["project_columns"](spark, export)), "ReadSchema"
    )
    assert "Campaign:struct<Owner:struct<Name:string>,Name:string>" in read_schema


def test_prunes_unselected_nested_parent_fields(spark, export):
    read_schema = get_plan_details(
        plan(JOBS["listed_accounts_open_activities"](spark, export)), "ReadSchema"
    )
    assert "BillingAddress:struct<country:string>" in read_schema


def test_saved_query_uses_column_pruning_and_predicate_pushdown(spark, export):
    query = "SELECT Id, Campaign.Name, Lead.Email FROM Activity WHERE Account.Industry = 'Retail'"
    plan_text = plan(open_store(spark, export).saved_query(query))
    assert "Campaign:struct<Name:string>" in get_plan_details(plan_text, "ReadSchema")
    assert "EqualTo(Industry,Retail)" in get_plan_details(plan_text, "PushedFilters")


def test_predicate_pushdown_through_salted_join(spark, export, large_data):
    where = "Status = 'Open' AND Account.Industry = 'Retail'"
    plan_text = plan(
        open_store(spark, export).extract("Activity", "Id, Lead.Email", where)
    )
    assert len(set(re.findall(r"_many_salt#\d+", plan_text))) == 2
    assert (
        "EqualTo(Status,Open)" in plan_text and "EqualTo(Industry,Retail)" in plan_text
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("scan_object", 0),
        ("flatten_structs", 0),
        ("explode_aligned", 0),
        ("filter_like", 0),
        ("union_batches", 0),
        ("ordered_limit", 0),
        ("dedup_keep_last", 1),
        ("number_duplicates", 1),
        ("lookup_key_outcomes", 1),
        ("buyer_lead_attribution", 1),
        ("child_records", 1),
        ("snapshot_diff", 1),
    ],
)
def test_number_of_shuffles(spark, export, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan(JOBS[name](spark, export)), re.M))
        == shuffles
    )


@pytest.mark.parametrize("name", ["dedup_keep_last", "accounts_with_children"])
def test_window_group_limit_is_applied_before_shuffle(spark, export, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(JOBS[name](spark, export), "simple")
    )


@pytest.mark.parametrize(
    "name",
    [
        "child_records",
        "response_completeness",
        "snapshot_diff",
        "pull_changes",
        "detect_nested",
    ],
)
def test_json_is_parsed_in_single_plan_node(spark, export, name):
    plan_lines = plan(JOBS[name](spark, export), "simple").splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


def test_extract_is_lazy(spark):
    failing_df = spark.range(5).selectExpr(
        "id", "string(raise_error('a row was read')) AS Name"
    )
    store = ObjectStore(spark, {"Thing": failing_df})
    extract_df = store.extract(
        "Thing", "Name", "Name > ''", 3, order_by="Name", placeholder=True
    )
    assert extract_df.columns == ["Name"]


@pytest.mark.parametrize("name", ["order_by", "sql_query"])
def test_sorted_jobs_return_rows_in_order(spark, export, name):
    keys = [row[0] for row in rows(JOBS[name](spark, export))]
    assert keys and keys == sorted(keys)


@pytest.mark.parametrize("limit", [None, 5, 5000])
def test_extract_with_parent_path_is_lazy(spark, large_data, limit):
    failing_df = spark.range(5).selectExpr(
        "string(raise_error('a row was read')) AS Id"
    )
    objects = {"Task": failing_df.toDF("ThingId"), "Thing": failing_df}
    store = ObjectStore(
        spark, objects, [Relationship("Task", "Thing", "ThingId", "Thing")]
    )
    assert store.extract("Task", "Thing.Id", limit=limit).columns == ["Thing.Id"]


def test_total_size_applies_limit_before_counting(spark, export):
    store = open_store(spark, export)
    assert "Scan parquet" not in plan(store.total_size("Activity", limit=0))
    plan_text = plan(store.total_size("Activity", limit=200), "simple")
    assert re.search(
        r"count\(1\).*LocalLimit 200.*ReadSchema: struct<>", plan_text, re.DOTALL
    )
    assert len(measure_scan_rows(JOBS["total_size"](spark, export), "activities")) == 2


def test_preview_avoids_child_sampling_and_parent_shuffle(spark, export, large_data):
    preview_df = open_store(spark, export).extract(
        "Activity", "Id, Account.Name", limit=5
    )
    plan_text = plan(preview_df, "simple")
    assert "BroadcastHashJoin" in plan_text and not re.search(
        "SortMergeJoin|ShuffledHash|_salt", plan_text
    )
    assert (
        len(measure_scan_rows(preview_df, "activities"))
        == len(measure_scan_rows(preview_df, "accounts"))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["parent_fields", "listed_accounts_open_activities", "orphan_references"]
)
def test_fact_table_is_scanned_once_and_sampled_once(spark, export, large_data, name):
    assert "_many_salt" in plan(JOBS[name](spark, export))
    # Exclude this rule, or AQE drops the sampling scan from the final plan if it finds no hot key.
    aqe_rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    with settings(spark, {"spark.sql.adaptive.optimizer.excludedRules": aqe_rule}):
        assert len(measure_scan_rows(JOBS[name](spark, export), "activities")) == 2


def test_child_shuffles_exclude_widest_parent_columns(spark, export, large_data):
    shuffles = find_shuffles_with_column(
        "Subject", plan(JOBS["parent_fields"](spark, export))
    )
    assert [key for key, _ in shuffles] == ["LeadId", "AccountId"]
    shuffled_cols = {
        name for _, cols in shuffles for name in cols if not name.endswith("_salt")
    }
    assert shuffled_cols == {"Id", "Subject", "AccountId", "LeadId", "Lead"}


def test_child_shuffles_exclude_broadcast_parent_columns(spark, export):
    store = open_store(spark, export)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan_text = plan(
            store.extract(
                "Activity", "Subject, Owner.Name, Account.Name, Account.Email"
            )
        )
    ((key, shuffled_cols),) = find_shuffles_with_column("Subject", plan_text)
    assert key == "AccountId" and "Owner" not in shuffled_cols


def test_join_with_filter_or_lookup_key_is_not_reordered(spark, export, large_data):
    store = open_store(spark, export)
    fields = "Subject, Account.Name, Account.Industry, Lead.Email"
    filtered_df = store.extract("Activity", fields, "Account.Industry = 'Retail'")
    lookup_df = store.lookup(
        "Activity", fields, on="AccountId", keys=store.extract("Account", "Id")
    )
    for df in (filtered_df, lookup_df):
        assert [key for key, _ in find_shuffles_with_column("Subject", plan(df))] == [
            "AccountId",
            "LeadId",
        ]


@pytest.mark.parametrize("name", ["grouped_query", "accounts_with_children"])
def test_children_of_non_skewed_parents_are_shuffled_once(
    spark, export, large_data, name
):
    shuffle_row_counts = measure_shuffle_rows(JOBS[name](spark, export))
    assert (
        sum(shuffle_row_counts)
        < 1.5 * open_store(spark, export).table("Activity").count()
    )


def test_saved_query_anti_join_does_not_broadcast_subquery(spark, export, large_data):
    query = (
        "SELECT Id FROM Account WHERE Id NOT IN (SELECT ConvertedAccountId FROM Lead)"
    )
    result_df = open_store(spark, export).saved_query(query)
    broadcast_joins = re.findall(r"Broadcast\w+Join .*", plan(result_df, "simple"))
    assert all("_hot_key" in join for join in broadcast_joins)
    assert "_many_salt" in plan(result_df) and not result_df.isEmpty()
