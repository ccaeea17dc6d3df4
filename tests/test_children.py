"""Tests that child aggregations give the same results whether or not the parent is a hot key."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from objectframe.operators.children import rollup_children, with_newest_children
from objectframe.operators.skew import split_by_hot_keys
from objectframe.sources.scratch import stage
from tests.support import assert_rows, plan, rows

pytestmark = pytest.mark.usefixtures("large_data")

CHILD_FILTERS = {
    "all": lambda children: children,
    "without hot links": lambda children: children.where("link != 'p0'"),
    "not repeatable": lambda children: children.limit(1_000_000),
    "none": lambda children: children.where("link = ''"),
}


@pytest.fixture(scope="module")
def parents(frame):
    """Build parents with duplicated hot and regular keys, a null ID and a childless parent."""
    base_rows = [(f"p{index}", ("a", "A", None)[index % 3]) for index in range(300)]
    edge_cases = [("p0", "a"), ("p1", "b"), (None, "c"), ("idle", "d")]
    return frame("Id string, kind string", *base_rows, *edge_cases)


@pytest.fixture(scope="module")
def children(spark):
    """Build skewed children: a third reference p0 and a third have a null foreign key.

    Includes null IDs, exact duplicates and rows that share an ID but differ in other columns.
    """
    base_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 11 = 0, NULL, string(id)) AS Id",
        "concat('p', CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 401 END) AS link",
        "nullif(id % 4, 0) AS day",
        "nullif(id % 5, 0) AS amount",
    )
    duplicates_df = base_df.where("amount = 1")
    changed_day_df = base_df.where("amount = 2").withColumn("day", F.lit(3))
    changed_amount_df = duplicates_df.withColumn("amount", F.lit(7))
    return stage(
        base_df.union(duplicates_df).union(changed_day_df).union(changed_amount_df)
    )


def test_split_isolates_all_hot_key_rows(children):
    regular_df, hot_df = split_by_hot_keys(children, F.col("link"))
    assert_rows(hot_df, rows(children.where("link = 'p0' OR link IS NULL")))
    assert_rows(regular_df, rows(children.where("link != 'p0'")))


@pytest.mark.parametrize("selection", CHILD_FILTERS)
def test_rollup_children_handles_nulls_and_duplicates(
    spark, parents, children, selection
):
    children = CHILD_FILTERS[selection](children)
    measures = "count(*), count(DISTINCT link, coalesce(place, -1)), sum(amount)"
    expected_df = spark.sql(
        f"""WITH joined AS (SELECT * FROM {{children}} LEFT JOIN {{parents}} p ON link = p.Id)
            SELECT 2, kind, day, {measures} FROM joined GROUP BY kind, day
            UNION ALL SELECT 1, kind, NULL, {measures} FROM joined GROUP BY kind
            UNION ALL SELECT 0, NULL, NULL, {measures} FROM joined""",
        children=children.distinct(),
        parents=parents.withColumn("place", F.monotonically_increasing_id()),
    )
    actual_df = rollup_children(
        children, "link", parents, "kind", "day", {"total": "amount"}
    )
    assert_rows(actual_df, rows(expected_df))


@pytest.mark.parametrize("selection", CHILD_FILTERS)
def test_with_newest_children_handles_nulls_and_duplicates(
    parents, children, selection
):
    children = CHILD_FILTERS[selection](children)
    sorted_df = (
        children.select("link", "Id", "day").distinct().orderBy(F.desc("day"), "Id")
    )
    child_ids = defaultdict(list)
    for parent_id, child_id, _ in rows(sorted_df.dropna(subset=["link"])):
        child_ids[parent_id].append(child_id)
    expected = [
        (key, kind, len(child_ids[key]), child_ids[key][:5])
        for key, kind in rows(parents)
    ]
    assert_rows(with_newest_children(parents, children, "link", "day", 5), expected)


def test_with_newest_children_limits_hot_key_rows_before_shuffle(parents, children):
    physical_plan = plan(
        with_newest_children(parents, children, "link", "day", 5), "simple"
    )
    assert re.search(r"WindowGroupLimit .* Partial", physical_plan)
