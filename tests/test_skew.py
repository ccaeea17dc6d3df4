"""Tests that hot keys are distributed across tasks without changing join or window results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from objectframe import ObjectStore, Relationship
from objectframe.operators.joins import join_to_one
from objectframe.operators.ordering import SkewSafeWindow, number_rows
from objectframe.operators.skew import find_hot_keys
from objectframe.sources.scratch import stage
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, plan, rows, settings

NUM_ROWS = 12_000


@pytest.fixture(autouse=True)
def without_adaptive_help(spark):
    """Disable broadcast joins and AQE. AQE would coalesce these small partitions and hide skew."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    with settings(spark, {**NO_BROADCAST_SETTINGS, **conf}):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are 0 and another third are null."""
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 997 END AS key",
        "nullif(id * 7919 % 50, 0) AS time",
        "if(id % 701 = 0, id, NULL) AS rare",
    )


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / NUM_ROWS


def test_detects_hot_keys(spark, facts):
    assert {row[0] for row in find_hot_keys(facts, F.col("key")).collect()} == {0, None}
    assert find_hot_keys(facts, F.col("id")).isEmpty()


@pytest.mark.parametrize("from_files", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_exact_duplicates(spark, facts, how, from_files):
    facts = stage(facts.select("key")) if from_files else facts.select("key")
    parents_df = spark.range(500).selectExpr("id AS parent", "-id AS detail")
    joined_df = join_to_one(facts, parents_df, "key", "parent", how)
    unsalted_df = facts.join(parents_df, F.col("key") == F.col("parent"), how).drop(
        "parent"
    )
    assert joined_df.columns == unsalted_df.columns
    assert_rows(joined_df, rows(unsalted_df))
    assert (
        max_partition_fraction(joined_df)
        < 0.2
        < 0.33
        < max_partition_fraction(unsalted_df)
    )


def test_salts_chained_joins_but_not_nondeterministic_inputs(spark, facts):
    parents_df = spark.range(500).toDF("parent")
    joined_df = join_to_one(facts, parents_df, "time", "parent", "left")
    assert (
        max_partition_fraction(
            join_to_one(joined_df, parents_df, "key", "parent", "left")
        )
        < 0.2
    )
    for nondeterministic_df in (
        facts.limit(9000),
        facts.sample(0.9),
        facts.where("rand() < 0.9"),
    ):
        assert find_hot_keys(nondeterministic_df, F.col("key")) is None


@pytest.mark.parametrize("from_files", [False, True])
def test_join_reordering_keeps_null_unmatched_and_duplicate_keys(
    spark, frame, facts, from_files
):
    facts = (
        stage(facts.select("key", "rare"))
        if from_files
        else facts.select("key", "rare")
    )
    wide_df = frame(
        "Id long, a int, b int", (0, 1, None), (5, 2, 3), (5, 4, 5), (None, 6, 7)
    )
    narrow_df = frame("Id long, c int", (0, 1), (0, 1), (701, None), (None, 2))
    relationships = [
        Relationship("Fact", "Wide", "key", "Wide"),
        Relationship("Fact", "Narrow", "rare", "Narrow"),
    ]
    store = ObjectStore(
        spark, {"Fact": facts, "Wide": wide_df, "Narrow": narrow_df}, relationships
    )
    joined_df = store.extract("Fact", "key, Wide.a, Wide.b, Narrow.c")
    expected_df = facts.join(wide_df, facts.key == wide_df.Id, "left")
    expected_df = expected_df.join(narrow_df, facts.rare == narrow_df.Id, "left")
    assert_rows(joined_df, rows(expected_df.select("key", "a", "b", "c")))
    assert max_partition_fraction(joined_df) < 0.2


def test_salt_does_not_use_row_index_after_deduplication(spark, facts):
    parents_df = spark.range(500).toDF("parent")
    assert "row_index" in plan(join_to_one(stage(facts), parents_df, "key", "parent"))
    assert "row_index" not in plan(
        join_to_one(stage(facts).distinct(), parents_df, "key", "parent")
    )


def test_skew_safe_window_matches_standard_window(facts):
    safe_window = SkewSafeWindow.of(facts, ["key"], ["time", "id"])
    sparse_col = F.col("rare")
    result_df = (
        safe_window.number("n")
        .previous(sparse_col, "before")
        .following(sparse_col, "after")
        .frame()
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = facts.select(
        "*",
        F.row_number().over(window),
        F.expr("lag(rare) IGNORE NULLS").over(window),
        F.expr("lead(rare) IGNORE NULLS").over(window),
    )
    assert safe_window.is_sliced
    assert_rows(result_df, rows(expected_df))
    assert max_partition_fraction(result_df.where("n > 0")) < 0.25


def test_skew_safe_window_deduplicates_rows(facts):
    safe_window = SkewSafeWindow.of(
        facts.union(facts), ["key"], ["time", "id"], drop_copies=True
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    assert safe_window.is_sliced
    assert_rows(safe_window.number("n").frame(), rows(facts.select("*", row_number)))


def test_number_rows_distributes_ties_across_partitions(facts):
    numbered_df = number_rows(facts.select("key"), [F.desc("key")], "n")
    keys = sorted(
        (row.key for row in facts.collect()), key=lambda key: 1 if key is None else -key
    )
    assert rows(numbered_df) == [(key, n) for n, key in enumerate(keys, start=1)]
    assert max_partition_fraction(numbered_df) < 0.15
