"""Tests for approximate, sampling and preview jobs against exact brute-force results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from objectframe.jobs import extracts, profiles, relationships
from objectframe.operators.sketches import (
    find_frequent_keys,
    estimate_overlap,
    estimate_quantiles,
)
from tests.support import assert_rows, connect_duckdb, rows


@pytest.fixture(params=["large", "awkward_export", "empty_export"])
def folder(request, data_root) -> str:
    if request.param == "large":
        return f"{data_root}/sf0.1"
    return request.getfixturevalue(request.param)


def fetch(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def test_cardinality_estimates_are_within_tolerance(spark, folder):
    exact = {}
    for column in ("Id", "AccountId", "LeadId", "OwnerId", "Subject"):
        sql = f"""
            SELECT 'all', count(DISTINCT {column}) FROM activities UNION ALL
            SELECT strftime(CreatedDate, '%Y-%m'), count(DISTINCT {column}) FROM activities
            WHERE CreatedDate IS NOT NULL GROUP BY 1
        """
        exact |= {(column, period): count for period, count in fetch(folder, sql)}
    actual = rows(profiles.approx_field_cardinality(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for column, period, estimate in actual:
        assert estimate == pytest.approx(exact[column, period], rel=0.05, abs=2)


def test_quantile_estimates_are_within_tolerance(spark, folder):
    sql = """
        SELECT Channel, list(DurationSeconds ORDER BY DurationSeconds) FROM activities
        WHERE Channel IS NOT NULL AND DurationSeconds IS NOT NULL GROUP BY 1
    """
    durations = dict(fetch(folder, sql))
    actual = rows(profiles.approx_duration_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (k, len(v)) for k, v in durations.items()
    )
    for channel, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in durations[channel]
            assert (
                bisect_left(durations[channel], estimate)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                bisect_right(durations[channel], estimate)
                >= (quantile - 0.001) * count - 1
            )


def test_quantiles_of_groups_exceeding_sketch_size(spark):
    count, start = 2_000_000, 2**60 + 1
    odd_df = spark.range(count, numPartitions=40).selectExpr(
        "'all' AS kind", f"{start} + 2 * id AS n"
    )
    ((_, actual_count, median),) = rows(
        estimate_quantiles(odd_df, "kind", "n", {"p50": 0.5})
    )
    assert actual_count == count and median % 2 == 1
    assert abs((median - start) / 2 / count - 0.5) <= 0.001


def test_quantiles_of_floating_point_values(frame):
    df = frame("kind string, n double", ("a", 0.5), ("a", 2.5), ("a", 1.5), ("b", None))
    assert rows(estimate_quantiles(df, "kind", "n", {"p50": 0.5})) == [("a", 3, 1.5)]


def test_overlap_estimates_are_within_tolerance(spark, folder):
    sql_fragments = {
        "buyer_emails": ("lower(key_value)", "lower(Email) FROM leads"),
        "account_ids": ("key_value", "AccountId FROM activities"),
    }
    actual = rows(profiles.approx_key_overlap(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(sql_fragments)
    for name, key_estimate, value_estimate, overlap_estimate in actual:
        key_sql, value_sql = sql_fragments[name]
        keys = set(
            fetch(folder, f"SELECT {key_sql} FROM key_lists WHERE list_name = '{name}'")
        )
        keys = keys - {(None,)}
        col_values = set(fetch(folder, f"SELECT {value_sql}")) - {(None,)}
        assert key_estimate == pytest.approx(len(keys), rel=0.05, abs=2)
        assert value_estimate == pytest.approx(len(col_values), rel=0.05, abs=2)
        assert abs(overlap_estimate - len(keys & col_values)) <= max(
            3, 0.03 * len(keys | col_values)
        )
        assert 0 <= overlap_estimate <= min(key_estimate, value_estimate)


def test_overlap_of_sets_exceeding_sketch_size(spark):
    (actual,) = rows(
        estimate_overlap(spark.range(600_000), spark.range(200_000, 1_000_000))
    )
    assert actual == pytest.approx((600_000, 800_000, 400_000), rel=0.03)


def test_finds_frequent_key_confined_to_one_partition(spark):
    keys_df = spark.range(50_000, numPartitions=8).selectExpr(
        "CASE WHEN id < 500 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS key"
    )
    assert rows(find_frequent_keys(keys_df, "key", 0.01)) == [(-1, 500, 50_000)]


def test_sample_includes_all_children_of_sampled_parents(spark, folder):
    sample_df = relationships.sample_related_records(spark, folder)
    sampled_ids = {account_id for account_id, _ in rows(sample_df)}
    sql = "SELECT DISTINCT a.Id, t.Id FROM accounts a LEFT JOIN activities t ON AccountId = a.Id"
    parent_child_pairs = fetch(folder, sql)
    num_accounts = len({account_id for account_id, _ in parent_child_pairs})
    assert abs(len(sampled_ids) - 0.1 * num_accounts) <= 1.5 * math.sqrt(num_accounts)
    assert_rows(sample_df, [row for row in parent_child_pairs if row[0] in sampled_ids])


def test_sample_is_determined_by_seed(spark, export):
    baseline, same_seed_rows, other_seed_rows = (
        set(rows(relationships.sample_related_records(spark, export, seed)))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows


def test_preview_returns_only_matching_rows(spark, folder):
    matching = fetch(
        folder, "SELECT Id, Subject, Status FROM activities WHERE Status = 'Open'"
    )
    actual = rows(extracts.limit_rows(spark, folder))
    assert len(actual) == min(200, len(matching))
    assert not Counter(actual) - Counter(matching)
