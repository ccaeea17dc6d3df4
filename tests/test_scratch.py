"""Tests that iterative jobs delete only superseded iterations from shared staging storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from objectframe.operators.duplicates import connected_components
from objectframe.sources.scratch import IterationStager, get_shared_folder, stage
from tests.support import assert_rows, values


def test_stager_deletes_only_previous_iteration(spark):
    stager = IterationStager()
    input_df = stage(spark.range(2))
    first_df = stager.stage(input_df)
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert files and all(file.exists() for file in files)
    second_df = stager.stage(first_df.selectExpr("id + 1 AS id"))
    assert not any(file.exists() for file in files)
    assert (values(input_df), values(second_df)) == ([0, 1], [1, 2])


def test_stager_preserves_previous_iteration_on_failure(spark):
    stager = IterationStager()
    first_df = stager.stage(spark.range(2))
    with pytest.raises(AnalysisException):
        stager.stage(first_df.select("id", "id"))
    assert values(first_df) == [0, 1]


def test_connected_components_retains_one_version_per_staged_table(spark, frame):
    # Alternating nodes in this path graph are local minima in each of the three iterations.
    path = [0, 4, 2, 6, 1, 5, 3, 7]
    shared_dir = Path(get_shared_folder(spark))
    existing_dirs = set(shared_dir.glob("staging-*/pass-*"))
    components_df = connected_components(
        frame("node long, next long", *zip(path, path[1:]))
    )
    assert_rows(components_df, [(node, 0) for node in path[1:]])
    assert len(set(shared_dir.glob("staging-*/pass-*")) - existing_dirs) == 3
