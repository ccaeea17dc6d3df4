"""Tests for listing and running jobs from the command line."""

from __future__ import annotations

import pytest

from objectframe.__main__ import main
from objectframe.jobs import get_all_jobs
from objectframe.jobs.sql import expected_results
from tests.support import assert_matches_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_all_jobs())


def test_run_saves_result_and_output_tables(spark, export, tmp_path):
    result_path = str(tmp_path / "result")
    tables_dir = tmp_path / "tables"
    main(
        [
            "run",
            "record_metadata",
            export,
            "--save",
            result_path,
            "--output",
            str(tables_dir),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(result_path), expected_results()["record_metadata"], export
    )
    assert (tables_dir / "quarantine").is_dir()


@pytest.mark.parametrize(
    "arguments", [["nope", "x"], ["scan_object", "x", "--output", "y"]]
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert arguments[0] in capsys.readouterr().err
