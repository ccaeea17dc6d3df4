"""Tests for listing and running the corpus jobs from the command line."""

from __future__ import annotations

from objectframe.llm.__main__ import JOBS, main
from tests.llm.support import read_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == [job.__name__ for job in JOBS]


def test_run_saves_the_result(spark, export, tmp_path):
    main(["run", "formatted_chats", export, "--save", str(tmp_path / "chats")])
    (total_turns,) = (
        spark.read.parquet(str(tmp_path / "chats")).groupBy().sum("n_turns").first()
    )
    assert total_turns == len(read_rows(export, "conversations", "turn"))
