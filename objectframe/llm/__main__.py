"""Command line: ``python -m objectframe.llm list`` and ``... run JOB FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from objectframe.command_line import run_command
from objectframe.llm import jobs

JOBS = (
    jobs.html_main_text,
    jobs.warc_round_trip,
    jobs.quality_scores,
    jobs.simhash_groups,
    jobs.suffix_dedup,
    jobs.benchmark_leaks,
    jobs.exact_top_k,
    jobs.formatted_chats,
    jobs.bpe_round_trip,
    jobs.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """List or run the jobs over a training corpus."""
    run_command("objectframe.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
