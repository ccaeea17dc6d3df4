"""CLI entry point: ``python -m objectframe list`` and ``python -m objectframe run JOB FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from objectframe.command_line import run_command
from objectframe.jobs import get_all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs or run one on a CRM export."""
    run_command("objectframe", get_all_jobs(), argv)


if __name__ == "__main__":
    main()
