"""Independent DuckDB reference queries that compute each job's expected result from the export."""

from __future__ import annotations

from importlib import resources


def expected_results() -> dict[str, str]:
    """Return the reference SQL keyed by job name, for jobs that have an exact expected result."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
