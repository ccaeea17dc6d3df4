"""Quarantine input that a job could not process, so that nothing is silently dropped."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from objectframe.sources.tables import StoredTable

_log = logging.getLogger(__name__)


class ParseResult(NamedTuple):
    """Flattened records parsed from raw input, and the input rejected as malformed."""

    records: DataFrame
    rejected: DataFrame


def quarantine(rejected_df: DataFrame, folder: str) -> int:
    """Overwrite the ``quarantine`` table under ``folder``, then log and return its row count."""
    table = StoredTable(rejected_df.sparkSession, f"{folder}/quarantine")
    # Rejected rows are sparse, so rebalance to avoid writing one small file per task.
    table.replace(rejected_df.hint("rebalance"))
    if count := table.read().count():
        _log.warning("Quarantined %d rows in %s", count, table.path)
    return count
