"""Ready-made jobs over a CRM export.

Each job takes a session and the folder that holds the export's tables, and returns a DataFrame.
Jobs that keep tables also take the ``output`` folder for them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from objectframe.jobs import (
    exports,
    extracts,
    leads,
    lookups,
    overviews,
    profiles,
    records,
    relationships,
    reshaping,
    responses,
    streams,
)

_MODULES = (
    extracts,
    lookups,
    relationships,
    reshaping,
    responses,
    records,
    leads,
    profiles,
    overviews,
    exports,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by its name: the public functions that the job modules define."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
