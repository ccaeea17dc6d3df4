"""Export full object extracts to flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from objectframe.loading.parallel import for_each_object
from objectframe.operators.lookup import lookup
from objectframe.sources.files import folder_name
from objectframe.sources.tables import StoredTable
from objectframe.store import ObjectStore


def export_objects(
    store: ObjectStore, folder: str, names: Sequence[str] | None = None
) -> dict[str, StoredTable]:
    """Write a full extract of each object in the catalog to a table under ``folder``.

    ``names`` restricts the export to the given objects. A table is committed only after its row
    count is validated against the source, and the commit marks the object as complete. Rerunning
    with the same folder therefore exports only the incomplete objects.
    """
    requested_names = store.names if names is None else names
    objects = lookup(store.objects(), "Api", requested_names).select("Api").distinct()

    def export_object(name: str) -> StoredTable:
        table = StoredTable(store.spark, f"{folder}/{folder_name(name)}")
        if not table.exists():
            table.replace(store.extract(name), expected_rows=store.table(name).count())
        return table

    return for_each_object(
        store.spark, sorted(row.Api for row in objects.collect()), export_object
    )
