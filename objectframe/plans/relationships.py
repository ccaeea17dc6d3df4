"""Following paths such as ``Account.Owner.Name`` from a child object to its parents.

A followed parent becomes a struct column of the child, just like a nested record that the service
delivered. Field lists and filters then need no special treatment for it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import FieldPath, column, resolve_name
from objectframe.operators.flatten import get_leaf_paths
from objectframe.operators.joins import (
    Salt,
    join_small_to_one,
    join_to_one,
    build_shared_salts,
    with_salt,
)
from objectframe.operators.skew import fits_broadcast
from objectframe.plans.fields import find_path

RECORD_ID = "Id"


@dataclass(frozen=True)
class Relationship:
    """A foreign key from ``field`` in ``child`` to ``key`` in ``parent``, called ``name`` in paths.

    ``key`` must be unique in the parent, or the join duplicates child rows.
    """

    child: str
    name: str
    field: str
    parent: str
    key: str = RECORD_ID


@dataclass(frozen=True)
class RelatedObject:
    """A named object, the ``relationships`` between objects, and a ``read`` function to load them."""

    name: str
    relationships: Sequence[Relationship]
    read: Callable[[str], DataFrame]

    def rows(self) -> DataFrame:
        """Read the object's rows without joining any parents."""
        return self.read(self.name)

    def needs_parents(self, paths: Iterable[FieldPath]) -> bool:
        """Return whether any path starts with one of the object's relationships."""
        return bool(self._followed(paths))

    def find(self, path: FieldPath) -> FieldPath | None:
        """Resolve a path through relationships and structs to its stored spelling, or return None."""
        for rel, (subpath,) in self._followed([path]).items():
            resolved = replace(self, name=rel.parent).find(subpath) if subpath else ()
            return None if resolved is None else (rel.name, *resolved)
        return find_path(self.rows().schema, path)

    def foreign_keys(self, paths: Iterable[FieldPath]) -> list[str]:
        """Return the foreign key fields needed to join the parents referenced by ``paths``."""
        return [rel.field for rel in self._followed(paths)]

    def with_parents(
        self,
        df: DataFrame,
        paths: Sequence[FieldPath],
        salts: Mapping[str, Salt] | None = None,
        reorder: bool = False,
    ) -> DataFrame:
        """Left join each parent referenced by ``paths`` to ``df`` as a struct column.

        Each struct contains only the referenced fields, or all fields if a path ends at the parent,
        and is null if no parent matches. Grandparents are joined to the parent first, so the child,
        usually the largest table, is joined once per direct parent. ``salts`` optionally supplies
        the precomputed result of ``build_shared_salts`` for the ``foreign_keys``.

        A parent's fields are shuffled with every child row in all later joins. With ``reorder``,
        joins are ordered to minimize shuffled data instead of following the order of ``paths``.
        """
        salts = salts or build_shared_salts(df, self.foreign_keys(paths))
        parents = list(self._parents(paths))
        if reorder:
            parents.sort(key=lambda pair: _join_priority(pair[1]))
        # Salt for the later joins up front to avoid shuffling each row's file position.
        for rel, parent_df in parents[1:]:
            if not fits_broadcast(parent_df):
                df = with_salt(df, column(rel.field), salts[rel.field])
        for rel, parent_df in parents:
            df = join_to_one(
                df, parent_df, rel.field, rel.key, "left", salts[rel.field]
            )
        return df

    def with_few_parents(self, df: DataFrame, paths: Sequence[FieldPath]) -> DataFrame:
        """Like ``with_parents``, for input with a small limit. Avoids shuffling direct parents."""
        for rel, parent_df in self._parents(paths):
            df = join_small_to_one(df, parent_df, rel.field, rel.key)
        return df

    def _parents(
        self, paths: Iterable[FieldPath]
    ) -> Iterator[tuple[Relationship, DataFrame]]:
        """Yield each referenced relationship and its parent, as a join key and a struct column."""
        for rel, subpaths in self._followed(paths).items():
            field_paths = [path for path in subpaths if path]
            parent = replace(self, name=rel.parent)
            parent_df = parent.with_parents(parent.rows(), field_paths)
            names = [
                *(path[0] for path in field_paths),
                *(parent.rows().columns if () in subpaths else ()),
            ]
            fields = [
                column(field)
                for field in parent_df.columns
                if resolve_name(field, names)
            ]
            yield rel, parent_df.select(
                column(rel.key), F.struct(*fields).alias(rel.name)
            )

    def _followed(
        self, paths: Iterable[FieldPath]
    ) -> dict[Relationship, list[FieldPath]]:
        """Group subpaths by leading relationship. A column with the same name takes precedence."""
        rels_by_name = {
            rel.name: rel for rel in self.relationships if rel.child == self.name
        }
        columns = self.rows().columns
        subpaths_by_rel = defaultdict(list)
        for first, *rest in paths:
            if (name := resolve_name(first, rels_by_name)) and not resolve_name(
                first, columns
            ):
                subpaths_by_rel[rels_by_name[name]].append(tuple(rest))
        return subpaths_by_rel


def _join_priority(parent_df: DataFrame) -> tuple[bool, int]:
    """Return a sort key that puts shuffle joins first, then orders by fewest leaf fields."""
    return fits_broadcast(parent_df), len(get_leaf_paths(parent_df.schema))
