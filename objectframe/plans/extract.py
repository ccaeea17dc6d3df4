"""Build the query plan for an extract: filters, parent joins, sort, projection and limit."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import FieldPath, column, resolve_name
from objectframe.operators.joins import Salt, build_shared_salts
from objectframe.operators.lookup import Keys, lookup
from objectframe.plans.fields import (
    Fields,
    parse_fields,
    promote_nested_fields,
    resolve_path,
    select_fields,
)
from objectframe.plans.query_text import find_referenced_paths
from objectframe.plans.relationships import RelatedObject

Where = Column | str | None
OrderBy = Column | str | Sequence[Column | str]

# Up to this limit, child rows can be broadcast to avoid shuffling the parent tables.
_SMALL_LIMIT_THRESHOLD = 1000


class RowFilter(NamedTuple):
    """A filter function, the field paths it may reference, and its join key, if any."""

    paths: Sequence[FieldPath]
    apply: Callable[[DataFrame, Salt | None], DataFrame]
    joins_on: str = ""


def to_predicate(where: Where) -> Column:
    """Convert SQL text or a Column to a predicate. None or blank text matches all rows."""
    return (
        where if isinstance(where, Column) else F.expr((where or "").strip() or "true")
    )


def where_filter(where: Where) -> RowFilter:
    """Build a filter that keeps rows matching ``where`` (see ``to_predicate``)."""
    paths = find_referenced_paths(where) if isinstance(where, str) else []
    return RowFilter(paths, lambda df, _: df.where(to_predicate(where)))


def key_filter(on: str, keys: Keys, ignore_case: bool) -> RowFilter:
    """Build a filter that keeps rows whose ``on`` field is in ``keys``."""

    def apply(df: DataFrame, salt: Salt | None) -> DataFrame:
        return lookup(df, _resolve_column(df, on), keys, ignore_case, salt=salt)

    return RowFilter(_parse_paths([on]), apply, "" if ignore_case else on)


def apply_filters(
    source: RelatedObject,
    filters: Sequence[RowFilter],
    fields: Sequence[str] = (),
    paths: Sequence[FieldPath] = (),
) -> DataFrame:
    """Apply all filters and join the parents referenced by the filters or ``paths``.

    Nested ``fields`` are promoted to columns. Filters on the object's own fields run first. Hot
    keys for all joins are detected from a single sample, taken after the filters that need no join.
    """
    parent_filters = [f for f in filters if source.needs_parents(f.paths)]
    paths = [*paths, *(path for f in parent_filters for path in f.paths)]
    df = promote_nested_fields(source.rows(), fields)
    join_filters = []
    for source_filter in (f for f in filters if f not in parent_filters):
        if join_key := resolve_name(source_filter.joins_on, df.columns):
            join_filters.append((join_key, source_filter))
        else:
            df = source_filter.apply(df, None)
    salts = build_shared_salts(df, [*dict(join_filters), *source.foreign_keys(paths)])
    for join_key, source_filter in join_filters:
        df = source_filter.apply(df, salts[join_key])
    # Reordering must not delay a join that filters rows or reuses a lookup's shuffle.
    df = source.with_parents(
        df, paths, salts, reorder=not (parent_filters or join_filters)
    )
    for row_filter in parent_filters:
        df = row_filter.apply(df, None)
    return df


def build_extract(
    source: RelatedObject,
    fields: Fields,
    filters: Sequence[RowFilter],
    order_by: OrderBy = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter, sort, project and limit ``source`` without flattening nested structs.

    The limit is pushed below the parent joins unless a filter or sort key may need a parent.
    """
    names = parse_fields(fields, source.rows().columns)
    order = _parse_sort_keys(order_by)
    sort_fields = [key for key, _ in order if isinstance(key, str)]
    required_fields = [*names, *sort_fields]
    sort_and_filter_paths = [
        *_parse_paths(sort_fields),
        *(path for f in filters for path in f.paths),
    ]
    push_down_limit = (
        limit is not None
        and len(sort_fields) == len(order)
        and source.needs_parents(_parse_paths(names))
        and not source.needs_parents(sort_and_filter_paths)
    )
    if push_down_limit:
        limited_df = _apply_order_by(
            apply_filters(source, filters, required_fields), order
        ).limit(limit)
        join_parents = (
            source.with_few_parents
            if limit <= _SMALL_LIMIT_THRESHOLD
            else source.with_parents
        )
        df = join_parents(limited_df, _parse_paths(names))
    else:
        df = apply_filters(
            source, filters, required_fields, _parse_paths(required_fields)
        )
    selected_df = select_fields(
        _apply_order_by(df, order), names or source.rows().columns
    )
    return selected_df if limit is None or push_down_limit else selected_df.limit(limit)


def _apply_order_by(
    df: DataFrame, order: Sequence[tuple[Column | str, bool]]
) -> DataFrame:
    keys = [
        (_resolve_column(df, key) if isinstance(key, str) else key, desc)
        for key, desc in order
    ]
    return (
        df.orderBy(*(key.desc() if desc else key for key, desc in keys)) if keys else df
    )


def _parse_sort_keys(order_by: OrderBy) -> list[tuple[Column | str, bool]]:
    """Parse ``order_by`` into pairs of a sort key and whether it had a ``DESC`` suffix."""
    if isinstance(order_by, (Column, str)):
        order_by = parse_fields(order_by) if isinstance(order_by, str) else [order_by]
    keys = []
    for key in order_by:
        match = isinstance(key, str) and re.fullmatch(
            r"(.+?)\s+(ASC|DESC)", key, re.IGNORECASE
        )
        keys.append((match[1], match[2].upper() == "DESC") if match else (key, False))
    return keys


def _parse_paths(names: Sequence[str]) -> list[FieldPath]:
    return [tuple(name.split(".")) for name in names]


def _resolve_column(df: DataFrame, name: str) -> Column:
    return column(*resolve_path(df.schema, name))
