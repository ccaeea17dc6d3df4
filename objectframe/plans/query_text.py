"""Run SQL queries against named objects. Spark SQL does all the parsing.

Saved queries in the service's dialect differ from Spark SQL in two ways. Some syntax is different,
which ``dialect`` translates. Paths such as ``Account.Name`` and ``IN`` subqueries also imply joins,
so each is computed as a column and the query is rewritten to reference it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession

from objectframe.functions.names import FieldPath, column, resolve_name, quote
from objectframe.operators.lookup import flag_matching_rows
from objectframe.plans.dialect import NAME, PATH, mask, to_spark_sql, unmask
from objectframe.plans.fields import promote_nested_fields, resolve_path
from objectframe.plans.relationships import RelatedObject

Arguments = Mapping[str, object] | Sequence[object] | None

_FIELD_SET = re.compile(r"\bFIELDS\s*\(\s*(ALL|STANDARD|CUSTOM)\s*\)", re.IGNORECASE)
_FROM = re.compile(rf"\bFROM\s+({NAME})", re.IGNORECASE)
_IN_SUBQUERY = re.compile(rf"({PATH})\s+(NOT\s+)?IN\s*(?=\(\s*SELECT\b)", re.IGNORECASE)


def find_referenced_paths(text: str) -> list[FieldPath]:
    """Return all identifiers, keywords and dotted paths outside string literals and comments."""
    return list(map(_split_path, re.findall(PATH, mask(text)[0])))


def run_sql(
    spark: SparkSession,
    text: str,
    objects: Mapping[str, DataFrame],
    args: Arguments = None,
) -> DataFrame:
    """Run a query with ``objects`` as tables, without affecting the session's existing views."""
    views = {name: f"objectframe_{uuid.uuid4().hex}" for name in objects}
    for name, view in views.items():
        objects[name].createTempView(view)
    ctes = ", ".join(f"{quote(name)} AS (TABLE {view})" for name, view in views.items())
    query = f"({unmask(*mask(text))})"
    params = dict(args) if isinstance(args, Mapping) else list(args or ())
    try:
        return spark.sql(f"WITH {ctes} {query}" if views else query, params)
    finally:
        for name, view in views.items():
            # Dropping a view also uncaches its data, and the caller owns that cache.
            if not objects[name].is_cached:
                spark.catalog.dropTempView(view)


def run_saved_query(
    spark: SparkSession,
    text: str,
    sources: Sequence[RelatedObject],
    args: Arguments,
    today: dt.date,
) -> DataFrame:
    """Run a query written in the service's dialect against ``sources``."""
    query, literals = mask(text)
    if not isinstance(args, Mapping):
        # Subqueries run separately, so convert positional parameter markers to named ones.
        counter = count()
        query = re.sub(r"\?", lambda _: f":value{next(counter)}", query)
        args = {f"value{index}": value for index, value in enumerate(args or ())}
    sources_by_name = {source.name: source for source in sources}
    return _SavedQuery(spark, sources_by_name, literals, args, today).run(query)


@dataclass(frozen=True)
class _SavedQuery:
    """Execution context shared by a saved query and its subqueries."""

    spark: SparkSession
    sources: Mapping[str, RelatedObject]
    strings: list[str]
    args: Mapping[str, object]
    today: dt.date

    def run(self, query: str) -> DataFrame:
        lookups = {}
        while match := _IN_SUBQUERY.search(query):
            end = _find_closing_paren(query, match.end())
            flag_col = f"_listed{len(lookups)}"
            name = self._object(_FROM.findall(query, 0, match.start())[-1:])
            lookups[flag_col] = (
                name,
                _split_path(match[1]),
                self.run(query[match.end() + 1 : end]),
            )
            predicate = (
                f"({flag_col} IS NULL)" if match[2] else f"({flag_col} IS NOT NULL)"
            )
            query = query[: match.start()] + predicate + query[end + 1 :]
        if re.search(r"\bIN\s*\(\s*SELECT\b", query, re.IGNORECASE):
            raise ValueError("Only a field can be looked up in a subquery")

        paths = [
            *find_referenced_paths(query),
            *(path for _, path, _ in lookups.values()),
        ]
        paths = [path for path in paths if len(path) > 1]
        objects = {
            name: _with_path_columns(source, paths)
            for name, source in self.sources.items()
        }
        query = re.sub(
            PATH, lambda path_match: _path_to_column(path_match[0], objects), query
        )
        query = _FIELD_SET.sub(self._field_set, query)
        for flag_col, (name, path, keys_df) in lookups.items():
            df = objects[name]
            field = resolve_name(".".join(path), df.columns) or ".".join(
                path[1:] or path
            )
            objects[name] = flag_matching_rows(df, column(field), keys_df, flag_col)
        sql = unmask(to_spark_sql(query, self.today), self.strings)
        return run_sql(self.spark, sql, objects, self.args).drop(*lookups)

    def _object(self, names: list[str]) -> str:
        name = resolve_name("".join(names).strip("`"), self.sources)
        if name is None:
            raise KeyError(
                f"The query must read one of the objects {list(self.sources)}"
            )
        return name

    def _field_set(self, match: re.Match) -> str:
        source_df = self.sources[
            self._object(_FROM.findall(match.string, match.end())[:1])
        ].rows()
        names = [
            name
            for name in source_df.columns
            if match[1].upper()
            in ("ALL", "CUSTOM" if name.endswith("__c") else "STANDARD")
        ]
        # An empty struct keeps the select list valid and flattens to no columns.
        return ", ".join(map(quote, names)) or "struct()"


def _find_closing_paren(query: str, open_index: int) -> int:
    depths = list(
        accumulate({"(": 1, ")": -1}.get(char, 0) for char in query[open_index:])
    )
    if 0 not in depths:
        raise ValueError("A subquery lacks its closing bracket")
    return open_index + depths.index(0)


def _path_to_column(text: str, objects: Mapping[str, DataFrame]) -> str:
    """Rewrite an optionally alias-qualified path to reference its dotted column, if one exists."""
    path = _split_path(text)
    dotted_names = [
        name for df in objects.values() for name in df.columns if "." in name
    ]
    for start in (0, 1):
        if name := resolve_name(".".join(path[start:]), dotted_names):
            return quote(*path[:start], name)
    return text


def _with_path_columns(source: RelatedObject, paths: Sequence[FieldPath]) -> DataFrame:
    """Read ``source`` and add a dotted column for each path that resolves against it."""
    paths_by_column: dict[str, FieldPath] = {}
    for path in paths:
        if resolved := source.find(path):
            paths_by_column[".".join(resolved)] = resolved
        elif resolved := source.find(path[1:]):
            # The first segment is either the object's name or a table alias.
            if resolve_name(path[0], [source.name]):
                paths_by_column[".".join((source.name, *resolved))] = resolved
            elif len(resolved) > 1:
                paths_by_column[".".join(resolved)] = resolved
    df = source.rows()
    dotted_names = [".".join(path) for path in paths_by_column.values()]
    joined_df = source.with_parents(
        promote_nested_fields(df, dotted_names), list(paths_by_column.values())
    )
    columns = (
        quote(*resolve_path(joined_df.schema, name))
        for name in [*df.columns, *dotted_names]
    )
    return joined_df.select(*columns).toDF(*df.columns, *paths_by_column)


def _split_path(path: str) -> FieldPath:
    return tuple(name.strip("`") for name in re.findall(NAME, path))
