"""The main entry point for extracting, looking up, querying and describing objects by name."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.functions.names import resolve_name
from objectframe.functions.text import string_array_literal
from objectframe.operators import catalog
from objectframe.operators.flatten import (
    Metadata,
    flatten,
    flatten_with_unique_names,
    get_leaf_paths,
)
from objectframe.operators.lookup import Keys
from objectframe.operators.reshape import with_null_row_if_empty
from objectframe.plans import query_text
from objectframe.plans.extract import (
    OrderBy,
    Where,
    build_extract,
    to_predicate,
    key_filter,
    apply_filters,
    where_filter,
)
from objectframe.plans.fields import Fields, parse_fields
from objectframe.plans.query_text import Arguments, find_referenced_paths
from objectframe.plans.relationships import RECORD_ID, RelatedObject, Relationship
from objectframe.sources.files import Folder
from objectframe.sources.local import local_frame

# The service's metadata objects, which describe its objects and fields.
OBJECT_CATALOG = "EntityDefinition"
FIELD_CATALOG = "FieldDefinition"

# Join each field to its object's current entry, since the object catalog may contain several.
_FIELD_PARENT = Relationship(
    FIELD_CATALOG,
    OBJECT_CATALOG,
    catalog.OBJECT,
    f"current {OBJECT_CATALOG}",
    catalog.API_NAME,
)


class ObjectStore:
    """A registry of named objects and the relationships between them.

    ``objects`` maps each name to a Parquet path or a DataFrame. Object, field and relationship
    names are case-insensitive. Results are flat, lazy DataFrames whose nested and parent fields
    are named by dotted paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        objects: Mapping[str, str | DataFrame],
        relationships: Iterable[Relationship] = (),
    ):
        self.spark = spark
        self.names = tuple(objects)
        self.relationships = tuple(relationships)
        self._objects = dict(objects)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        relationships: Iterable[Relationship] = (),
    ) -> ObjectStore:
        """Create a store with one object per ``<name>.parquet`` file or directory in ``folder``."""
        entries = (
            entry
            for entry in Folder(spark, folder).names()
            if entry.endswith(".parquet")
        )
        paths = {
            entry.removesuffix(".parquet"): f"{folder}/{entry}" for entry in entries
        }
        return cls(spark, paths, relationships)

    def with_catalog_relationships(self) -> ObjectStore:
        """Return a new store that adds the field catalog's relationships between these objects."""
        fields_df = self.table(FIELD_CATALOG).where(
            F.col(catalog.OBJECT).isin(*self.names)
        )
        relationships_df = catalog.relationships(fields_df).where(
            F.col("parent").isin(*self.names)
        )
        relationships = (
            Relationship(*row) for row in sorted(relationships_df.collect())
        )
        return ObjectStore(
            self.spark, self._objects, [*relationships, *self.relationships]
        )

    def table(self, name: str) -> DataFrame:
        """Return an object's raw DataFrame. Its files are listed once, on first access."""
        name = self._stored_name(name)
        if not isinstance(self._objects[name], DataFrame):
            self._objects[name] = self.spark.read.parquet(str(self._objects[name]))
        return self._objects[name]

    def extract(
        self,
        name: str,
        fields: Fields = None,
        where: Where = None,
        limit: int | None = None,
        *,
        order_by: OrderBy = (),
        labels: bool = False,
        placeholder: bool = False,
        metadata: Metadata | str = Metadata.DROP,
    ) -> DataFrame:
        """Select fields from the rows of an object that match a filter.

        Args:
            fields: A comma-separated string or a collection; defaults to all fields. A dotted
                path refers to a nested field or traverses a relationship.
            where: A SQL string or a Column; defaults to all rows. It may reference unselected
                fields, and a SQL string may also reference relationship paths.
            limit: Maximum number of rows, applied after filtering and sorting.
            order_by: Field names, each with an optional ``DESC``, or sort Columns. Nulls sort as
                the lowest value.
            labels: Name the columns by their display labels instead of their API names.
            placeholder: Return one all-null row if the result is empty.
            metadata: How to handle the service's ``attributes`` entries.
        """
        df = build_extract(
            self._related(name), fields, [where_filter(where)], order_by, limit
        )
        result = flatten(df, metadata)
        if placeholder:
            result = with_null_row_if_empty(result)
        return self._labelled(name, result) if labels else result

    def total_size(
        self, name: str, where: Where = None, limit: int | None = None
    ) -> DataFrame:
        """Return the row count after the filter and limit, as a single ``totalSize`` row."""
        if limit is not None and limit < 0:
            raise ValueError("A limit cannot be negative")
        df = apply_filters(self._related(name), [where_filter(where)]).select()
        return (df if limit is None else df.limit(limit)).agg(
            F.count("*").alias("totalSize")
        )

    def total_sizes(self, name: str, filters: Mapping[str, Where]) -> DataFrame:
        """Compute ``totalSize`` for each ``extract_name`` in ``filters`` in a single scan."""
        paths = [
            path for where in filters.values() for path in where_filter(where).paths
        ]
        counts = F.array(
            *(F.count_if(to_predicate(where)) for where in filters.values())
        )
        counts_df = apply_filters(self._related(name), [], paths=paths).agg(
            counts.alias("sizes")
        )
        counts_by_name = F.map_from_arrays(
            string_array_literal(filters), F.col("sizes").cast("array<bigint>")
        )
        return counts_df.select(
            F.explode(counts_by_name).alias("extract_name", "totalSize")
        )

    def lookup(
        self,
        name: str,
        fields: Fields = None,
        *,
        on: str,
        keys: Keys,
        ignore_case: bool = False,
        where: Where = None,
        labels: bool = False,
        metadata: Metadata | str = Metadata.DROP,
    ) -> DataFrame:
        """Extract the rows whose ``on`` field matches one of ``keys``.

        ``keys`` is a single-column DataFrame of any size, or a collection. Duplicate keys do not
        duplicate rows, and null keys or keys of an incompatible type never match.
        """
        filters = [where_filter(where), key_filter(on, keys, ignore_case)]
        result = flatten(build_extract(self._related(name), fields, filters), metadata)
        return self._labelled(name, result) if labels else result

    def query(
        self, sql: str, args: Arguments = None, metadata: Metadata | str = Metadata.DROP
    ) -> DataFrame:
        """Run a Spark SQL query with the objects as tables, and flatten the result.

        ``args`` are bound to ``:name`` or ``?`` parameter markers as values, never parsed as SQL.
        Duplicate column names get a numeric suffix: ``Name``, ``Name2``.
        """
        tables = {name: self.table(name) for name in self._mentioned_objects(sql)}
        return flatten_with_unique_names(
            query_text.run_sql(self.spark, sql, tables, args), metadata
        )

    def saved_query(
        self,
        query: str,
        args: Arguments = None,
        metadata: Metadata | str = Metadata.DROP,
        *,
        as_of: dt.date | None = None,
    ) -> DataFrame:
        """Run a query in the service's dialect; otherwise the same as ``ObjectStore.query``.

        Supports ``FIELDS(ALL)``, ``STANDARD`` or ``CUSTOM``, relationship paths, unquoted date and
        time literals, and the service's count and calendar functions. Relative dates such as
        ``LAST_N_DAYS:30`` span whole UTC days and are relative to ``as_of`` (default: today).

        Null is compared as an ordinary value, so a null field satisfies every negated condition.
        ``[NOT] IN (SELECT ...)`` follows lookup semantics: null keys never match. String
        comparisons are exact. Child subqueries and fiscal periods are rejected.
        """
        sources = [self._related(name) for name in self._mentioned_objects(query)]
        today = as_of or dt.datetime.now(dt.timezone.utc).date()
        df = query_text.run_saved_query(self.spark, query, sources, args, today)
        return flatten_with_unique_names(df, metadata)

    def repeated_ids(self, name: str) -> DataFrame:
        """Return an object's duplicate IDs. A relationship's parent must have unique IDs."""
        return self.table(name).groupBy(RECORD_ID).count().where("count > 1")

    def columns(self, name: str) -> list[str]:
        """Return the ordered column names of an object's full extract, even if it is empty."""
        return [".".join(path) for path in get_leaf_paths(self.table(name).schema)]

    def objects(self) -> DataFrame:
        """Return the distinct ``Api`` names and labels of all objects in the catalog.

        If there is no object catalog, fall back to the store's own objects with null labels.
        """
        if OBJECT_CATALOG in self.names:
            return catalog.list_objects(self.table(OBJECT_CATALOG))
        rows = ((name, None) for name in self.names)
        return local_frame(self.spark, rows, "Api string, Label string")

    def fields(self, name: str) -> DataFrame:
        """Return an object's field catalog rows in arrival order, with duplicate labels numbered.

        If there is no field catalog, fall back to the stored columns with null labels.
        """
        return catalog.build_field_catalog(self._field_rows(name)).orderBy("ordinal")

    def labels(self, name: str, fields: Fields = None) -> dict[str, str | None]:
        """Map an object's ``fields`` (default: all) to their labels, with duplicates numbered."""
        labels_df = catalog.build_label_map(self._field_rows(name)).drop(catalog.OBJECT)
        if field_names := parse_fields(fields):
            labels_df = labels_df.where(F.col(catalog.API_NAME).isin(field_names))
        return dict(sorted(labels_df.collect()))

    def _stored_name(self, name: str) -> str:
        if (resolved_name := resolve_name(name, self.names)) is None:
            raise KeyError(f"There is no object {name!r} among {list(self.names)}")
        return resolved_name

    def _related(self, name: str) -> RelatedObject:
        relationships = (_FIELD_PARENT, *self.relationships)
        return RelatedObject(
            self._stored_name(name), relationships, self._table_or_parent
        )

    def _table_or_parent(self, name: str) -> DataFrame:
        if name != _FIELD_PARENT.parent:
            return self.table(name)
        if OBJECT_CATALOG in self.names:
            objects_df = self.table(OBJECT_CATALOG)
        else:
            objects_df = self.objects().withColumnRenamed("Api", catalog.API_NAME)
        return catalog.get_field_parents(objects_df, self.table(FIELD_CATALOG))

    def _mentioned_objects(self, query: str) -> list[str]:
        identifiers = {
            path[0].lower() for path in find_referenced_paths(query) if len(path) == 1
        }
        return [name for name in self.names if name.lower() in identifiers]

    def _labelled(self, name: str, df: DataFrame) -> DataFrame:
        return catalog.apply_labels(df, self.labels(name, df.columns))

    def _field_rows(self, name: str) -> DataFrame:
        name = resolve_name(name, self.names) or name
        if FIELD_CATALOG in self.names:
            return self.table(FIELD_CATALOG).where(F.col(catalog.OBJECT) == name)
        rows = (
            (name, ordinal, None, None, field.name, field.dataType.simpleString())
            for ordinal, field in enumerate(flatten(self.table(name)).schema, start=1)
        )
        return local_frame(self.spark, rows, catalog.FIELD_SCHEMA)
