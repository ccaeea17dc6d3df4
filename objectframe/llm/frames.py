"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import resolve_name

ROW_KEY = ["id_hash", "text_hash"]


class AliasedFrame:
    """Aliases an input DataFrame's columns so they cannot collide with an operator's columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self._aliases = [f"_given{i}" for i in range(len(self._names))]
        self.frame = df.toDF(*self._aliases)

    def __getitem__(self, name: str) -> Column:
        return F.col(self.alias(name))

    def alias(self, name: str) -> str:
        """Return the internal alias of an input column."""
        resolved_name = resolve_name(name, self._names)
        if resolved_name is None:
            raise ValueError(f"There is no column {name!r} among {self._names}")
        return self._aliases[self._names.index(resolved_name)]

    def keyed(self, id_column: str, text_column: str) -> DataFrame:
        """Add the ``ROW_KEY`` columns, used to join results back to the input rows.

        The key is never null. It hashes the id so that duplicate texts do not cause skew, and the
        text to distinguish rows with null or duplicate ids. Only rows with the same id and text
        share a key.
        """
        hashes = (F.xxhash64(self[id_column]), F.xxhash64(self[text_column]))
        return self.frame.withColumns(dict(zip(ROW_KEY, hashes)))

    def restore(self, df: DataFrame, /, **results: Column) -> DataFrame:
        """Restore the input columns and append ``results``, replacing columns of the same name."""
        input_columns = [
            F.col(alias).alias(name)
            for alias, name in zip(self._aliases, self._names)
            if resolve_name(name, results) is None
        ]
        return df.select(
            *input_columns, *(value.alias(name) for name, value in results.items())
        )


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting, selected by the hash of ``key``.

    A pre-filter reduces the input to slightly more than ``max_rows`` rows, so the input to the
    final sort and limit does not grow with table size or partition count.
    """
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < max_rows * 1.1 + 30)
        .orderBy(hash_bucket, key)
        .limit(max_rows)
    )
