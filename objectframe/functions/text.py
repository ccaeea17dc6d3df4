"""String comparison, matching and parsing. Invalid input yields null instead of failing the job."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def fold_case(text: Column | str) -> Column:
    """Lowercase using Unicode rules, since plain ``lower`` depends on the executor's JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def like(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Match the entire string against a SQL LIKE pattern.

    ``%`` matches any sequence of characters and ``_`` matches exactly one.
    """
    if ignore_case:
        return F.like(fold_case(text), fold_case(F.lit(pattern)))
    return text.like(pattern)


def escape_like(literal: str) -> str:
    """Escape wildcards and backslashes so the string matches literally in a LIKE pattern."""
    return re.sub(r"([\\%_])", r"\\\1", literal)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as an exact bigint, ignoring surrounding whitespace."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date formatted exactly like ``2024-03-31``."""
    return F.regexp_extract(text, rf"\A({_DATE_PATTERN})\z", 1).try_cast("date")


def parse_strict_timestamp(text: Column) -> Column:
    """A real UTC time written exactly like ``2024-03-01T10:00:00.000+0000``, without its zone."""
    return F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})\+0000\z", 1
    ).try_cast("timestamp_ntz")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, sent to the JVM in a single call regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def append_occurrence_suffix(text: Column, occurrence: Column) -> Column:
    """Append the occurrence number to duplicates: ``Name``, ``Name2``, ``Name3``.

    Nulls are preserved.
    """
    return F.when(occurrence == 1, text).otherwise(
        F.concat(text, occurrence.cast("string"))
    )
