"""Validate landed records and store the valid ones with typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

from objectframe.functions.json_values import (
    json_type_of,
    raw_record_schema,
    cast_strict,
)
from objectframe.functions.names import column
from objectframe.functions.text import parse_strict_date, parse_strict_timestamp
from objectframe.sources.json_lines import parse_lines
from objectframe.sources.quarantine import ParseResult, quarantine
from objectframe.sources.scratch import cached
from objectframe.sources.tables import StoredTable

ACCEPTED = "ok"
NOT_OBJECT = "not_object"


@dataclass(frozen=True)
class Rule:
    """Rejects a record with ``verdict`` if its top-level ``field`` is not a valid ``data_type``.

    A ``required`` field must also be present, non-null and not an empty string. Dates and
    timestamps must be valid and match the service's format exactly. Values are not trimmed.
    """

    field: str
    data_type: DataType
    verdict: str
    required: bool = False

    def read(self, raw: Column) -> Column:
        """Cast the raw value to ``data_type``, returning null if it is missing or invalid."""
        if isinstance(self.data_type, DateType):
            return parse_strict_date(cast_strict(raw, StringType()))
        if isinstance(self.data_type, TimestampNTZType):
            return parse_strict_timestamp(cast_strict(raw, StringType()))
        if isinstance(self.data_type, StringType) and self.required:
            return F.nullif(cast_strict(raw, self.data_type), F.lit(""))
        return cast_strict(raw, self.data_type)


def check_lines(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``line_id`` with the ``verdict`` of the first rule it fails, or ``ok``.

    Accepted rows contain the typed fields, and rejected rows contain the raw ``line``.
    """
    record = F.col("record")
    parsed = parse_lines(
        lines, raw_record_schema(rule.field for rule in rules)
    ).withColumns({rule.field: rule.read(record[rule.field]) for rule in rules})
    verdict = F.when(record.isNull(), NOT_OBJECT)
    for rule in rules:
        applies = (
            F.lit(True)
            if rule.required
            else json_type_of(record[rule.field]).isNotNull()
        )
        verdict = verdict.when(column(rule.field).isNull() & applies, rule.verdict)
    is_valid = F.col("verdict") == ACCEPTED
    return parsed.withColumn("verdict", verdict.otherwise(ACCEPTED)).select(
        "line_id",
        "verdict",
        F.when(~is_valid, F.col("line")).alias("line"),
        *(F.when(is_valid, column(rule.field)).alias(rule.field) for rule in rules),
    )


def validate_lines(lines: DataFrame, rules: Sequence[Rule], folder: str) -> ParseResult:
    """Split lines into ``accepted`` and ``quarantine`` tables under ``folder`` and return both.

    The accepted table is committed only if the two row counts add up to the input row count.
    """
    spark = lines.sparkSession
    accepted_table = StoredTable(spark, f"{folder}/accepted")
    is_valid = F.col("verdict") == ACCEPTED
    with cached(check_lines(lines, rules)) as checked:
        num_rejected = quarantine(
            checked.where(~is_valid).select("line_id", "line", "verdict"), folder
        )
        valid_records = checked.where(is_valid).drop("verdict", "line")
        accepted_table.replace(
            valid_records, expected_rows=lines.count() - num_rejected
        )
    return ParseResult(
        accepted_table.read(), StoredTable(spark, f"{folder}/quarantine").read()
    )
