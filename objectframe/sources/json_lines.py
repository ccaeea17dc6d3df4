"""Read and write JSON Lines data held in files or in a table with a ``line`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from objectframe.functions.json_values import (
    as_schema,
    parse_json_object,
    to_raw_type,
    cast_fields,
)
from objectframe.operators.flatten import Metadata, flatten
from objectframe.sources.quarantine import ParseResult, quarantine
from objectframe.sources.scratch import stage

LINE_SCHEMA = "line_id bigint, run_date date, landed_at timestamp_ntz, line string"


def parse_lines(lines_df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse each line into a raw ``record`` column, null unless the line is one valid JSON object.

    Records keep only the fields in ``schema``, or are parsed as variants if no schema is given.
    """
    raw_type = None if schema is None else to_raw_type(schema)
    return lines_df.select("*", parse_json_object("line", raw_type).alias("record"))


def write_json_lines(lines_df: DataFrame, path: str) -> None:
    """Write the non-null lines, unchanged, as UTF-8 files in a new folder."""
    lines_df.select("line").dropna().write.text(path)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    metadata: Metadata | str = Metadata.DROP,
    quarantine_in: str | None = None,
) -> ParseResult:
    """Read JSON Lines into flattened records, rejecting non-blank lines that are not JSON objects.

    Values that are missing or do not match their type in ``schema`` become null. Both results are
    lazy by default. With ``quarantine_in``, the files are parsed once, eagerly, and the rejected
    lines are written under that folder.
    """
    schema = as_schema(schema)
    record = F.col("record")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    is_rejected = record.isNull() & F.col("line").rlike(r"\S")
    parsed_df = parse_lines(lines_df, schema).select(
        F.when(record.isNotNull(), F.struct(*cast_fields(record, schema))).alias(
            "record"
        ),
        F.when(is_rejected, F.struct("file", "line")).alias("rejected"),
    )
    if quarantine_in:
        parsed_df = stage(parsed_df)
    records_df, rejected_df = (
        parsed_df.where(F.col(name).isNotNull()).select(f"{name}.*")
        for name in parsed_df.columns
    )
    if quarantine_in:
        quarantine(rejected_df, quarantine_in)
    return ParseResult(flatten(records_df, metadata), rejected_df)
