"""Operators for the record versions ingested by repeated extracts of an object.

A *version* is a line that is a valid JSON object with a string ``Id`` and ``LastModifiedDate``.
Versions are ordered by that timestamp, whose string form sorts chronologically, and then by
``line_id``. Arrival order is otherwise ignored, so a late-arriving old version has no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from objectframe.functions.json_values import as_schema, cast_fields
from objectframe.functions.names import column
from objectframe.operators.flatten import flatten
from objectframe.operators.ordering import SkewSafeWindow
from objectframe.operators.reshape import keep_last
from objectframe.operators.skew import stage_if_large
from objectframe.sources.json_lines import parse_lines

MODIFIED_AT = "LastModifiedDate"
DELETED = "IsDeleted"

_VERSION_ORDER = (MODIFIED_AT, "line_id")


def parse_versions(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each line into ``Id``, flattened ``schema`` fields, the timestamp and ``IsDeleted``.

    ``is_version`` flags valid versions. The raw ``line`` is retained only for invalid rows.
    """
    fields = (
        field
        for field in as_schema(schema)
        if field.name not in ("Id", MODIFIED_AT, DELETED)
    )
    full_schema = StructType([StructField("Id", StringType()), *fields])
    full_schema = full_schema.add(MODIFIED_AT, StringType()).add(DELETED, BooleanType())
    parsed = parse_lines(lines, full_schema)
    flattened = flatten(
        parsed.select(*lines.columns, *cast_fields(F.col("record"), full_schema))
    )
    is_version = F.col("Id").isNotNull() & F.col(MODIFIED_AT).isNotNull()
    return flattened.withColumns(
        {
            DELETED: F.col(DELETED).eqNullSafe(True),
            "line": F.when(~is_version, F.col("line")),
            "is_version": is_version,
        }
    )


def filter_versions(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid versions."""
    return parsed.where("is_version").drop("is_version", "line")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record, including deleted records."""
    return keep_last(versions, ["Id"], _VERSION_ORDER)


def build_scd2_history(
    versions: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per record and period of unchanged ``tracked_columns``.

    A period spans ``valid_from`` to ``valid_to``, which is null for the current period. Versions
    with the same timestamp are deduplicated, keeping the last. Comparisons are null-safe.
    """
    state = F.struct(*map(column, tracked_columns)).alias("state")
    states = keep_last(
        versions.select("Id", *_VERSION_ORDER, state), ["Id", MODIFIED_AT], ["line_id"]
    )
    periods = (
        SkewSafeWindow.of(stage_if_large(states.drop("line_id")), ["Id"], [MODIFIED_AT])
        .previous(F.col("state"), "before")
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .following(F.col(MODIFIED_AT), "valid_to")
    )
    return periods.frame().select(
        "Id", F.col(MODIFIED_AT).alias("valid_from"), "valid_to", "state.*"
    )


def pull_changes(parsed: DataFrame, run_column: str = "run_date") -> DataFrame:
    """Count the lines and record changes in each run.

    ``line_count`` counts all lines and ``skipped_lines`` those that are not valid versions. A record
    is new if no earlier run contained it. Otherwise it is updated, repeated or stale when its latest
    timestamp is respectively after, equal to or before the latest from earlier runs.
    """
    per_run = parsed.groupBy(
        F.when(F.col("is_version"), F.col("Id")).alias("Id"), run_column
    ).agg(F.count("*").alias("lines"), F.max(MODIFIED_AT).alias("newest"))
    # A record now has at most one row per run, however many versions it has.
    prior_runs_window = (
        Window.partitionBy("Id")
        .orderBy(run_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change_conditions = {
        "new_records": "known IS NULL",
        "updated_records": "newest > known",
        "repeated_records": "newest = known",
        "stale_records": "newest < known",
    }
    return (
        per_run.withColumn("known", F.max("newest").over(prior_runs_window))
        .groupBy(run_column)
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(if(Id IS NULL, lines, 0))").alias("skipped_lines"),
            *(
                F.count_if(F.col("Id").isNotNull() & F.expr(condition)).alias(name)
                for name, condition in change_conditions.items()
            ),
        )
    )


def aggregate_state_by_run(
    versions: DataFrame, runs: DataFrame, group: str, amount: str
) -> DataFrame:
    """Aggregate non-deleted records by ``group`` as of the end of each run.

    ``runs`` has a single column, which must also exist in ``versions``. The aggregates are
    ``record_count``, ``entered_count`` (records not in that group as of the previous run) and
    ``total_amount``. A record that a run leaves unchanged is carried forward.

    Records are pre-aggregated by validity period, and only those aggregates are exploded to one
    row per run in the period. This avoids work proportional to records times runs.
    """
    (run_column,) = runs.columns
    state = F.when(~F.col(DELETED), F.struct(column(group).alias("group")))
    version = F.struct(
        *_VERSION_ORDER, state.alias("state"), column(amount).alias("amount")
    )
    run_window = Window.partitionBy("Id").orderBy(run_column)
    states_as_of_run = (
        versions.groupBy("Id", run_column)
        .agg(F.max(version).alias("newest"))
        .select("Id", run_column, F.max("newest").over(run_window).alias("known"))
        .select("Id", run_column, "known.state", "known.amount")
    )
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(run_window))
    periods = (
        states_as_of_run.withColumns(
            {"entered": state_changed, "until": F.lead(run_column).over(run_window)}
        )
        .where("state IS NOT NULL")
        .groupBy(F.col(run_column).alias("since"), "until", "state.group")
        .agg(
            F.count("*").alias("records"),
            F.count_if("entered").alias("entered"),
            F.sum("amount").alias("amount"),
        )
    )
    runs_in_period = F.expr(
        "filter(runs, run -> run >= since AND (until IS NULL OR run < until))"
    )
    return (
        periods.withColumn("runs", runs.agg(F.collect_set(run_column)).scalar())
        .withColumn(run_column, F.explode(runs_in_period))
        .groupBy(run_column, F.col("group").alias(group))
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(
                F.col("entered") * (F.col(run_column) == F.col("since")).cast("int")
            ).alias("entered_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def snapshot_diff(
    versions: DataFrame, baseline_filter: Column, compare_columns: Sequence[str]
) -> DataFrame:
    """Diff the snapshot of versions matching ``baseline_filter`` against that of all versions.

    ``change_kind`` is ``added``, ``removed`` or ``changed``. For changed records, ``changed_fields``
    lists the differing ``compare_columns``, comma-separated. Both snapshots come from one aggregation.
    """
    active_state = F.when(~F.col(DELETED), F.struct(*map(column, compare_columns)))
    sort_key = F.struct(*_VERSION_ORDER)
    snapshots = versions.groupBy("Id").agg(
        F.max_by(active_state, F.when(baseline_filter, sort_key)).alias("old"),
        F.max_by(active_state, sort_key).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns
    )
    return snapshots.where(~old.eqNullSafe(new)).select(
        "Id",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )
