"""Skew-aware many-to-one joins, used by lookups, relationships and hierarchy traversal."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.operators.skew import (
    HOT_KEY,
    NUM_SPLITS,
    SALT_SEED,
    fits_broadcast,
    find_hot_keys,
    with_salt_seed,
)

_ONE_KEY = "_one_key"
_ONE_SALT = "_one_salt"
_MANY_SALT = "_many_salt"


class Salt(NamedTuple):
    """The ``find_hot_keys`` result for a join key and the name of its salt column."""

    hot: DataFrame | None
    column: str = _MANY_SALT


def build_shared_salts(df: DataFrame, key_cols: Iterable[str]) -> dict[str, Salt]:
    """Build a salt for each key column. Columns of the same type share one scan for hot keys.

    The salt columns stay in the join output, so a second join on the same key needs no new shuffle.
    """
    cols_by_type = defaultdict(list)
    for name in dict.fromkeys(key_cols):
        cols_by_type[df.select(column(name)).dtypes[0][1]].append(name)
    salts: dict[str, Salt] = {}
    for same_type_cols in cols_by_type.values():
        hot_keys = find_hot_keys(df, *map(column, same_type_cols))
        for name in same_type_cols:
            salts[name] = Salt(hot_keys, f"_{len(salts)}{_MANY_SALT}")
    return salts


def with_salt(df: DataFrame, key: Column, salt: Salt) -> DataFrame:
    """Add the salt column, unless it already exists or no salting is needed."""
    if salt.hot is None or salt.column in df.columns:
        return df
    seeded_df = _with_num_splits(with_salt_seed(df), key, salt.hot)
    return seeded_df.withColumn(salt.column, F.pmod(SALT_SEED, NUM_SPLITS)).drop(
        SALT_SEED, NUM_SPLITS
    )


def join_to_one(
    left_df: DataFrame,
    right_df: DataFrame,
    left_key: Column | str,
    right_key: str,
    how: str = "inner",
    salt: Salt | None = None,
) -> DataFrame:
    """Perform a many-to-one join that handles skew in ``left_key``. ``right_key`` must be unique.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result has the columns of
    ``left_df``, followed by those of ``right_df`` except its join key. Null keys never match.

    If ``right_df`` is within the session's broadcast threshold, broadcasting is left to Spark.
    Otherwise, rows with a hot key (including null) are salted across several tasks, and only that
    key's matching right row is replicated to each. The join is evaluated lazily.

    If ``salt`` is omitted, hot keys are detected from ``left_df``, which is then scanned twice.
    """
    left_key = column(left_key) if isinstance(left_key, str) else left_key
    right_df = right_df.withColumnRenamed(right_key, _ONE_KEY)
    condition = left_key == F.col(_ONE_KEY)
    hot_keys, salt_col = (
        Salt(None)
        if fits_broadcast(right_df)
        else salt or Salt(find_hot_keys(left_df, left_key))
    )
    if hot_keys is not None:
        num_splits = F.col(NUM_SPLITS)
        left_df = with_salt(left_df, left_key, Salt(hot_keys, salt_col))
        right_df = _with_num_splits(right_df, F.col(_ONE_KEY), hot_keys)
        right_df = right_df.withColumn(
            _ONE_SALT, F.explode(F.sequence(F.lit(0), num_splits - 1))
        ).drop(NUM_SPLITS)
        condition &= F.col(salt_col) == F.col(_ONE_SALT)
    return left_df.join(right_df, condition, how).drop(_ONE_KEY, _ONE_SALT, _MANY_SALT)


def join_small_to_one(
    left_df: DataFrame, right_df: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Left ``join_to_one`` for a ``left_df`` bounded by a small limit, without shuffling ``right_df``.

    Spark cannot broadcast the left side of a left join, so this uses an inner join. Each left row
    probes twice: for its match, and for a placeholder row that is kept if there is no match.
    ``left_df`` is evaluated only once, because a limit may return different rows when recomputed.
    """
    right_df = right_df.withColumnRenamed(right_key, _ONE_KEY).dropna(subset=[_ONE_KEY])
    placeholder_df = left_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("_is_blank")
    )
    candidates = right_df.withColumn("_is_blank", F.lit(False)).unionByName(
        placeholder_df, True
    )
    probes = left_df.withColumn("_row", F.monotonically_increasing_id())
    probes = probes.withColumn(
        "_seeks_blank", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    probe_key = F.when(~F.col("_seeks_blank"), column(left_key))
    condition = (F.col("_seeks_blank") == F.col("_is_blank")) & probe_key.eqNullSafe(
        F.col(_ONE_KEY)
    )
    match_rank = F.row_number().over(Window.partitionBy("_row").orderBy("_is_blank"))
    joined_df = (
        F.broadcast(probes)
        .join(candidates, condition)
        .withColumn("_choice", match_rank)
    )
    return joined_df.where("_choice = 1").drop(
        "_row", "_seeks_blank", "_is_blank", "_choice", _ONE_KEY
    )


def _with_num_splits(df: DataFrame, key: Column, hot_keys: DataFrame) -> DataFrame:
    """Add the number of salt buckets for each row's key."""
    joined_df = df.join(F.broadcast(hot_keys), key.eqNullSafe(F.col(HOT_KEY)), "left")
    return joined_df.withColumn(NUM_SPLITS, F.coalesce(NUM_SPLITS, F.lit(1))).drop(
        HOT_KEY
    )
