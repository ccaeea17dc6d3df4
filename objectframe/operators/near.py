"""Find all string pairs at Levenshtein distance 1, without approximation or a cross join.

Such strings share the prefix before the edit and the suffix after it, which is used in two steps.
First, each string is split into a few blocks, and a block is pruned unless a string on the other
side has the same context (prefix and suffix). Then each position in the remaining blocks emits a
hash of its own context, and an equi-join on those hashes matches only true pairs. A common prefix
or domain creates no extra pairs, and only hashes and blocks are shuffled, not full strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.operators.joins import join_to_one
from objectframe.operators.reshape import union_named
from objectframe.sources.scratch import stage

_BLOCKS = 4

# Hashes for position `at` in a block: with the character replaced by a wildcard, with a wildcard
# inserted before it, with the character deleted, and with the block unchanged.
_SUBSTITUTION_HASH = "xxhash64(around, at, left(block, at), substr(block, at + 2))"
_INSERTION_HASH = "xxhash64(around, at, left(block, at), substr(block, at + 1))"
_DELETION_HASH = "xxhash64(around, left(block, at) || substr(block, at + 2))"
_EXACT_HASH = "xxhash64(around, block)"


def one_edit_pairs(
    typed: DataFrame, typed_text: str, known: DataFrame, known_text: str
) -> DataFrame:
    """Join rows whose strings differ by one inserted, deleted or substituted code point.

    Strings must be unique on each side. Both sides are scanned more than once, and ``known``
    should be the larger one.
    """
    blocks = {
        "typed": _split_into_blocks(typed, typed_text, length_changes=[-1, 0, 1]),
        "known": _split_into_blocks(known, known_text, length_changes=[0]),
    }
    is_typed = F.col("side") == "typed"
    on_both_sides = (F.bool_or(is_typed) & F.bool_or(~is_typed)).alias("shared")
    contexts = union_named(blocks, "side").groupBy("around").agg(on_both_sides)
    shared_contexts = stage(contexts.where("shared").select("around"))

    def generate_hashes(
        side: str, char_hashes_sql: str, end_hash_sql: str
    ) -> DataFrame:
        hashes_sql = (
            f"if(at < length(block), array({char_hashes_sql}), array({end_hash_sql}))"
        )
        return (
            join_to_one(blocks[side], shared_contexts, "around", "around", "left_semi")
            .selectExpr("*", "explode(sequence(0, length(block))) AS at")
            .selectExpr(f"text_id AS _{side}_id", f"explode({hashes_sql}) AS hash")
        )

    typed_hashes = generate_hashes(
        "typed",
        f"{_SUBSTITUTION_HASH}, {_INSERTION_HASH}, {_DELETION_HASH}",
        _INSERTION_HASH,
    )
    known_hashes = generate_hashes("known", _SUBSTITUTION_HASH, _EXACT_HASH)
    # Force a sort-merge join: the planner's size estimate ignores the explode, so it might broadcast.
    candidate_pairs = (
        typed_hashes.hint("shuffle_merge")
        .join(known_hashes, "hash")
        .drop("hash")
        .distinct()
    )

    left = column(typed_text)
    right = column(known_text)
    return (
        candidate_pairs.join(typed, F.col("_typed_id") == F.xxhash64(left))
        .join(known, F.col("_known_id") == F.xxhash64(right))
        .drop("_typed_id", "_known_id")
        # This filter only removes false positives caused by hash collisions.
        .where(F.levenshtein(left, right, 1) == 1)
    )


def _split_into_blocks(
    df: DataFrame, text_col: str, length_changes: Sequence[int]
) -> DataFrame:
    """Return each ``block`` of a string with a hash of its prefix and suffix (``around``).

    Block boundaries align with those of a string whose length differs by one of ``length_changes``.
    """
    splits_sql = ", ".join(
        f"struct({length_change} AS change, {block_index} AS part)"
        for length_change in length_changes
        for block_index in range(_BLOCKS)
    )
    return (
        df.select(column(text_col).alias("text"))
        .selectExpr("text", "length(text) AS own", f"inline(array({splits_sql}))")
        .selectExpr(
            "*",
            f"int(part * (own + change) div {_BLOCKS}) AS before",
            f"int(own + change - (part + 1) * (own + change) div {_BLOCKS}) AS after",
        )
        .where("own + change >= 0 AND before + after <= own")
        .selectExpr(
            "xxhash64(text) AS text_id",
            "xxhash64(own + change, part, left(text, before), right(text, after)) AS around",
            "substr(text, before + 1, own - before - after) AS block",
        )
    )
