"""Fuzzy matching of user-entered company names to reference records.

Labeled pairs of an input name and its record are used to learn which words users omit or replace
(such as legal suffixes), the precision of each match type, and which record to prefer when several
share a name. Candidates come from equi-joins on distinct names, so popular companies and
placeholder names do not cause join explosion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.functions.text import fold_case, string_array_literal
from objectframe.operators.joins import Salt, join_to_one
from objectframe.operators.near import one_edit_pairs
from objectframe.operators.reshape import top_n_per_key, union_batches, union_named
from objectframe.operators.skew import find_hot_keys
from objectframe.sources.scratch import stage, stage_with_metrics

# A word is unreliable if it appears on only one side of a labeled pair at this rate or higher,
# averaged over the records that involve it. Enough records must show a mismatch to rule out typos.
_UNRELIABLE_RATE = 0.15
_MIN_RECORDS = 3
_MIN_RECORD_SHARE = 0.002

# Prior precision of each match type, and the weight of the prior as a pseudo-count of examples.
_PRIOR_PRECISION = {
    "same name": 0.95,
    "same core": 0.85,
    "near name": 0.7,
    "near core": 0.5,
}
_PRIOR_WEIGHT = 5


@dataclass(frozen=True)
class NameMatcher:
    """A fitted matcher: learned parameters plus lookup tables for record names and labeled examples."""

    unreliable_words: Sequence[str]
    precision: Mapping[str, float]
    index: DataFrame
    aliases: DataFrame
    searched: DataFrame
    candidates: DataFrame

    @classmethod
    def fit(
        cls, records: DataFrame, examples: DataFrame, upcoming: DataFrame | None = None
    ) -> NameMatcher:
        """Fit the matcher on ``records`` (unique ID, name) and ``examples`` (input name, record ID).

        Examples without a name or a known record are ignored. ``upcoming`` is a single column of
        names that will be passed to ``suggest``. They do not affect training; their candidates are
        precomputed along with those of the examples to avoid a second search of the name index.
        """
        names = records.toDF("id", "name").select(
            "id", _normalize_name("name").alias("name")
        )
        labeled_names = examples.toDF("typed", "id").select(
            _normalize_name("typed").alias("typed"), "id"
        )
        pairs = join_to_one(
            labeled_names.dropna().groupBy("typed", "id").count(), names, "id", "id"
        )
        pairs, metrics = stage_with_metrics(pairs, rows=F.count("*"))

        unreliable_words = _find_unreliable_words(pairs, metrics["rows"])
        index = stage(_build_name_index(names, pairs, unreliable_words))
        input_names = pairs.select("typed")
        if upcoming is not None:
            input_names = input_names.union(
                upcoming.toDF("typed").select(_normalize_name("typed"))
            )
        candidates = stage(_candidates(input_names, index, unreliable_words))
        precision = _estimate_precision(pairs, candidates, unreliable_words)
        return cls(
            unreliable_words, precision, index, _aliases(pairs), input_names, candidates
        )

    def suggest(
        self, rows: DataFrame, name: str, min_confidence: float = 0.05
    ) -> DataFrame:
        """Add the best match for the ``name`` column to ``rows`` as ``suggested_id`` and ``confidence``.

        Confidence estimates the probability that the match is correct, given that the company exists
        in the reference records. Both columns are null when no candidate reaches ``min_confidence``.
        """
        normalized_df = rows.withColumn("_typed", _normalize_name(column(name)))
        input_names = (
            normalized_df.select(F.col("_typed").alias("typed")).dropna().distinct()
        )
        unseen_names = input_names.join(self.searched.distinct(), "typed", "anti")
        matches = self.candidates
        if not unseen_names.isEmpty():
            matches = matches.unionByName(
                _candidates(unseen_names, self.index, self.unreliable_words)
            )
        precision = F.create_map(
            *(F.lit(x) for item in self.precision.items() for x in item)
        )
        scored_matches = matches.select(
            "typed",
            "id",
            (precision[F.col("evidence")] * F.col("share")).alias("confidence"),
        )
        candidates = union_batches([scored_matches, self.aliases])
        above_threshold = candidates.where(F.col("confidence") >= min_confidence)
        best_matches = top_n_per_key(
            above_threshold, ["typed"], [F.desc("confidence"), F.col("id")], 1, "place"
        )
        best_matches = best_matches.select(
            "typed", F.col("id").alias("suggested_id"), "confidence"
        )
        return join_to_one(normalized_df, best_matches, "_typed", "typed", "left").drop(
            "_typed"
        )


def _normalize_name(name: Column | str) -> Column:
    """Lowercase and strip punctuation so ``S.A.`` equals ``sa``; return null if no words remain."""
    cleaned = F.translate(fold_case(name), ".'’", "")
    return F.nullif(
        F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}&]+", " ")), F.lit("")
    )


def _build_match_keys(name_col: str, unreliable_words: Sequence[str]) -> Column:
    """Build match keys, without spaces, for the full name and its core (unreliable words removed).

    The prefixes differ in several characters, so keys of different types are never one edit apart.
    """
    words = F.split(name_col, " ")
    core = F.array_join(
        F.array_except(words, string_array_literal(unreliable_words)), ""
    )
    return F.array_compact(
        F.array(
            F.concat(F.lit("name:"), F.array_join(words, "")),
            F.concat(F.lit("core:"), F.nullif(core, F.lit(""))),
        )
    )


def _find_unreliable_words(pairs: DataFrame, pair_count: int) -> list[str]:
    input_words = F.split("typed", " ")
    record_words = F.split("name", " ")
    words = pairs.select(
        "id",
        F.array_intersect(input_words, record_words).alias("shared"),
        F.explode(F.array_union(input_words, record_words)).alias("word"),
    )
    is_mismatch = (~F.array_contains("shared", F.col("word"))).cast("int")
    mismatch_rates = (
        words.groupBy("word", "id")
        .agg(F.avg(is_mismatch).alias("rate"))
        .groupBy("word")
        .agg(
            F.avg("rate").alias("rate"), F.count_if(F.col("rate") > 0).alias("records")
        )
    )
    min_support = max(_MIN_RECORDS, _MIN_RECORD_SHARE * pair_count)
    unreliable_df = mismatch_rates.where(
        (F.col("rate") >= _UNRELIABLE_RATE) & (F.col("records") >= min_support)
    )
    # Safe to collect: each word occurs in a minimum fraction of the pairs, which bounds the result size.
    return sorted(row.word for row in unreliable_df.collect())


def _build_name_index(
    names: DataFrame, pairs: DataFrame, unreliable_words: Sequence[str]
) -> DataFrame:
    """Map each match key (``form``) to its most frequently labeled ``id`` and that ID's smoothed ``share``."""
    label_counts = pairs.groupBy("id").agg(F.sum("count").alias("meant"))
    weighted_keys = names.join(label_counts, "id", "left").select(
        "id",
        (F.coalesce("meant", F.lit(0)) + 1).alias("count"),
        F.explode(_build_match_keys("name", unreliable_words)).alias("form"),
    )
    share = F.max("count") / F.sum("count")
    return weighted_keys.groupBy("form").agg(_most_frequent_id(), share.alias("share"))


def _aliases(pairs: DataFrame) -> DataFrame:
    """Map each labeled input name to its most frequent record, regardless of name similarity."""
    confidence = F.max("count") / (F.sum("count") + 1)
    return pairs.groupBy("typed").agg(
        _most_frequent_id(), confidence.alias("confidence")
    )


def _most_frequent_id() -> Column:
    return F.min(F.struct(-F.col("count"), "id"))["id"].alias("id")


def _candidates(
    input_names: DataFrame, index: DataFrame, unreliable_words: Sequence[str]
) -> DataFrame:
    """Return candidate index rows for each distinct ``typed`` name, with the match type as ``evidence``.

    Fuzzy matching (edit distance 1) applies only to names with no exact key match.
    """
    distinct_names = input_names.select("typed").distinct()
    match_keys = distinct_names.select(
        "typed", F.explode(_build_match_keys("typed", unreliable_words)).alias("sought")
    )
    keyed_index = index.withColumn("sought", F.col("form"))
    match_keys = stage(join_to_one(match_keys, keyed_index, "sought", "sought", "left"))
    exact_matches = match_keys.where("form IS NOT NULL")
    unmatched = match_keys.select("typed", "sought").join(
        exact_matches, "typed", "left_anti"
    )
    neighbors = one_edit_pairs(
        stage(unmatched.select("sought").distinct()), "sought", index, "form"
    )
    # Any number of names may share a key, but the key's length bounds its number of one-edit neighbors.
    neighbors = neighbors.groupBy("sought").agg(
        F.collect_list(F.struct(*index.columns)).alias("near")
    )
    salt = Salt(find_hot_keys(match_keys, F.col("sought")))
    fuzzy_matches = join_to_one(unmatched, neighbors, "sought", "sought", salt=salt)
    fuzzy_matches = fuzzy_matches.select("typed", "sought", F.inline("near"))
    matches = union_named({"same": exact_matches, "near": fuzzy_matches}, "closeness")
    match_type = F.concat_ws(" ", "closeness", F.substring_index("form", ":", 1))
    return matches.withColumn("evidence", match_type)


def _estimate_precision(
    pairs: DataFrame, candidates: DataFrame, unreliable_words: Sequence[str]
) -> dict[str, float]:
    """Estimate how often each match type finds the labeled record's name, smoothed by the prior."""
    candidates = candidates.select("typed", "form", "evidence")
    example_counts = pairs.groupBy("typed").agg(F.sum("count").alias("tried"))
    true_keys = pairs.select(
        "typed",
        "count",
        F.explode(_build_match_keys("name", unreliable_words)).alias("form"),
    )
    correct_counts = true_keys.groupBy("typed", "form").agg(
        F.sum("count").alias("right")
    )
    match_type_counts = (
        candidates.join(example_counts, "typed")
        .join(correct_counts, ["typed", "form"], "left")
        .groupBy("evidence")
        .agg(
            F.sum("tried").alias("tried"),
            F.sum(F.coalesce("right", F.lit(0))).alias("right"),
        )
    )
    precision = dict(_PRIOR_PRECISION)
    for row in match_type_counts.collect():
        prior = precision[row.evidence] * _PRIOR_WEIGHT
        precision[row.evidence] = (row.right + prior) / (row.tried + _PRIOR_WEIGHT)
    return precision
