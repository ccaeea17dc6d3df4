"""Document quality scoring using logistic regression over hashed word n-grams.

Training uses iterative parameter mixing: each task runs ``ftrl`` on its shard of the examples,
starting from a shared state, and Spark averages the deltas. Scoring is one sparse dot product per
text. Model size depends only on the number of features, not on the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.llm.batches import (
    flatten_binary_array,
    iter_chunk_slices,
    iter_text_chunks,
)
from objectframe.llm.frames import AliasedFrame, bounded_sample, encode_utf8
from objectframe.llm.ftrl import FtrlOptimizer, sigmoid
from objectframe.llm.ngram_features import hash_ngrams
from objectframe.sources.scratch import releasing_shuffles, stage, stage_with_metrics

_CHUNK_BYTES = 1 << 19
_SHARD_EXAMPLES, _SHARD_BYTES = 2048, 16 << 20


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray
    bits: int
    longest_ngram: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        bits: int = 18,
        longest_ngram: int = 2,
        mixing_rounds: int = 2,
        passes: int = 2,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityModel:
        """Train on the documents labeled 0 or 1 in ``labels``; ids are join keys, not features.

        At most ``max_examples`` documents are used, sampled by id hash. In each of the
        ``mixing_rounds``, every shard makes ``passes`` passes over its examples. The result does
        not depend on input partitioning.

        Null ids and null labels are skipped. For duplicate ids, labels are averaged and the first
        text in byte order is used. With no training examples, every score is 0.5.
        """
        source = AliasedFrame(documents)
        label_source = AliasedFrame(labels)
        texts = source.frame.select(
            source[id_column], encode_utf8(source[text_column])
        ).toDF("id", "bytes")
        numeric_labels = label_source.frame.select(
            label_source[id_column], label_source[label_column].cast("double")
        )
        state = np.zeros((2, (1 << bits) + 1))
        with releasing_shuffles(documents.sparkSession):
            examples, shard_count = _shard_examples(
                texts, numeric_labels.toDF("id", "label"), max_examples
            )
            for _ in range(mixing_rounds if shard_count else 0):
                trainer = _ShardTrainer(optimizer, state, bits, longest_ngram, passes)
                state = state + _aggregate_state_deltas(examples, trainer) / shard_count
        return cls(optimizer.weights(*state), bits, longest_ngram)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``score`` column with the predicted probability of label 1.

        The score uses the full text and no other column. Null texts and texts without words are
        scored on the bias alone. All rows are returned, including duplicates.
        """
        weights = self.weights
        bits = self.bits
        longest_ngram = self.longest_ngram

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in iter_text_chunks(batch, _CHUNK_BYTES):
                    row_idx, feature_idx, values = hash_ngrams(
                        texts, bits, longest_ngram
                    )
                    dot_products = np.bincount(
                        row_idx, weights[feature_idx] * values, len(texts)
                    )
                    yield pa.array(sigmoid(dot_products + weights[-1]))

        # Mark the UDF nondeterministic so a filter on the score can't make Spark evaluate it twice.
        score_udf = F.arrow_udf(score_batches, "double").asNondeterministic()
        source = AliasedFrame(documents)
        return source.restore(
            source.frame, score=score_udf(encode_utf8(source[text_column]))
        )


def _shard_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, int]:
    """Return the sampled examples with a ``shard`` column, and the number of shards."""
    labels = labels.dropna().groupBy("id").agg(F.avg("label").alias("label"))
    matched_labels = stage(labels.join(texts.select("id").distinct(), "id"))
    sampled_labels = F.broadcast(bounded_sample(matched_labels, F.col("id"), limit))
    examples = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.min("bytes").alias("bytes"))
    )
    examples, metrics = stage_with_metrics(
        examples, rows=F.count("*"), size=F.sum(F.length("bytes"))
    )
    shard_count = math.ceil(
        max(metrics["rows"] / _SHARD_EXAMPLES, (metrics["size"] or 0) / _SHARD_BYTES)
    )
    return (
        examples.withColumn("shard", F.pmod(F.hash("id"), F.lit(max(shard_count, 1)))),
        shard_count,
    )


@dataclass(frozen=True, eq=False)
class _ShardTrainer:
    rule: FtrlOptimizer
    state: np.ndarray
    bits: int
    longest_ngram: int
    passes: int

    def changes(self, shard: pa.Table) -> pa.Table:
        """Train on the shard in seeded random order and return the delta from the shared state."""
        examples = list(self._examples(shard.sort_by("id")))
        state = self.state.copy()
        rng = np.random.default_rng(0)
        for _ in range(self.passes):
            for idx in rng.permutation(len(examples)):
                self.rule.learn(state, *examples[idx])
        linear_delta, squares_delta = state - self.state
        feature_idx = np.flatnonzero(squares_delta)
        return pa.table(
            {
                "feature": feature_idx,
                "pull": linear_delta[feature_idx],
                "squares": squares_delta[feature_idx],
            }
        )

    def _examples(
        self, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        texts = shard["bytes"].combine_chunks()
        labels = shard["label"].to_numpy()
        for rows in iter_chunk_slices(flatten_binary_array(texts)[1], _CHUNK_BYTES):
            row_idx, feature_idx, values = hash_ngrams(
                texts[rows], self.bits, self.longest_ngram
            )
            bounds = row_idx.searchsorted(np.arange(len(labels[rows]) + 1))
            for example_slice, label in zip(
                map(slice, bounds, bounds[1:]), labels[rows]
            ):
                yield np.append(feature_idx[example_slice], 1 << self.bits), np.append(
                    values[example_slice], 1
                ), label


def _aggregate_state_deltas(examples: DataFrame, trainer: _ShardTrainer) -> np.ndarray:
    """Sum the state deltas of all shards in Spark, collecting at most one row per feature."""
    deltas = examples.groupBy("shard").applyInArrow(
        lambda shard: trainer.changes(shard),
        "feature long, pull double, squares double",
    )
    feature_idx, *sums = (
        deltas.groupBy("feature").sum("pull", "squares").toArrow().columns
    )
    total = np.zeros_like(trainer.state)
    total[:, feature_idx.to_numpy()] = [column.to_numpy() for column in sums]
    return total
