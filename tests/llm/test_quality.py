"""Tests for the quality classifier's optimizer, features and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from objectframe.llm import jobs
from objectframe.llm.ftrl import FtrlOptimizer, sigmoid
from objectframe.llm.ngram_features import hash_ngrams
from objectframe.llm.quality import QualityModel
from tests.llm.support import DOCUMENT_SCHEMA, random_text, with_conflicting_columns
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_unregularized_ftrl_matches_gradient_descent_with_per_feature_learning_rates():
    optimizer = FtrlOptimizer(alpha=0.3, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for values, label in zip(rng.normal(size=(50, 4)), rng.integers(2, size=50)):
        optimizer.learn(state, np.arange(4), values, label)
        gradient = (sigmoid(weights @ values) - label) * values
        squared_gradient_sum += gradient**2
        weights -= 0.3 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    assert optimizer.weights(*state) == pytest.approx(weights)
    assert not FtrlOptimizer(l1=100).weights(*state).any()


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"b a b a", b"", b" \n", b"a", b"A b\xff 1 !!", b"b a b a"]
    batched = hash_ngrams(pa.array([b"skipped", *texts])[1:], 18, 3)
    for row_index, text in enumerate(texts):
        single = hash_ngrams(pa.array([text]), 18, 3)
        row_mask = batched.row == row_index
        assert batched.feature[row_mask].tolist() == single.feature.tolist()
        assert batched.value[row_mask].tolist() == single.value.tolist()
        assert single.value @ single.value == pytest.approx(float(bool(text.split())))


def test_repeated_words_share_shape_feature_absent_from_plain_text():
    plain, repeated_a, repeated_b = (
        set(hash_ngrams(pa.array([text]), 18, 1).feature)
        for text in (b"ab cd ef gh", b"ab ab cd cd", b"ef ef gh gh")
    )
    assert len(repeated_a & repeated_b - plain) == 1


def test_handles_edge_case_documents_and_labels(frame):
    # The synthetic low-quality documents repeat a single word.
    documents = [
        (n, random_text(n, 30) if n % 2 else f"{random_text(n, 1)} " * 30)
        for n in range(60)
    ]
    edge_cases = [
        (None, "no id"),
        (60, None),
        (61, ""),
        (1, documents[1][1]),
        (1, "zz a second text"),
    ]
    labels = [*((n, n % 2) for n in range(62)), (None, 1), (2, None), (3, 0), (999, 1)]
    documents_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *documents, *edge_cases)
    )
    labels_df = with_conflicting_columns(frame(LABEL_SCHEMA, *labels))
    model = QualityModel.fit(documents_df, labels_df, max_examples=50)
    assert model.weights == pytest.approx(
        QualityModel.fit(
            documents_df.repartition(5), labels_df.repartition(3), max_examples=50
        ).weights
    )

    unseen_df = frame(
        DOCUMENT_SCHEMA,
        (1, random_text(99, 100_000)),
        (1, "spam " * 9000),
        (None, None),
        (2, " "),
    )
    scored_df = model.score(with_conflicting_columns(unseen_df))
    clean_score, spam_score, null_score, blank_score = (
        row.score for row in scored_df.collect()
    )
    assert 0 <= spam_score < 0.3 < clean_score <= 1
    assert null_score == blank_score == sigmoid(model.weights[-1])


def test_handles_empty_inputs(frame):
    model = QualityModel.fit(frame(DOCUMENT_SCHEMA), frame(LABEL_SCHEMA))
    assert rows(model.score(frame(DOCUMENT_SCHEMA, (1, "text")))) == [(1, "text", 0.5)]
    assert rows(model.score(frame(DOCUMENT_SCHEMA))) == []


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, export, tmp_path):
    labels = pd.read_parquet(f"{export}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    scores = (
        jobs.quality_scores(spark, export).toPandas().set_index("doc_id").sort_index()
    )
    assert scores.index.tolist() == sorted(
        pd.read_parquet(f"{export}/documents.parquet").doc_id
    )
    assert scores.held_out[labels.doc_id].tolist() == held_out.tolist()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    held_out_scores = labels[held_out].join(scores, "doc_id")
    assert (held_out_scores.predicted == held_out_scores.quality).mean() >= 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{export}/documents.parquet")
    labels.assign(quality=labels.quality.mask(held_out, 0)).to_parquet(
        tmp_path / "labels.parquet"
    )
    rerun_scores = (
        jobs.quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert rerun_scores.score.tolist() == scores.score.tolist()
