"""Tests for containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import random
from unittest import mock

import pytest

from objectframe.llm import decontamination, jobs
from objectframe.llm.decontamination import BenchmarkIndex
from objectframe.sources.scratch import stage
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    reference_contamination,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, plan, rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_detects_leaks_near_threshold_in_every_size_partition(frame, broadcast_bytes):
    rng = random.Random(2)
    items = [
        (size, random_text(size, size))
        for size in (5, 6, 8, 9, 12, 14, 19, 20, 35, 36, 69, 300)
    ]
    documents = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        n_omitted = rng.randint(0, len(words) // 3)
        start = rng.randint(0, n_omitted)
        excerpt = " ".join(words[start : len(words) - n_omitted + start])
        documents.append(
            (doc_id, f"{random_text(1000 + doc_id, rng.choice([0, 5, 200]))} {excerpt}")
        )
    expected = reference_contamination(documents, items)
    assert (
        0.8 in {containment for *_, containment in expected}
        and 100 < len(expected) < 300
    )
    index = BenchmarkIndex.build(
        frame(ITEM_SCHEMA, *items), broadcast_bytes=broadcast_bytes
    )
    assert index.fits_broadcast == bool(broadcast_bytes)
    assert_rows(index.leaks(frame(DOCUMENT_SCHEMA, *documents)), expected)


def test_handles_edge_case_documents_and_benchmark_items(frame):
    item = "what is the écart between seven and nine, exactly?"
    items = [(1, item), (1, item), (None, item), (2, None), (3, "?!")]
    items += [(4, "too short"), (5, "ha " * 9)]
    contaminated = [
        (
            1,
            f"{random_text(1, 50_000)}\n{item.upper().replace(' ', ' - ')}{random_text(2, 50_000)}",
        ),
        (2, item),
        (2, item),
        (None, item),
        (3, "Too short."),
        (4, "ha ha ha ha ha"),
    ]
    clean = [
        (2, "far too short"),
        (None, "ha ha ha ha"),
        (5, None),
        (5, None),
        (6, ""),
        (7, "?!"),
    ]
    documents_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *contaminated, *clean)
    )
    index = BenchmarkIndex.build(with_conflicting_columns(frame(ITEM_SCHEMA, *items)))
    assert_rows(index.leaks(documents_df), reference_contamination(contaminated, items))
    clean_df = index.drop_leaks(documents_df)
    assert clean_df.columns == documents_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean)


def test_shared_prompt_adds_no_candidate_pairs_and_plans_have_no_python_udfs(frame):
    prompt = "which of the following answers is the best one"
    items_df = frame(
        ITEM_SCHEMA, *((n, f"{prompt} {random_text(n, 20)}") for n in range(50))
    )
    documents_df = frame(
        DOCUMENT_SCHEMA,
        *((n, f"{prompt} {random_text(49 + n, 20)}") for n in range(50)),
    )
    with mock.patch.object(decontamination, "stage", wraps=stage) as stage_spy:
        assert rows(BenchmarkIndex.build(items_df).leaks(documents_df)) == [
            (0, 49, 1.0)
        ]
    sketches_df, candidates_df, verified_df = (
        call.args[0] for call in stage_spy.call_args_list
    )
    assert candidates_df.count() == 1
    assert not any(
        "Python" in plan(df) for df in (sketches_df, candidates_df, verified_df)
    )


def test_handles_empty_inputs(frame):
    documents_df = frame(DOCUMENT_SCHEMA, (1, "some text"))
    assert rows(BenchmarkIndex.build(frame(ITEM_SCHEMA)).drop_leaks(documents_df)) == [
        (1, "some text")
    ]
    assert (
        rows(
            BenchmarkIndex.build(frame(ITEM_SCHEMA, (1, "some text"))).leaks(
                frame(DOCUMENT_SCHEMA)
            )
        )
        == []
    )


def test_job_matches_reference_on_sample_corpus(spark, export):
    expected = reference_contamination(
        read_rows(export, "documents", "doc_id", "text"),
        read_rows(export, "benchmark", "item_id", "text"),
    )
    assert expected
    assert_rows(jobs.benchmark_leaks(spark, export), expected)
