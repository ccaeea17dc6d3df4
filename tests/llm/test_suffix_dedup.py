"""Tests for BWT merging against sorted suffixes and deduplication against naive window counts."""

from __future__ import annotations

import os
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from objectframe.llm import bwt, jobs, suffix_dedup
from objectframe.llm.anchors import split_into_segments
from objectframe.llm.batches import flatten_binary_array
from objectframe.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    read_rows,
    deterministic_settings,
    reference_substring_dedup,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows

TEXTS = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), max_size=60).map(bytes), min_size=1
)


def assert_matches_reference(result_df, documents: list[tuple], window: int) -> None:
    expected = reference_substring_dedup([text for _, text in documents], window)
    assert_rows(
        result_df.select("doc_id", "text", "removed_spans", "kept_bytes"),
        [
            (*document, *dedup_result)
            for document, dedup_result in zip(documents, expected)
        ],
    )


@deterministic_settings
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 70))
def test_bwt_merge_sorts_all_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for texts in shards:
        symbols, suffix_array = bwt.transform(
            bwt.append_end_markers(*flatten_binary_array(pa.array(texts)))
        )
        shard_suffixes = [
            text[offset:] for text in texts for offset in range(len(text) + 1)
        ]
        transforms.append(symbols)
        suffixes += [shard_suffixes[start][:depth] for start in suffix_array]
    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes))) and merged == sorted(
        suffixes
    )
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


@deterministic_settings
@given(TEXTS, st.integers(8, 12), st.integers(0, 6))
def test_each_window_is_in_one_segment_and_duplicates_share_an_anchor(
    texts, ngram_size, extra_bytes
):
    window, texts = ngram_size + extra_bytes, [*texts, texts[0][3:] * 2]
    segments = split_into_segments(
        *flatten_binary_array(pa.array(texts)), window, ngram_size
    )
    positions, anchors = [], defaultdict(list)
    for text_index, start, end, anchor, recurs in zip(*segments):
        for offset in range(start, end - window + 1):
            positions.append((text_index, offset))
            anchors[texts[text_index][offset : offset + window]].append(
                (anchor, recurs)
            )
    counts = [len(text) - window + 1 for text in texts]
    assert positions == [
        (text_index, offset)
        for text_index, count in enumerate(counts)
        for offset in range(count)
    ]
    assert all(
        set(entries) == {(entries[0][0], True)}
        for entries in anchors.values()
        if len(entries) > 1
    )


def test_periodic_text_has_bounded_segment_count_and_length():
    segments = split_into_segments(
        *flatten_binary_array(pa.array([b"ab" * 100_000])), 200, 50
    )
    assert len(segments.start) <= 1000 and np.max(segments.end - segments.start) < 600


def test_handles_edge_case_documents(frame):
    passage = random_text(1, 90).encode("ascii", "ignore").decode()
    duplicate_text = random_text(2, 80)
    documents = [
        (1, f"<{passage[:200]}>"),
        (2, f"({passage[:200]})"),
        (3, f"<{passage[250:449]}>"),
        (4, f"({passage[250:449]})"),
        (5, passage[:100]),
        (6, passage[100:200]),
        (7, "a" * 200),
        (8, "b" * 201),
        (9, "na " * 5000),
        (10, f"{random_text(3, 50)}|{random_text(4, 50)}/{random_text(3, 50)}"),
        (11, random_text(5, 30_000) + passage[:200] + random_text(6, 10)),
        (12, duplicate_text),
        (12, duplicate_text),
        (12, random_text(7, 80)),
        (None, random_text(8, 80)),
        (None, f"\0{passage[:200]}\0"),
        (13, None),
        (14, ""),
    ]
    documents_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, *documents).repartition(3)
    )
    result_df = remove_duplicate_substrings(documents_df)
    assert_matches_reference(result_df, documents, 200)
    assert result_df.columns[-3:] == ["removed_spans", "kept_bytes", "kept_text"]
    assert (
        result_df.columns[:-3]
        == documents_df.drop("removed_spans", "kept_text").columns
    )


def test_skewed_anchor_group_is_split_without_changing_result(frame, large_data):
    line = random_text(9, 30)[:30]
    documents = [
        (n, f"{random_text(n % 150, 4)}{line}{random_text(n % 101 + 500, 4)}")
        for n in range(200)
    ]
    patcher = mock.patch.object(
        suffix_dedup, "_removed_spans", wraps=suffix_dedup._removed_spans
    )
    with patcher as removed_spans_spy:
        result_df = remove_duplicate_substrings(
            frame(DOCUMENT_SCHEMA, *documents), 40, group_segments=8
        )
    assert_matches_reference(result_df, documents, 40)
    group_sizes_df = (
        removed_spans_spy.call_args.args[0]
        .groupBy("anchor")
        .agg(F.count_distinct("digest"))
    )
    assert max(size for _, size in rows(group_sizes_df)) <= 8


def test_kept_text_drops_partial_utf8_characters_at_span_boundaries(frame):
    documents_df = frame(DOCUMENT_SCHEMA, (1, "xé12345678éy"), (2, "z©12345678èw"))
    assert_rows(
        remove_duplicate_substrings(documents_df, 8).select("kept_bytes", "kept_text"),
        [(b"x\xc3\xa9y", "xy"), (b"z\xc2\xa8w", "zw")],
    )


def test_handles_empty_input_and_rejects_window_below_minimum(frame):
    assert rows(remove_duplicate_substrings(frame(DOCUMENT_SCHEMA))) == []
    with pytest.raises(ValueError, match="at least"):
        remove_duplicate_substrings(frame(DOCUMENT_SCHEMA), 7)


def test_job_matches_reference_on_sample_corpus(spark, data_root):
    corpus_dir = f"{data_root}/sf0.001"
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = reference_substring_dedup([text for _, text in documents], 200)
    assert any(spans for spans, _ in expected)
    assert_rows(
        jobs.suffix_dedup(spark, corpus_dir),
        [
            (
                doc_id,
                len(text.encode()),
                len(text.encode()) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes),
            )
            for (doc_id, text), (spans, kept_bytes) in zip(documents, expected)
        ],
    )
