"""Tests that validate each corpus pipeline stage against that stage's input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from objectframe.llm.jobs import read_table
from objectframe.sources.scratch import stage
from tests.llm.support import (
    reference_connected_components,
    reference_contamination,
    random_text,
    read_rows,
    reference_substring_dedup,
    reference_simhash,
    load_tiktoken_encoding,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def tables(spark, frame, corpus) -> list:
    """Return the input (sample documents plus synthetic edge cases), then each stage's output."""
    documents_df = read_table(spark, corpus, "documents")
    passage = random_text(1, 60)
    texts = [
        None,
        "",
        passage,
        f"{random_text(2, 300)} {passage}",
        random_text(3, 20_000),
        *[random_text(4, 90)] * 2,
    ]
    edge_cases_df = frame(
        "doc_id long, text string", *zip([-1, -2, -3, -4, None, -5, -5], texts)
    )
    stage_dfs = [
        with_conflicting_columns(
            documents_df.unionByName(edge_cases_df, allowMissingColumns=True)
        )
    ]
    for _, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(run_stage(spark, stage_dfs[-1], corpus)))
    return stage_dfs


def collect_texts(df) -> list[tuple]:
    return rows(df.select("doc_id", "text"))


def test_all_stages_except_last_preserve_input_schema(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])


def test_quality_filter_drops_only_low_quality_documents(tables, corpus):
    retained = dict(collect_texts(tables[1]))
    labels = read_rows(corpus, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained) == bool(quality) for doc_id, quality in labels
    ) >= 0.95 * len(labels)
    assert all(doc_id in retained for doc_id, quality in labels if quality)


def test_near_dedup_keeps_one_document_per_cluster(tables):
    documents = sorted(
        set(collect_texts(tables[1])), key=lambda row: (row[0] is None, row[0])
    )
    fingerprints = [reference_simhash(text) for _, text in documents]
    components = reference_connected_components(
        range(len(documents)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    assert len(set(components.values())) < len(documents)
    assert_rows(
        tables[2].select("doc_id", "text"),
        [documents[n] for n in set(components.values())],
    )


def test_substring_dedup_removes_repeated_passages_and_drops_emptied_documents(tables):
    input_rows = rows(tables[2].select("doc_id", "text", "n_chars"))
    expected = []
    for row, (spans, kept_bytes) in zip(
        input_rows, reference_substring_dedup([row[1] for row in input_rows], 200)
    ):
        text = kept_bytes.decode(errors="ignore")
        expected += [(row[0], text, len(text))] * bool(kept_bytes) if spans else [row]
    assert len(expected) < len(input_rows)
    assert_rows(tables[3].select("doc_id", "text", "n_chars"), expected)


def test_decontamination_drops_only_contaminated_documents(tables, corpus):
    input_rows = collect_texts(tables[3])
    items = read_rows(corpus, "benchmark", "item_id", "text")
    contaminated_ids = {
        doc_id for doc_id, *_ in reference_contamination(input_rows, items)
    }
    assert contaminated_ids
    assert_rows(
        tables[4].select("doc_id", "text"),
        [row for row in input_rows if row[0] not in contaminated_ids],
    )


def test_remaining_documents_are_tokenized(tables):
    encode = load_tiktoken_encoding().encode_ordinary
    encoded = [
        (doc_id, encode(text or "")) for doc_id, text in collect_texts(tables[4])
    ]
    assert_rows(
        tables[5].select("doc_id", "token_ids", "n_tokens", "round_trip"),
        [(doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encoded],
    )


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns[-3:] == ["token_ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )
