"""Tests for token files against full-text encoding with the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from objectframe.llm import jobs
from objectframe.llm.piece_encoder import PieceEncoder
from objectframe.llm.token_files import TokenFiles, TokenShard, write_token_files
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_text,
    read_rows,
    deterministic_settings,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows, settings

BYTE_BPE_FILE = "byte_bpe_50k.json"
FRAGMENTS = [*"as'1.!|<é日 \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000"]
FRAGMENTS += ["  ", "\n\n", "<|endoftext|>"]


def reference_encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("parse_special_tokens", [True, False])
def test_piece_encoder_matches_full_text_encoding(parse_special_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = not parse_special_tokens
    encoder = PieceEncoder(tokenizer.to_str(), parse_special_tokens)

    @deterministic_settings
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_reference(texts):
        actual = encoder.encode(pa.array(texts, pa.binary())).to_pylist()
        assert actual == [reference_encode(tokenizer, text) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize(
    ("name", "end_id", "token_bytes"),
    [(BYTE_BPE_FILE, 2, 2), ("word_bpe_49k.json", 70_000, 4)],
)
def test_handles_edge_case_documents(frame, tmp_path, name, end_id, token_bytes):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    documents = [
        (None, "last"),
        (3, None),
        (-2, ""),
        (1, "Twice"),
        (1, "Twice"),
        (1, "tie"),
    ]
    documents.append((0, random_text(1, 30_000)))
    documents_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, *documents))
    files = write_token_files(documents_df, str(tmp_path), tokenizer_path(name), end_id)
    assert_rows(
        files.documents().select("doc_id", "token_ids"),
        [
            (doc_id, [*reference_encode(tokenizer, text), end_id])
            for doc_id, text in documents
        ],
    )
    doc_ids, offsets, token_counts, _ = zip(
        *sorted(rows(files.checksums()), key=lambda row: row[1])
    )
    assert doc_ids == (-2, 0, 1, 1, 1, 3, None) and offsets == (
        0,
        *np.cumsum(token_counts[:-1]),
    )
    assert {entry.token_bytes for entry in files.manifest.collect()} == {token_bytes}
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), tokenizer_path(name), end_id)


def test_handles_empty_input(frame, tmp_path):
    files = write_token_files(
        frame(DOCUMENT_SCHEMA), str(tmp_path), tokenizer_path(BYTE_BPE_FILE), 2
    )
    assert rows(files.manifest) == rows(files.documents()) == []


def test_job_writes_contiguous_token_stream_across_shards(spark, export, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    stream = []
    expected = []
    for doc_id, text in sorted(read_rows(export, "documents", "doc_id", "text")):
        token_ids = [*reference_encode(tokenizer, text), 2]
        expected.append(
            (
                doc_id,
                len(stream),
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        stream += token_ids
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(jobs.token_files(spark, export, str(tmp_path)), expected)

    manifest = TokenFiles(spark, str(tmp_path)).manifest.collect()
    assert len(manifest) > 1 and sum(entry.tokens for entry in manifest) == len(stream)
    for entry in manifest:
        tokens = np.memmap(tmp_path / f"data/{entry.name}.tokens", "<u2", "r")
        offsets = np.memmap(tmp_path / f"data/{entry.name}.offsets", "<u8", "r")
        expected_shard_rows = expected[entry.document_base :][: entry.documents]
        assert tokens.tolist() == stream[entry.token_base :][: entry.tokens]
        assert (offsets[:-1] + entry.token_base).tolist() == [
            row[1] for row in expected_shard_rows
        ]
        shard = TokenShard((tmp_path / "data").as_uri(), entry.name, entry.token_bytes)
        assert (
            shard[-1].tolist() == tokens[offsets[-2] :].tolist()
            and not shard[-1].flags.owndata
        )
