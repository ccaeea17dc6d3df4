"""Shared test helpers: synthetic text and pure-Python reference implementations of operators."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
import xxhash
from hypothesis import settings
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.llm.byte_bpe import SPLIT_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string"

# Property tests draw the same examples on every run.
deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "_given0 _given1 id_hash text_hash bytes spans start anchor digest key host template label "
    "words hash item copy fingerprint first section parts pivot vector payload tie a.b`c "
    "removed_spans kept_text SCORE token_ids decoded"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(*(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS), "*")


def random_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with text from a different seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_substring_dedup(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_text = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_text for window in windows)
    results = []
    for data, windows in zip(encoded, windows_by_text):
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", duplicate_mask)], remaining)
        )
    return results


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by testing all pairs."""
    unvisited, component_ids = sorted(set(nodes)), {}
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            component_ids[node] = component[0]
            component += (
                neighbors := [other for other in unvisited if has_edge(node, other)]
            )
            unvisited = [other for other in unvisited if other not in neighbors]
    return component_ids


def reference_contamination(
    documents: Iterable[tuple], items: Iterable[tuple]
) -> list[tuple]:
    """Find document-item pairs whose document has at least 80% of the item's five-word shingles."""

    def build_shingle_sets(rows: Iterable[tuple]) -> list[tuple]:
        tokenized = [
            (key, re.findall(r"[^\W_]+", (text or "").lower()))
            for key, text in set(rows)
        ]
        with_offsets = (
            (key, words, range(max(len(words) - 4, 1)))
            for key, words in tokenized
            if words
        )
        return [
            (key, {tuple(words[i : i + 5]) for i in offsets})
            for key, words, offsets in with_offsets
        ]

    shingled_items = build_shingle_sets(items)
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in build_shingle_sets(documents)
        for item_id, item_shingles in shingled_items
        if 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    ]
