"""Convert texts to sparse vectors of word n-grams using feature hashing.

N-grams are built over both words and word shapes. A shape encodes a word's character classes, its
length bucket, and whether it repeats the previous word or an earlier bigram. Shapes let a model
detect all-caps text, symbol noise and repetition even in words unseen during training.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from objectframe.llm.batches import changes, flatten_binary_array

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BUCKET_BOUNDS = (2, 3, 5, 8, 13, 25)

# One bit per character class; any other byte is classed as a symbol.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    bytes(range(128, 256)),
)
_CHAR_CLASS_BITS = np.array(
    [
        1
        << next(
            (bit for bit, chars in enumerate(_CHAR_CLASSES) if byte in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def hash_ngrams(texts: pa.Array, bits: int, max_n: int) -> SparseRows:
    """Hash each binary text's n-grams of up to ``max_n`` words into ``2 ** bits`` features.

    Each value is the square root of the feature's relative frequency in the text, so every row has
    unit L2 norm regardless of text length. Texts without words produce no entries.
    """
    row, word_hashes, shapes = _extract_word_features(texts)
    keys = []
    for tokens in (word_hashes, shapes):
        ngrams = tokens * _MIXER
        for offset in range(max_n):
            if offset:
                ngrams = ((ngrams ^ ngrams >> 29)[:-1] + tokens[offset:]) * _MIXER
            within_text = row[offset:] == row[: len(ngrams)]
            keys.append((row[offset:] << bits | ngrams >> (64 - bits))[within_text])
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    run_starts = np.flatnonzero(changes(keys))
    counts = np.diff(run_starts, append=len(keys))
    row = keys[run_starts] >> bits
    feature = keys[run_starts] & ((1 << bits) - 1)
    return SparseRows(row, feature, np.sqrt(counts / np.bincount(row, counts)[row]))


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, lowercased hash and shape of each word."""
    split = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    non_empty = pc.greater(pc.binary_length(split.flatten()), 0)
    row = pc.list_parent_indices(split).filter(non_empty).to_numpy().astype(np.uint64)
    encoded = split.flatten().filter(non_empty).dictionary_encode()

    lowercased = (
        pc.ascii_lower(encoded.dictionary).view(pa.large_binary()).to_numpy(False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
    )
    data, offsets = flatten_binary_array(encoded.dictionary)
    char_classes = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[data], offsets[:-1])
    shapes = (
        np.searchsorted(_LENGTH_BUCKET_BOUNDS, np.diff(offsets), "right") << 8
        | char_classes
    )

    indices = encoded.indices.to_numpy()
    word_hashes = hashes[indices]
    prev_hashes = np.where(changes(row), 0, np.roll(word_hashes, 1))
    repeats_bigram = pd.Index((prev_hashes + row) * _MIXER + word_hashes).duplicated()
    return (
        row,
        word_hashes,
        (
            shapes[indices] << 2 | repeats_bigram << 1 | (word_hashes == prev_hashes)
        ).astype(np.uint64),
    )
