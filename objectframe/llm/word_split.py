"""Pre-tokenize text into the words that a byte-level tokenizer encodes independently.

Which characters are letters depends on the Unicode version, and the ``regex`` package adopts new
versions before the tokenizers used in model serving do. Token ids must match between training and
serving, so characters that the ``tokenizers`` library does not recognize yet are treated as
unassigned.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from objectframe.llm.batches import flatten_binary_array

# GPT-2 style pattern for 50k-token vocabularies: contractions, letters, digits, symbols, spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that no version of Unicode will assign.
_NONCHARACTER_CODE_POINT = 0x10FFFF


def split_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split binary texts and return distinct words, each occurrence's word id, and text offsets."""
    split = _build_splitter(pattern, _find_unassigned_characters(texts))
    word_to_id = defaultdict(count().__next__)
    word_ids, offsets = array("i"), array("q", [0])
    for text in texts:
        words = filter(None, split(text.as_py().decode(errors="replace")))
        word_ids.extend(map(word_to_id.__getitem__, words))
        offsets.append(len(word_ids))
    return (
        pa.array(list(word_to_id), pa.large_binary()),
        np.asarray(word_ids),
        np.asarray(offsets),
    )


def _find_unassigned_characters(texts: pa.Array) -> str:
    data, _ = flatten_binary_array(texts)
    non_ascii_chars = "".join(set(data[data >= 0x80].tobytes().decode(errors="ignore")))
    drop_assigned = tokenizers.normalizers.Replace(tokenizers.Regex(r"\P{Cn}"), "")
    return drop_assigned.normalize_str(non_ascii_chars)


def _build_splitter(pattern: str, unassigned_chars: str) -> Callable[[str], list[str]]:
    compiled = regex.compile(pattern)
    if not unassigned_chars:
        return partial(compiled.findall, concurrent=False)
    masks = dict.fromkeys(map(ord, unassigned_chars), _NONCHARACTER_CODE_POINT)

    def split_masked(text: str) -> list[str]:
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(text.translate(masks))
        ]

    return split_masked
