"""Batch encoding with a ``tokenizers`` model, cached per text piece when the output is identical."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from objectframe.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    gather_and_concat,
    iter_text_chunks,
)

_BYTES_PER_CALL = 1 << 15
_MAX_CACHE_BYTES = 48 << 20

# UTF-8 lead bytes of the two-byte and three-byte non-ASCII whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class PieceEncoder:
    """Caching encoder whose output matches tokenizing whole texts without adding special tokens.

    A plain byte-level tokenizer never merges a visible character with the whitespace after it, or a
    letter with the punctuation after it. Texts are split at those boundaries, and only uncached
    pieces are passed to the model. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, parse_special_tokens: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special_tokens
        self._by_piece = _splits_before_spaces(self._tokenizer)
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_gap = _build_byte_mask(
            set(" \n" + string.punctuation) - set(added_chars)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each binary text, decoding invalid UTF-8 as U+FFFD."""
        if not self._by_piece:
            return self._run_model(texts)
        if self._pieces.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_binary_array(texts)
        bounds = _find_piece_bounds(data, offsets, self._is_gap)
        pieces = build_binary_array(data, bounds).dictionary_encode()
        cache_matches = pc.index_in(self._pieces, pieces.dictionary)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[cache_matches.drop_null().to_numpy()] = np.flatnonzero(
            cache_matches.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        uncached_pieces = pieces.dictionary.take(cache_misses)
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._ids = pa.concat_arrays([self._ids, self._run_model(uncached_pieces)])
        ids = self._ids.take(cache_indices)
        return gather_and_concat(
            ids, pieces.indices.to_numpy(), bounds.searchsorted(offsets)
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _run_model(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("q", [0])
        for chunk in iter_text_chunks(texts, _BYTES_PER_CALL):
            decoded = [text.decode(errors="replace") for text in chunk.to_numpy(False)]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return build_list_array(np.asarray(ids), np.asarray(offsets))


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"\s", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_piece_bounds(
    data: np.ndarray, offsets: np.ndarray, is_delimiter: np.ndarray
) -> np.ndarray:
    """Locate text boundaries, delimiters after letters, and whitespace after visible characters."""
    delimiter_pos = np.flatnonzero(is_delimiter[data])
    prev_bytes = [
        data.take(delimiter_pos - distance, mode="clip") for distance in (1, 2, 3)
    ]
    follows_letter = _build_byte_mask(string.ascii_letters)[prev_bytes[0]]
    follows_visible = (
        (prev_bytes[0] > ord(" "))
        & (prev_bytes[1] != _TWO_BYTE_SPACE_LEAD)
        & ~np.isin(prev_bytes[2], _THREE_BYTE_SPACE_LEADS)
    )
    split_points = delimiter_pos[
        follows_letter | (follows_visible & (data[delimiter_pos] <= ord(" ")))
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))
