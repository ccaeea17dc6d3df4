"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in rank order.

The words are concatenated into one linked list of tokens. An inverted index maps each mergeable
pair to its positions, so a merge only updates those positions and their two neighbours.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from objectframe.llm.batches import (
    changes,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Sentinel for a slot that separates two words or whose token was merged into the previous one.
_VACANT = -1
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE vocabulary with ranks as token ids. Two tokens merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        self._stride = np.int64(len(self.tokens) + 1)
        pairs = sorted(
            (ranks[token[:split]] * int(self._stride) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        table = np.array([*pairs, (np.iinfo(np.int64).max, _NO_MERGE)])
        self._pairs = table[:, 0].copy()
        self._merges = table[:, 1].astype(np.int32)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a rank file in which each line holds a base64 token, a space and its rank."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def merge_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merged token id, or ``_NO_MERGE``, which exceeds every rank."""
        pair_keys = np.asarray(left, np.int64) * self._stride + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merges[indices], _NO_MERGE
        )


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode non-empty words as token ids, merging the lowest-ranked, leftmost pair first.

    A word that is already in the vocabulary is encoded as that single token.
    """
    chain = _TokenChain(words, vocabulary)
    index = _PairIndex()
    index.add(np.arange(len(chain.merge), dtype=np.int32), chain.merge)
    while index:
        rank, positions = index.pop()
        positions = positions[chain.merge[positions] == rank]
        if len(positions):
            to_reindex = chain.apply(rank, positions)
            index.add(to_reindex, chain.merge[to_reindex])
    return chain.word_ids()


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Entries may be stale."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(changes(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted, deduplicated positions."""
        rank = heapq.heappop(self._ranks)
        positions = np.sort(np.concatenate(self._positions.pop(rank)))
        return rank, positions[changes(positions)].astype(np.intp)


class _TokenChain:
    """Doubly linked list of tokens. ``merge`` holds the rank of the pair at each position."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_binary_array(words)
        whole_word_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_VACANT).to_numpy()
        )
        in_vocab = whole_word_ids != _VACANT
        tokens = np.where(
            in_vocab[offsets_to_parent_indices(offsets)],
            _VACANT,
            vocabulary.byte_ids[data],
        )
        tokens[offsets[:-1][in_vocab]] = whole_word_ids[in_vocab]

        self._merge_of = vocabulary.merge_of
        self._gaps = offsets + np.arange(len(offsets))
        self._token = np.insert(tokens, offsets, _VACANT)
        self._before = np.arange(len(self._token), dtype=np.int32) - 1
        self._after = self._before + 2
        self.merge = self._merge_of(self._token, np.roll(self._token, -1))

    def apply(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Merge pairs of the given rank from left to right and return the positions to reindex."""
        starts = self._without_overlaps(positions)
        next_pos = self._after[self._after[starts]]
        follows_merge = np.append(False, next_pos[:-1] == starts[1:])
        left_tokens = np.where(follows_merge, rank, self._token[self._before[starts]])
        left_ranks = self._merge_of(left_tokens, rank)
        right_ranks = self._merge_of(rank, self._token[next_pos])

        # A new lower-ranked pair takes priority, so defer the remaining merges in its word.
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        deferred = positions[:0]
        if creates_lower_rank.any():
            prior_count = np.cumsum(creates_lower_rank) - creates_lower_rank
            ready = prior_count == np.maximum.accumulate(
                prior_count * changes(self._gaps.searchsorted(starts))
            )
            starts = starts[ready]
            next_pos = next_pos[ready]
            left_ranks = left_ranks[ready]
            right_ranks = right_ranks[ready]
            deferred = positions

        removed_pos = self._after[starts]
        self._token[starts], self._token[removed_pos] = rank, _VACANT
        self._after[starts], self._before[next_pos] = next_pos, starts
        prev_pos = self._before[starts]
        self.merge[removed_pos] = _NO_MERGE
        self.merge[starts] = right_ranks
        self.merge[prev_pos] = left_ranks
        return np.concatenate((prev_pos, starts, deferred))

    def word_ids(self) -> pa.ListArray:
        has_token = self._token != _VACANT
        return build_list_array(
            self._token[has_token], lengths_to_offsets(has_token)[self._gaps]
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, as in ``aaaa``."""
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        ]
