"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

The merge iteratively refines an interleave of the shards' rows (Holt and McMillan, 2014). The pass
in which two adjacent rows split into different blocks gives the length of their longest common
prefix, or LCP (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from objectframe.llm.batches import changes, lengths_to_offsets

# Sentinel that terminates every string. Each byte is stored as its value plus one.
END_MARKER = 0

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_SYMBOLS = 1 << 21


def append_end_markers(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert concatenated strings to symbols, appending an end marker to each string."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END_MARKER)


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard produced by ``append_end_markers``.

    End markers sort before all bytes, with ties broken by position, so all suffixes are distinct.
    Each pass ranks the suffixes by a prefix several times as long as in the previous pass.
    """
    if len(text) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    marker_positions = np.flatnonzero(text == END_MARKER)
    rank = text.astype(np.uint64) + np.uint64(len(marker_positions))
    rank[marker_positions] = np.arange(len(marker_positions))
    positions = np.arange(len(text), dtype=np.uint64)
    position_bits = (len(text) - 1).bit_length()
    prefix_length = 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = rank.copy()
        for step in range(1, ranks_per_key):
            next_ranks = rank[step * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        keys = np.sort(keys << position_bits | positions)
        suffix_array = (keys & ((1 << position_bits) - 1)).view(np.int64)
        is_new_prefix = changes(keys >> position_bits)
        if is_new_prefix.all():
            return text[suffix_array - 1], suffix_array
        rank[suffix_array] = np.cumsum(is_new_prefix) - 1
        prefix_length *= ranks_per_key


def merge(shards: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave BWTs by the first ``depth`` bytes of their suffixes, without the source texts.

    Rows are numbered consecutively across ``shards``. Returns the row at each merged position and
    the length of its LCP with the previous row, capped at ``depth``.

    Rows that share the prefix compared so far form a block. Each pass stably sorts the rows by BWT
    symbol, which orders the suffixes that are one byte longer. A block can only split after the
    block of its shorter suffixes has split, so each pass only processes newly split blocks.
    """
    symbols = np.concatenate(shards)
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    lf_map = np.concatenate(
        [_last_to_first(shard) + base for shard, base in zip(shards, offsets)]
    )

    order = np.argsort(symbols, kind="stable")
    interleave = lf_map[order]
    first_symbols = symbols[order]
    is_block_start = changes(first_symbols) | (first_symbols == END_MARKER)
    lcp = np.where(is_block_start, 0, depth).astype(np.int32)
    rows = interleave.copy()
    blocks = _latest(np.arange(len(symbols), dtype=np.int32), is_block_start)
    row_to_block = np.empty(len(symbols), np.int32)
    row_to_block[rows] = blocks

    for prefix_length in range(1, depth):
        row_symbols = symbols[rows]
        order = np.argsort(row_symbols, kind="stable")[
            np.count_nonzero(row_symbols == END_MARKER) :
        ]
        rows = lf_map[rows[order]]
        block_starts = row_to_block[rows]
        is_block_start = changes(block_starts)
        is_new_boundary = changes(blocks[order]) & ~is_block_start
        if not is_new_boundary.any():
            break
        first_idx = np.flatnonzero(is_block_start)
        block_sizes = np.diff(first_idx, append=len(rows))
        has_split = np.logical_or.reduceat(is_new_boundary, first_idx)
        active_idx = np.flatnonzero(np.repeat(has_split, block_sizes))
        first_idx = first_idx[has_split]
        block_sizes = block_sizes[has_split]

        positions = active_idx + np.repeat(
            block_starts[first_idx] - first_idx, block_sizes
        )
        rows = rows[active_idx]
        is_new_boundary = is_new_boundary[active_idx]
        interleave[positions] = rows
        lcp[positions[is_new_boundary]] = prefix_length
        blocks = _latest(
            positions.astype(np.int32), is_new_boundary | is_block_start[active_idx]
        )
        row_to_block[rows] = blocks
    return interleave, lcp


def _last_to_first(shard: np.ndarray) -> np.ndarray:
    """Return the LF mapping from each row to the row whose suffix starts one symbol earlier."""
    mapping = np.empty(len(shard), np.int64)
    mapping[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    return mapping


def _latest(sorted_values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Forward-fill the values selected by ``mask``. Values must be in ascending order."""
    return np.maximum.accumulate(sorted_values * mask)
