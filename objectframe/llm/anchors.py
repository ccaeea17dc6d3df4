"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window's anchor is its minimizer, the minimum hash of its byte n-grams (winnowing: Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's bytes. Adjacent windows usually share
an anchor, and a segment is the span of text covered by one such run of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from objectframe.llm.batches import changes

WORD_BYTES = 8

_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Segments as parallel arrays. ``recurs`` flags anchors that occur more than once in the batch."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Segments:
    """Assign each window of each text to exactly one segment, using anchors of ``ngram_size`` bytes.

    Segments are shorter than ``3 * window_size``. A text shorter than ``window_size`` has no segments.
    """
    run_starts, hashes = _find_anchor_runs(data, window_size, ngram_size)
    window_start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate((run_starts, offsets, window_start_limits)))
    boundaries = boundaries[changes(boundaries)]
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_start_limits[text_idx]
    text_idx = text_idx[in_bounds]
    first_window = boundaries[:-1][in_bounds]
    stop_window = boundaries[1:][in_bounds]
    anchor = hashes[np.searchsorted(run_starts, first_window, "right") - 1].view(
        np.int64
    )
    is_duplicate = pd.Index(anchor).duplicated(keep=False)
    start = first_window - offsets[text_idx]
    end = stop_window - offsets[text_idx] + window_size - 1

    # Periodic text repeats its anchor every few bytes, so merge those runs.
    is_first = changes(text_idx) | changes(anchor) | changes(start // window_size)
    is_last = np.roll(is_first, -1)
    return Segments(
        text_idx[is_first],
        start[is_first],
        end[is_last],
        anchor[is_first],
        is_duplicate[is_first],
    )


def _find_anchor_runs(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor hash of each run of windows sharing an anchor position."""
    chunk_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    indices = np.arange(_CHUNK_SIZE + window_size, dtype=np.uint64)
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1], ngram_size
        )
        minimizers = hashes & ~_POSITION_MASK | indices[: len(hashes)]
        for step in _doubling_steps(1, window_size - ngram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = np.flatnonzero(changes(minimizers))
        anchor_positions = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        chunk_results.append(
            (
                run_starts + chunk_start,
                anchor_positions + chunk_start,
                hashes[anchor_positions],
            )
        )
    run_starts, anchor_positions, hashes = map(np.concatenate, zip(*chunk_results))
    is_new_run = changes(anchor_positions)
    return run_starts[is_new_run], hashes[is_new_run]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes starting at each position."""
    hashes = (
        np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1)
        * _HASH_MULTIPLIER
    )
    for step in _doubling_steps(WORD_BYTES, ngram_size):
        shifted_hashes = hashes[step:]
        hashes = hashes[:-step]
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + shifted_hashes
    return hashes


def _doubling_steps(length: int, target_length: int):
    """Yield the shifts that grow a span from ``length`` to ``target_length``, at most doubling each time."""
    while length < target_length:
        step = min(length, target_length - length)
        yield step
        length += step
