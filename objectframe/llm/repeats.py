"""Detection of repeated windows in a group of segments using merged Burrows-Wheeler transforms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from objectframe.llm import bwt
from objectframe.llm.batches import (
    flatten_binary_array,
    build_list_array,
    offsets_to_parent_indices,
    iter_chunk_slices,
)

# Keep shards small enough for suffix sorting to fit in the CPU cache.
_SHARD_SYMBOLS = 1 << 16


def find_repeated_spans(
    segments: pa.Array, counts: np.ndarray, window: int
) -> pa.ListArray:
    """Return the (``start``, ``end``) byte span of each run of repeated windows, per segment.

    ``counts`` holds the number of occurrences of each segment. Rows of the merged transform that
    share a prefix of ``window`` bytes form an interval. That window is repeated if the interval's
    rows account for at least two occurrences.
    """
    # Adjacent segments are similar. Assigning them to shards round-robin keeps each shard's sort
    # shallow and defers the long common prefixes to the merge.
    shard_count = len(flatten_binary_array(segments)[0]) // _SHARD_SYMBOLS + 1
    shard_order = np.argsort(np.arange(len(segments)) % shard_count, kind="stable")
    data, offsets = flatten_binary_array(segments.take(shard_order))
    text = bwt.append_end_markers(data, offsets)
    bounds = offsets + np.arange(len(offsets))

    transforms, suffixes = [], []
    for shard in iter_chunk_slices(bounds, _SHARD_SYMBOLS):
        symbols, starts = bwt.transform(text[bounds[shard.start] : bounds[shard.stop]])
        transforms.append(symbols)
        suffixes.append(starts + bounds[shard.start])
    interleave, lcp = bwt.merge(transforms, window)
    suffix_array = np.concatenate(suffixes)[interleave]

    segment_idx = offsets_to_parent_indices(bounds)
    has_window = np.arange(len(text)) + window < bounds[1:][segment_idx]
    occurrences = (
        np.minimum(counts, 2)[shard_order].astype(np.int8)[segment_idx] * has_window
    )[suffix_array]
    interval_idx = np.cumsum(lcp < window)
    is_repeated = np.zeros(len(text), np.int8)
    is_repeated[suffix_array] = (np.bincount(interval_idx, occurrences) > 1)[
        interval_idx
    ]

    edges = np.flatnonzero(np.diff(is_repeated, prepend=0))
    run_starts, run_ends = edges[::2], edges[1::2]
    base = bounds[segment_idx[run_starts]]
    spans = pa.StructArray.from_arrays(
        [run_starts - base, run_ends - base + window - 1], ["start", "end"]
    )
    return build_list_array(spans, np.searchsorted(run_starts, bounds)).take(
        np.argsort(shard_order)
    )
