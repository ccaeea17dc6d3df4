"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

1. Split texts into short segments such that identical windows get the same anchor (``anchors``).
2. Shuffle only the anchors. Segments with a unique anchor contain no duplicates and are dropped.
3. Re-split oversized groups (too many distinct segments sharing an anchor) using longer anchors.
4. Partition the distinct segments by anchor. Each task transforms them in small shards, merges the
   transforms and finds repeated intervals from the common prefixes (``bwt``, ``repeats``).
5. Join the spans back to every occurrence of their segment and merge them per document.

Anchors only determine which windows are co-located. Equality is decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objectframe.llm.anchors import WORD_BYTES, split_into_segments
from objectframe.llm.batches import (
    changes,
    flatten_binary_array,
    flatten_list_array,
    offsets_to_parent_indices,
    iter_chunk_slices,
)
from objectframe.llm.frames import ROW_KEY, AliasedFrame, encode_utf8
from objectframe.llm.repeats import find_repeated_spans
from objectframe.operators.joins import Salt, join_to_one
from objectframe.operators.reshape import union_batches
from objectframe.operators.skew import find_hot_keys
from objectframe.sources.scratch import releasing_shuffles, stage

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_LOCATION_SCHEMA = "id_hash long, text_hash long, start long"
_MERGE_BYTES = 1 << 18
_SEGMENT_BATCH_ROWS = 8192


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_segments: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    Texts are compared as UTF-8 bytes. Matches may be in the same document and may overlap, but
    never cross document boundaries. Duplicates are detected on the original input, and all
    occurrences are removed. Every row is returned, with these columns added or replaced:

    - ``removed_spans``: the maximal removed spans, as byte offsets ``start`` and ``end``;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, excluding characters split by a span boundary.

    Null text is treated as empty. Ids may be null or non-unique. Duplicate rows match each other,
    so the text is removed from both. An anchor group is split when it has more than
    ``group_segments`` distinct segments; this bounds task memory and does not affect the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    source = AliasedFrame(documents)
    keyed = source.keyed(id_column, text_column)
    text = encode_utf8(source[text_column])
    texts = keyed.select(*ROW_KEY, text.alias("bytes"))
    with releasing_shuffles(documents.sparkSession):
        segments = _find_candidate_segments(texts, min_bytes, group_segments)
        removed = stage(_removed_spans(segments, min_bytes))

    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    return source.restore(
        keyed.join(removed, ROW_KEY, "left"),
        removed_spans=spans,
        kept_bytes=F.arrow_udf(_remove_spans_as_bytes, "binary")(text, spans),
        kept_text=F.arrow_udf(_remove_spans_as_text, "string")(text, spans),
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, group_segments: int
) -> DataFrame:
    """Return all occurrences of segments that may contain a duplicate, in bounded-size groups.

    Identical windows share a group before a re-split, so they are split the same way and stay
    co-located. Once the anchor covers the whole window, a group contains only duplicates.
    """
    gram = max(window // 4, WORD_BYTES)
    candidates = texts.join(_find_shared_anchors(texts, window, gram), ROW_KEY)
    segments = _segment_pieces(candidates.withColumn("start", F.lit(0)), window, gram)
    finalized = []
    while gram < window:
        group_sizes = segments.groupBy("anchor").agg(
            F.count_distinct("digest").alias("size")
        )
        hot_anchors = stage(
            group_sizes.where(F.col("size") > group_segments).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        finalized.append(
            join_to_one(segments, hot_anchors, "anchor", "anchor", "left_anti")
        )
        gram = window - (window - gram) // 3
        oversized_groups = join_to_one(
            segments, hot_anchors, "anchor", "anchor", "left_semi"
        )
        segments = _segment_pieces(oversized_groups, window, gram)
    return union_batches([*finalized, segments])


def _find_shared_anchors(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return, per document, the start offsets (``wanted``) of segments with a non-unique anchor."""
    anchors = texts.mapInArrow(
        partial(_list_anchors, window, gram),
        f"{_LOCATION_SCHEMA}, meeting long, recurs boolean",
    )
    has_match = F.count("*").over(Window.partitionBy("meeting")) > 1
    shared = anchors.withColumn("met", has_match).where("met OR recurs")
    return shared.groupBy(ROW_KEY).agg(F.collect_set("start").alias("wanted"))


def _list_anchors(window: int, gram: int, batches: Iterator[pa.RecordBatch]):
    """Emit one row per segment. Only an anchor's first row in a batch uses it as the shuffle key.

    The rest are already flagged as recurring and get salted keys, so hot anchors do not cause skew.
    """
    for batch in batches:
        segments = split_into_segments(
            *flatten_binary_array(batch["bytes"]), window, gram
        )
        id_hashes, text_hashes = (
            batch[name].to_numpy()[segments.text] for name in ROW_KEY
        )
        salted_keys = (id_hashes ^ text_hashes) + segments.start
        shuffle_keys = np.where(
            pd.Index(segments.anchor).duplicated(), salted_keys, segments.anchor
        )
        columns = [
            id_hashes,
            text_hashes,
            segments.start,
            shuffle_keys,
            segments.recurs,
        ]
        yield pa.record_batch(columns, [*ROW_KEY, "start", "meeting", "recurs"])


def _segment_pieces(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Split document pieces into segments, filtered to the ``wanted`` start offsets if present."""
    segments = pieces.mapInArrow(
        partial(_segment_batches, window, gram),
        f"{_LOCATION_SCHEMA}, anchor long, bytes binary",
    )
    digest = F.substring(F.unhex(F.sha2("bytes", 256)), 1, 16)
    return stage(segments.withColumn("digest", digest))


def _segment_batches(window: int, gram: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        data, offsets = flatten_binary_array(batch["bytes"])
        segments = split_into_segments(data, offsets, window, gram)
        selected_idx = np.arange(len(segments.text))
        if "wanted" in batch.schema.names:
            candidate_starts, bounds = flatten_list_array(batch["wanted"])
            positions = np.sort(
                offsets[offsets_to_parent_indices(bounds)] + candidate_starts
            )
            selected_idx = np.searchsorted(
                offsets[segments.text] + segments.start, positions
            )
        for chunk_start in range(0, len(selected_idx), _SEGMENT_BATCH_ROWS):
            row_idx, start, end, anchor, _ = (
                field[selected_idx[chunk_start:][:_SEGMENT_BATCH_ROWS]]
                for field in segments
            )
            byte_slices = map(
                slice,
                (offsets[row_idx] + start).tolist(),
                (offsets[row_idx] + end).tolist(),
            )
            columns = {name: batch[name].take(row_idx) for name in ROW_KEY}
            columns["start"] = batch["start"].to_numpy()[row_idx] + start
            columns["anchor"] = anchor
            columns["bytes"] = pa.array(
                [data[byte_slice].tobytes() for byte_slice in byte_slices], pa.binary()
            )
            yield pa.record_batch(columns)


def _removed_spans(segments: DataFrame, window: int) -> DataFrame:
    """Return the maximal ``spans`` of duplicated bytes for each document that has any."""
    distinct = segments.groupBy("anchor", "digest", "bytes").agg(
        F.count("*").alias("copies")
    )
    grouped = distinct.repartition("anchor").sortWithinPartitions("anchor")
    repeats = grouped.mapInArrow(
        partial(_merge_groups, window), f"digest binary, spans {_SPANS_SCHEMA}"
    )
    repeats = stage(repeats.where(F.size("spans") > 0))

    occurrences = segments.select(*ROW_KEY, "start", "digest")
    salt = Salt(
        find_hot_keys(occurrences, F.col("digest"), draw=F.hash(*ROW_KEY, "start"))
    )
    joined = join_to_one(occurrences, repeats, "digest", "digest", salt=salt)
    span = F.struct(
        *(
            (F.col("start") + F.col("span")[field]).alias(field)
            for field in ("start", "end")
        )
    )
    document_spans = (
        joined.withColumn("span", F.explode("spans"))
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    return document_spans.withColumn("spans", _merge_spans(F.col("spans")))


def _merge_groups(window: int, batches: Iterator[pa.RecordBatch]):
    for groups in _rebatch_by_group(batches):
        spans = find_repeated_spans(
            groups["bytes"], groups["copies"].to_numpy(), window
        )
        yield pa.record_batch({"digest": groups["digest"], "spans": spans})


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted rows to about ``_MERGE_BYTES`` without splitting an anchor group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(changes(batch["anchor"].to_numpy())), len(batch)
        )
        group_slices = iter_chunk_slices(
            flatten_binary_array(batch["bytes"])[1][bounds], _MERGE_BYTES
        )
        chunks = [
            batch[bounds[group_slice.start] : bounds[group_slice.stop]]
            for group_slice in group_slices
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    The spans cover different windows, so sorting them by start also sorts them by end.
    """

    def has_gap_before(idx: Column) -> Column:
        has_gap = F.get(spans, idx)["start"] > F.get(spans, idx - 1)["end"]
        return F.coalesce(has_gap, F.lit(True))

    return F.zip_with(
        F.filter(spans, lambda _, idx: has_gap_before(idx)),
        F.filter(spans, lambda _, idx: has_gap_before(idx + 1)),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _iter_retained_pieces(texts: pa.Array, removed: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts, removed):
        text, spans = text.as_py(), spans.as_py()
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _remove_spans_as_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_pieces(texts, removed)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, removed: pa.Array) -> pa.Array:
    decode_lossy = partial(bytes.decode, errors="ignore")
    retained_texts = (
        "".join(map(decode_lossy, pieces))
        for pieces in _iter_retained_pieces(texts, removed)
    )
    return pa.array(retained_texts, pa.string())
