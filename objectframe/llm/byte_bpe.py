"""Byte-level BPE encoding and decoding of whole corpora.

Each task splits its partition into words, applies the merges once to the distinct words
(``merge_replay``) and assembles each document's token ids from the results. There is no shuffle:
deduplicating words across tasks would save some merge replays, but joining the ids back would
shuffle every word occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objectframe.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    iter_chunk_slices,
    gather_and_concat,
    iter_text_chunks,
)
from objectframe.llm.frames import AliasedFrame, encode_utf8
from objectframe.llm.merge_replay import Vocabulary, encode_words
from objectframe.llm.word_split import SPLIT_PATTERN, split_words

_REPLAY_CHUNK_BYTES = 8 << 20
_DECODE_CHUNK_IDS = 1 << 19


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    replay_bytes: int = _REPLAY_CHUNK_BYTES,
) -> DataFrame:
    """Encode text into ``token_ids``, replacing any existing column. No special tokens are used.

    Each match of ``pattern`` is encoded independently. Null or empty text produces no ids, and
    invalid UTF-8 is treated as the replacement character. Rows are independent, so duplicates are
    preserved. ``replay_bytes`` limits the text processed per merge replay; a longer text is
    processed whole in its own chunk.
    """
    _check_pattern(pattern)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary, pattern, replay_bytes)

    # Mark the UDF nondeterministic so Spark cannot inline it into every expression using the ids.
    encode_udf = F.arrow_udf(encode_batches, "array<int>").asNondeterministic()
    aliased = AliasedFrame(documents)
    return aliased.restore(
        aliased.frame, token_ids=encode_udf(encode_utf8(aliased[text_column]))
    )


def decode(
    documents: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any column of that name.

    Null lists and null ids produce no bytes. An out-of-vocabulary id raises an error.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (decode_ids(ids, vocabulary) for ids in _iter_id_chunks(batches))

    aliased = AliasedFrame(documents)
    decoded = F.arrow_udf(decode_batches, "binary")(aliased[ids_column])
    return aliased.restore(aliased.frame, decoded=decoded)


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    replay_bytes: int = _REPLAY_CHUNK_BYTES,
) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two."""
    _check_pattern(pattern)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _iter_id_chunks(
            _encode_batches(batches, vocabulary, pattern, replay_bytes)
        ):
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(ids, vocabulary)], ["ids", "bytes"]
            )

    round_trip_udf = F.arrow_udf(
        encode_batches, "ids array<int>, bytes binary"
    ).asNondeterministic()
    aliased = AliasedFrame(documents)
    result = aliased.frame.withColumn(
        "coded", round_trip_udf(encode_utf8(aliased[text_column]))
    )
    return aliased.restore(
        result, token_ids=F.col("coded.ids"), decoded=F.col("coded.bytes")
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, pattern: str) -> pa.ListArray:
    """Encode binary texts as token ids, applying the merges once to their distinct words."""
    words, word_indices, offsets = split_words(texts, pattern)
    return gather_and_concat(encode_words(words, vocabulary), word_indices, offsets)


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes."""
    if id_lists.flatten().null_count:
        non_null_ids = (
            [x for x in ids or () if x is not None] for ids in id_lists.to_pylist()
        )
        id_lists = pa.array(non_null_ids, id_lists.type)
    ids, offsets = flatten_list_array(id_lists)
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    if tokens.null_count:
        raise ValueError(
            f"The vocabulary has no token {ids[np.argmax(tokens.is_null())]}"
        )
    data, token_offsets = flatten_binary_array(tokens)
    return build_binary_array(data, token_offsets[offsets]).cast(pa.binary())


def _check_pattern(pattern: str) -> None:
    if regex.compile(pattern).groups:
        raise ValueError(
            "The split pattern must not capture; write its groups as (?:...)"
        )


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, pattern: str, replay_bytes: int
):
    for batch in batches:
        for texts in iter_text_chunks(batch, replay_bytes):
            yield encode_texts(texts, vocabulary, pattern)


def _iter_id_chunks(batches: Iterator[pa.ListArray]) -> Iterator[pa.ListArray]:
    for batch in batches:
        for rows in iter_chunk_slices(
            batch.offsets.to_numpy().astype(np.int64), _DECODE_CHUNK_IDS
        ):
            yield batch[rows]
