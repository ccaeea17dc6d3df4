"""Near-duplicate document detection using SimHash fingerprints.

Documents are deduplicated by fingerprint before the search, so exact duplicates add no search cost
regardless of their number. ``hamming`` finds near pairs among the distinct fingerprints.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objectframe.llm.components import find_connected_components
from objectframe.llm.frames import ROW_KEY, AliasedFrame, encode_utf8
from objectframe.llm.hamming import find_near_pairs
from objectframe.operators.joins import join_to_one
from objectframe.sources.scratch import releasing_shuffles, stage

_SEED = 42
_VOTE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only A-Z are lowercased, and duplicate shingles count each
    time. A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and
    texts without words return 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return F.arrow_udf(compute_fingerprints, "long")(encode_utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Texts without words have fingerprint 0, which is linked like any other.
    Duplicate rows are all returned. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored.
    """
    source = AliasedFrame(documents)
    members, groups = _group_by_fingerprint(
        source, id_column, text_column, shingle_words, max_distance
    )
    grouped = join_to_one(members, groups, "fingerprint", "fingerprint")
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and the text is the tiebreaker.
    """
    source = AliasedFrame(documents)
    _, groups = _group_by_fingerprint(
        source, id_column, text_column, shingle_words, max_distance
    )
    canonical_keys = (
        groups.where("fingerprint = first.fingerprint")
        .select("first.*")
        .select(ROW_KEY)
    )
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(source[id_column])
    ranked = source.keyed(id_column, text_column).withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    return source.restore(ranked.where("copy = 1").join(canonical_keys, ROW_KEY))


def _group_by_fingerprint(
    source: AliasedFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and, per distinct one, its group's canonical row (``first``)."""
    with releasing_shuffles(source.frame.sparkSession):
        members = stage(
            source.keyed(id_column, text_column).select(
                source[id_column].alias("doc_id"),
                *ROW_KEY,
                fingerprint(source[text_column], shingle_words).alias("fingerprint"),
            )
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnumbered"), *members.columns)
        distinct = stage(
            members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = find_connected_components(
            find_near_pairs(distinct.select("fingerprint"), max_distance)
        )

        with_roots = stage(
            distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
        )
        linked = with_roots.where("root IS NOT NULL")
        canonical_rows = linked.groupBy("root").agg(F.min("first").alias("first"))
        regrouped = join_to_one(linked.drop("first"), canonical_rows, "root", "root")
        return members, regrouped.unionByName(with_roots.where("root IS NULL")).drop(
            "root"
        )


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(chunk)
    majority = np.packbits(2 * bit_counts > shingle_count, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)
