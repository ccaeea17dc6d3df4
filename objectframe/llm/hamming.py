"""Hamming-distance self-join of 64-bit fingerprints using deletion variants.

When split into ``max_distance // 2 + 1`` segments, two fingerprints within ``max_distance`` have a
segment that differs in at most one bit (Zhang, Qin, Wang, Sun and Lu, 2013). Treating that bit as a
wildcard makes the segments equal, so candidate pairs come from an equi-join on the single-wildcard
variants and are then filtered by their exact Hamming distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.operators.joins import join_to_one
from objectframe.operators.reshape import union_batches
from objectframe.sources.scratch import stage

_ALL_BITS = -1
_SAMPLED_PER_BUCKET = 32


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Return all (``low``, ``high``) pairs of distinct fingerprints within ``max_distance`` bits.

    To limit join skew, a variant shared by more than ``bucket_size`` fingerprints is first split on
    the bits outside its segment. This bounds the comparisons per fingerprint without losing pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    segments = _split_mask(_ALL_BITS, max_distance // 2 + 1)
    variants = _generate_variants(fingerprints, segments)
    buckets = _split_oversized_buckets(
        variants, [~mask for mask in segments], max_distance, bucket_size
    )

    # Identical segments match on every wildcard, so keep only the match on the segment's first bit.
    first_bits = _mask_to_long(sum(mask & -mask for mask in segments))
    diff_bits = F.col("low").bitwiseXOR(F.col("high"))
    is_match = (
        (F.col("low") < F.col("high"))
        & (F.bit_count(diff_bits) <= max_distance)
        & (F.bit_get(diff_bits.bitwiseOR(first_bits), F.col("wildcard")) == 1)
    )
    low_df, high_df = (
        buckets.withColumnRenamed("fingerprint", name) for name in ("low", "high")
    )
    pairs = low_df.join(high_df.hint("merge"), ["signature", "wildcard"]).where(
        is_match
    )
    return pairs.select("low", "high").distinct()


def _generate_variants(fingerprints: DataFrame, segments: list[int]) -> DataFrame:
    """Return a ``signature`` and ``free`` bit mask for each fingerprint and ``wildcard`` bit."""
    segment_by_bit = [
        next(mask for mask in segments if mask >> bit & 1) for bit in range(64)
    ]
    exploded = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*map(_mask_to_long, segment_by_bit))).alias(
            "wildcard", "segment"
        ),
    )
    return exploded.selectExpr(
        "xxhash64(wildcard, fingerprint & segment & ~shiftleft(1L, wildcard)) AS signature",
        "wildcard",
        "fingerprint",
        "~segment AS free",
    )


def _split_oversized_buckets(
    variants: DataFrame, masks: list[int], max_distance: int, bucket_size: int
) -> DataFrame:
    """Refine the signatures of oversized buckets. ``masks`` lists the possible values of ``free``.

    With the free bits split into ``max_distance + 1`` blocks, a near pair matches on at least one.
    Rows in an oversized bucket are therefore replicated into one sub-bucket per block, until no
    bucket is oversized or too few free bits remain to overflow one. Bucket sizes are estimated from
    a sample, since the result does not depend on which buckets are split.
    """
    sample_modulus = max(bucket_size // _SAMPLED_PER_BUCKET, 1)
    finalized = []
    while min(len(_set_bit_positions(mask)) for mask in masks) > max(
        bucket_size.bit_length(), max_distance
    ):
        sample = variants.where(
            F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
        )
        sample_counts = sample.groupBy("signature").count()
        oversized = stage(
            sample_counts.where(F.col("count") * sample_modulus > bucket_size).select(
                "signature"
            )
        )
        if oversized.isEmpty():
            break
        finalized.append(
            join_to_one(variants, oversized, "signature", "signature", "left_anti")
        )
        blocks_by_mask = {mask: _split_mask(mask, max_distance + 1) for mask in masks}
        block_lookup = F.map_from_arrays(
            F.array(*map(_mask_to_long, blocks_by_mask)),
            F.array(
                *(
                    F.array(*map(_mask_to_long, blocks))
                    for blocks in blocks_by_mask.values()
                )
            ),
        )
        variants = stage(
            join_to_one(variants, oversized, "signature", "signature", "left_semi")
            .withColumn("block", F.explode(block_lookup[F.col("free")]))
            .selectExpr(
                "xxhash64(signature, block, fingerprint & block) AS signature",
                "wildcard",
                "fingerprint",
                "free & ~block AS free",
            )
        )
        masks = sorted(
            {
                mask & ~block
                for mask, blocks in blocks_by_mask.items()
                for block in blocks
            }
        )
    return union_batches([*finalized, variants]).drop("free")


def _set_bit_positions(mask: int) -> list[int]:
    return [bit for bit in range(64) if mask >> bit & 1]


def _split_mask(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of ``mask``, in order, into ``num_parts`` masks of nearly equal size."""
    bits = _set_bit_positions(mask)
    bounds = [len(bits) * i // num_parts for i in range(num_parts + 1)]
    return [
        sum(1 << bit for bit in bits[start:stop])
        for start, stop in zip(bounds, bounds[1:])
    ]


def _mask_to_long(mask: int) -> Column:
    """Convert the low 64 bits of a mask to a signed Spark long literal."""
    return F.lit((mask + (1 << 63)) % (1 << 64) - (1 << 63)).cast("long")
