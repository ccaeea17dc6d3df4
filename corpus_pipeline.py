"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a Spark session, the previous stage's output and the corpus directory, which also
contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns, regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.llm import byte_bpe
from objectframe.llm.decontamination import BenchmarkIndex
from objectframe.llm.frames import AliasedFrame, encode_utf8
from objectframe.llm.jobs import (
    MIN_QUALITY,
    load_byte_vocabulary,
    fit_quality_model,
    read_table,
)
from objectframe.llm.simhash import drop_near_duplicates
from objectframe.llm.suffix_dedup import remove_duplicate_substrings
from objectframe.sources.scratch import releasing_shuffles, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below ``MIN_QUALITY``. Null text is scored as empty."""
    aliased = AliasedFrame(docs)
    scored_df = fit_quality_model(docs, sf_dir).score(
        aliased.frame, aliased.alias("text")
    )
    return aliased.restore(scored_df.where(F.col("score") >= MIN_QUALITY))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each SimHash cluster.

    Documents with null text or no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents this leaves empty.

    ``n_chars`` is recomputed from the new text. Documents without duplicate substrings, including
    those with null text, are unchanged.
    """
    aliased = AliasedFrame(docs)
    deduped_df = remove_duplicate_substrings(
        aliased.frame,
        200,
        id_column=aliased.alias("doc_id"),
        text_column=aliased.alias("text"),
    )
    is_unchanged = F.size("removed_spans") == 0
    is_fully_removed = F.exists(
        "removed_spans",
        lambda span: span.end - span.start == F.octet_length(aliased["text"]),
    )
    new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    updates = {
        aliased.alias(name): F.when(is_unchanged, aliased[name]).otherwise(value)
        for name, value in new_values.items()
        if name in docs.columns
    }
    return aliased.restore(deduped_df.where(~is_fully_removed).withColumns(updates))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles.

    Documents with null text are kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return BenchmarkIndex.build(
        benchmark_df, shingle_words=5, threshold=0.8
    ).drop_leaks(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the token IDs decode to the original text. Existing columns with
    these names are overwritten. Null text produces no tokens.
    """
    aliased = AliasedFrame(docs)
    return aliased.restore(
        byte_bpe.round_trip(
            aliased.frame, load_byte_vocabulary(), text_column=aliased.alias("text")
        ),
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("long"),
        round_trip=F.col("decoded") == encode_utf8(aliased["text"]),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
