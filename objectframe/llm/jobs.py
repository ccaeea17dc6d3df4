"""Predefined jobs that each run one operator over a whole corpus and return row-level results.

Each job takes a SparkSession and a folder with the tables ``documents``, ``labels``, ``benchmark``,
``pages``, ``conversations`` and ``embeddings`` as ``<name>.parquet``. Vocabularies are read from
``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objectframe.llm import byte_bpe
from objectframe.llm.chat import format_chats
from objectframe.llm.decontamination import BenchmarkIndex
from objectframe.llm.frames import encode_utf8
from objectframe.llm.merge_replay import Vocabulary
from objectframe.llm.pivot_search import PivotIndex, quantize
from objectframe.llm.quality import QualityModel
from objectframe.llm.simhash import find_near_duplicate_groups
from objectframe.llm.site_templates import extract_main_text
from objectframe.llm.suffix_dedup import remove_duplicate_substrings
from objectframe.llm.token_files import write_token_files
from objectframe.llm.warc import resolve_revisits, write_archive
from objectframe.sources.scratch import new_scratch_path

MIN_QUALITY = 0.3
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_byte_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary used to encode the corpus."""
    return Vocabulary.from_file(
        _tokenizer_file(tokenizer_folder, "byte_bpe_50k.tiktoken")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the 20% holdout set for model evaluation (false for null)."""
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def fit_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Fit a quality model on ``documents`` using the corpus labels, excluding the holdout set."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return QualityModel.fit(documents, labels.where(~is_held_out(F.col("doc_id"))))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document stats and output hashes."""
    documents = read_table(spark, folder, "documents")
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_duplicate_substrings(documents, min_bytes=200).select(
        "doc_id",
        F.length(encode_utf8(F.col("text"))).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return PivotIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in scratch space by default) and read the records back."""
    pages = read_table(spark, folder, "pages")
    records = write_archive(
        pages, output or new_scratch_path(spark), min_revisit_bytes=100
    ).records()
    with_sizes = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    resolved = resolve_revisits(
        with_sizes.drop("payload", "url"), "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(
        documents, load_byte_vocabulary(tokenizer_folder)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation as training text with a loss mask."""
    return format_chats(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    index = BenchmarkIndex.build(read_table(spark, folder, "benchmark"))
    return index.leaks(read_table(spark, folder, "documents"))


def token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token files (to scratch space by default) and return checksums of the ids read back."""
    documents = read_table(spark, folder, "documents")
    tokenizer_path = _tokenizer_file(tokenizer_folder, "byte_bpe_50k.json")
    files = write_token_files(
        documents, output or new_scratch_path(spark), tokenizer_path, END_OF_DOCUMENT
    )
    return files.checksums()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the ``MIN_QUALITY`` threshold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = fit_quality_model(documents, folder).score(documents)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and its connected component's minimum id (distance <= 2)."""
    documents = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(documents, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
