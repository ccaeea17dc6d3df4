"""Detect benchmark contamination in training documents, using only DataFrame expressions.

An item has leaked into a document if the document contains at least a threshold fraction of the
item's distinct word shingles. A short item and a long document have near-zero Jaccard similarity,
so fixed-size MinHash sketches would rarely match. The search is partitioned by size instead:

1. Items are partitioned so that sizes within a partition differ by at most a factor of two. The
   partition's maximum size bounds how many shingles a leak can be missing, which determines the
   sketch size.
2. An item's sketch is its smallest shingle hashes (bottom-k MinHash: Broder, 1997). A document's
   sketch is all its hashes up to the maximum value in any item's sketch, so it grows with the
   document and includes every value that could match.
3. Sketches are joined on hash value. A pair is a candidate if the document is long enough for the
   partition and the item's unmatched sketch values do not exceed the allowed number of missing
   shingles. Every leak passes this filter, so there are no false negatives.
4. Candidates are verified by exact shingle comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objectframe.functions.text import fold_case
from objectframe.llm.frames import ROW_KEY, AliasedFrame
from objectframe.operators.joins import join_to_one
from objectframe.sources.scratch import releasing_shuffles, stage, stage_with_metrics

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Extra sketch values beyond those a leak can be missing. A candidate must match at least this many.
_WITNESSES = 3

# Shingles found in more items than this (e.g. from a shared prompt) rank last for sketch selection,
# because they would join all of those items to every document that contains them.
_COMMON_ITEMS = 8

# Conservative estimate of the hash table overhead per index row, excluding its text.
_ROW_BYTES = 128

# Replicating the index this many times is much cheaper than scanning the corpus for hot keys.
_NUM_SALTS = 32


@dataclass(frozen=True, eq=False)
class BenchmarkIndex:
    """Index of benchmark sketches and shingles. Items with the same words share an ``item`` key."""

    item_ids: DataFrame
    shingles: DataFrame
    sketches: DataFrame
    shingle_words: int
    fits_broadcast: bool

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        id_column: str = "item_id",
        text_column: str = "text",
        broadcast_bytes: int = 128 << 20,
    ) -> BenchmarkIndex:
        """Index the benchmark items for the given containment ``threshold``.

        Words are lowercased runs of letters and digits, so matching ignores spacing and
        punctuation. A text with fewer than ``shingle_words`` words forms a single shingle, which
        only matches a document of exactly those words. Null texts and texts without words never
        match. Duplicate items count once.

        If the estimated index size is within ``broadcast_bytes``, it is broadcast to avoid
        shuffling the corpus. Larger indexes use salted joins.
        """
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        aliased = AliasedFrame(benchmark)
        items = aliased.frame.select(
            aliased[id_column].alias("item_id"),
            _tokenize(aliased[text_column]).alias("words"),
        ).withColumn("item", F.xxhash64("words"))

        min_containment = F.lit(Decimal(str(threshold)))
        shingles = _explode_shingles(
            items.select("item", "words"), shingle_words
        ).distinct()
        shingles = shingles.withColumn(
            "size", F.count("*").over(Window.partitionBy("item"))
        )
        shingles, metrics = stage_with_metrics(
            shingles.withColumn(
                "needed", F.ceil(F.col("size") * min_containment).cast("long")
            ),
            size=F.sum(F.octet_length("shingle") + _ROW_BYTES),
        )
        sketches = stage(_build_sketches(shingles, min_containment))
        item_ids = items.select("item", "item_id").distinct()
        estimated_bytes = (metrics["size"] or 0) + benchmark.count() * _ROW_BYTES
        return cls(
            item_ids,
            shingles,
            sketches,
            shingle_words,
            estimated_bytes <= broadcast_bytes,
        )

    def leaks(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return one row per (document, leaked item) pair. Clean documents produce no rows.

        The columns are ``doc_id``, ``item_id`` and ``containment``, the fraction of the item's
        shingles found in the document. Rows with a null or non-unique id are each evaluated on
        their own text, and duplicate rows are reported once. Other columns are ignored.
        """
        matches = self._search(AliasedFrame(documents), id_column, text_column)
        return self._meet(matches, self.item_ids, "item").select(
            "doc_id", "item_id", "containment"
        )

    def drop_leaks(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows with no ``leaks``, preserving all columns and duplicate rows."""
        aliased = AliasedFrame(documents)
        leaked_keys = self._search(aliased, id_column, text_column).select(ROW_KEY)
        return aliased.restore(
            aliased.keyed(id_column, text_column).join(
                leaked_keys, ROW_KEY, "left_anti"
            )
        )

    def _search(
        self, aliased: AliasedFrame, id_column: str, text_column: str
    ) -> DataFrame:
        texts = aliased.keyed(id_column, text_column).select(
            *ROW_KEY,
            aliased[id_column].alias("doc_id"),
            aliased[text_column].alias("text"),
        )
        with releasing_shuffles(texts.sparkSession):
            return stage(self._verified(texts, stage(self._candidates(texts))))

    def _candidates(self, texts: DataFrame) -> DataFrame:
        tokenized = texts.select(
            *ROW_KEY, "doc_id", _tokenize(F.col("text")).alias("words")
        )
        hashes = _explode_shingles(
            tokenized.withColumn("length", F.size("words")), self.shingle_words
        )
        max_hash = self.sketches.agg(F.max("hash")).scalar()
        matches = self._meet(
            hashes.where(F.col("hash") <= max_hash), self.sketches, "hash"
        )
        return (
            matches.where("length >= least_length")
            .groupBy(*ROW_KEY, "doc_id", "item", "least_matches")
            .agg(F.count_distinct("place").alias("matches"))
            .where("matches >= least_matches")
            .select(*ROW_KEY, "doc_id", "item")
        )

    def _verified(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        candidate_texts = texts.join(candidates.select(ROW_KEY).distinct(), ROW_KEY)
        tokenized = candidate_texts.select(
            *ROW_KEY, _tokenize(F.col("text")).alias("words")
        )
        doc_shingles = _explode_shingles(tokenized, self.shingle_words).select(
            *ROW_KEY, "shingle"
        )
        benchmark_shingles = self.shingles.select("shingle").distinct()
        doc_shingles = self._meet(
            doc_shingles, benchmark_shingles, "shingle"
        ).distinct()
        return (
            self._meet(candidates, self.shingles, "item")
            .join(doc_shingles, [*ROW_KEY, "shingle"])
            .groupBy(*ROW_KEY, "doc_id", "item", "size", "needed")
            .count()
            .where("count >= needed")
            .selectExpr(*ROW_KEY, "doc_id", "item", "count / size AS containment")
        )

    def _meet(self, rows: DataFrame, index_table: DataFrame, key: str) -> DataFrame:
        """Join document rows to an index table, broadcasting or salting to handle key skew."""
        if self.fits_broadcast:
            return rows.join(F.broadcast(index_table), key)
        rows = rows.withColumn("salt", F.pmod(F.hash(*ROW_KEY), F.lit(_NUM_SALTS)))
        index_table = index_table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        return rows.join(index_table.hint("merge"), [key, "salt"]).drop("salt")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        fold_case(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _explode_shingles(tokenized: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into (``shingle``, ``hash``) rows. Spark prunes either column if unused."""
    num_words = F.size("words")
    starts = F.when(
        num_words > 0, F.sequence(F.lit(0), F.greatest(num_words - width, F.lit(0)))
    )
    words = [F.get("words", F.col("start") + offset) for offset in range(width)]
    return (
        tokenized.withColumn("start", F.explode(starts))
        .withColumns({"shingle": F.concat_ws(" ", *words), "hash": F.xxhash64(*words)})
        .drop("words", "start")
    )


def _build_sketches(shingles: DataFrame, min_containment: Column) -> DataFrame:
    """Build each item's sketch and its candidate thresholds (``least_matches``, ``least_length``)."""
    frequent_hashes = (
        shingles.groupBy("hash").count().where(F.col("count") > _COMMON_ITEMS)
    )
    rank_window = Window.partitionBy("item").orderBy(
        F.asc_nulls_first("count"), "hash", "shingle"
    )
    ranked = join_to_one(shingles, frequent_hashes, "hash", "hash", "left").withColumns(
        {
            "place": F.row_number().over(rank_window),
            "size_partition": F.length(F.bin("size")),
        }
    )
    min_size = F.expr("shiftleft(1L, size_partition - 1)")
    max_size = 2 * min_size - 1
    sketch_size = F.least(
        max_size - F.ceil(max_size * min_containment) + _WITNESSES, F.col("size")
    )
    return ranked.where(F.col("place") <= sketch_size).select(
        "hash",
        "item",
        "place",
        (sketch_size - F.expr("size - needed")).cast("int").alias("least_matches"),
        F.ceil(min_size * min_containment).cast("int").alias("least_length"),
    )
