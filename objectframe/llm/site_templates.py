"""Main text extraction from web pages by removing each site's template.

The first pass hashes every page's element subtrees, and Spark counts the hashes per host. The
second pass removes subtrees that recur across many of a host's pages and extracts the remaining
text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.llm.batches import flatten_list_array
from objectframe.llm.frames import AliasedFrame, encode_utf8
from objectframe.llm.html_tree import Page
from objectframe.llm.main_text import main_text
from objectframe.operators.joins import join_to_one
from objectframe.sources.scratch import releasing_shuffles, stage

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def find_site_templates(
    pages: DataFrame,
    *,
    min_pages: int = 4,
    min_share: float = 0.2,
    article_share: float = 0.75,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the hashes of recurring subtrees for each ``host`` that has any.

    ``template`` lists subtrees found on at least ``min_pages`` pages and ``min_share`` of the
    host's pages; ``pervasive`` is the subset found on at least ``article_share`` of them. Pages are
    deduplicated first, so an article served at many URLs is not mistaken for a template. Pages
    without a host are excluded.

    Regardless of page count, a host's list is at most ``1 / min_share`` times as long as that of
    its average page. Counts are partially aggregated per task, so large hosts do not cause skew.
    """
    source = AliasedFrame(pages)
    pages_with_host = source.frame.select(
        _extract_host(source[url_column]).alias("host"),
        encode_utf8(source[html_column]).alias("html"),
    ).where("host IS NOT NULL")
    digests = F.arrow_udf(_compute_subtree_digests, "array<long>")("html")
    with releasing_shuffles(pages.sparkSession):
        distinct_pages = stage(
            pages_with_host.select("host", digests.alias("digests")).distinct()
        )
        page_counts = stage(
            distinct_pages.groupBy("host").agg(F.count("*").alias("pages"))
        )
        counts = distinct_pages.select("host", F.explode("digests").alias("digest"))
        counts = (
            counts.groupBy("host", "digest").count().where(F.col("count") >= min_pages)
        )
        share = F.col("count") / F.col("pages")
        recurring = join_to_one(counts, page_counts, "host", "host").where(
            share >= min_share
        )
        templates = recurring.groupBy("host").agg(
            F.collect_list("digest").alias("template"),
            F.collect_list(F.when(share >= article_share, F.col("digest"))).alias(
                "pervasive"
            ),
        )
        return stage(templates)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add or replace the ``text`` column with each page's main text.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines. ``templates`` defaults to ``find_site_templates`` run on ``pages``.

    The text is empty if the HTML is null or empty, or if no content remains. Pages whose URL is
    null or has no host are cleaned using markup alone. All rows are returned, including duplicates.
    """
    if templates is None:
        templates = find_site_templates(
            pages, url_column=url_column, html_column=html_column
        )
    source = AliasedFrame(pages)
    joined = join_to_one(
        source.frame, templates, _extract_host(source[url_column]), "host", "left"
    )
    text = F.arrow_udf(_extract_main_text_batch, "string")(
        encode_utf8(source[html_column]), "template", "pervasive"
    )
    return source.restore(joined, text=text)


def _extract_host(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _parse_page(html: pa.Scalar) -> Page:
    return Page(html.as_py().decode("utf-8-sig", errors="replace"))


def _compute_subtree_digests(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_parse_page(html).block_digests() for html in pages), pa.list_(pa.int64())
    )


def _extract_main_text_batch(
    pages: pa.Array, templates: pa.Array, pervasive: pa.Array
) -> pa.Array:
    texts = map(
        main_text, map(_parse_page, pages), _iter_sets(templates), _iter_sets(pervasive)
    )
    return pa.array(texts, pa.string())


def _iter_sets(lists: pa.Array):
    values, offsets = flatten_list_array(lists)
    return (
        set(values[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    )
