"""Lenient HTML parser that extracts a page's text and elements, with a hash for each subtree."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import xxhash

# Tag categories: block-level, void (no content) and raw text (content is not markup).
BLOCKS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_DOCUMENT_TAGS = frozenset("body head html".split())

# Start tag -> (open siblings it implicitly closes, ancestors that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), BLOCKS),
}

# Every alternative also terminates at end of input, so unterminated markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]* (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_SELF_CLOSING_ENDS = ("/", " /", '"/', "'/")

# Sentinel that marks a block boundary in ``Page.pieces``.
BREAK = None


class Element:
    """An element spanning ``pieces[start:stop]``. ``parent`` is an index into ``Page.elements``.

    ``digest`` hashes the subtree's tags and words. It excludes attributes and whitespace, which
    vary between pages that share a site template. ``own_size`` is the number of characters directly
    in the element, excluding its children.
    """

    def __init__(self, tag: str, attributes: str, parent: int, start: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.stop = start
        self.own_size = 0
        self.digest = None


class Page:
    """A parsed HTML page.

    ``pieces`` holds the decoded text and block breaks. ``elements`` is in document order, root
    first. Scripts, styles and comments are skipped. Missing end tags are inferred and unmatched
    ones are ignored. Elements without text have no digest.
    """

    def __init__(self, html: str):
        self.pieces: list[str | None] = []
        self.elements = [Element("", "", 0, 0)]
        # Stack of open elements as (index, accumulated content), and their stack depths by tag.
        self._open: list[tuple[int, list[str]]] = [(0, [])]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._block_depths = [0]

        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif attributes[-2:] in _SELF_CLOSING_ENDS and tag not in BLOCKS:
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._close_from(0)

    def block_digests(self) -> list[int]:
        """Return the sorted, distinct hashes of the block elements that contain text."""
        return sorted(
            {
                elem.digest
                for elem in self.elements
                if elem.digest and elem.tag in BLOCKS
            }
        )

    def _add_text(self, raw: str) -> None:
        text = _decode_entities(raw)
        self.pieces.append(text)
        if normalized := " ".join(text.split()):
            idx, content = self._open[-1]
            self.elements[idx].own_size += len(normalized)
            content.append(normalized)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            sibling_tags, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._deepest(sibling_tags)) and depth > self._deepest(
                scope_tags
            ):
                self._close_from(depth)
        if tag in BLOCKS:
            if tag != "br":
                self._end_paragraph(tag)
            self.pieces.append(BREAK)
        if tag in _VOID_TAGS:
            return
        self._depths[tag].append(len(self._open))
        if tag in BLOCKS:
            self._block_depths.append(len(self._open))
        self.elements.append(
            Element(tag, attributes, self._open[-1][0], len(self.pieces))
        )
        self._open.append((len(self.elements) - 1, []))

    def _end_paragraph(self, next_tag: str) -> None:
        depth = self._block_depths[-1]
        tag = self.elements[self._open[depth][0]].tag
        if tag == "p" or (
            tag in HEADINGS and (next_tag == "p" or next_tag in HEADINGS)
        ):
            self._close_from(depth)

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (tag in BLOCKS or depths[-1] > self._block_depths[-1]):
            self._close_from(depths[-1])
        elif tag in ("br", "p"):
            self.pieces.append(BREAK)

    def _deepest(self, tags) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            idx, content = self._open.pop()
            element = self.elements[idx]
            element.stop = len(self.pieces)
            self._depths[element.tag].pop()
            if element.tag in BLOCKS:
                self._block_depths.pop()
                self.pieces.append(BREAK)
            if content and self._open:
                subtree = "\n".join((element.tag, *content)).encode(errors="replace")
                element.digest = xxhash.xxh3_64_intdigest(subtree) >> 1
                self._open[-1][1].append(f" {element.digest}")


def _decode_entities(raw: str) -> str:
    """Decode HTML entities, replacing numeric references too long to parse with U+FFFD."""
    try:
        return unescape(raw)
    except ValueError:
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw))
