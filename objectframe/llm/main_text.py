"""Extract a page's main text, given the subtrees that repeat across its site.

Repeated subtrees identify a site template regardless of its markup. Markup heuristics are needed
for boilerplate that varies between pages, such as reader comments and rotating ads, and for the
templates of sites with few pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Set
from dataclasses import dataclass
from itertools import compress, groupby

from objectframe.llm.html_tree import BLOCKS, BREAK, HEADINGS, Element, Page

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright footer gdpr menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe toolbar".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())

# Prefixes and suffixes concatenated with those keywords, as in "sitefooter" or "commentlist".
_BOILERPLATE_PREFIXES = (
    "bottom left main page post reader right side site sub top user".split()
)
_BOILERPLATE_SUFFIXES = "area bar box buttons container form links list posts section slot wrap wrapper".split()
_BOILERPLATE_NAME_PATTERN = re.compile(
    "(?:{})?(?:{})(?:{})?".format(
        *map(
            "|".join,
            (_BOILERPLATE_PREFIXES, sorted(_BOILERPLATE_WORDS), _BOILERPLATE_SUFFIXES),
        )
    )
)

# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not an element's role.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_CONTAINER_TAGS = frozenset("center div form main section table tbody td tr".split())
_LINK_LIST_TAGS = frozenset("div dl ol section ul".split())
_MENU_LINK_SHARE = 0.8
_TITLED_STORY_SHARE = 0.25
_UNTITLED_STORY_SHARE = 0.6

# Element roles inferred from markup. _FURNITURE is always boilerplate; _SUSPECT is boilerplate
# unless it wraps the main content.
_PLAIN, _MAIN, _ARTICLE, _HEADER, _SUSPECT, _FURNITURE = range(6)


@dataclass
class _Subtree:
    """Classification and text statistics for an element and its non-deleted descendants."""

    role: int
    classes: str
    size: int
    in_article: bool = False
    in_content: bool = False
    in_code: bool = False
    deleted: bool = False
    link_size: int = 0
    links: int = 0
    has_title: bool = False
    has_main: bool = False


def main_text(page: Page, template: Set[int], pervasive: Set[int]) -> str:
    """Return the page's main text, one block per line.

    Subtrees whose hash is in ``template`` are removed. Within an article or main element, and for
    its ancestors, the hash must also be in ``pervasive``, because repeated text there is more
    likely a quotation or a reprint.
    """
    subtrees = list(map(_build_subtree, page.elements))
    _remove_template(page.elements, subtrees, template, pervasive)
    _remove_boilerplate(page.elements, subtrees)

    keep_mask = bytearray(len(page.pieces))
    last_stop = 0
    for root in (
        page.elements[idx] for idx in _find_content_roots(page.elements, subtrees)
    ):
        if root.stop > last_stop:
            # Include the BREAK that precedes a block element.
            start = root.start - (root.tag in BLOCKS)
            last_stop = root.stop
            keep_mask[start:last_stop] = b"\1" * (last_stop - start)
    for element, subtree in zip(page.elements, subtrees):
        if subtree.deleted and not subtrees[element.parent].deleted:
            keep_mask[element.start : element.stop] = bytes(
                element.stop - element.start
            )
    runs = groupby(compress(page.pieces, keep_mask), lambda piece: piece is BREAK)
    blocks = (" ".join("".join(run).split()) for is_break, run in runs if not is_break)
    return "\n".join(filter(None, blocks))


def _build_subtree(element: Element) -> _Subtree:
    matches = (
        _ATTRIBUTE_PATTERN.findall(element.attributes) if element.attributes else ()
    )
    attrs = {name.lower(): "".join(value) for name, *value in matches}
    return _Subtree(
        _classify_role(element.tag, attrs), attrs.get("class", ""), element.own_size
    )


def _classify_role(tag: str, attrs: dict[str, str]) -> int:
    role = attrs.get("role", "").lower()
    words = frozenset()
    is_hidden = "hidden" in attrs or (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return _FURNITURE
    if "main" in (tag, role):
        return _MAIN
    if "class" in attrs or "id" in attrs:
        # Ignore heading ids, which are usually generated from the heading text.
        names = (
            attrs.get("class", "")
            + " "
            + ("" if tag in HEADINGS else attrs.get("id", ""))
        )
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
        }
    is_comment = attrs.get("itemprop") == "comment"
    if (
        tag == "form"
        or is_comment
        or any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, words))
    ):
        return _SUSPECT
    if "article" in (tag, role):
        return _ARTICLE
    return _HEADER if tag == "header" or words & _HEADER_WORDS else _PLAIN


def _remove_template(
    elements: list[Element],
    subtrees: list[_Subtree],
    template: Set[int],
    pervasive: Set[int],
) -> None:
    """Mark template and definite boilerplate as deleted, and propagate context flags top-down."""
    content_ancestors = set()
    for idx in reversed(range(len(elements))):
        if subtrees[idx].role in (_ARTICLE, _MAIN) or idx in content_ancestors:
            content_ancestors.add(elements[idx].parent)
    for idx, (element, subtree) in enumerate(zip(elements, subtrees)):
        parent = subtrees[element.parent]
        subtree.in_article = parent.in_article or subtree.role == _ARTICLE
        subtree.in_content = parent.in_content or subtree.role in (_ARTICLE, _MAIN)
        subtree.in_code = parent.in_code or element.tag in ("code", "pre")
        if parent.in_code and subtree.role == _SUSPECT:
            # Syntax highlighters use classes such as "comment", which are not boilerplate.
            subtree.role = _PLAIN
        template_hashes = (
            pervasive if subtree.in_content or idx in content_ancestors else template
        )
        is_template = element.tag in BLOCKS and element.digest in template_hashes
        subtree.deleted = parent.deleted or subtree.role == _FURNITURE or is_template


def _remove_boilerplate(elements: list[Element], subtrees: list[_Subtree]) -> None:
    """Mark boilerplate as deleted bottom-up, so menus don't inflate a wrapper's link density."""
    total_size = sum(subtree.size for subtree in subtrees if not subtree.deleted)
    for element, subtree in zip(elements[:0:-1], subtrees[:0:-1]):
        if subtree.deleted:
            continue
        subtree.has_title |= element.tag == "h1" and subtree.size > 0
        subtree.has_main |= subtree.role == _MAIN
        if element.tag == "a":
            subtree.link_size, subtree.links = subtree.size, int(subtree.size > 0)
        if subtree.role == _SUSPECT or (
            subtree.role == _HEADER and not subtree.in_article
        ):
            wraps_title = (
                subtree.has_title
                and subtree.role == _SUSPECT
                and 2 * subtree.size > total_size
            )
            subtree.deleted = not (subtree.has_main or wraps_title)
        if element.tag in _LINK_LIST_TAGS and subtree.links > 1:
            subtree.deleted |= (
                subtree.link_size >= _MENU_LINK_SHARE * subtree.size
                and not subtree.has_title
            )
        if subtree.deleted:
            total_size -= subtree.size
        else:
            parent = subtrees[element.parent]
            parent.size += subtree.size
            parent.link_size += subtree.link_size
            parent.links += subtree.links
            parent.has_title |= subtree.has_title
            parent.has_main |= subtree.has_main
    for element, subtree in zip(elements, subtrees):
        subtree.deleted |= subtrees[element.parent].deleted


def _find_content_roots(elements: list[Element], subtrees: list[_Subtree]) -> list[int]:
    """Return content root indices, trying articles, then main elements, then layout heuristics.

    Candidates without the page title must together hold at least a third of the page's text;
    otherwise they are treated as teasers.
    """
    remaining = [
        idx
        for idx, subtree in enumerate(subtrees)
        if subtree.size and not subtree.deleted
    ]
    for role in (_ARTICLE, _MAIN):
        candidates = [idx for idx in remaining if subtrees[idx].role == role]
        if with_title := [idx for idx in candidates if subtrees[idx].has_title]:
            return with_title
        if (
            candidates
            and 3 * sum(subtrees[idx].size for idx in candidates) >= subtrees[0].size
        ):
            return candidates
    return _find_article_by_layout(elements, subtrees, remaining)


def _find_article_by_layout(
    elements: list[Element], subtrees: list[_Subtree], remaining: list[int]
) -> list[int]:
    """Find the container with the most direct text, plus siblings with the same layout signature.

    The selection moves up the tree until it covers enough text and the page title, if there is one.
    """
    children = defaultdict(list)
    text_sizes = Counter({0: elements[0].own_size})
    paragraph_parents = set()
    for idx in remaining[1:]:
        element = elements[idx]
        children[element.parent].append(idx)
        if element.tag in _CONTAINER_TAGS:
            text_sizes[idx] = element.own_size
        elif element.parent in text_sizes:
            text_sizes[element.parent] += subtrees[idx].size
        if element.tag == "p":
            paragraph_parents.add(element.parent)

    def get_signature(idx: int) -> tuple:
        return elements[idx].tag, subtrees[idx].classes, idx in paragraph_parents

    root, page = max(text_sizes, key=text_sizes.get), subtrees[0]
    while root:
        parent = elements[root].parent
        candidates = [
            idx for idx in children[parent] if get_signature(idx) == get_signature(root)
        ]
        text_share = sum(subtrees[idx].size for idx in candidates) / page.size
        if (
            any(subtrees[idx].has_title for idx in candidates)
            and text_share >= _TITLED_STORY_SHARE
        ):
            return candidates
        if (
            not page.has_title
            and not text_sizes[parent]
            and text_share >= _UNTITLED_STORY_SHARE
        ):
            return candidates
        root = parent
    return [0]
