"""Extract the main text of web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
An element's density is its characters per tag, penalized by its proportion of links. The main
content is the element whose children have the highest density sum. Hidden elements and elements
marked up as boilerplate are removed before densities are computed.
"""

import math
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from wardlens.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_page,
)

# Tags, ARIA roles and class/id tokens that identify non-article content.
NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# A container or list with at least this ratio of link text is treated as a menu, unless it is dense.
LINK_LIST_RATIO = 0.8

# An h1 whose container has fewer characters than this may be just the site name.
MIN_ARTICLE_CHARS = 200

# After boilerplate removal, the content's ancestors are nearly as dense as the content itself, so
# a sibling needs only this fraction of the density threshold to count as a continuation.
CONTINUATION_RATIO = 0.25

_LINK_CONTAINER_TAGS = CONTAINER_TAGS | {"ul", "ol"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text`` (see :func:`main_text`) and its length ``n_chars``.

    Rows are processed independently, without a shuffle. Null HTML yields an empty string. Other
    columns pass through, but existing ``text`` or ``n_chars`` columns are overwritten.
    """

    @arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "") for html in batch], batch.type)

    text_df = pages.withColumn("text", main_text_udf(make_valid_utf8("html"))).drop(
        "html"
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article text, one line per block in document order, with whitespace collapsed."""
    stats = _compute_subtree_stats(_remove_boilerplate(parse_page(html)))
    top_candidate = max(
        (e for e in stats if e.tag in CONTAINER_TAGS),
        key=lambda e: stats[e].density_sum,
    )
    threshold = min(
        stats[element].density for element in _with_ancestors([top_candidate])
    )
    included = {
        e
        for e, element_stats in stats.items()
        if not _is_link_list(e, element_stats, threshold)
    }
    article = _select_content_subtree(top_candidate, threshold, stats)
    blocks = _iter_text_blocks(
        article, included if article in stats else included | {article}
    )
    return "\n".join(filter(None, (" ".join(text.split()) for text in blocks)))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return link-adjusted characters per tag, given the fraction of page text that is in links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    noise = chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    base = math.log(max(noise, 1) + math.e)
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


@dataclass(slots=True)
class _SubtreeStats:
    """Statistics for an element's subtree. ``loose_chars`` counts only its direct text nodes."""

    chars: int
    loose_chars: int
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    density: float = 0.0
    loose_density: float = 0.0
    density_sum: float = 0.0


def _compute_subtree_stats(elements: list[Element]) -> dict[Element, _SubtreeStats]:
    """Aggregate statistics bottom-up, treating an element's direct text as an extra child."""
    stats = {}
    for element in elements:
        chars = sum(
            len(node.strip()) for node in element.content if isinstance(node, str)
        )
        stats[element] = _SubtreeStats(chars, chars)
    for element in reversed(elements[1:]):
        current = stats[element]
        parent = stats[element.parent]
        if element.tag == "a":
            current.link_chars = current.chars
        parent.chars += current.chars
        parent.tags += current.tags + 1
        parent.link_chars += current.link_chars
        parent.links += current.links + (element.tag == "a")
    page_stats = stats[elements[0]]
    page_link_ratio = page_stats.link_chars / max(page_stats.chars, 1)
    for element, current in stats.items():
        current.density = composite_density(
            current.chars,
            current.tags,
            current.link_chars,
            current.links,
            page_link_ratio,
        )
        current.loose_density = composite_density(
            current.loose_chars, 1, 0, 0, page_link_ratio
        )
        current.density_sum += current.loose_density
        if element.parent:
            stats[element.parent].density_sum += current.density
    return stats


def _select_content_subtree(
    top_candidate: Element, threshold: float, stats: dict[Element, _SubtreeStats]
) -> Element:
    """Select the subtree that contains the main content.

    ``top_candidate`` has the highest density sum, and ``threshold`` is the minimum density on its
    path to the root. The candidate may be one section of an article, a wrapper around a short one,
    or a long thread of unmarked comments below one; in those cases, return the article. Otherwise,
    return the candidate expanded with any content that continues it.
    """
    ancestors = _with_ancestors([top_candidate])
    enclosing = [e for e in ancestors if e.tag == "article"] or [
        e for e in ancestors if _has_headline(e)
    ]
    if enclosing:
        return enclosing[0]
    if articles := _find_competing_articles(top_candidate, stats):
        return max(articles, key=lambda element: stats[element].density_sum)
    return _expand_to_siblings(top_candidate, threshold, stats)


def _expand_to_siblings(
    top_candidate: Element, threshold: float, stats: dict[Element, _SubtreeStats]
) -> Element:
    """Expand the candidate with sibling headlines, dense elements and dense text at each level.

    Traversal stops at an enclosing ``main``. A container directly under the body may be a separate
    page region, so it must meet the full threshold unless its tag and class match the candidate's.
    A classless ``div`` at that level also needs half the candidate's density sum.
    """
    min_density = CONTINUATION_RATIO * threshold

    def is_continuation(node: Element | str, parent: Element) -> bool:
        is_in_dense_text = stats[parent].loose_density >= min_density
        if isinstance(node, str) or (node.tag not in BLOCK_TAGS and is_in_dense_text):
            return is_in_dense_text
        if node not in stats or node.tag in ("h1", "header"):
            return node in stats
        class_name = node.attributes.get("class")
        node_stats = stats[node]
        if {"header", "masthead"}.intersection(
            _class_and_id_tokens(node)
        ) and not is_in_main:
            return False
        if not parent.parent and node.tag in CONTAINER_TAGS:
            if (
                node.tag == "div"
                and not class_name
                and 2 * node_stats.density_sum < stats[top_candidate].density_sum
            ):
                return False
            if (node.tag, class_name) != (
                top_candidate.tag,
                top_candidate.attributes.get("class"),
            ):
                return node_stats.density >= threshold
        return node_stats.density >= min_density

    ancestors = _with_ancestors([top_candidate])
    is_in_main = any(
        element.tag == "main" for element in ancestors if element is not top_candidate
    )
    before = []
    after = []
    separator = Element("br", {}, None)
    for child, ancestor in pairwise(ancestors):
        index = ancestor.content.index(child)
        siblings = [
            node if is_continuation(node, ancestor) else separator
            for node in ancestor.content
        ]
        before += [*reversed(siblings[:index]), separator]
        after += [*siblings[index + 1 :], separator]
        if ancestor.tag == "main":
            break
    return replace(top_candidate, content=[*reversed(before), top_candidate, *after])


def _has_headline(element: Element) -> bool:
    """Check for a container, other than the body or a header, with an h1 among several children."""
    if element.tag not in CONTAINER_TAGS or not element.parent:
        return False
    child_tags = [child.tag for child in element.children()]
    is_header = {"header", "masthead"} & {element.tag, *_class_and_id_tokens(element)}
    return "h1" in child_tags and len(child_tags) > 1 and not is_header


def _find_competing_articles(
    top_candidate: Element, stats: dict[Element, _SubtreeStats]
) -> list[Element]:
    """Find articles with more text than the candidate has outside its child containers.

    Articles outside the candidate's subtree must have a headline.
    """
    container_chars = [
        stats[e].chars
        for e in top_candidate.children()
        if e in stats and e.tag in CONTAINER_TAGS
    ]
    subtree = set(_prune_subtree(top_candidate, stats, lambda element: False))
    h1_ancestors = _with_ancestors(element for element in stats if element.tag == "h1")

    def is_article(element: Element, element_stats: _SubtreeStats) -> bool:
        if element in subtree:
            return element.tag in ("article", "main") or _has_headline(element)
        if element.tag == "article":
            return element in h1_ancestors
        return (
            _has_headline(element)
            and element_stats.chars - element_stats.link_chars >= MIN_ARTICLE_CHARS
        )

    candidate_chars = stats[top_candidate].chars - sum(container_chars)
    return [
        e for e, s in stats.items() if s.chars > candidate_chars and is_article(e, s)
    ]


def _is_link_list(
    element: Element, element_stats: _SubtreeStats, threshold: float
) -> bool:
    is_link_heavy = (
        element_stats.links > 1
        and element_stats.link_chars >= LINK_LIST_RATIO * element_stats.chars
    )
    return (
        is_link_heavy
        and element_stats.density <= threshold
        and element.tag in _LINK_CONTAINER_TAGS
    )


def _iter_text_blocks(root: Element, included: set[Element]) -> Iterator[str]:
    """Yield the raw text of each block under ``root``. None on the stack marks a block boundary."""
    fragments, stack = [], [None, root]
    while stack:
        node = stack.pop()
        if node is None:
            yield "".join(fragments)
            fragments = []
        elif isinstance(node, str):
            fragments.append(node)
        else:
            boundary = [None] if node.tag in BLOCK_TAGS or node.tag == "br" else []
            stack += (
                [*boundary, *reversed(node.content), *boundary]
                if node in included
                else boundary
            )


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Remove hidden and boilerplate subtrees.

    Headers are removed only outside ``article`` and ``main``. Forms and elements flagged by class
    or id are retained if they wrap the main content.
    """
    candidates = _prune_subtree(elements[0], elements, _is_explicit_boilerplate)
    articles = [element for element in candidates if element.tag == "article"]
    landmarks = [element for element in candidates if element.tag in ("main", "h1")]
    wrappers = _with_ancestors(landmarks + (articles if len(articles) == 1 else []))
    content_elements = set()
    for element in candidates:
        if element.tag in ("article", "main") or element.parent in content_elements:
            content_elements.add(element)

    def is_boilerplate(element: Element) -> bool:
        tokens = _class_and_id_tokens(element)
        is_page_header = (
            "header" in (element.tag, *tokens) and element not in content_elements
        )
        if is_page_header and element.tag == "header":
            return True
        is_flagged = (
            is_page_header
            or element.tag == "form"
            or BOILERPLATE_NAMES.intersection(tokens)
        )
        return bool(is_flagged) and element not in wrappers

    return _prune_subtree(elements[0], candidates, is_boilerplate)


def _is_explicit_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in NON_TEXT_TAGS or element.tag in BOILERPLATE_TAGS:
        return True
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return bool(is_hidden) or attributes.get("role") in BOILERPLATE_ROLES


def _class_and_id_tokens(element: Element) -> list[str]:
    """Tokenize class and id, except on headings and in code, where they describe content, not role."""
    if (
        not element.attributes
        or element.tag in HEADING_TAGS
        or element.parent.tag in ("pre", "code")
    ):
        return []
    class_and_id = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    tokens = _NAME_TOKEN_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", class_and_id))
    return [token.lower().rstrip(string.digits) for token in tokens]


def _prune_subtree(
    root: Element, elements: Iterable[Element], should_prune: Callable[[Element], bool]
) -> list[Element]:
    """Return ``root`` and its descendants in document order, excluding pruned branches."""
    retained = {root: None}
    for element in elements:
        if element.parent in retained and not should_prune(element):
            retained[element] = None
    return list(retained)


def _with_ancestors(elements: Iterable[Element]) -> dict[Element, None]:
    """Return an ordered set of the elements and their ancestors, innermost first."""
    visited = {}
    for element in elements:
        while element and element not in visited:
            visited[element] = None
            element = element.parent
    return visited
