"""Parse HTML into an element tree, inferring omitted optional end tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div fieldset footer form header html main menu nav
    section table tbody td tfoot th thead tr""".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS | {"hr"}

# A formatting element's end tag never closes a block opened inside it.
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)

# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Start tag -> (tags it implicitly closes, scope boundary tags). The nearest matching open element
# is closed unless a scope boundary is nearer.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("td", "th")),
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    content: list["Element | str"] = field(default_factory=list)

    def children(self) -> list["Element"]:
        """Return the child elements, excluding text nodes."""
        return [node for node in self.content if not isinstance(node, str)]


def parse_page(html: str) -> list[Element]:
    """Return all elements in document order (parents before children), starting with the body."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    """Tree builder that indexes open elements by tag to avoid quadratic time on deep nesting."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block_depths = [0]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            target_depth, scope_depth = map(self._nearest, _IMPLIED_END_TAGS[tag])
            self._close_from(target_depth if target_depth > scope_depth else 0)
        element = Element(tag, dict(attrs), self._open[-1])
        element.parent.content.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = (
            self._nearest(HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._depths[tag][-1]
        )
        if tag not in _FORMATTING_TAGS or depth > self._block_depths[-1]:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _nearest(self, tags: Iterable[str]) -> int:
        return max(self._depths[tag][-1] for tag in tags)

    def _close_from(self, depth: int) -> None:
        """Close the element at ``depth`` and its descendants. Depth 0 (the body) is a no-op."""
        while 0 < depth < len(self._open):
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._block_depths.pop()
