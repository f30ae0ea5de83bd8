"""Parse possibly malformed HTML into a flattened element tree and its text nodes."""

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold a single block of text, as opposed to containers of such blocks.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)

_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr legend main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


@dataclass(slots=True)
class Element:
    """An HTML element, with the indices of its ``parent`` and nearest ``block`` (possibly itself)."""

    tag: str
    attributes: str
    parent: int
    block: int


@dataclass(slots=True)
class TextNode:
    """Decoded text directly inside an ``element``. A ``line`` never crosses a block boundary."""

    text: str
    element: int
    line: int


class ParsedPage:
    """A page's ``elements`` in document order, root first, and its text nodes (``pieces``).

    Scripts, styles and comments are skipped. Missing end tags are inferred and unmatched ones are
    ignored.
    """

    def __init__(self, markup: str):
        self.elements = [Element("body", "", 0, 0)]
        self.pieces = []
        self._open, self._open_tags = [0], Counter()
        self._line, self._after_break = 0, False
        pos = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > pos:
                self._text(markup[pos : match.start()])
            pos = match.end()
            if (tag := (match["tag"] or "").lower()) and tag not in _IMPLIED_TAGS:
                self._line += tag in _BLOCK_TAGS or (tag == "br" and self._after_break)
                self._after_break = tag == "br"
                if match["slash"]:
                    self._end(tag)
                else:
                    self._start(tag, match["attributes"])
        self._text(markup[pos:])

    def _text(self, text: str) -> None:
        self._after_break = self._after_break and text.isspace()
        self.pieces.append(TextNode(html.unescape(text), self._open[-1], self._line))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_within(*_IMPLICIT_CLOSE_RULES[tag])
        if tag == "br":
            self._text(" ")
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        idx, parent = len(self.elements), self._open[-1]
        block = idx if tag in _BLOCK_TAGS else self.elements[parent].block
        self.elements.append(Element(tag, attributes, parent, block))
        self._open.append(idx)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        target_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_count:
            self._open_tags[self.elements[self._open.pop()].tag] -= 1

    def _end_within(self, tags: set[str], scope: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags):
            ancestor_tags = (self.elements[idx].tag for idx in reversed(self._open))
            nearest = next(tag for tag in ancestor_tags if tag in tags or tag in scope)
            if nearest in tags:
                self._end(nearest)
