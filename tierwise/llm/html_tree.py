"""Lenient HTML parser that produces a flat list of elements and the text nodes between their tags."""

from __future__ import annotations

import html
import re
from collections import Counter

# Inline elements, void elements (no content), and elements that contain a single text block.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark math nobr
    picture q ruby s samp select small span strike strong sub sup svg time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}

# Maps a start tag to the enclosing open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_DOCUMENT_STRUCTURE_TAGS = ("html", "head", "body")

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:--!?>|\Z)
      | (?P<unseen>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=unseen)\b[^>]*>?|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. Elements are stored in document order, so a parent's index is lower than its children's."""

    __slots__ = ("attributes", "in_link", "parent", "tag")

    def __init__(self, tag: str, attributes: str, parent: int, in_link: bool):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.in_link = in_link


class Page:
    """A parsed page: its `elements`, with the body at index 0, and its visible text nodes, `texts`.

    Each text node is (element index, block index, decoded text); the block index increases at every
    non-inline tag. Missing end tags are inferred, unmatched ones are ignored, and parsing is non-recursive.
    """

    def __init__(self, source: str):
        self.elements = [Element("body", "", 0, False)]
        self.texts: list[tuple[int, int, str]] = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags = Counter()
        self._block = 0
        offset = 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._add_text(source[offset : match.start()])
            offset = match.end()
            tag = (match["tag"] or "").lower()
            if tag == "br":
                self._add_text(" ")
            elif tag and tag not in _DOCUMENT_STRUCTURE_TAGS:
                self._block += tag not in INLINE_TAGS
                if match["closing"]:
                    self._end(tag)
                else:
                    self._start(tag, match["attributes"])
        self._add_text(source[offset:])

    def _add_text(self, text: str) -> None:
        if text:
            # Truncate long numeric character references: Python rejects integers with thousands of digits,
            # and eight digits already exceed the Unicode range.
            decoded = (
                html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.texts.append((self._open[-1], self._block, decoded))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._end("a")
        elif tag not in INLINE_TAGS:
            while (
                open_tag := self.elements[self._open_blocks[-1]].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        parent = self._open[-1]
        is_link = tag == "a" and "href" in attributes.lower()
        self.elements.append(
            Element(tag, attributes, parent, is_link or self.elements[parent].in_link)
        )
        if tag not in VOID_TAGS and not (
            attributes.endswith("/") and (tag == "svg" or self._open_tags["svg"])
        ):
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1
            if tag not in INLINE_TAGS:
                self._open_blocks.append(self._open[-1])

    def _end(self, tag: str) -> None:
        still_open = self._open_tags[tag] > 0
        while still_open:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            if closed_tag not in INLINE_TAGS:
                self._open_blocks.pop()
            still_open = closed_tag != tag
