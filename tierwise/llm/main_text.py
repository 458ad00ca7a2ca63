"""Extract the main text of web pages by composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011). Prose has many
characters per tag and few of them in links. The element with the highest sum of child densities is the
content root. The minimum density on its path up to the body is the threshold: other parts of the page
must reach it to count as content, and link lists within the content are removed if they fall below it.

Density cannot distinguish a user comment or a cookie notice from an article, so elements that the markup
labels as boilerplate are excluded first.
"""

from __future__ import annotations

import math
import re
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierwise.llm.frames import Arrays, apply_arrow_udf, expand_struct
from tierwise.llm.html_tree import INLINE_TAGS, PARAGRAPH_TAGS, Element, Page

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert alertdialog aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo rail recommended related replies reply respond search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class such as "has-sidebar" describes the page layout and does not mark boilerplate.
_LAYOUT_WORDS = frozenset("has layout no with without".split())
_LABEL_ATTR_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUOTED_STRING_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_ATTR_PATTERN = re.compile(r"\shidden\b", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Outside a marked article, another container needs this fraction of the content root's density sum to be included.
_CANDIDATE_SCORE_RATIO = 0.5
_LINK_DENSITY_THRESHOLD = 0.6


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` of each page's `html` and its length in code points, `n_chars`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined in document order by two line feeds. A null, empty or textless page yields an empty string.
    Malformed markup is repaired, with no length or depth limit. Each row is processed independently,
    regardless of its other columns.
    """
    return expand_struct(
        pages,
        apply_arrow_udf(
            _extract_main_text_batch,
            "text string, n_chars bigint",
            col("html").cast("string"),
        ),
    )


def main_text(source: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(source)
    is_content = _DensityStats(page).content()
    blocks = groupby(
        (text for text in page.texts if is_content[text[0]]), itemgetter(1)
    )
    lines = (
        " ".join("".join(text[2] for text in texts).split()) for _, texts in blocks
    )
    return "\n\n".join(filter(None, lines))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalised by the share of link text and link tags. Zero divisors count as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(max(chars / clamped_link_chars * tags / max(links, 1), 1), base)
    )


def _extract_main_text_batch(pages: pa.Array) -> Arrays:
    texts = [main_text(source or "") for source in pages.to_pylist()]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


class _DensityStats:
    """Per-element counts, densities and density sums for a page, stored as lists by element index."""

    def __init__(self, page: Page):
        self.elements = elements = page.elements
        self.parents = [element.parent for element in elements]
        direct_chars = [0] * len(elements)
        for index, _, text in page.texts:
            direct_chars[index] += len(" ".join(text.split()))
        link_ratio = sum(
            chars for chars, element in zip(direct_chars, elements) if element.in_link
        ) / max(sum(direct_chars), 1)

        self.titles = self._subtree_sums([element.tag == "h1" for element in elements])
        self.clutter = self._find_clutter(self._subtree_sums(direct_chars))
        keep_mask = [not is_boilerplate for is_boilerplate in self.clutter]
        direct_chars = [chars * keep for chars, keep in zip(direct_chars, keep_mask)]
        self.chars = self._subtree_sums(direct_chars)
        self.link_chars = self._subtree_sums(
            [chars * element.in_link for chars, element in zip(direct_chars, elements)]
        )
        self.links = self._subtree_sums(
            [keep and element.tag == "a" for keep, element in zip(keep_mask, elements)]
        )
        descendant_counts = [tags - 1 for tags in self._subtree_sums(keep_mask)]
        element_counts = zip(self.chars, descendant_counts, self.link_chars, self.links)
        self.density = [
            composite_density(*counts, link_ratio) for counts in element_counts
        ]

        # Text directly inside an element counts as an additional child.
        self.sums = [
            composite_density(chars, 1, chars * element.in_link, 0, link_ratio)
            for chars, element in zip(direct_chars, elements)
        ]
        for index in range(1, len(elements)):
            self.sums[self.parents[index]] += self.density[index]

    def content(self) -> list[bool]:
        """Return a mask of the elements whose direct text is main content."""
        path = self._path_to_heart()
        root_index, ancestors = path[0], set(path[1:])
        threshold = min(self.density[index] for index in path)
        is_content = [root_index == 0]
        path_is_dense = [True]
        for index in range(1, len(self.elements)):
            parent = self.parents[index]
            is_dense = self.density[index] >= threshold
            path_is_dense.append(path_is_dense[parent] and is_dense)
            if self.clutter[index] or index in ancestors:
                is_content.append(False)
            elif is_content[parent]:
                is_content.append(is_dense or not self._is_link_list(index))
            else:
                is_content.append(
                    index == root_index
                    or self._accompanies(index, root_index, path_is_dense[index])
                )
        return is_content

    def _path_to_heart(self) -> list[int]:
        """Return the indices of the content root and its ancestors.

        The content root is the container with the highest density sum, or its enclosing article.
        """
        # Prefer containers in an <article> with a title, then containers in <main>.
        priorities = [0]
        for index, element in enumerate(self.elements[1:], 1):
            priority = (
                2
                if element.tag == "article" and self.titles[index]
                else int(element.tag == "main")
            )
            priorities.append(
                max(priorities[element.parent], priority if self.chars[index] else 0)
            )
        containers = [
            index
            for index, element in enumerate(self.elements)
            if _is_container(element)
        ]
        path = [
            max(containers, key=lambda index: (priorities[index], self.sums[index]))
        ]
        while path[-1]:
            path.append(self.parents[path[-1]])

        tags = [self.elements[index].tag for index in path]
        if "article" in tags:
            return path[tags.index("article") :]
        # A list, table or quotation belongs to its enclosing container.
        fragment_tags = (
            "blockquote",
            "dd",
            "dl",
            "figure",
            "li",
            "ol",
            "table",
            "tbody",
            "ul",
        )
        return path[next(i for i, tag in enumerate(tags) if tag not in fragment_tags) :]

    def _accompanies(self, index: int, root_index: int, path_is_dense: bool) -> bool:
        """Return whether an element outside the content root is also content.

        `path_is_dense` is true if the element and all its ancestors below the body meet the density threshold.
        """
        element = self.elements[index]
        root = self.elements[root_index]
        if 2 * self.link_chars[index] > self.chars[index]:
            return False
        is_sibling = element.parent == root.parent
        if root.tag in ("article", "main"):
            return is_sibling and element.tag == "h1" and not self.titles[root_index]
        if is_sibling and (
            element.tag == "h1"
            or (element.parent > 0 and element.tag in PARAGRAPH_TAGS)
        ):
            return not self.titles[root_index]
        same_markup = (element.tag, element.attributes) == (root.tag, root.attributes)
        if is_sibling and same_markup and (root.attributes or root.tag == "section"):
            return True
        is_candidate = (
            path_is_dense
            and _is_container(element)
            and self.sums[index] >= _CANDIDATE_SCORE_RATIO * self.sums[root_index]
        )
        return is_candidate and not self.titles[root_index]

    def _is_link_list(self, index: int) -> bool:
        mostly_links = (
            self.link_chars[index] > _LINK_DENSITY_THRESHOLD * self.chars[index]
        )
        return (
            mostly_links
            and self.links[index] > 1
            and _is_container(self.elements[index])
        )

    def _find_clutter(self, chars: list[int]) -> list[bool]:
        """Return a mask of the elements marked as boilerplate and their descendants.

        Boilerplate markers are ignored on elements that wrap the whole article, such as a page-wide
        form, and on an article's own header.
        """
        main_counts = self._subtree_sums(
            [element.tag == "main" for element in self.elements]
        )
        article_counts = self._subtree_sums(
            [element.tag == "article" for element in self.elements]
        )
        is_boilerplate, in_article = [False], [False]
        for index, element in enumerate(self.elements[1:], 1):
            in_article.append(
                in_article[element.parent] or element.tag in ("article", "main")
            )
            is_large = 2 * chars[index] > chars[0] and element.tag not in (
                "header",
                "nav",
            )
            has_article = main_counts[index] or (
                self.titles[index]
                and (article_counts[index] or is_large or in_article[index])
            )
            is_boilerplate.append(
                is_boilerplate[element.parent]
                or (not has_article and _is_marked_boilerplate(element))
            )
        return is_boilerplate

    def _subtree_sums(self, values: list) -> list[int]:
        sums, parents = list(values), self.parents
        for index in range(len(sums) - 1, 0, -1):
            sums[parents[index]] += sums[index]
        return sums


def _is_container(element: Element) -> bool:
    return element.tag not in INLINE_TAGS and element.tag not in PARAGRAPH_TAGS


def _is_marked_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or not attributes:
        return element.tag in _BOILERPLATE_TAGS
    label_words = [
        set(map(str.lower, _LABEL_WORD_PATTERN.findall(label)))
        for label in " ".join(_LABEL_ATTR_PATTERN.findall(attributes)).split()
    ]
    hidden_match = _HIDDEN_STYLE_PATTERN.search(
        attributes
    ) or _HIDDEN_ATTR_PATTERN.search(_QUOTED_STRING_PATTERN.sub("", attributes))
    return bool(hidden_match) or any(
        words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS
        for words in label_words
    )
