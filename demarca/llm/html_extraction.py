"""Main text extraction from web pages by scoring their element trees.

Elements whose markup identifies them as boilerplate, such as menus, adverts and reader comments,
are excluded. Each remaining paragraph is scored by length and comma count, and its score is
propagated to its ancestors with decreasing weight. Paragraph and container scores are discounted by
link density, the fraction of their text inside links. The highest-scoring container is kept, along
with any siblings that continue its content.
"""

import re
from collections import defaultdict
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, parse_html

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object"
    " select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
# Boilerplate words that can also appear on a wrapper around the article, e.g. sidebar-left.
LAYOUT_WORDS = frozenset("ad ads menu nav share sharing sidebar social".split())
# Headings that start a section of reader comments or related-article links.
BOILERPLATE_HEADINGS = frozenset(
    "comment, comments, reader comments, replies, leave a comment, leave a reply, comentarios,"
    " commentaires, kommentare, related articles, related posts, related stories".split(
        ", "
    )
)
# Tags and words that mark an element as main content.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Fraction of a paragraph's score added to each ancestor, starting with its container.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MAX_PROSE_LINK_DENSITY = 0.25
MIN_MENU_LINK_DENSITY = 0.75
MIN_LAYOUT_CHARS = 200

_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Names such as has-sidebar, tag-social and comments-open describe context, topic or state.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_][\w-]+|comments[-_](?:open|closed))",
    re.IGNORECASE,
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Elements used for text structure rather than page layout.
_TEXT_TAGS = PARAGRAPH_TAGS | set(
    "blockquote dl figure hgroup ol table tbody thead tr ul".split()
)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce an empty string.
    Pages are parsed in full regardless of length or depth. Existing ``text`` and ``n_chars``
    columns are overwritten. Rows are processed independently, regardless of id, with no shuffle.
    """

    @F.arrow_udf("STRING")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py() or "") for page in pages), pa.string()
        )

    extracted = pages.withColumn("text", extract("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str) -> str:
    page = _ScoredPage(html.removeprefix("\ufeff"))
    if not page.paragraphs:
        return ""
    selected = page.with_siblings(page.best_container())
    keep_mask: list[bool] = []
    for index, element in enumerate(page.elements):
        in_selection = (
            index > 0 and keep_mask[element.parent] and not page.is_menu(index)
        )
        keep_mask.append(in_selection or index in selected)
    return "\n".join(text for index, text in page.paragraphs if keep_mask[index])


class _ScoredPage:
    """A parsed page with its non-boilerplate paragraphs and their container scores."""

    def __init__(self, html: str):
        self.elements, self.blocks = parse_html(html)
        self.names = [
            _extract_attribute_words(element, self.elements[element.block])
            for element in self.elements
        ]
        self.chars, self.link_chars = [0] * len(self.elements), [0] * len(self.elements)
        self.paragraphs: list[tuple[int, str]] = []
        is_boilerplate = self._furniture()
        for block in self.blocks:
            runs = [
                (self.elements[i], run) for i, run in block if not is_boilerplate[i]
            ]
            if text := " ".join("".join(run for _, run in runs).split()):
                index = runs[0][0].block
                self.paragraphs.append((index, text))
                self.chars[index] += len(text)
                n_link_chars = sum(
                    len(run.strip()) for element, run in runs if element.in_link
                )
                self.link_chars[index] += min(n_link_chars, len(text))
        self.chars, self.link_chars = self._totals(self.chars), self._totals(
            self.link_chars
        )
        self.scores = self._scores()

    def _totals(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each element and its descendants."""
        totals = values.copy()
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def _furniture(self) -> list[bool]:
        """Return a mask of the elements that are boilerplate or nested inside boilerplate.

        Wrappers around the main content are exempt regardless of their names, as are a form that
        wraps the whole page and the heading in an article's own header.
        """
        in_content = [False]
        wraps_content = [False] * len(self.elements)
        has_title = [False] * len(self.elements)
        for element in self.elements[1:]:
            in_content.append(element.tag in CONTENT_TAGS or in_content[element.parent])
        for index in range(len(self.elements) - 1, 0, -1):
            element = self.elements[index]
            is_main_content = (
                element.tag == "main" or element.tag == "h1" and in_content[index]
            )
            wraps_content[index] |= (
                is_main_content or element.tag == "form" and has_title[index]
            )
            has_title[element.parent] |= has_title[index] or element.tag in (
                "h1",
                "article",
            )
            wraps_content[element.parent] |= wraps_content[index]

        flagged_by_heading = {
            i for i in self._opened_by_furniture_heading() if not in_content[i]
        }
        is_boilerplate = [False]
        in_content_header = [False]
        for index, element in enumerate(self.elements[1:], 1):
            is_marked = self._is_marked(index, index in flagged_by_heading)
            is_header = element.tag == "header" or "header" in self.names[index]
            is_content_header = is_header and in_content[element.parent]
            is_excluded = (
                is_marked and not is_content_header and not wraps_content[index]
            )
            is_boilerplate.append(is_excluded or is_boilerplate[element.parent])
            in_header_subtree = is_content_header or in_content_header[element.parent]
            in_content_header.append(
                in_header_subtree and element.tag not in HEADING_TAGS
            )
        return [any(flags) for flags in zip(is_boilerplate, in_content_header)]

    def _opened_by_furniture_heading(self) -> set[int]:
        """Find elements whose first child matches ``BOILERPLATE_HEADINGS``, ignoring numbers."""
        sections = set()
        for block in self.blocks:
            index = self.elements[block[0][0]].block
            heading = self.elements[index]
            if heading.tag in HEADING_TAGS and index == heading.parent + 1:
                words = _WORD.findall("".join(run for _, run in block).lower())
                if " ".join(words) in BOILERPLATE_HEADINGS:
                    sections.add(heading.parent)
        return sections

    def _is_marked(self, index: int, has_boilerplate_heading: bool) -> bool:
        """Return whether an element is hidden or marked as boilerplate by tag, heading or name.

        ``LAYOUT_WORDS`` are ignored if the element contains an ``h1`` and most of the page's prose.
        """
        element = self.elements[index]
        if element.tag in ("html", "body"):
            return False
        if (
            element.tag in BOILERPLATE_TAGS
            or element.attributes
            and _is_hidden(element.attributes)
        ):
            return True
        if not (matched_words := self.names[index] & BOILERPLATE_WORDS):
            return has_boilerplate_heading and not self._n_main_titles[index]
        if matched_words <= LAYOUT_WORDS and self._n_main_titles[index]:
            return self._prose_chars[index] < max(
                MIN_LAYOUT_CHARS, self._prose_chars[0] / 2
            )
        return True

    @cached_property
    def _n_main_titles(self) -> list[int]:
        return self._totals([int(element.tag == "h1") for element in self.elements])

    @cached_property
    def _prose_chars(self) -> list[int]:
        """The length of each element's non-link text, including boilerplate."""
        chars = [0] * len(self.elements)
        for block in self.blocks:
            for index, run in block:
                chars[index] += 0 if self.elements[index].in_link else len(run.strip())
        return self._totals(chars)

    def _scores(self) -> dict[int, float]:
        scores: dict[int, float] = defaultdict(float)
        for index, text in self.paragraphs:
            score = 1 + text.count(",") + text.count("，") + min(len(text) // 100, 3)
            score *= 1 - self.link_density(index)
            if self.elements[index].tag in PARAGRAPH_TAGS:
                index = self.elements[index].parent
            for weight in ANCESTOR_WEIGHTS:
                scores[index] += score * weight
                if not index:
                    break
                index = self.elements[index].parent
        for index in scores:
            if (
                self.elements[index].tag in CONTENT_TAGS
                or self.names[index] & CONTENT_WORDS
            ):
                scores[index] += CONTENT_BONUS
        return {i: total * (1 - self.link_density(i)) for i, total in scores.items()}

    def link_density(self, index: int) -> float:
        return self.link_chars[index] / max(self.chars[index], 1)

    def is_menu(self, index: int) -> bool:
        is_container = self.elements[index].tag not in PARAGRAPH_TAGS
        return is_container and self.link_density(index) > MIN_MENU_LINK_DENSITY

    def best_container(self) -> int:
        """Return the index of the highest-scoring container, or of its enclosing article.

        Ties are broken by document order. If there is no enclosing article, walk up past lists,
        tables and quotations, and into any wrappers that contain no other text.
        """
        best = index = max(sorted(self.scores), key=self.scores.get)
        while index and self.elements[index].tag != "article":
            index = self.elements[index].parent
        if index:
            return index
        while best and self.elements[best].tag != "main":
            tag = self.elements[best].tag
            parent = self.elements[best].parent
            if self.chars[parent] > self.chars[best] and (
                tag == "td" or tag not in _TEXT_TAGS
            ):
                break
            best = parent
        return best

    def with_siblings(self, best: int) -> set[int]:
        """Select the container and siblings with high scores, matching markup, prose or titles."""
        container = self.elements[best]
        titles = self._titles()
        best_score = max(self.scores.values())
        selected = {best}
        for index, sibling in enumerate(self.elements[1:], 1):
            if not best or sibling.parent != container.parent or not self.chars[index]:
                continue
            score = self.scores.get(index, 0)
            has_high_score = score >= max(
                MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * best_score
            )
            has_same_markup = (
                sibling.tag == container.tag and self.names[index] == self.names[best]
            )
            is_continuation = has_same_markup and (
                self.names[best] or sibling.tag == "section"
            )
            is_prose = self.link_density(index) <= MAX_PROSE_LINK_DENSITY
            if container.tag in CONTENT_TAGS:
                should_include = has_high_score and has_same_markup
            else:
                is_text_element = sibling.tag in _TEXT_TAGS or index in titles
                should_include = (
                    has_high_score or is_prose and (is_continuation or is_text_element)
                )
            if should_include:
                selected.add(index)
        return selected

    def _titles(self) -> set[int]:
        """Return the indices of headings and of wrappers that contain only a heading."""
        titles = set()
        for index in range(len(self.elements) - 1, 0, -1):
            element = self.elements[index]
            if element.tag in HEADING_TAGS:
                titles.add(index)
            if index in titles and self.chars[element.parent] == self.chars[index]:
                titles.add(element.parent)
        return titles


def _extract_attribute_words(element: Element, block: Element) -> set[str]:
    """Return the words in an element's class, id and role attributes.

    Heading ids are ignored because they repeat the heading text. Attributes in code blocks are
    ignored because they are used for syntax highlighting.
    """
    if not element.attributes or block.tag == "pre":
        return set()
    ignored_key = "id" if block.tag in HEADING_TAGS else None
    values = (
        value
        for key, value in _NAME_ATTRIBUTES.findall(element.attributes)
        if key.lower() != ignored_key
    )
    return {
        word.lower()
        for word in _WORD.findall(_DESCRIPTIVE_NAME.sub("", " ".join(values)))
    }


def _is_hidden(attributes: str) -> bool:
    keys = _QUOTED.sub("", attributes).replace("=", " ").lower().split()
    return "hidden" in keys or bool(_HIDDEN_STYLE.search(attributes))
