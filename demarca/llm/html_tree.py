"""Lenient parsing of possibly malformed HTML into an element tree and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd td th caption figcaption address summary".split()
)

# Elements that start and end a block of text.
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote body br center details dialog div dl fieldset figure footer form"
    " header hgroup hr html main menu nav ol section table tbody tfoot thead tr ul".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline elements that only affect text formatting.
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``block`` (nearest block ancestor or self) are indices."""

    tag: str
    attributes: str
    parent: int
    block: int
    in_link: bool


def parse_html(html: str) -> tuple[list[Element], list[list[tuple[int, str]]]]:
    """Parse HTML into a list of elements and a list of text blocks.

    Elements are in document order after a synthetic root. Each block is a list of (element index,
    decoded text) runs. Comments, scripts, styles and the title are skipped. Missing end tags are
    inferred and unmatched ones ignored. Runtime is linear in page length at any nesting depth.
    """
    elements = [Element("", "", 0, 0, False)]
    blocks: list[list[tuple[int, str]]] = [[]]
    stack, open_by_tag = [0], defaultdict(list)

    def close_element(index: int) -> None:
        while stack[-1] >= index:
            open_by_tag[elements[stack.pop()].tag].pop()

    def add_text(text: str) -> None:
        if text and (blocks[-1] or not text.isspace()):
            blocks[-1].append((stack[-1], unescape(text)))

    offset = 0
    for markup in _MARKUP.finditer(html):
        add_text(html[offset : markup.start()])
        offset = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        attributes = markup["attributes"]
        is_block = tag in _BLOCK_TAGS
        open_indices = open_by_tag[tag]
        if is_block and blocks[-1]:
            blocks.append([])
        if markup["end"] or tag == "a":
            # Closing a formatting element must not close a paragraph that was opened inside it.
            if open_indices and (
                tag not in _FORMATTING_TAGS
                or open_indices[-1] > elements[stack[-1]].block
            ):
                close_element(open_indices[-1])
        if markup["end"]:
            continue
        while tag in _IMPLICITLY_CLOSED_BY.get(
            elements[elements[stack[-1]].block].tag, ()
        ):
            close_element(elements[stack[-1]].block)
        if tag not in _VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            parent, index = elements[stack[-1]], len(elements)
            block = index if is_block else parent.block
            in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
            elements.append(Element(tag, attributes, stack[-1], block, in_link))
            stack.append(index)
            open_indices.append(index)
    add_text(html[offset:])
    return elements, [block for block in blocks if block]
