"""Tests for HTML main text extraction. All pages in this file are synthetic."""

import html
import re

import pytest

from demarca.llm.html_extraction import extract_main_text, with_main_text
from demarca.llm.queries import page_texts
from tests.llm.corpus import VERY_LONG_TEXT, read_table_rows
from tests.support import collect_sorted_tuples

FIRST_PARAGRAPH = (
    "The river rose overnight, the bridge was closed, and the town, as so often, waited. "
    * 2
)
SECOND_PARAGRAPH = (
    "By noon the water fell again, slowly at first, and the ferry went back to work."
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"{FIRST_PARAGRAPH.strip()}\nShort.\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>I saw it, too, and I must say, honestly, that it was, well, quite a sight.</p>"
    * 9
)
LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Another story, number {n}, to read</a>" for n in range(30)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article>{BODY_HTML}</article><footer>{COMMENTS_HTML}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{BODY_HTML}</div><div>All rights reserved.</div>",
        f"<div class=x1>{BODY_HTML}</div><section id='comments'><article>{COMMENTS_HTML}</article></section>",
        f"<article>{BODY_HTML}<div class='userComments'>{COMMENTS_HTML}</div><ul>{LINKS_HTML}</ul></article>",
        f"<div class='page has-sidebar'><div>{BODY_HTML}</div><div class=sidebar>{COMMENTS_HTML}</div></div>",
        f"<form><main>{BODY_HTML}<form><label>Mail<input><button>Send</button></form></main></form>",
        f"<div role=dialog>{COMMENTS_HTML}</div><p hidden>No</p><p style='display: none'>No</p>{BODY_HTML}",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<td><div class=ad>{COMMENTS_HTML}</div></table>",
        f"<script>a = '</p><p>x, y'</script><!-- <p>old</p> --><style>p {{}}</style>{BODY_HTML}<p cl",
        f"<div><div class=part><p>{FIRST_PARAGRAPH}<p>Short.</div><div class=part><p>{SECOND_PARAGRAPH}</div></div>",
        f"<DIV title='a > b'>{FIRST_PARAGRAPH}<br><br>Short.<BR>{SECOND_PARAGRAPH}</DIV>",
        f"<article><div><p><b>{FIRST_PARAGRAPH}</div><div><p>Sho</b>rt.</div><div>{SECOND_PARAGRAPH}</div></article>",
    ],
)
def test_extracts_complete_article(page):
    assert extract_main_text(page) == EXPECTED_TEXT


def test_keeps_article_headings_lists_quotes_and_links():
    page = (
        "<article><header><h1>Flood</h1><p>By a reporter</p></header><h2>At night</h2>"
        "<ul><li>One<li>Two</ul><blockquote>Wet.</blockquote><p><a href=x>The map</a></p>"
        f"<aside>{COMMENTS_HTML}</aside>{BODY_HTML}</article>"
    )
    assert (
        extract_main_text(page)
        == f"Flood\nAt night\nOne\nTwo\nWet.\nThe map\n{EXPECTED_TEXT}"
    )


def test_keeps_sibling_title_when_page_is_wrapped_in_form():
    page = f"<form><ul>{LINKS_HTML}</ul><div><div><h1>Flood</h1></div><div>{BODY_HTML}</div></div></form>"
    assert extract_main_text(page) == f"Flood\n{EXPECTED_TEXT}"


@pytest.mark.parametrize(
    "name", ["layout sidebar-left", "ad-margins", "post comments-open"]
)
def test_keeps_content_wrapper_with_layout_class_name(name):
    article = (
        f"<div><h1>Flood</h1>{BODY_HTML}</div><div class=sidebar>{COMMENTS_HTML}</div>"
    )
    assert (
        extract_main_text(f"<div class='{name}'>{article}</div>")
        == f"Flood\n{EXPECTED_TEXT}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<div class=sidebar><h1>Site</h1><p>News, views, and more.</p></div>",
        f"<div class=consent><h1>Privacy</h1>{COMMENTS_HTML}</div>",
        f"<div class=sidebar hidden><h1>Site</h1>{COMMENTS_HTML}</div>",
    ],
)
def test_removes_boilerplate_containing_title(furniture):
    assert extract_main_text(f"{furniture}<div>{BODY_HTML}</div>") == EXPECTED_TEXT


@pytest.mark.parametrize(
    "title", ["9 Comments", "Kommentare (9)", "<b>Related</b> stories:"]
)
def test_detects_boilerplate_section_by_heading(title):
    assert (
        extract_main_text(
            f"<div>{BODY_HTML}</div><div><h3>{title}</h3>{COMMENTS_HTML}</div>"
        )
        == EXPECTED_TEXT
    )


def test_article_sections_and_code_are_not_treated_as_boilerplate():
    page = (
        f"<article>{BODY_HTML}<section><h2 id='comments'>Comments</h2>"
        "<pre><code>x = 1 <span class='token comment'># one</span></code></pre></section></article>"
    )
    assert extract_main_text(page) == f"{EXPECTED_TEXT}\nComments\nx = 1 # one"


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> a &amp;amp; b\n\t&lt;i&gt; &#233;&#xE9;&copy; 1 < 2 <i>x</i><b>y</b> <u>z</u></p>"
    assert extract_main_text(page) == "a &amp; b <i> éé© 1 < 2 xy z"


def test_ranks_containers_by_comma_count_and_link_density():
    plain = "word " * 20
    linked = "<a href=x>one, two, three, four, five, six, seven</a> and"
    page = f"<div><p>{plain}</p></div><div><p>a, b, c, d</p></div><div><p>{linked}</p></div>"
    assert extract_main_text(page) == "a, b, c, d"


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, sample_dir)) == sorted(expected)


def test_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav><div class=ad>Buy</div><article></article>", ""),
        *[("just 😀 text", "just 😀 text")] * 2,
        (f"<p>{VERY_LONG_TEXT}", VERY_LONG_TEXT),
        ("<div><b>" * 30_000 + "deep" + "</i>" * 30_000, "deep"),
        ("<p>cut" + "<a href='" * 30_001, "cut"),
    ]
    rows = [(None, page, expected, "clash", -1) for page, expected in cases]
    schema = "page_id BIGINT, html STRING, expected STRING, text STRING, n_chars INT"
    result_df = with_main_text(spark.createDataFrame(rows, schema))
    assert result_df.filter(
        "text = expected AND n_chars = length(expected)"
    ).count() == len(cases)


def test_empty_input(spark):
    assert with_main_text(spark.createDataFrame([], "html STRING")).isEmpty()
