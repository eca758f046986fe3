"""Tests for main text extraction. All HTML pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql.functions import lit

from nephra.llm import queries
from nephra.llm.main_text import extract_main_text, main_text
from tests.llm.support import make_dataframe, stored, write_corpus

FIRST_PARAGRAPH = "The river rose overnight, the bridge closed, and the town, as ever, waited for the water to fall again."
SECOND_PARAGRAPH = "By noon, the ferry ran again, and the market, somewhat muddy, opened on the square."
LINKS = "".join(
    f"<p><a href='/{n}'>Another long headline, with commas, to click, number {n}</a></p>"
    for n in range(9)
)


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = {}
    for page in stored(data_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:] for row in queries.page_texts(spark, data_dir).collect()
    } == expected


def test_removes_boilerplate_longer_than_article():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body class="sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice"><p>{SECOND_PARAGRAPH * 3}</p></div><nav>{LINKS}</nav>
        <div class="page has-sidebar"><article><header><h1>Flood</h1><p>By someone</p></header>
        <p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy, buy, buy</div><script>a = "</p><p>no"</script><!-- <p>no</p> -->
        <ul><li>One<li>Two &amp; <a href="/x">three</a> more</ul><p hidden>no</p><form><label>Mail</label></form>
        <section class="comments"><article><p>{SECOND_PARAGRAPH * 9}</p></article></section></article>
        <aside><p>{SECOND_PARAGRAPH * 5}</p></aside></div><footer>{SECOND_PARAGRAPH}</footer>"""
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\nOne\nTwo & three more"


@pytest.mark.parametrize(
    "layout",
    [
        "<main class='sidebar-right'>{story}</main>{teaser}",
        "<div class='content-sidebar-wrap'><article>{story}</article>{teaser}</div>",
        "<article class='post comments-open'>{story}</article>{teaser}",
        "<div class='page nav-closed'><div class='menu'>Home</div><div>{story}</div>{teaser}</div>",
        "<aside>{teaser}</aside><div>{story}</div>",
    ],
)
def test_layout_classes_do_not_mark_article_as_boilerplate(layout):
    story = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p>"
    teaser = f"<div class='related'><article><h1>Other</h1><p>{SECOND_PARAGRAPH * 9}</p></article></div>"
    assert main_text(layout.format(story=story, teaser=teaser)).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]


def test_content_scoring_finds_article_and_siblings_without_semantic_tags():
    page = (
        f"<div>{LINKS}</div><h2>Flood</h2><div><p>{FIRST_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div>"
        f"<div><p>{SECOND_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>Short blurb</div>"
    )
    assert main_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&nbsp;\n b&#x1F600;&eacute;<b>c</b>d &lt;p&gt; 1 < 2</p>",
            "a b😀écd <p> 1 < 2",
        ),
        ("<DIV>one<br>two<P title='a>b'>three</DIV>", "one\ntwo\nthree"),
        ("<article><p><b>one<p>two</b> more</p></article>", "one\ntwo more"),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc"),
        ("<div><div><p>left</p></div></div><div><div><p>also</p></div></div>", "left"),
        ("plain text", "plain text"),
        ("<p>cut <a href='x", "cut"),
        ("<p>a<script>never closed", "a"),
        ("<nav>Home</nav><div class='ad'>Buy</div>", ""),
        (LINKS, ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


def test_parses_large_and_deeply_nested_pages_without_truncation():
    assert main_text("<div>" * 30_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<p><i>{FIRST_PARAGRAPH}" * 20_000).count("\n") == 19_999
    assert main_text("<p>&#" + "9" * 5000 + ";" + "<a b='" * 50_000) == "�"


def test_handles_nulls_duplicates_column_collisions_and_empty_tables(spark, tmp_path):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "<p>a</p>"),
        (3, "u", "<p>a</p>"),
    ]
    pages_df = make_dataframe(spark, "pages", rows).withColumn("text", lit(5))
    assert sorted(row.text for row in extract_main_text(pages_df).collect()) == [
        "",
        "",
        "a",
        "a",
    ]
    assert queries.page_texts(spark, write_corpus(tmp_path)).collect() == []
