"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest

from layerlake.llm import queries
from layerlake.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.support import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tests.support import values

STORY = [
    f"Paragraph {number} tells, at some length, how the harvest went. " * 3 + "It ends."
    for number in range(4)
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12)) + "</ul>"
)
COMMENT_TEXT = "I read this twice, and I still disagree. Who checks these things?"

LAYOUTS = {
    "semantic": f"<header>Site{LINKS}</header><article><h1>Title</h1>{PARAGRAPHS}</article><footer>{COMMENT_TEXT}</footer>",
    "named boxes": f'<div id="topMenu">{LINKS}</div><div class="cookie-bar">{COMMENT_TEXT}</div><div class="post">'
    f'<h1>Title</h1>{PARAGRAPHS}</div><div class="comments">{f"<p>{COMMENT_TEXT * 9}</p>" * 9}</div>',
    "meaningless names": f'<div class="x1">{LINKS}</div><div class="q"><h1>Title</h1><div class="r">{PARAGRAPHS}</div>'
    f'</div><div class="z">{f"<div class=y><p>{COMMENT_TEXT}</p></div>" * 6}</div>',
    "no names": f"<div>{LINKS}</div><div><h2>Title</h2>{PARAGRAPHS}</div><div><p>{COMMENT_TEXT}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td><h2>Title</h2>{PARAGRAPHS}<td><p>{COMMENT_TEXT}</table>",
    "in a form": f'<form><div class="with-sidebar"><main><h1>Title</h1>{PARAGRAPHS}</main>{COMMENT_TEXT}</div></form>',
    "misnamed wrapper": f'<div class="has-sidebar"><div><h2>Title</h2>{PARAGRAPHS}</div><aside>{COMMENT_TEXT}</aside></div>',
    "unnamed furniture": f'<div class="w"><h1>Title</h1>{PARAGRAPHS}<div class="k">{COMMENT_TEXT}</div><div class="z">'
    f'{f"<div class=y><b>Kim</b><p>{COMMENT_TEXT * 2}</p></div>" * 8}</div></div>',
    "furniture inside": f'<article><header><h1>Title</h1></header><div class="ad">{COMMENT_TEXT}</div><div>{PARAGRAPHS}'
    f'</div>{LINKS}<p hidden>{COMMENT_TEXT}</p><section id="comments"><article>{COMMENT_TEXT}</article></section></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
    ) == "\n".join(["Title", *STORY])


def test_keeps_article_body_shorter_than_headline():
    page = f'<div class="c1"><div class="c2"><h1>{COMMENT_TEXT}</h1></div><div class="c3"><p>Brief news.</p></div></div>'
    assert extract_page_text(page) == f"{COMMENT_TEXT}\nBrief news."


def test_keeps_short_blocks_within_article():
    short_blocks = "<h2>Next</h2><ul><li>hops<li>malt</ul><blockquote><p>Quote</p></blockquote><table><tr><td>7</table>"
    result = extract_page_text(f"<body><article>{PARAGRAPHS}{short_blocks}</article>")
    assert result.split("\n") == [*STORY, "Next", "hops", "malt", "Quote", "7"]


def test_handles_markup_entities_and_whitespace():
    page = (
        '<p>A <b>bo</b>ld\n\t&amp;lt; <a href="x>y">link</a>&nbsp;&#233; 1 < 2<!-- <p>no</p> --><svg><text>no</text>'
        '</svg><script>s="</p><p>no"</script><span style="display: none">no</span>.<br>Next</p>'
    )
    assert extract_page_text(page) == "A bold &lt; link é 1 < 2.\nNext"


@pytest.mark.parametrize(
    "broken",
    ["<a " * 50_000, "<!--" * 50_000, "<![x", "<script>" * 50_000, "</b></i>" * 50_000],
)
def test_parses_malformed_html_in_linear_time(broken):
    assert extract_page_text(f"<p>Text.</p>{broken}") == "Text."


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + "Deep.") == "Deep."
    assert extract_page_text("<p>Again." * 30_000) == "\n".join(["Again."] * 30_000)
    assert extract_page_text("&#" + "9" * 5000 + ";") == "�"


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "old"),
        (None, "<p>Ä 𝄞</p>", None),
        (None, "<p>Ä 𝄞</p>", None),
        (3, f"<nav>{LINKS}</nav>", ""),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, html string, text string")
    )
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
    assert values(result, "page_id", "text", "n_chars") == [
        (None, "Ä 𝄞", 3),
        (None, "Ä 𝄞", 3),
        (1, "", 0),
        (3, "", 0),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    sample_dir = data_dir / "sf0.1"
    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    }
    assert (
        dict(values(queries.page_main_text(spark, str(sample_dir)), "page_id", "text"))
        == expected
    )
