"""Tests for line-block main text extraction, with and without semantic HTML tags. All pages are synthetic."""

import html
import re

import pytest

from remitlens.llm import queries
from remitlens.llm.main_text import LineBlockConfig, extract_main_text
from remitlens.llm.markup import Line
from tests.compare import by_key, records
from tests.llm.corpus import random_text, sample_rows, table, with_conflicting_columns

extract = LineBlockConfig().extract
FIRST = random_text(1, 60)
SECOND = random_text(2, 50)
OTHER = random_text(3, 90)
MALFORMED_HTML = [
    "<",
    "<a ",
    '<a b="',
    "<!--",
    "<div>",
    "</b>",
    "<script ",
    "<p><b>",
    "<a b=' ='>",
    "&",
]


def extract_article_text(page: str) -> str:
    """Return the text of a sample page's article element, one block per line."""
    blocks = re.split(
        "</?(?:p|h1|br)>", page.partition("<article>")[2].partition("</article>")[0]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_locates_main_text_between_density_rise_and_drop():
    weights = [20, 0, 0, 0, 5, 300, 0, 2, 200, 4, 0, 0, 0, 60, 0]
    lines = [Line("x" * weight, weight) for weight in weights]
    assert LineBlockConfig().distribution(lines) == [
        20,
        20,
        20,
        0,
        5,
        305,
        305,
        302,
        202,
        206,
        204,
        4,
        0,
        60,
        60,
    ]
    assert LineBlockConfig().locate(lines) == slice(4, 10)


def test_uses_text_density_for_pages_without_semantic_tags():
    menu = "".join(f"<li><a href='/{n}'>{random_text(n, 6)}</a>" for n in range(30))
    page = f"""<div><ul>{menu}</ul></div><div>Buy now, pay later</div>
        <div><div><h1><a href="/">Title</a></h1></div><div><p>{FIRST}<p>Yes.</div><div><div>{SECOND}</div></div></div>
        <div><p>All rights reserved.</p></div>"""
    assert extract(page) == f"Title\n{FIRST}\nYes.\n{SECOND}"


def test_removes_boilerplate_even_when_longer_than_article():
    page = f"""<head><title>{OTHER}</title><STYLE>p>a{{}}</STYLE><script>let s = "</p><p>{OTHER}";</script></head>
        <body class="with-sidebar"><header><h1>Site</h1></header><div id="cookieNotice"><p>{OTHER}</div>
        <main><article><header><h1>Title</h1></header><p>Short.<div class="ad-slot"><div>{OTHER}</div></div>
        <!-- <p>{OTHER}</p> --><p hidden>{OTHER}</p><ul><li>One<li><a href=x>Two</a></ul>
        <form><p>{OTHER}<input></form></article><section class="comments"><article><p>{OTHER}</article></section>
        </main><aside>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert extract(page) == "Title\nShort.\nOne\nTwo"


@pytest.mark.parametrize("box", ["article", "div"])
def test_excludes_long_unmarked_comment_outside_article_container(box):
    page = f"<{box}><h1>Title</h1><p>{FIRST}<div><p>{SECOND}</div></{box}><div><h3>Replies</h3><p>{OTHER}</div>"
    assert extract(page) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600; &#0000000233;\n\t c</p>", "a &lt; b 😀 é c"),
        (
            '<p title="a > b">un<b>bro</b>ken <i>1 < 2</i><br>next',
            "unbroken 1 < 2\nnext",
        ),
        ("no markup at all", "no markup at all"),
        ("</div></p><p>stray ends</span></p><script>never closed", "stray ends"),
        ("<nav><a>Home</a></nav><article></article><footer>End</footer>", ""),
        (
            "<form><div><h1>Title</h1><p>A page within a form.</p></div></form>",
            "Title\nA page within a form.",
        ),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
    ],
    ids=range(7),
)
def test_handles_html_entities_whitespace_and_malformed_markup(page, text):
    assert extract(page) == text


@pytest.mark.parametrize("unit", MALFORMED_HTML)
def test_parses_malformed_markup_in_linear_time(unit):
    assert extract("<article><p>kept</p>" + unit * 50_000).startswith("kept")


def test_query_extracts_sample_articles_exactly(spark, sample_dir):
    pages = sample_rows(sample_dir, "pages")
    rows = by_key(queries.page_texts(spark, sample_dir), "page_id")
    assert {page_id: row["text"] for page_id, row in rows.items()} == {
        p["page_id"]: extract_article_text(p["html"]) for p in pages
    }
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())


def test_extracts_nearly_all_sample_articles_without_semantic_tags(sample_dir):
    pages = [row["html"] for row in sample_rows(sample_dir, "pages")]
    div_pages = (
        re.sub("<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    assert sum(
        extract(div_page) == extract_article_text(page)
        for div_page, page in zip(div_pages, pages)
    ) > 0.97 * len(pages)


def test_handles_null_duplicate_and_very_long_pages(spark):
    long_page = f"<p>{FIRST}</p>" * 10_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>twice</p>"),
        (3, "<p>twice</p>"),
        (None, long_page),
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text"
    )
    texts = sorted(row["text"] for row in records(extract_main_text(pages)))
    assert texts == sorted(["", "", "twice", "twice", "\n".join([FIRST] * 10_000)])
    assert extract_main_text(pages.limit(0)).isEmpty()
