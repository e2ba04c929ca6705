"""Test main-text extraction on synthetic HTML pages."""

import re
from html import unescape
from random import Random

import pytest

from muster.llm import jobs
from muster.llm.extraction import extract_main_text
from tests.support import make_dataframe, read_table, rows

FIRST_PARAGRAPH = (
    "The first paragraph tells a story that goes on for a good while before it ends. "
    * 3
)
LAST_PARAGRAPH = (
    "The last paragraph brings that story to a close and has as much to say. " * 3
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p><p>Oh.</p><p>Yes.</p><p>No.</p><p>So.</p><p>{LAST_PARAGRAPH}</p>"
EXPECTED_TEXT = (
    f"Title\n{FIRST_PARAGRAPH.strip()}\nOh.\nYes.\nNo.\nSo.\n{LAST_PARAGRAPH.strip()}"
)
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 5 + "</ul>"
BOILERPLATE_TEXT = "Words that are no part of the article. " * 4

EXTRACTION_CASES = {
    "semantic furniture": (
        f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><article>{BODY_HTML}</article>"
        f"<aside><p>{BOILERPLATE_TEXT * 9}</p></aside><form><p>{BOILERPLATE_TEXT}</p></form><footer>{BOILERPLATE_TEXT}</footer>",
        EXPECTED_TEXT,
    ),
    "named furniture": (
        f"<div id='cookieNotice'>{BOILERPLATE_TEXT}</div><div class='post'>{BODY_HTML}</div>"
        f"<div class='reader-comments'><p>{BOILERPLATE_TEXT * 9}</p></div><div role=navigation>{BOILERPLATE_TEXT}</div>",
        EXPECTED_TEXT,
    ),
    "unnamed furniture": (
        f"<div>{LINKS}</div><div>{BOILERPLATE_TEXT}</div><div>{BODY_HTML}</div><div><p>{BOILERPLATE_TEXT}</p></div>",
        EXPECTED_TEXT,
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}</td><td>{BODY_HTML}</td><td>{LINKS}</td></table>",
        EXPECTED_TEXT,
    ),
    "advert and link list inside": (
        f"<div>{BODY_HTML}<div class='ad'>{BOILERPLATE_TEXT}</div>{LINKS}<p>End.</p></div>",
        f"{EXPECTED_TEXT}\nEnd.",
    ),
    "second long stretch": (
        f"<div class='a'>{BODY_HTML}</div><div>Hm.</div><div class='b'><p>{FIRST_PARAGRAPH}{LAST_PARAGRAPH}</p></div>",
        f"{EXPECTED_TEXT}\n{FIRST_PARAGRAPH}{LAST_PARAGRAPH.strip()}",
    ),
    "wrappers that look like furniture": (
        f"<body class='menu-open'><form><div class='sidebar-layout'>{BODY_HTML}</div></form></body>",
        EXPECTED_TEXT,
    ),
    "classes about the surroundings": (
        "<article class='has-comments tag-social'><p>One <button>Share<p>Two</article>",
        "One\nTwo",
    ),
    "headline outside the article": (
        f"<main><h1>Title</h1><article><p>{FIRST_PARAGRAPH}</p></article></main>",
        f"Title\n{FIRST_PARAGRAPH.strip()}",
    ),
    "own header, nested comment": (
        f"<article><header><h1><a href='/'>Title</a></h1></header><p>Short.</p>"
        f"<article><p>{BOILERPLATE_TEXT}</p></article></article><article><p>{BOILERPLATE_TEXT}</p></article>",
        "Title\nShort.",
    ),
    "scripts, styles and comments": (
        "<title>T</title><style>p{}</style><p>a<script>s='</p><p>x'</script>b<!-- <p>c --></p>"
        "<p hidden>d</p><p style='display: none'>e</p>",
        "ab",
    ),
    "inline markup and references": (
        "<p title='a > b'>One <b>bo</b>ld\n\t <a href=x>link</a> &amp;&#233;&#x1F600; &lt;p&gt;"
        " <button>Share</button> 1 < 2</p>",
        "One bold link &é\U0001f600 <p> 1 < 2",
    ),
    "unclosed tags": (
        "<ARTICLE><P class=ad>x<P><b>One<br><p>Two<li>Three<li>Four <i",
        "One\nTwo\nThree\nFour",
    ),
    "endless reference": (f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;</p>", "a�bA"),
    "deep nesting": ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    "very long": ("<p>word</p>" * 30_000, "\n".join(["word"] * 30_000)),
    "plain text": ("just  text", "just text"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = [(name, html, "clash") for name, (html, _) in EXTRACTION_CASES.items()]
    result = extract_main_text(
        make_dataframe(spark, "name string, html string, text string", pages)
    )
    return {
        name: values for name, *values in rows(result.select("name", "text", "n_chars"))
    }


@pytest.mark.parametrize("name", EXTRACTION_CASES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name] == [
        EXTRACTION_CASES[name][1],
        len(EXTRACTION_CASES[name][1]),
    ]


def test_page_texts_job_extracts_article_blocks(spark, sample_source):
    expected = []
    for page_id, url, html in read_table(sample_source, "pages"):
        blocks = re.split(
            "</?(?:h1|p|b|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(rows(jobs.page_texts(spark, sample_source))) == sorted(expected)


def test_preserves_row_count_for_malformed_duplicate_and_empty_input(spark):
    rng = Random(0)
    fragments = "< > </ <p> </p> <a href=' <h1> <main> <nav> <article> </article> <svg/> <!-- & &#1; x"
    pages = [
        ("".join(rng.choices([" ", *fragments.split()], k=30)),) for _ in range(1000)
    ] * 2
    malformed_df = make_dataframe(spark, "html string", pages)
    assert extract_main_text(malformed_df).filter("text IS NOT NULL").count() == len(
        pages
    )
    assert rows(extract_main_text(malformed_df.limit(0))) == []
