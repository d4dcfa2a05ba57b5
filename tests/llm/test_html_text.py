"""Main text of small pages written for the tests."""

import pytest

from storepulse.llm.html_text import extract_main_text, main_text

PARAGRAPH = "A sentence of the article that is long enough to count, with a comma."


def section(n):
    return f"<section><h2>S</h2>{f'<p>{PARAGRAPH}</p>' * n}</section>"


def test_all_sections_are_kept_and_lists_of_links_left():
    text = " ".join(f"S {' '.join([PARAGRAPH] * n)}" for n in (10, 9, 1))
    links = f"<div>{'<a href=/>Some page</a> ' * 15}</div>"
    assert main_text(f"<body>{section(10)}{section(9)}{section(1)}</body>") == text
    assert main_text(f"{links}<div>{section(10)}{section(9)}{section(1)}</div><div>Some Company 2020</div>") == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<script>var a='<p>x</p>';</script>", ""),
        (f"<nav><a href=/>Home</a></nav><article><h1>T</h1><p>{PARAGRAPH}<p>b<b>o</b>ld<br>line</article><footer>f</footer>",
         f"T {PARAGRAPH} bold line"),
        (f"<body><ul class='main-menu'><li><a>x</a></ul><h1>T</h1><div id=text><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>"
         "<div class='comments'><p>Nice article, thank you all.</p></div></body>", f"T {PARAGRAPH} {PARAGRAPH}"),
        (f"<header>Site</header><main><header><h1>T</h1></header><p>{PARAGRAPH}</p><aside>more</aside><form>mail</form></main>",
         f"T {PARAGRAPH}"),
        ("<div>" * 3000 + PARAGRAPH, PARAGRAPH),
        ("<article><p>one\n \t two</p><p>x&nbsp;y", "one two x y"),
        (f"<article><p>{PARAGRAPH}</p></article><section class=comments><div class=list>{'<p>A long comment by a reader.</p>' * 40}</div></section>",
         PARAGRAPH),
        (f"<p>{PARAGRAPH}</p><div hidden><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></div>", PARAGRAPH),
        (f"Skip<form><div class=has-sidebar><h1>T</h1><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></div></form>", f"T {PARAGRAPH} {PARAGRAPH}"),
        (f"<div class=related><p>{PARAGRAPH}</p></div>", PARAGRAPH),
        (f"<h1>Title</h1><div class='layout with-sidebar'><article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></article></div>",
         f"{PARAGRAPH} {PARAGRAPH}"),
        (f"<article><p>{PARAGRAPH}</p><div class=market-share><p>{PARAGRAPH}</p></div><div class=share-links>Send it</div></article>",
         f"{PARAGRAPH} {PARAGRAPH}"),
        (f"<title>Site</title><article><p>{PARAGRAPH}</p></article>", PARAGRAPH),
        (f"<head><title>Site</title><body><article><p>{PARAGRAPH}</p></article>", PARAGRAPH),
        (f"<article><p>{PARAGRAPH}</p></article><section class=comments>{'<article>A long comment by a reader.</article>' * 40}</section>",
         PARAGRAPH),
    ],
)
def test_article_is_found(html, text):
    assert main_text(html) == text


def test_columns_and_odd_rows(spark):
    rows = [(1, "u", "<p>one</p>", "old", None), (1, "u", "<p>one</p>", "old", None), (None, None, None, None, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, chars int")
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "url", "chars", "text", "n_chars"]
    assert sorted(map(tuple, result.collect()), key=str) == [(1, "u", None, "one", 3)] * 2 + [(None, None, 3, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
