"""Main text of small pages made up for the test."""

import time

import pytest

from eventide.llm.html_text import extract_text, main_text, page_texts

LONG = "A sentence of the story that is long enough to look like prose, with several clauses. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies. {LONG}</div><div class="ad">Buy now. {LONG}</div>
%s
<div id="comments"><p>First! {LONG}</p></div><aside>{LONG}</aside><form><p>{LONG}</p></form><footer>&copy; 2020 {LONG}</footer></body></html>"""
PROSE = " ".join(LONG.split())


@pytest.mark.parametrize("content, expected", [
    (f"<article><h1>Head &amp; line</h1><p>One<b> two</b>\n three<br>four</p><p>{LONG}</article>", f"Head & line\n\nOne two three four\n\n{PROSE}"),
    (f"<article><h1>H</h1><p><b>Open<br><p>{LONG}</p></article>", f"H\n\nOpen\n\n{PROSE}"),
    (f"<div id=content><h1>H</h1><p>{LONG}<p>{LONG}</div>", f"H\n\n{PROSE}\n\n{PROSE}"),
    (f"<main><header><h1>H</h1></header><section><p>{LONG}</p></section><section><ul><li>a<li>b</ul></section></main>", f"H\n\n{PROSE}\n\na\n\nb"),
    (f"<div>{f'<p>{LONG}</p>' * 10}</div><div>{f'<p>{LONG}</p>' * 8}</div>", "\n\n".join([PROSE] * 18)),
    (f"<article><p>{LONG}</p><p>{LONG}</p></article><article><p>{LONG}</p></article>", "\n\n".join([PROSE] * 3)),
    ("<article><p>Short.</p></article>", "Short."),
    ("<article></article>", ""),
])
def test_main_text(content, expected):
    assert main_text(PAGE % content) == expected


@pytest.mark.parametrize("page, expected", [
    (None, ""), ("", ""), ("  ", ""), ("only text", "only text"), ("a < b > c", "a < b > c"), ("<p>cut &am", "cut &am"), ("<p>x</p", "x"),
    ('<p title="a > b">x', "x"), ("<p title='open>x</p><p>y", "x y"), ("<script>never ends", ""), ("<!-- never ends", ""), ("</p></div>x", "x"),
])
def test_odd_pages(page, expected):
    assert " ".join(main_text(page).split()) == expected


def test_very_large_and_deep_pages():
    assert len(main_text("<article>" + f"<p>{LONG}</p>" * 20_000)) == 20_000 * (len(PROSE) + 2) - 2
    assert main_text("<div>" * 3000 + "x") == "x"
    assert main_text("<" * 50_000).count("<") == 50_000


def test_every_page(spark, data_root):
    df = spark.createDataFrame([(1, None, None, "t"), (None, "u", "<p>x</p>", "t")], "page_id long, url string, html string, text string")
    assert [(r.page_id, r.text) for r in extract_text(df).collect()] == [(1, ""), (None, "x")]
    assert extract_text(df.limit(0)).count() == 0
    got = page_texts(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == 250 and all(r.n_chars == len(r.text) > 0 for r in got)
    for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect():
        text = next(x.text for x in got if x.page_id == r.page_id)
        assert "©" not in text and "track(" not in text and "<" not in text


def test_ids_made_from_titles_stay():
    page = "<article><h2 id='search'>Search trees</h2><p>" + "word " * 50 + "</p><section id='related-work'><p>" + "more " * 50 + "</p></section><section id='comments'><p>nice</p></section></article>"
    assert main_text(page).split("\n\n") == ["Search trees", " ".join(["word"] * 50), " ".join(["more"] * 50)]


def test_very_many_open_elements_take_seconds():
    start = time.process_time()
    assert main_text("<b>x " * 100_000).count("x") == main_text("<div><b>x </i>" * 100_000).count("x") == 100_000
    assert time.process_time() - start < 30
