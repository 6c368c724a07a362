"""Main text of made-up pages in layouts of several kinds."""

from collections import Counter

import pytest

from podium.llm.dom import Page
from podium.llm.layouts import MARK, Layout
from podium.llm.main_text import fit_main_text, in_article, main_marks, main_texts, page_text

PROSE = "The river rose in the night. By noon the lower road was under water, and the school stayed closed."


@pytest.fixture(scope="module")
def model(spark):
    return fit_main_text(spark)


def body(inside):
    return f"<!DOCTYPE html><html><head><title>News</title><style>p{{}}</style></head><body>{inside}</body></html>"


PAGES = {
    "semantic": (
        "<header><a href='/'>Daily</a><nav><a href='/a'>Home</a> <a href='/b'>World</a></nav></header>"
        f"<main><article><h1>Flood &amp; road</h1><p>{PROSE}</p><p>It   is\nover.</p></article></main>"
        "<aside><h3>More</h3><ul><li><a href='/c'>Other</a></li><li><a href='/d'>Next</a></li></ul></aside>"
        "<footer>&copy; Daily</footer>",
        f"Flood & road {PROSE} It is over.",
    ),
    "named parts": (
        "<div id='header'><h2>Daily</h2></div><div class='menu'><ul><li><a href='/a'>Home</a><li><a href='/b'>World</a></ul></div>"
        f"<div class='cookie-notice'>We use cookies.</div><div id='content'><div class='post'><h1>Flood</h1><p>{PROSE}<p>{PROSE}"
        f"<div class='ad'>Buy boots now.</div><p>{PROSE}</div></div>"
        f"<div id='comments'><div><b>Jo</b><p>{PROSE}</p></div></div><div class='footer'>Contact us</div>",
        f"Flood {PROSE} {PROSE} {PROSE}",
    ),
    "form and script": (
        f"<form action='/s'><label>Search</label><input></form><article><h1>Flood</h1><p>{PROSE}</p><script>x('<p>')</script>"
        f"<p><b>{PROSE}<br><p>{PROSE}</p></article>",
        f"Flood {PROSE} {PROSE} {PROSE}",
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_known_pages(model, name):
    inside, text = PAGES[name]
    assert page_text(body(inside), model) == text


def test_made_up_layouts_not_learnt_from(model):
    shared = found = wanted = 0
    for seed in range(10**6, 10**6 + 300):
        html = Layout(seed).html()
        page = Page(html, MARK)
        marks = [*main_marks(page), False]
        words = Counter("".join(text for element, text, _ in page.texts if marks[element] or element < 0).split())
        got = Counter(page_text(html, model).split())
        shared, found, wanted = shared + (words & got).total(), found + got.total(), wanted + words.total()
    assert 2 * shared / (found + wanted) > 0.95


def test_odd_rows(spark, model):
    article = body(f"<article><h1>Flood</h1><p>{PROSE}</p></article>")
    rows = [(1, "u", None, 7), (2, None, "", 7), (3, "u", article, 7), (3, "u", article, 7), (None, "u", "<", 7), (4, "u", body(""), 7)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = Counter(map(tuple, main_texts(table, model).collect()))
    text = f"Flood {PROSE}"
    assert found[(3, "u", text, len(text))] == 2
    assert found[(1, "u", "", 0)] == found[(2, None, "", 0)] == found[(4, "u", "", 0)] == 1
    assert main_texts(table.limit(0), model).count() == 0


def test_broken_markup_takes_time_in_proportion_to_the_page():
    for html in ("<div>" * 50000, '<a href="' * 50000, "<!--" * 50000, "<a '>" * 50001, "</div>" * 50000, "<p" + " a" * 50000):
        page = Page(html)
        assert len(page.end) == len(page.tag) and min(page.end) > 0


def test_references_tables_and_missing_end_tags():
    page = Page("<ul><li>a&amp;b<li>c&#233;<table><tr><td>1<td>2</table></ul><![if x]>d<p>e</b></p>&nbsp;<!-- f --><title>g</title>")
    assert "".join(text for _, text, _ in page.texts).split() == ["a&b", "cé", "1", "2", "d", "e"]


def test_choice_of_elements_is_consistent():
    # Elements 2 to 5 lie in element 1, and 5 in 4.
    parent = [-1, 0, 1, 1, 1, 4]
    assert in_article(parent, [-5, 4, 4, -1, -3, -4]) == [False, True, True, True, False, False]
    assert in_article(parent, [-5, -5, -5, -5, -5, -5]) == [False] * 6
