"""Main text of pages: markup, faulty markup, and pages that don't mark their article."""

from __future__ import annotations

import random
import re
from html import escape

from parity.llm.texts import read_table
from parity.llm.web_pages import extract_main_text, main_text

PROSE = "It was the best of times and it was the worst of times, as the people of the town would say to one another."
MORE = "They had been there for a year, and not one of them was sure that this was what he or she would want to do."
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">All about us and the others</a></li></ul>'


def test_marked_article_loses_everything_around_it():
    page = f"""<!doctype html><HTML><head><title>T</title><style>p > a {{}}</style><script>if (a < b) "</p>";</script></head>
    <body class="with-sidebar"><header>{PROSE}</header><nav>{MENU}</nav><div id="cookie-notice"><p>{PROSE}</p></div>
    <form action=/><input name=q><article class="post comments-open"><header><h1>Title &amp;\n more&nbsp;</h1></header>
    <p>{PROSE}<p>Short&#33; <b>bo</b>ld<br>line < 3</p><!-- <p>gone</p> --><div class="ad-box">{MORE}</div>
    <p title="a > b">XJ-9 {"XYZZY " * 20}</p><aside>{MORE}</aside><table><tr><td>one<td>two</table>
    <section class=comments><article><p>{MORE}</p></article></section></article></form>
    <div>{MORE}</div><footer>&copy; us</footer></body>"""
    cells = ["Title & more", PROSE, "Short! bold line < 3", f"XJ-9 {'XYZZY ' * 20}".strip(), "one", "two"]
    assert main_text(page) == "\n".join(cells)


def test_unmarked_page_is_read_by_its_words():
    page = (
        f"{MENU}<div>Prices and more</div>{MENU}<h2>Times</h2><p>{PROSE}</p><p>He said so.</p><p>{MORE}</p>"
        f"<div>{'Kontakt Impressum Datenschutz ' * 4}</div><div>Top</div><div>{MENU}</div>"
    )
    assert main_text(page).split("\n") == ["Times", PROSE, "He said so.", MORE]


def test_language_without_listed_words_keeps_long_blocks():
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan, heille on annettu järki."
    assert main_text(f"{MENU}<p>{finnish}</p>{MENU}") == finnish


def test_faulty_markup():
    assert main_text("") == main_text("<p>") == main_text("<!-- never ends") == main_text("<script>var a") == ""
    assert main_text("<article>one<!-- never ends <p>two") == "one"
    assert main_text("<article>one</nope></p>two<a") == "one\ntwo"
    assert main_text('<article>one<p title="never ends>two') == "onetwo"
    assert main_text("<article><p>a <p class=promo>b<p>c <!-->d</article>") == "a\nc d"


def test_long_pages_take_linear_time():
    for part in ("<a ", '<a x="', "<!--", "<div>", "<", "</", "&", "<script>", '<div class="ad">x', "<p ='"):
        main_text(part * 100_000)


def test_accuracy_on_pages_without_marks():
    """Random pages of prose and menus whose articles are known but not marked."""
    rng = random.Random(3)
    words = PROSE.split() + MORE.split()
    found = wanted = right = 0
    for _ in range(200):
        article = [" ".join(rng.choices(words, k=rng.choice((3, 8, 30, 60, 90)))) for _ in range(rng.randint(4, 12))]
        article[0] = " ".join(rng.choices(words, k=40))
        body = "".join(f"<p>{escape(text)}</p>" for text in article)
        got = main_text(f"{MENU}<div>Search the site</div>{MENU}<div>{body}</div><div>{'Terms Privacy Jobs ' * 5}</div>").split("\n")
        found, wanted, right = found + len(got), wanted + len(article), right + len([t for t in got if t in article])
    assert right / found > 0.95 and right / wanted > 0.95


def test_pages_table(spark, small_dir):
    pages = read_table(spark, small_dir, "pages")
    for row in extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = re.search("<article>(.*?)</article>", row.html, re.DOTALL)[1]
        assert re.sub(r"\W", "", row.text) == re.sub(r"&\w*;?|<[^>]*>|\W", "", article) and row.n_chars == len(row.text)


def test_odd_rows(spark):
    rows = [(1, "u", None, "own"), (None, None, "", "own"), (2, "v", f"<main>{PROSE}</main>", None), (2, "v", f"<main>{PROSE}</main>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=repr)
    assert got == sorted([(1, "u", "", 0), (None, None, "", 0), (2, "v", PROSE, len(PROSE)), (2, "v", PROSE, len(PROSE))], key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0
