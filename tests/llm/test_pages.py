"""Main texts of made-up web pages: whole articles and nothing around them."""

import time

import pytest

from lakecraft.llm.pages import extract_pages, main_text

SENTENCE = "The committee met on Tuesday to discuss the new bridge, which will cross the river near the old mill and open next spring."
MENU = '<div class="c1"><ul>' + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9)) + "</ul></div>"
READ = '<div class="c5"><h3>Most read</h3><ul>' + "".join(f'<li><a href="/{i}">Headline {i} of the day</a></li>' for i in range(6)) + "</ul></div>"
END = '<div class="c9"><a href="/i">Imprint</a> <a href="/p">Privacy</a> (c) 2024 example.com, all rights reserved.</div>'


def test_marked_surroundings_go_and_the_article_stays_whole():
    page = f"""<!DOCTYPE html><html><head><title>No text</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head>
    <body class="no-sidebar comments-open"><header><h1>The Site</h1></header><nav><a href=x>Menu</a></nav><div id="cookieNotice">We use cookies.</div>
    <article class="post"><header><h1>A &amp; B</h1></header><div class="ad-slot">Buy now, buy a lot of it!</div><p>One <b>bold</b>ly   said<br>thing &lt;p&gt;
    <p>Two&nbsp;words<!-- <p>no</p> --></p><ul><li>first<li>second</ul><table><tr><td>a<td>b</table><form><label>Name</label><input></form>
    <p><a href="/x">all of this is a link</a></p><footer>By someone</footer></article>
    <aside>Read this too</aside><section class="user-comments"><article class="comment"><p>{SENTENCE * 9}</p></article></section><footer>&copy; us</foo"""
    assert main_text(page) == "A & B\nOne boldly said thing <p>\nTwo words\nfirst\nsecond\na b\nall of this is a link"


@pytest.mark.parametrize("paragraphs", [1, 2, 3, 8, 40])
def test_density_finds_the_text_of_unmarked_pages(paragraphs):
    lines = ["A new bridge for the town", *[" ".join([SENTENCE] * (1 + i % 3)) for i in range(paragraphs)]]
    title, text = f"<h1>{lines[0]}</h1>", "".join(f"<p>{x}</p>" for x in lines[1:])
    for body in (
        f'{MENU}<div class="c2">{title}{text}</div>{READ}{END}',
        f'{MENU}<div class="t">{title}</div><div class="c2">{text}</div>{READ}{END}',
        f'{MENU}<div><div><div class="c2">{title}{text}</div>{READ}</div></div>{END}',
        f"<main>{title}{text}</main>{END}",
        f'<form id="page">{MENU}<div>{title}{text}</div>{END}</form>',
    ):
        assert main_text(f"<html><body>{body}</body></html>").split("\n") == lines


def test_pages_without_text_have_none():
    for page in ("", "   ", "<p", "<nav>only a menu</nav>", "<script>never closed <p>x</p>", "<article></article><footer>x</footer>", "<!-- <p>x</p>"):
        assert main_text(page) == ""
    assert main_text("no markup at all, 1 < 2") == "no markup at all, 1 < 2"


def test_broken_pages_take_linear_time():
    start = time.time()
    for page in ("<a " * 200_000, "<b>" * 50_000 + "</i>" * 50_000, "<b>" * 50_000 + "<li></li>" * 50_000, "<!--" * 100_000, "<div>" * 100_000, '<a x="' * 100_000 + ">"):
        main_text(page)
    assert time.time() - start < 30


def test_table_with_odd_rows(spark):
    rows = [(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (None, "<p>b</p>", None), (2, None, "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(map(tuple, extract_pages(pages).collect()), key=str) == [(1, "a"), (1, "a"), (2, ""), (None, "b")]
    assert extract_pages(pages.limit(0)).collect() == []
