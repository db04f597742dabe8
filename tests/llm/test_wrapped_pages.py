"""Articles inside elements that look like page furniture, on pages made up for the test."""

from __future__ import annotations

import time

import pytest

from merchlake.llm.pages import main_text

LONG = "A sentence of the article that is long enough to count as content. " * 4
ARTICLE = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
TEXT = " ".join(f"Title {LONG} {LONG}".split())


@pytest.mark.parametrize("start, end", [
    ("<form id='aspnetForm'>", "</form>"), ("<div class='content-sidebar-wrap'>", "</div>"),
    ("<div class='site has-sidebar'><form>", "</form></div>")])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_with_furniture_names_keep_the_article(start, end, inner):
    page = (f"<body><a href='#m'>Skip</a>{start}<nav><a href='/'>Home</a></nav><{inner}>{ARTICLE}</{inner}>"
            f"<div class='sidebar'><p>Other news</p></div><footer>Imprint</footer>{end}</body>")
    assert main_text(page) == TEXT


def test_long_comments_stay_furniture():
    assert main_text(f"<body><div>{ARTICLE}</div><div id='comments'><p>{LONG * 6}</p></div></body>") == TEXT


def test_a_marked_paragraph_ends_at_the_next_block():
    assert main_text("<article><p class='ad'>Buy<p>First paragraph<p>Second</article>") == "First paragraph Second"
    assert main_text("<head><title>No</title><body><p>Text</p>") == "Text"


@pytest.mark.parametrize("before", [
    "<h1>Title</h1>", "<p>Short opening line.</p>", "<h1>Title</h1><p>Short opening line.</p>",
    "<div class='top'><h1>Title</h1></div><p>By Ann</p>", "<div><h2>Title</h2></div>"])
@pytest.mark.parametrize("inner", ["div", "article"])
def test_titles_and_opening_lines_outside_the_text_are_kept(before, inner):
    page = (f"<body><nav><a href='/'>Home</a></nav>{before}<{inner}><p>{LONG}</p><p>{LONG}</p></{inner}>"
            "<div class='sidebar'><p>Other news</p></div></body>")
    assert main_text(page).endswith(f" {LONG.strip()} {LONG.strip()}")
    assert main_text(page).removesuffix(f" {LONG.strip()} {LONG.strip()}") == " ".join(
        word for word in ("Title" if "Title" in before else "", "Short opening line." if "Short" in before else "",
                          "By Ann" if "Ann" in before else "") if word)


@pytest.mark.parametrize("page", [
    f"<article><header><h1>Title</h1></header><p>{LONG}</p></article>",
    f"<main><div class='entry-header'><h1>Title</h1></div><p>{LONG}</p></main>",
    f"<div><div class='post-header'><h1>Title</h1></div><p>{LONG}</p></div>"])
def test_the_header_of_an_article_is_part_of_it(page):
    whole = f"<body><header><h2>Site</h2><a href='/'>Home</a></header>{page}<footer>Imprint</footer></body>"
    assert main_text(whole) == f"Title {LONG.strip()}"


@pytest.mark.parametrize("inner", ["article", "main", "div"])
@pytest.mark.parametrize("side", ["div class='sidebar'", "div id='left-sidebar'", "aside"])
@pytest.mark.parametrize("first", [False, True])
def test_long_sidebars_beside_short_articles_are_left_out(inner, side, first):
    parts = [f"<{inner}><h1>Title</h1><p>A short article.</p></{inner}>",
             f"<{side}>{f'<p>{LONG}</p>' * 20}</{side.split()[0]}>"]
    assert main_text("<body>" + "".join(parts[::-1] if first else parts) + "</body>") == "Title A short article."


@pytest.mark.parametrize("tag", ["div", "div class='sidebar'", "article", "p class='a'", "span class='a'", "table", "b"])
def test_deep_nesting_takes_linear_time(tag):
    page = f"<{tag}>x" * 20_000 + "</td></i>" * 20_000
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 3


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("   ", ""), ("plain &amp; simple", "plain & simple"), ("<nav>Menu</nav>", ""),
    ("<p>one\n\t two<p>three", "one two three"), ("</div></p>x</a>", "x")])
def test_odd_pages(page, text):
    assert main_text(page) == text
