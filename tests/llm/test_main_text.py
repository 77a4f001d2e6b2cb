"""Pages whose article stands in a wrapper with a misleading name, or has parts of very unlike length."""

import pytest

from dimforge.llm.main_text import main_text

LONG = "A sentence of some length that fills the page. " * 12


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main><p>Text.</p></main><div class="sidebar">More</div></div>',
    '<div class="layout-sidebar-right"><article><p>Text.</p></article></div>',
    '<article class="post-social"><p>Text.</p></article><div class="related"><article>Other</article></div>',
])
def test_a_name_does_not_leave_out_the_article(page):
    assert main_text(page) == "Text."


def test_a_name_does_not_leave_out_most_of_a_page():
    assert main_text(f'<div class="page-header-wrap search"><p>{LONG}</p></div><p>End.</p>') == f"{LONG.strip()}\n\nEnd."
    assert main_text('<div class="cookie-notice">We bake.</div>') == ""
    assert main_text(f'<div><p>Text.</p></div><div id="comments"><article class="comment">{LONG}</article></div>') == "Text."


@pytest.mark.parametrize("page, text", [
    (f"<article><h1>{LONG}</h1><p>Short.</p></article>", f"{LONG.strip()}\n\nShort."),
    (f"<div><p>Before.</p><ul><li>{LONG}</li></ul></div>", f"Before.\n\n{LONG.strip()}"),
    ("<main><article>One</article><article>Two</article></main>", "One\n\nTwo"),
    ("<article><p>Text.</p><article>Card</article><p>End.</p></article>", "Text.\n\nCard\n\nEnd."),
])
def test_nothing_of_an_article_is_dropped(page, text):
    assert main_text(page) == text


def test_a_short_article_in_a_widget_is_kept():
    assert main_text('<div class="content widget"><p>Open from nine.</p></div>') == "Open from nine."


def test_line_breaks_between_elements_change_nothing():
    links = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(8))
    parts = ["<body>", f"<div><ul>{links}</ul></div>", '<div class="text">', f"<p>{LONG}</p>", "<p>End.</p>", "</div>", "</body>"]
    assert main_text("".join(parts)) == main_text("\n\t".join(parts)) == f"{LONG.strip()}\n\nEnd."
