"""Page texts on hand-written pages in layouts that mark nothing, and on
broken markup."""

from __future__ import annotations

import time

import pytest

from fundbook.llm import html_text

ONE = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et dolore magna aliqua."
TWO = "Ut enim ad minim veniam, quis nostrud exercitation ullamco laboris nisi ut aliquip ex ea commodo consequat."
STORY = f"<h1>A heading here</h1><p>{ONE}</p><p>{TWO}</p>"
LINKS = "<a href=/>Home</a> <a href=/news>News</a>"
PAGES = {
    "bare body": f"<html><body>{STORY}</body></html>",
    "plain div": f"<div>{LINKS}</div><div>{STORY}</div><div>Copyright 2020 all rights reserved</div>",
    "footer": f"<div>{LINKS}</div>{STORY}<div>© 2021 Example Ltd. All rights reserved. <a href=/t>Terms</a> <a href=/p>Privacy</a></div>",
    "table": f"<table><tr><td>{LINKS}</td><td>{STORY}</td></tr></table>",
    "comments": f"<article>{STORY}<section class=comments><h3>Comments</h3><p>Great post, thanks for writing this up!</p>"
    "<p>I do not agree with you at all.</p></section></article>",
    "related": f"<main>{STORY}<div class=related><h3>Related stories</h3><ul><li><a href=/1>One more story</a></li></ul></div></main>",
    "quotes": f"<article><h1>A heading here</h1><p title=it's>{ONE}</p><p title='x>{TWO}</p></article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    assert html_text.extract_texts([PAGES[name]], html_text.trained_labeller()) == [f"A heading here\n\n{ONE}\n\n{TWO}"]


def test_tags_end_where_browsers_end_them():
    texts = lambda page: [text for text, _, _ in html_text.page_blocks(page)]
    assert texts("<p title='a > b' id=x>One</p><!-- <p>no --><p title = \"it's\">Two</p><p x='>Three</p>") == ["One", "Two", "Three"]
    assert texts("<p>One<p title=\"never closed>Two</p><p>3 < 4 &lt; 5</p><!DOCTYPE html><p>Six <b") == ["One", "Two", "3 < 4 < 5", "Six"]
    assert texts("") == texts("<!-- open") == [] and texts("<") == ["<"]


def test_open_quotes_take_linear_time():
    def seconds(n: int) -> float:
        start = time.process_time()
        html_text.page_blocks("<p title='x" * n + '<p title="y>' * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 20 * seconds(10_000)
