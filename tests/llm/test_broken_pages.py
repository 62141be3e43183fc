"""Pages with stray quotes and tags that never end, made up for the tests."""

import time

import pytest

from wikiframe.llm.render import render


@pytest.mark.parametrize("html,text", [
    ("<p>a <b title=it's>Hello</b> that's all</p>", "a Hello that's all"),
    ('<p title="a > b">x</p>', "x"),
    ("<p title = 'a > b' class=c>x</p>", "x"),
    ('<p title="open>x</p>', "x"),
    ("<p>one<!-- a > b -->two<!-- never closed > <b>three", "onetwo"),
    ("<p>one<!-- never closed", "one"),
    ("a < b and c > d", "a < b and c > d"),
    ("<!doctype html><p>x", "x"),
    ("<br/><img alt='A bird'/>", "A bird"),
])
def test_text_around_odd_tags(html, text):
    assert render(html) == text


@pytest.mark.parametrize("piece", ["<a '", '<a "', "<a =\"", "<!", "<a b='", "<a b=' >"])
def test_a_megabyte_of_unclosed_tags_takes_seconds(piece):
    start = time.process_time()
    render(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20
