"""Tests for the HTML parser. All markup, valid or malformed, is synthetic."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiretrace.functions import markup, records
from tests.brute_force.web import Document

TOKENS = (
    "<a href='/x'>",
    '<A title="a > b" HREF = "/y&amp;z">',
    "<a href>",
    "<a>",
    "</a>",
    "</A >",
    "<li>",
    "</li>",
    "<ul>",
    "</ul>",
    "<div>",
    "</div>",
    "<h1>",
    "</h1>",
    "<b>",
    "</b>",
    "<br>",
    "<span>in</span>",
    "<!-- <a href=c> -->",
    "<script><a href=s></script>",
    "<style>b{}</style>",
    "<template>",
    "</template>",
    "some text",
    " &nbsp;",
    "1 < 2",
    "R&amp;D\n",
)
FRAGMENTS = (
    "<",
    ">",
    "/",
    "=",
    "'",
    '"',
    " ",
    "<a ",
    "href",
    "<!--",
    "-->",
    "<script",
    "&#",
    "é",
)
EXTRACTORS = (
    markup.links,
    markup.heading,
    markup.page_text,
    markup.json_records,
    lambda html: markup.leading_boxes(html, 10),
    records.record_groups,
)


def tag_soup_strategy(*tokens):
    return st.lists(st.sampled_from(tokens), max_size=25).map("".join)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<a href=/a><b>Car</b>eers</a>", [(1, "/a", "Careers", "Car eers")]),
        ("<a href='/a' href='/b'>x<a href>y", [(1, "/a", "x", "x"), (2, "", "y", "y")]),
        ("<p><a href=' /a '>in</p>out", [(1, " /a ", "in", "in")]),
        ("<a href=/a>in</i>too</a>", [(1, "/a", "intoo", "in too")]),
        ("<li><a href=/a>one<li>two", [(1, "/a", "one", "one")]),
        ("<a data-href=/a title='href=/b'>none</a>", []),
        (
            "<a href='?a=1&region=eu&amp;b=&#50;'><img alt=x></a>",
            [(1, "?a=1&region=eu&b=2", "", "")],
        ),
        ("<!-- <a href=/a> --><style><a href=/b></style><a href=/c", []),
    ],
)
def test_links(html, expected):
    assert markup.links(html) == expected


def test_page_text_preserves_title_and_inner_whitespace():
    html = "<!DOCTYPE html><title>T</title><script>x</script><p> a  <\n b&nbsp;</p><b>end<i class="
    assert markup.page_text(html) == "T a  <\n b end"


def test_heading_distinguishes_empty_from_missing():
    assert markup.heading("<h1><img></h1><h1>b</h1>") == ""
    assert markup.heading("<h2>a</h2>") is None


@settings(max_examples=400, deadline=None, derandomize=True)
@given(tag_soup_strategy(*TOKENS))
def test_extractors_match_stdlib_parser(html):
    document = Document(html)
    assert [link[1:] for link in markup.links(html)] == document.links
    assert markup.page_text(html) == document.text
    assert markup.heading(html) == next(
        (h1.tight() for h1 in document.root.find("h1")), None
    )
    assert (
        markup.leading_boxes(html, 3)
        == [e.tight() for e in document.root.find("li", "div")][:3]
    )


@settings(max_examples=600, deadline=None, derandomize=True)
@given(tag_soup_strategy(*TOKENS, *FRAGMENTS))
def test_fast_path_matches_full_parse(html):
    slow_path_html = (
        f"<template></template>{html}"  # A template tag disables the fast path
    )
    for extract in EXTRACTORS:
        assert extract(html) == extract(slow_path_html)


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        '<a href="',
        "<!--",
        "<script>",
        "<div>",
        "<li><ul>",
        "</p>",
        "<a><b>",
        "9",
    ],
)
def test_pathological_html_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    for extract in EXTRACTORS:
        extract("&#" + unit * 50_000)
    assert time.process_time() - start_time < 20
