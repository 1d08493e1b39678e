"""Extract links and text from a page of possibly malformed HTML.

Spark has no lenient HTML parser, so this per-page step runs in Python. Parsing rules:

- An end tag closes the nearest matching open element and its descendants, or is ignored.
- A new ``a`` closes an open ``a``, a new ``li`` closes an open ``li`` in the same list, and the
  end of the page closes all open elements.
- A text *fragment* (``pieces``) is the decoded, stripped text between adjacent tags or comments.
  Empty fragments and the content of ``script``, ``style`` and ``template`` are skipped.
- An element's *spaced* text joins its fragments with a space; its *tight* text uses no separator.

The parsers never raise on malformed markup. This module imports nothing from the package because
it is serialized to the executors with the task that uses it.
"""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE

# Patterns for what can follow a '<'. They never backtrack, and unterminated constructs consume the
# rest of the page, so parsing time is linear in the page length.
_NAME_END = r"(?=[\s/>])"
_VALUE = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|(?!["'])[^\s>]*+)"""
_ATTRIBUTES = rf"[^>=]*+(?:{_VALUE}[^>=]*+)*+"
_TAG_NAME = r"/?[a-z][^\s/>]*+"
_COMMENT = r"(?>!--.*?(?:-->|\Z))"
_SCRIPT, _STYLE = (
    rf"{name}{_NAME_END}{_ATTRIBUTES}>(?>.*?(?:</{name}{_NAME_END}[^>]*+>?|\Z))"
    for name in ("script", "style")
)
_NOT_A_TAG = (
    rf"{_COMMENT}|/?[a-z].*+|[!?/][^>]*+>?"  # comment, unterminated final tag, doctype
)
_ANY_MARKUP = rf"{_SCRIPT}|{_STYLE}|{_TAG_NAME}{_ATTRIBUTES}>|{_NOT_A_TAG}"

_BETWEEN_PIECES = re.compile(rf"<(?:{_ANY_MARKUP})(?:<(?:{_ANY_MARKUP}))*+", _FLAGS)
_TAGS = re.compile(
    rf"<(?:{_SCRIPT}|{_STYLE}|({_TAG_NAME})({_ATTRIBUTES})>|{_NOT_A_TAG})", _FLAGS
)
_SCRIPTS = re.compile(
    rf"<(?:script{_NAME_END}({_ATTRIBUTES})>(.*?)(?=</script{_NAME_END}|\Z)|{_ANY_MARKUP})",
    _FLAGS,
)
_TEMPLATE = re.compile(rf"<template{_NAME_END}", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_FINISHED_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)", _FLAGS)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Content that cannot close its enclosing element: text, comments and simple inline elements.
_INLINE = "|".join(
    rf"{name}{_NAME_END}{_ATTRIBUTES}>[^<]*+</{name}>"
    for name in ("span", "b", "i", "em", "strong", "small")
)
_HARMLESS = rf"[^<]*+(?:<(?!/)(?:{_INLINE}|(?:br|img){_NAME_END}{_ATTRIBUTES}>|{_COMMENT})[^<]*+)*+"
# Skips to the next element with the tag; captures its '<', attributes, inline content and end tag.
_NEXT_ELEMENT = {
    name: re.compile(
        rf"[^<]*+(?:<(?!{name}{_NAME_END}{_ATTRIBUTES}>)(?:{_ANY_MARKUP})?+[^<]*+)*+"
        rf"(?:(<){name}({_ATTRIBUTES})>({_HARMLESS})(</{name}>)?|\Z)",
        _FLAGS,
    )
    for name in ("a", "h1")
}


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element's start tag and the index range of the text fragments it contains."""

    name: str
    attributes: str
    parent: _Element | None
    start: int
    end: int | None = None


class _ParsedPage(NamedTuple):
    """A page's text fragments, the parent element of each, and all elements, in document order."""

    pieces: list[str]
    owners: list[_Element | None]
    elements: list[_Element]


def page_pieces(html: str) -> list[str]:
    """Return all text fragments on the page."""
    return (
        parse_page_structure(html).pieces
        if _TEMPLATE.search(html)
        else _extract_text_fragments(html)
    )


def page_text(html: str, separator: str = " ") -> str:
    """Join the page's text fragments with ``separator``."""
    return separator.join(page_pieces(html))


def heading(html: str) -> str | None:
    """Return the concatenated text of the first ``h1``, or None if there is none."""
    return next(
        ("".join(fragments) for _, fragments in _find_elements_by_tag(html, "h1")), None
    )


def links(html: str) -> list[tuple[int, str, str, str]]:
    """Return (1-based position, href, tight text, spaced text) for each ``a`` with an href."""
    anchors = []
    for attributes, fragments in _find_elements_by_tag(html, "a"):
        if (href := get_attribute(attributes, "href")) is not None:
            anchors.append(
                (len(anchors) + 1, href, "".join(fragments), " ".join(fragments))
            )
    return anchors


def leading_boxes(html: str, count: int) -> list[str]:
    """Return the tight text of the first ``count`` ``li`` or ``div`` elements, nested or not."""
    fragments, _, elements = parse_page_structure(html)
    blocks = [element for element in elements if element.name in ("li", "div")]
    return ["".join(fragments[block.start : block.end]) for block in blocks[:count]]


def json_records(html: str) -> list[str]:
    """Return each object in the page's valid JSON-LD scripts as a separate JSON string."""
    records = []
    for attributes, content in _SCRIPTS.findall(html) if "json" in html else ():
        if content and get_attribute(attributes, "type") == "application/ld+json":
            try:
                value = json.loads(
                    content,
                    parse_float=_parse_json_number,
                    parse_int=_parse_json_number,
                )
                items = value if isinstance(value, list) else [value]
                serialized_items = [json.dumps(item, allow_nan=False) for item in items]
            except (ValueError, RecursionError):
                continue
            records += [text for text in serialized_items if text.startswith("{")]
    return records


def _parse_json_number(literal: str) -> int | float:
    """Parse a JSON number, clamping overflow so that only NaN and Infinity literals are invalid."""
    if len(literal) < 19 and literal.lstrip("-").isdigit():
        return int(literal)
    return max(-sys.float_info.max, min(float(literal), sys.float_info.max))


def _find_elements_by_tag(html: str, name: str) -> Iterator[tuple[str, list[str]]]:
    """Iterate over the attributes and text fragments of each ``a`` or ``h1`` element.

    Most pages close these elements properly, which allows a single-regex fast path that is several
    times faster than parsing the full page structure. Fragments are copied lazily because unclosed
    headings nest, so copying them for every element would be quadratic in the page length.
    """
    if not _TEMPLATE.search(html):
        matches = [match for match in _NEXT_ELEMENT[name].findall(html) if match[0]]
        if all([end_tag for _, _, _, end_tag in matches]):
            return (
                (attributes, _extract_text_fragments(content))
                for _, attributes, content, _ in matches
            )
    fragments, _, elements = parse_page_structure(html)
    return (
        (e.attributes, fragments[e.start : e.end]) for e in elements if e.name == name
    )


def parse_page_structure(
    html: str, implied_end_tags: Mapping[str, tuple[str, ...]] | None = None
) -> _ParsedPage:
    """Parse a page into text fragments and elements, following the module's nesting rules.

    ``implied_end_tags`` maps a start tag to ``(container, *names)``. The tag implicitly closes any
    of the named elements that are open in the same container.
    """
    fragments = []
    parents = []
    elements = []
    stack = [None]
    open_depths = defaultdict(list)

    def close_from_depth(depth):
        while len(stack) > depth:
            element = stack.pop()
            element.end = len(fragments)
            open_depths[element.name].pop()

    def has_open_nested_list(depth):
        return any(
            list_depth > depth
            for list_depth in open_depths["ul"][-1:] + open_depths["ol"][-1:]
        )

    def close_in_container(container, *names):
        container_depth = max(open_depths[container][-1:], default=0)
        depths = (
            depth
            for name in names
            for depth in open_depths[name][-1:]
            if depth > container_depth
        )
        close_from_depth(min(depths, default=len(stack)))

    tokens = [*_TAGS.split(html), None, None]
    for text, tag, attributes in zip(
        tokens[::3], tokens[1::3], tokens[2::3], strict=True
    ):
        if (
            text
            and not open_depths["template"]
            and (fragment := _decode_entities(text).strip())
        ):
            fragments.append(fragment)
            parents.append(stack[-1])
        if tag is None or (name := tag.lower()) in _VOID:
            continue
        if name[0] == "/":
            if depths := open_depths[name[1:]]:
                close_from_depth(depths[-1])
            continue
        if implied_end_tags and name in implied_end_tags:
            close_in_container(*implied_end_tags[name])
        depths = open_depths[name]
        if depths and (
            name == "a" or (name == "li" and not has_open_nested_list(depths[-1]))
        ):
            close_from_depth(depths[-1])
        depths.append(len(stack))
        stack.append(_Element(name, attributes, stack[-1], len(fragments)))
        elements.append(stack[-1])
    return _ParsedPage(fragments, parents, elements)


def _extract_text_fragments(html: str) -> list[str]:
    texts = _BETWEEN_PIECES.split(html) if "<" in html else (html,)
    return [
        fragment
        for text in texts
        if (fragment := (_decode_entities(text) if "&" in text else text).strip())
    ]


def get_attribute(attributes: str, attribute_name: str) -> str | None:
    """Return the first matching attribute's decoded value: '' if valueless, None if missing."""
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            value = double_quoted or single_quoted or unquoted
            if "&" not in value:
                return value
            # As in a browser, '&region=eu' in a URL is not decoded to '®ion=eu'.
            return _FINISHED_ENTITY.sub(
                lambda entity: _decode_entities(entity[0]), value
            )
    return None


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # a numeric character reference with more digits than int() accepts
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
