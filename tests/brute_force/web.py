"""HTML parsing, URL normalization and in-memory tables for the reference implementations."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache, cached_property
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urljoin

from tests.support.tables import read_rows

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)


@dataclass
class Node:
    name: str
    attributes: dict
    children: list = field(default_factory=list)

    def pieces(self):
        if self.name in ("script", "style"):
            return []
        child_texts = (
            [c.strip()] if isinstance(c, str) else c.pieces() for c in self.children
        )
        return [text for texts in child_texts for text in texts if text]

    def find(self, *tags):
        for child in self.children:
            if isinstance(child, Node):
                if child.name in tags:
                    yield child
                yield from child.find(*tags)

    def tight(self):
        return "".join(self.pieces())


class Link(NamedTuple):
    href: str
    tight: str
    spaced: str


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Node("", {})
        self.path = [self.root]
        self.feed(re.sub(r"</?[a-zA-Z][^<>]*\Z", "", html) + "<!---->")

    def handle_starttag(self, tag, attrs):
        scope_tags = {"a": ("a",), "li": ("li", "ul", "ol")}.get(tag, ())
        if [node.name for node in self.path if node.name in scope_tags][-1:] == [tag]:
            self.handle_endtag(tag)
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.path.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if any(node.name == tag for node in self.path):
            while self.path.pop().name != tag:
                pass
        self.handle_comment("")

    def handle_comment(self, data):
        self.path[-1].children.append(Node("", {}))

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        if all(node.name != "template" for node in self.path):
            siblings = self.path[-1].children
            previous_text = (
                siblings.pop() if siblings and isinstance(siblings[-1], str) else ""
            )
            siblings.append(previous_text + data)

    @cached_property
    def links(self):
        anchors = (a for a in self.root.find("a") if "href" in a.attributes)
        return [
            Link(a.attributes["href"], a.tight(), " ".join(a.pieces())) for a in anchors
        ]

    @cached_property
    def text(self):
        return " ".join(self.root.pieces())

    @property
    def heading(self):
        return next((h1.tight() for h1 in self.root.find("h1")), "Not specified")

    @property
    def cards(self):
        texts = [node.tight() for node in self.root.find("li", "div")][:10]
        return [
            (position, text) for position, text in enumerate(texts, 1) if len(text) > 10
        ][:3]


parse_html = cache(Document)


def url_key(address):
    if address is None:
        return None
    url = address.lstrip().split("#")[0]
    if origin := re.match(r"[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", url):
        return origin[0].lower() + "/" + url[origin.end() :].removeprefix("/")
    return url


def host(address):
    match = re.match(r"[a-z][a-z0-9+.-]*://([^/?]+)", url_key(address) or "")
    return match[1] if match else None


def resolve(base_url, href):
    try:
        return urljoin(base_url, href)
    except ValueError:
        return None


def is_usable(fetch):
    return (
        fetch.http_status is not None
        and fetch.http_status < 400
        and fetch.html is not None
    )


def latest(fetches):
    return max(
        fetches, key=lambda fetch: (fetch.fetched_at, -fetch.fetch_id), default=None
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


class InMemoryTables:
    """Tables loaded into memory from a data directory, with an optional fetch log filter."""

    def __init__(self, data_dir, fetch_filter=lambda fetch: True):
        self.data_dir = data_dir
        self.roster = sorted(self.rows("roster"), key=lambda row: row.row_id)
        by_id = {
            fetch.fetch_id: fetch
            for fetch in self.rows("fetch_log")
            if fetch_filter(fetch)
        }
        self.fetches = sorted(by_id.values(), key=lambda f: (f.fetched_at, f.fetch_id))
        self.requests = group_by(self.fetches, lambda fetch: url_key(fetch.url))
        self.versions = group_by(
            filter(is_usable, self.fetches), lambda fetch: url_key(fetch.url)
        )
        self.snapshot = {key: latest(fetches) for key, fetches in self.versions.items()}
        self.boards = {
            b.marker: b.board for b in self.rows("job_boards") if b.in_main_list
        }
        self.pins = {pin.name_key: pin for pin in self.rows("pinned_names")}

    def rows(self, table):
        return read_rows(f"{self.data_dir}/{table}.parquet")

    def pages(self):
        return (
            (key, fetch, parse_html(fetch.html)) for key, fetch in self.snapshot.items()
        )

    def page(self, address):
        fetch = self.snapshot.get(url_key(address))
        return parse_html(fetch.html) if fetch else None

    def links(self, address):
        page = self.page(address)
        return page.links if page else []
