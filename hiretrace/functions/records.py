"""Extract the repeated records of an HTML page and align their fields into columns.

A *record* is one of several similar siblings, such as cards or table rows, or a heading with the
content that follows it. The records of a *group* are aligned one by one against a seed tree, which
is extended with any unmatched nodes (Zhai and Liu, "Web Data Extraction Based on Partial Tree
Alignment", 2005). Each seed leaf is a column, so a field keeps its column when others are missing.

Groups are detected at every depth. Nothing in this module is specific to job postings.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import count, pairwise

from hiretrace.functions.markup import get_attribute, parse_page_structure

GROUPS_TYPE = (
    "array<struct<heading:string, is_link:boolean, records:array<struct<"
    "start:int, end:int, href:string, is_header:boolean, cells:array<struct<"
    "field:int, position:int, text:string, in_link:boolean, in_list:boolean>>>>,"
    " section:string>>"
)

# Number of leading text fragments treated as a record's fields. The rest is its description.
FIELDS = 24

_FRAME = frozenset("title h1 nav aside footer select".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6", "caption", "summary", "dt")
_EMPHASIS = frozenset("text b i u em strong mark".split())
_LISTS = frozenset("ul ol table tbody".split())

# End tags that are optional in HTML. Unless they are inferred, siblings would be parsed as nested.
_IMPLIED_ENDS = {
    **dict.fromkeys(("dt", "dd"), ("dl", "dt", "dd")),
    **dict.fromkeys(("td", "th"), ("table", "td", "th")),
    "tr": ("table", "tr"),
    "tbody": ("table", "thead", "tbody", "tr"),
    **dict.fromkeys(
        (*_HEADINGS[:6], "p", "div", "section", "ul", "ol", "dl"), ("table", "p")
    ),
}


@dataclass(slots=True, eq=False)
class _Node:
    """A chain of nested elements that span exactly the text fragments in ``[start, end)``.

    ``names`` holds their tag names, from ``outer`` to ``inner``. ``style`` is their CSS class or,
    for a table cell, its position in the row. ``form`` holds the text features of a leaf.
    """

    outer: str
    inner: str
    names: frozenset[str]
    style: str | int | None
    start: int
    end: int
    children: list[_Node] = field(default_factory=list)
    form: tuple = ()
    column: int | None = None


class _RecordGroup:
    """Records aligned with one seed tree, each stored as its node and its leaves' columns."""

    def __init__(self):
        self.seed = []
        self.records = []
        self._columns = count()

    def take(self, record: _Node) -> bool:
        """Add a record if at least half of it or of the seed aligns; return True if added."""
        nodes = _truncate_node(record, record.start + FIELDS).children or [record]
        if 2 * len(_best_alignment(self.seed, nodes)[1]) < min(
            len(self.seed), len(nodes)
        ):
            return False
        self.records.append((record, list(self._merge(self.seed, nodes, None, False))))
        return True

    def _merge(
        self, seed: list[_Node], nodes: list[_Node], column: int | None, in_list: bool
    ) -> Iterator[tuple[int, _Node, bool]]:
        matches = {
            node: seed_node for seed_node, node in _best_alignment(seed, nodes)[1]
        }
        insert_index = 0
        for node in nodes:
            if node not in matches:
                # When a leaf is split into subfields, the first one inherits its column.
                node_column = next(self._columns) if seed or column is None else column
                matches[node] = replace(node, children=[], column=node_column)
                seed.insert(insert_index, matches[node])
            seed_node = matches[node]
            insert_index = seed.index(seed_node) + 1
            node_in_list = in_list or node.inner in _LISTS
            if node.children:
                yield from self._merge(
                    seed_node.children, node.children, seed_node.column, node_in_list
                )
            else:
                yield seed_node.column, node, node_in_list


def record_groups(html: str) -> list[tuple]:
    """Extract record groups, plus one group per link, skipping the page's menus and footer.

    A group's ``heading`` is the nearest preceding heading. Its ``section`` is that heading's
    parent, unless the parent is the page-level ``h1``.
    """
    pieces, owners, elements = parse_page_structure(html, _IMPLIED_ENDS)
    links = {None: None}
    headings = {None: None}
    in_boilerplate = {None: False}
    for element in elements:
        is_link = (
            element.name == "a"
            and get_attribute(element.attributes, "href") is not None
        )
        links[element] = element if is_link else links[element.parent]
        headings[element] = (
            element if element.name in _HEADINGS else headings[element.parent]
        )
        in_boilerplate[element] = (
            in_boilerplate[element.parent] or element.name in _FRAME
        )
    anchors = [e for e in elements if links[e] is e and not in_boilerplate[e]]
    titles = [e for e in elements if headings[e] is e]

    heading_contexts = [("", ""), *_headings_with_parents(titles, pieces)]

    def build_group_row(records: list[tuple], is_link: bool) -> tuple:
        heading, section = heading_contexts[
            bisect_left(titles, records[0][0], key=lambda title: title.start)
        ]
        return heading, is_link, records, section

    def build_record_row(record: _Node, leaves: list[tuple[int, _Node, bool]]) -> tuple:
        index = bisect_left(anchors, record.start, key=lambda anchor: anchor.start)
        inner_anchors = [
            anchor for anchor in anchors[index : index + 1] if anchor.start < record.end
        ]
        link = links[owners[record.start]] or next(iter(inner_anchors), None)
        cells = [
            (
                column,
                n.start,
                " ".join(pieces[n.start : n.end]),
                bool(links[owners[n.start]]),
                in_list,
            )
            for column, n, in_list in leaves
        ]
        is_header = "thead" in record.names or all(
            "th" in n.names for _, n, _ in leaves
        )
        href = link and get_attribute(link.attributes, "href")
        return record.start, record.end, href, is_header, cells

    groups = [
        build_group_row([build_record_row(*record) for record in group.records], False)
        for group in _find_record_groups(_build_content_tree(pieces, owners, elements))
    ]
    for anchor in anchors:
        anchor_pieces = pieces[anchor.start : anchor.end]
        cell = (0, anchor.start, " ".join(anchor_pieces), True, False)
        record = (
            anchor.start,
            anchor.start + len(anchor_pieces),
            get_attribute(anchor.attributes, "href"),
        )
        groups.append(build_group_row([(*record, False, [cell])], True))
    return groups


def _headings_with_parents(
    titles: list, pieces: list[str]
) -> Iterator[tuple[str, str]]:
    """Yield the text of each heading and of its parent heading."""
    ancestors = {0: ""}
    for title in titles:
        rank, text = _HEADINGS.index(title.name), " ".join(
            pieces[title.start : title.end][:FIELDS]
        )
        ancestors = {
            level: name for level, name in ancestors.items() if level < max(rank, 1)
        }
        yield text, ancestors[max(ancestors)]
        if rank:
            ancestors[rank] = text


def _build_content_tree(pieces: list[str], owners: list, elements: list) -> _Node:
    """Build a tree without boilerplate or empty elements, collapsing single-child chains."""
    children_by_parent = defaultdict(list)
    cell_counts = Counter()
    for i, (piece, owner) in enumerate(zip(pieces, owners)):
        features = piece, piece[-1] in ".!?", any(map(str.isdigit, piece[:FIELDS]))
        children_by_parent[owner].append(
            _Node("text", "text", frozenset(["text"]), None, i, i + 1, form=features)
        )
    for element in reversed(elements):
        name, children = element.name, sorted(
            children_by_parent.pop(element, ()), key=lambda node: node.start
        )
        names = {name}
        style = get_attribute(element.attributes, "class")
        if name in ("td", "th"):
            cell_counts[element.parent] += 1
            names = {name, "td"}
            style = cell_counts[element.parent]
        if not children or name in _FRAME:
            continue
        first, end = children[0], children[-1].end
        if (
            len(children) == 1
            or name in _HEADINGS
            and all(c.names <= _EMPHASIS for c in children)
        ):
            names = first.names - {"text"} | names
            node = replace(
                first, outer=name, names=names, style=style or first.style, end=end
            )
        else:
            node = _Node(
                name, name, frozenset(names), style, first.start, end, children
            )
        # Flatten table sections so that all rows of a table are siblings.
        is_section = name in ("thead", "tbody") and node.inner == name
        children_by_parent[element.parent] += children if is_section else [node]
    return _wrap_siblings(sorted(children_by_parent[None], key=lambda node: node.start))


def _wrap_siblings(siblings: list[_Node]) -> _Node:
    """Create a synthetic parent for siblings that have no wrapper element of their own."""
    start, end = (siblings[0].start, siblings[-1].end) if siblings else (0, 0)
    return _Node("", "", frozenset(), None, start, end, siblings)


def _find_record_groups(root: _Node) -> Iterator[_RecordGroup]:
    """Yield groups top-down. Children of a repeated flat container are fields, not records."""
    stack, group_sizes = [root], {}
    while stack:
        parent, records_by_kind = stack.pop(), defaultdict(list)
        if (
            _is_flat_container(parent)
            and group_sizes.get((parent.start, parent.end), 0) > 1
        ):
            continue
        stack += parent.children
        for kind, record in _candidates(parent):
            records_by_kind[kind].append(record)
        for group in (
            group
            for records in records_by_kind.values()
            for group in _align_records(records)
        ):
            spans = [(record.start, record.end) for record, _ in group.records]
            if (
                spans[1:]
                or spans[0] not in group_sizes
                and _is_standalone_record(group.records[0][0])
            ):
                group_sizes |= dict.fromkeys(spans, len(spans))
                yield group


def _align_records(records: list[_Node]) -> list[_RecordGroup]:
    """Group consecutive similar records, starting a new group when one fails to align."""
    groups = []
    for record in records if records[1:] else filter(_is_standalone_record, records):
        if not (groups and groups[-1].take(record)):
            groups.append(_RecordGroup())
            groups[-1].take(record)
    return groups


def _candidates(parent: _Node) -> Iterator[tuple[str, _Node]]:
    """Yield candidate records: single children, and runs of children that start at a heading."""
    children = parent.children
    for child in children:
        if child.inner not in _LISTS and child.outer not in ("td", "th", "span"):
            yield "tr" if "tr" in child.names else child.outer, child
    for rank, name in enumerate(_HEADINGS, 1):
        starts = [
            i
            for i, c in enumerate(children)
            if not c.names.isdisjoint(_HEADINGS[:rank])
        ]
        for start, end in pairwise([*starts, len(children)]):
            if name in children[start].names and end - start > 1:
                yield f"from {name}", _wrap_siblings(children[start:end])


def _is_standalone_record(record: _Node) -> bool:
    """Check if a record is valid alone: a list item, row, heading section or flat container."""
    return (
        _is_flat_container(record)
        or not record.outer
        or not record.names.isdisjoint(("li", "tr"))
    )


def _is_flat_container(node: _Node) -> bool:
    return bool(node.children) and not any(child.children for child in node.children)


def _truncate_node(node: _Node, end: int) -> _Node:
    """Return a copy of the node without the text fragments at or after ``end``."""
    while len(node.children) > 1 and node.children[1].start >= end:
        node = replace(node.children[0], names=node.names)
    children = [
        _truncate_node(child, end)
        for child in node.children[:FIELDS]
        if child.start < end
    ]
    return replace(node, children=children)


def _best_alignment(left: list[_Node], right: list[_Node]) -> tuple[float, tuple]:
    """Return the total similarity and node pairs of the best order-preserving alignment."""
    row = [(0.0, ())] * (len(right) + 1)
    for left_node in left:
        prev_row = row[:]
        for i, right_node in enumerate(right):
            options = [row[i], prev_row[i + 1]]
            if similarity := _node_similarity(left_node, right_node):
                options.append(
                    (
                        prev_row[i][0] + similarity,
                        (*prev_row[i][1], (left_node, right_node)),
                    )
                )
            row[i + 1] = max(options, key=lambda option: option[0])
    return row[-1]


def _node_similarity(left: _Node, right: _Node) -> float:
    if left.names.isdisjoint(right.names):
        return 0
    text_score = sum(a == b for a, b in zip(left.form, right.form)) / 4
    return (
        1
        + (left.style == right.style)
        + text_score
        + _best_alignment(left.children, right.children)[0]
    )
