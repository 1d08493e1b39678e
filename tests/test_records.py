"""Tests for HTML record extraction and column alignment. All markup is synthetic."""

from __future__ import annotations

import time

import pytest

from hiretrace.functions.records import record_groups


def get_largest_group(html):
    """Return heading, header flags and columns of the multi-record group with the most cells."""
    groups = [group for group in record_groups(html) if len(group[2]) > 1]
    heading, _, records, _ = max(
        groups, key=lambda group: sum(len(row[4]) for row in group[2])
    )
    rows = [{cell[0]: cell[2] for cell in record[4]} for record in records]
    columns = {tuple(row.get(column) for row in rows) for column in set().union(*rows)}
    return heading, [record[3] for record in records], columns


def test_columns_stay_aligned_with_missing_or_extra_fields():
    html = """<h2>Open</h2><div>
        <div><h3>Welder</h3><p class=kind>Full-time</p><p class=place>Leeds</p></div>
        <div><span>New</span><h3>Night <b>Nurse</b></h3><p class=place>York</p></div>
        <div><h3>Cook</h3></div>
    </div>"""
    assert get_largest_group(html) == (
        "Open",
        [False] * 3,
        {
            ("Welder", "Night Nurse", "Cook"),
            ("Full-time", None, None),
            ("Leeds", "York", None),
            (None, "New", None),
        },
    )


def test_table_aligns_with_header_despite_empty_and_split_cells():
    html = """<table><thead><tr><th>Team<th>Title<th>Place</tr></thead><tbody>
        <tr><td>Yard<td>Welder<td>Leeds</tr>
        <tr><td><td><b>Cook</b><i>new</i><td>York</tr>
    </tbody></table>"""
    html = html.replace("<th>", "</th><th>").replace("<td>", "</td><td>")
    assert get_largest_group(html)[1:] == (
        [True, False, False],
        {
            ("Team", "Yard", None),
            ("Title", "Welder", "Cook"),
            (None, None, "new"),
            ("Place", "Leeds", "York"),
        },
    )


def test_extracts_records_without_wrapper_elements():
    html = "<h3>Welder</h3><p>Leeds</p><h3>Cook</h3><p>York</p><h2>Contact</h2><p>Write</p>"
    assert get_largest_group(html)[2] == {("Welder", "Cook"), ("Leeds", "York")}


@pytest.mark.parametrize(
    "html",
    [
        "<dl><dt>Welder<dd>Leeds<dt>Cook<dd>York</dl>",
        "<table><tr><td>Welder<td>Leeds<tr><td>Cook<td>York</table>",
        "<table><tr><td><table><tr><td>Welder<td>Leeds<tr><td>Cook<td>York</table></table>",
        "<h3>Welder</h3><p>Leeds<h3>Cook</h3><p>York",
    ],
    ids=["definitions", "table", "table in a table", "paragraphs"],
)
def test_handles_omitted_optional_end_tags(html):
    assert get_largest_group(html)[2] == {("Welder", "Cook"), ("Leeds", "York")}


def test_group_includes_parent_section_of_heading():
    headings = [
        ("h1", "Acme"),
        ("h2", "Jobs"),
        ("h3", "Yard"),
        ("h3", "Care"),
        ("h2", "News"),
    ]
    html = "".join(
        f"<{tag}>{text}</{tag}><a href=/1>More</a>" for tag, text in headings
    )
    sections = {group[0]: group[3] for group in record_groups(html) if group[1]}
    assert sections == {
        "Acme": "",
        "Jobs": "",
        "Yard": "Jobs",
        "Care": "Jobs",
        "News": "",
    }


def test_extracts_links_and_excludes_nav_and_footer():
    nav = "<nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>"
    groups = record_groups(
        f"{nav}<h1>Jobs</h1><a href=/1><b>See</b>more</a><footer><li>C</footer>"
    )
    expected_link = (3, 5, "/1", False, [(0, 3, "See more", True, False)])
    assert groups[-1] == ("Jobs", True, [expected_link], "")
    assert {record[:2] for group in groups for record in group[2]} == {(3, 5)}


@pytest.mark.parametrize(
    "html",
    [
        "<div>x" * 5000,
        "<div>" * 5000 + "x</div>" * 5000,
        "<li><h3>a</h3><p>b</p>" * 5000,
    ],
    ids=["nested at the end", "nested at the start", "long"],
)
def test_parses_deeply_nested_and_long_pages_within_time_limit(html):
    start_time = time.process_time()
    assert record_groups(html)
    assert time.process_time() - start_time < 30
