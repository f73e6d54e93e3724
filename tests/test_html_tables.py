"""Test HTML table extraction. The malformed markup in these tests is synthetic."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbscore.sources.html_tables import parse_table_cells

TABLE_OPEN_TAG = "<table class='list'>"


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        ("<p>no table</p>", []),
        ("<table class='list-key'><tr><td>a</table>", []),
        (
            "<table class='LIST' data-class='list' title='class=list'><tr><td>a</table>",
            [],
        ),
        ('<TABLE CLASS="plain  list"><TR><TD ALIGN=left>a</TD></TR></TABLE>', [["a"]]),
        (
            f"<!-- {TABLE_OPEN_TAG}<tr><td>x --><table class=list><tr><td>a<!-- <td> -->b",
            [["ab"]],
        ),
        (
            f'<script>"{TABLE_OPEN_TAG}<tr><td>x"</script>{TABLE_OPEN_TAG}<tr><td>a',
            [["a"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<tr><th>h<tr><td>a<th>h<td>b</table>after",
            [[], ["a", "b"]],
        ),
        (f"{TABLE_OPEN_TAG}<tr><td>a</td>between<td>b</tr>outside", [["a", "b"]]),
        (
            f"{TABLE_OPEN_TAG}<tr><td>&nbsp;a &amp;lt; &#233;&#x27;&mdash;\n",
            [["a &lt; é'—"]],
        ),
        (f'{TABLE_OPEN_TAG}<tr><td><span title="1 > 0">a</span> < <b>b', [["a < b"]]),
        (
            f"{TABLE_OPEN_TAG}<tr><td>a<table><tr><td>b<td>c</table>d<td>e",
            [["abcd", *"bce"], ["b", "c"]],
        ),
        (
            f"{TABLE_OPEN_TAG}<tr><td>a</table>{TABLE_OPEN_TAG}<tr><td>second</table>",
            [["a"]],
        ),
        (f'{TABLE_OPEN_TAG}<tr><td>cut<a href="/pla', [["cut"]]),
    ],
)
def test_parses_markup_edge_cases(html, rows):
    assert parse_table_cells(html, "list") == rows


def test_decodes_very_long_numeric_entities():
    out_of_range, zero_padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    page = f"<table class='{out_of_range} list'><tr><td>{out_of_range}<td>{zero_padded}"
    assert parse_table_cells(page, "list") == [["\ufffd", "A"]]


def test_selects_table_by_index():
    assert parse_table_cells(
        f"{TABLE_OPEN_TAG}<tr><td>a</table>{TABLE_OPEN_TAG}<tr><td>b</table>", "list", 1
    ) == [["b"]]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text(), max_size=4), max_size=4), st.booleans())
def test_cell_text_round_trips_through_html(rows, use_closing_tags):
    cell_close_tag, row_close_tag = ("</td>", "</tr>") if use_closing_tags else ("", "")
    body = "".join(
        "<tr>"
        + "".join(f"<td>{escape(cell)}{cell_close_tag}" for cell in row)
        + row_close_tag
        for row in rows
    )
    assert parse_table_cells(TABLE_OPEN_TAG + body, "list") == [
        [cell.strip() for cell in row] for row in rows
    ]


@pytest.mark.parametrize(
    "noise", ["<a ", "<!--", "<script>", "<script ", "<", '<a b="']
)
def test_handles_long_runs_of_unclosed_markup(noise):
    assert parse_table_cells(
        f"{TABLE_OPEN_TAG}<tr><td>a</td>" + noise * 200_000, "list"
    ) == [["a"]]
