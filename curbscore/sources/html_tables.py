"""Extract table rows from stored HTML pages.

Spark's regular expressions cannot match nested tables, so this is the only parsing step that
runs in Python. It maps over Arrow batches of pages and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from curbscore.execution import register_pickle_by_value, repartition_small_scan

register_pickle_by_value(__name__)

# Matches one markup token and the text that follows it.
_TOKEN_PATTERN = re.compile(
    r"""<(?: (?P<script>script|style)(?=[\s/>])[^>]*+>?(?P<code>.*?)(?:</(?P=script)\s*>|\Z)
           | (?P<tag>/?[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+>?
        )(?P<text>[^<]*+(?:<(?![a-z!?/])[^<]*+)*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_ENTITY_PATTERN = re.compile(r"&#([0-9]{9,})")


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating numeric references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python raises an error when converting
    a string with thousands of digits to an integer.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_ENTITY_PATTERN.sub(lambda entity: f"&#0{entity[1].lstrip('0')[:8]}", text)
    )


def _parse_css_classes(attributes: str) -> list[str]:
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == "class":
            return re.split(r"[ \t\r\n\f]+", _decode_entities("".join(value_groups)))
    return []


def parse_table_cells(
    html: str, css_class: str, table_index: int = 0
) -> list[list[str]]:
    """Return each row's ``td`` texts from the ``table_index``-th table with the given CSS class."""
    tokens = iter(_TOKEN_PATTERN.findall(html))
    table_start_tags = (
        tag
        for _, _, tag, attributes, _ in tokens
        if tag.lower() == "table" and css_class in _parse_css_classes(attributes)
    )
    # Advance past the table's start tag, or exhaust the tokens if there is no such table.
    next(islice(table_start_tags, table_index, None), None)

    rows: list[list[list[str]]] = []
    # Track the open rows and cells, those enclosing the current table, and a stack of the
    # enclosing state for each outer table.
    open_rows = ()
    open_cells = ()
    outer_rows = ()
    outer_cells = ()
    table_stack = []
    for _, code, tag, _, text in tokens:
        match tag.lower():
            case "td":
                cell: list[str] = []
                open_cells = (*outer_cells, cell)
                for row in open_rows:
                    row.append(cell)
            case "/td" | "th":
                open_cells = outer_cells
            case "tr":
                rows.append([])
                open_rows = (*outer_rows, rows[-1])
                open_cells = outer_cells
            case "/tr":
                open_rows, open_cells = outer_rows, outer_cells
            case "table":
                table_stack.append((outer_rows, outer_cells))
                outer_rows, outer_cells = open_rows, open_cells
            case "/table" if table_stack:
                open_rows, open_cells = outer_rows, outer_cells
                outer_rows, outer_cells = table_stack.pop()
            case "/table":
                break
        for cell in open_cells:
            cell.append(code + _decode_entities(text))
    return [["".join(cell).strip() for cell in row] for row in rows]


def extract_table_rows(
    pages_df: DataFrame, css_class: str = "wikitable", table_index: int = 0
) -> DataFrame:
    """Return ``(page_id, row_pos, cells)`` for every row after the header of each page's table.

    Cells hold the text of ``td`` elements, with tags and comments removed, entities decoded and
    whitespace trimmed. An unclosed cell or row ends where the next begins. A nested table's cells
    appear in both the outer row and their own row. Pages without the table produce no rows.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [
                parse_table_cells(page.as_py(), css_class, table_index)[1:]
                for page in batch["html"]
            ]
            rows = pa.array(tables, pa.list_(pa.list_(pa.string())))
            yield pa.record_batch({"page_id": batch["page_id"], "rows": rows})

    html_df = repartition_small_scan(
        pages_df.select("page_id", "html").filter(col("html").isNotNull())
    )
    return (
        html_df.mapInArrow(parse_batches, "page_id long, rows array<array<string>>")
        .select("page_id", posexplode("rows").alias("index", "cells"))
        .select("page_id", (col("index") + 1).cast("long").alias("row_pos"), "cells")
    )
