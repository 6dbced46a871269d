"""Raw board pages: parse the first HTML table of every page into board rows.

Rule: the page's first ``<table>`` element in document order; its own
``<tr>`` rows (not those of tables nested inside); cells are a row's direct
``<td>``/``<th>`` children; a cell's text is all its descendant text with
entities decoded and outer white space removed. The first six cells are
league, kick-off, status, home, score, away (missing cells NULL). A row is
a board row when its first cell lacks '/' (day headers carry a date) and its
second cell contains ':' (a kick-off time). Unclosed elements of a page cut
short are closed at its end.

Parsing runs in ``mapInArrow`` with the standard-library HTML parser: one
pass per page, no shuffle, pages stay on the executors that read them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardfeed.functions.columns import local_clock
from boardfeed.sources.tables import BOARD_CELLS

PARSED_SCHEMA = (
    "path string, mtime timestamp_ntz, length bigint, has_table boolean, "
    "rows array<struct<row_no:int,league:string,ko:string,status:string,t1:string,score:string,t2:string>>"
)
ROWS_TYPE = pa.list_(pa.struct([("row_no", pa.int32()), *[(c, pa.string()) for c in BOARD_CELLS]]))
# Pages whose cells a task holds as Python objects at once.
PAGES_AT_ONCE = 16
ROW_COLUMNS = ["path", "row_no", "mtime", "time"] + BOARD_CELLS


# What is left of a tag when a page is cut inside it.
UNFINISHED_TAG = re.compile(r"<([/!A-Za-z][^<>]*)?\Z")


class _FirstTable(HTMLParser):
    """Collects the cell texts of the rows of the first table of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.seen_table = False
        self.depth = 0
        self.done = False
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.seen_table:
                self.seen_table, self.depth = True, 1
            elif self.depth >= 1:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th") and self._row is not None:
            self._close_cell()
            self._cell = []

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth == 1:
            if tag == "tr":
                self._close_row()
            elif tag in ("td", "th"):
                self._close_cell()

    def handle_data(self, data):
        if self.depth >= 1 and self._cell is not None:
            self._cell.append(data)

    def finish(self) -> None:
        self.close()
        if not self.done:
            self._close_row()


def board_rows(html: str | None) -> tuple[bool, list[dict]]:
    """(page has a table, kept board rows with 1-based ``row_no``)."""
    parser = _FirstTable()
    if html:
        parser.feed(UNFINISHED_TAG.sub("", html))
    parser.finish()
    kept = []
    for cells in parser.rows:
        if len(cells) < 2 or "/" in cells[0] or ":" not in cells[1]:
            continue
        padded = (cells + [None] * 6)[:6]
        kept.append({"row_no": len(kept) + 1, **dict(zip(BOARD_CELLS, padded))})
    return parser.seen_table, kept


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse a few pages at a time: the cells of all pages of a batch take many times its size."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            has_table, rows = zip(*(board_rows(html.as_py()) for html in part["html"]), strict=True)
            parsed = {"has_table": pa.array(has_table, pa.bool_()), "rows": pa.array(rows, ROWS_TYPE)}
            yield pa.RecordBatch.from_pydict({c: part[c] for c in ("path", "mtime", "length")} | parsed)


def spread(pages: DataFrame) -> DataFrame:
    """Give CPU-heavy per-page work at least one partition per core.

    A large page table already arrives in many file splits and is left as
    it is; only a table read as fewer splits than cores (a file with one
    row group) is redistributed round-robin.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per input page: path, mtime, UTF-8 length of the html, has_table, parsed rows."""
    src = spread(pages.select("path", "mtime", F.octet_length("html").cast("bigint").alias("length"), "html"))
    return src.mapInArrow(_parse_batches, PARSED_SCHEMA)


def page_rows(parsed: DataFrame) -> DataFrame:
    """Board rows of parsed pages with the capture clock of each page."""
    return parsed.select("path", "mtime", F.inline("rows")).select(
        "path", "row_no", "mtime", local_clock("mtime").alias("time"), *BOARD_CELLS
    )


def outcome(parsed: DataFrame) -> DataFrame:
    """Per page: number of kept rows and outcome 'no_table', 'empty' or 'parsed'."""
    n = F.size("rows").cast("int")
    return parsed.select(
        "path", "mtime", "length", n.alias("n_rows"),
        F.when(~F.col("has_table"), F.lit("no_table")).when(n == 0, F.lit("empty")).otherwise(F.lit("parsed")).alias("outcome"),
    )


def latest_per_path(df: DataFrame) -> DataFrame:
    """One row per path: the one with the latest mtime (repeated pages are copies)."""
    return df.groupBy("path").agg(F.max_by(F.struct(*df.columns), F.col("mtime")).alias("_r")).select("_r.*")
