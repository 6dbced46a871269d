import os

import pytest
from pyspark.sql import functions as F
from boardfeed.plans import pages as jobs
from boardfeed.sources import pages, tables
from tests.oracle import assert_same_rows


def test_parser_rules():
    # made-up page: a day header, padded cells with entities and line breaks,
    # a nested table inside the score cell, a short row and a kick-off 'TBC'
    html = (
        "<html><body><table class='nav'><tr><td>menu</td><td>a:b</td></tr></table>"
        "<table><tr><th>League</th><th>KO</th></tr>"
        "<tr><td>02/03/2026 Monday</td></tr>"
        "<tr><td>\n ESP D1 </td><td>19:00</td><td>12&#39;</td><td>A &amp; B</td>"
        "<td>1 - 0<table><tr><td>x</td><td>9:9</td></tr></table></td><td>C</td><td>more</td></tr>"
        "<tr><td>X</td><td>TBC</td><td></td></tr>"
        "<tr><td>ENG D1</td><td>20:00</td><td>FT</td><td>D</td><td>2 - 2</td></tr>"
        "</table><table><tr><td>second</td><td>1:1</td></tr></table></body></html>"
    )
    has_table, rows = pages.board_rows(html)
    assert has_table
    # the first table in document order is the navigation table
    assert [r["league"] for r in rows] == ["menu"]
    has_table, rows = pages.board_rows(html.split("</table>", 1)[1])
    assert [(r["row_no"], r["league"], r["ko"], r["t1"], r["score"], r["t2"]) for r in rows] == [
        (1, "ESP D1", "19:00", "A & B", "1 - 0x9:9", "C"),
        (2, "ENG D1", "20:00", "D", "2 - 2", None),
    ]


def test_pages_without_table_or_cut_short():
    assert pages.board_rows("<html><p>Service unavailable</p></html>") == (False, [])
    assert pages.board_rows(None) == (False, [])
    has_table, rows = pages.board_rows("<table><tr><td>ESP D1</td><td>19:00</td><td>HT</td><td>A</td><td>0 -")
    assert has_table and rows[0]["score"] == "0 -" and rows[0]["t2"] is None


def _page_from_rows(rows):
    cells = "".join(
        "<tr>" + "".join(f"<td> {'' if v is None else v} </td>" for v in (r.league, r.ko, r.status, r.t1, r.score, r.t2)) + "</tr>"
        for r in rows
    )
    return f"<table><tr><td>02/03/2026</td></tr>{cells}</table>"


def test_round_trip_from_parsed_rows(spark, sf001):
    # pages rebuilt from stored rows of a few captures must parse back to the same cells
    src = tables.snap_rows(spark, sf001).where(
        F.col("league").isNotNull() & ~F.col("league").contains("/") & F.col("ko").contains(":")
        & F.col("league").isNotNull() & F.col("t1").isNotNull() & F.col("status").isNotNull() & F.col("score").isNotNull() & F.col("t2").isNotNull()
    ).distinct()
    paths = [r.path for r in src.select("path").distinct().orderBy("path").limit(5).collect()]
    for path in paths:
        rows = sorted(src.where(F.col("path") == path).collect(), key=lambda r: r.row_no)
        _, parsed = pages.board_rows(_page_from_rows(rows))
        strip = lambda v: v.strip() if isinstance(v, str) else v
        assert [(p["league"], p["t1"], p["score"], p["t2"]) for p in parsed] == [
            (strip(r.league), strip(r.t1), strip(r.score), strip(r.t2)) for r in rows
        ]


def test_page_jobs_on_real_pages(spark, sf001):
    outcomes = jobs.snapshot_ingest(spark, sf001)
    n_paths = tables.snap_pages(spark, sf001).select("path").distinct().count()
    assert outcomes.count() == n_paths
    rows = jobs.page_rows_extract(spark, sf001)
    parsed_total = outcomes.agg(F.sum("n_rows")).first()[0]
    assert rows.count() == parsed_total
    assert rows.groupBy("path", "row_no").count().where("count > 1").count() == 0
    q = jobs.page_quarantine(spark, sf001)
    assert q.count() == outcomes.where("outcome <> 'parsed'").count()


def test_ingest_rerun_writes_nothing_new(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "parsed")
    raw = tables.snap_pages(spark, odd)
    first = sorted(jobs.ingest_pages(raw, out).collect())
    assert first == sorted(jobs.snapshot_ingest(spark, odd).collect())
    files = {f for _, _, names in os.walk(out) for f in names}
    assert sorted(jobs.ingest_pages(raw, out).collect()) == first
    assert {f for _, _, names in os.walk(out) for f in names} == files
    rows = jobs.ingested_table(spark, out)
    assert rows.count() == rows.select("path", "row_no").distinct().count() == sum(r.n_rows for r in first)
    assert sorted(jobs.ingested_table(spark, out, "quarantine").collect()) == sorted(jobs.page_quarantine(spark, odd).collect())


def test_ingest_repeated_after_a_stop_counts_every_row_once(spark, odd, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "parsed")
    raw = tables.snap_pages(spark, odd)
    jobs.ingest_pages(raw.where(F.xxhash64("path") % 2 == 0), out)

    def stop(outcomes):
        raise RuntimeError("stopped after the rows were written")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "quarantined", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.ingest_pages(raw, out)
    outcomes = jobs.ingest_pages(raw, out)
    assert sorted(outcomes.collect()) == sorted(jobs.snapshot_ingest(spark, odd).collect())
    rows = jobs.ingested_table(spark, out)
    assert spark.read.parquet(os.path.join(out, "rows")).count() > rows.count()
    assert rows.count() == rows.select("path", "row_no").distinct().count() == outcomes.agg(F.sum("n_rows")).first()[0]


def test_merge_is_idempotent(spark, odd):
    merged = jobs.snapshot_rows_merge(spark, odd)
    assert merged.groupBy("path", "row_no").count().where("count > 1").count() == 0
    again = jobs.merge_rows(merged, merged)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_capture_scans_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(jobs.capture_scan_since(spark, base), base, jobs.CAPTURE_SCAN_SINCE_SQL)
    assert_same_rows(jobs.capture_time_from_name(spark, base), base, jobs.CAPTURE_TIME_FROM_NAME_SQL)


def test_name_times_across_clock_changes(spark):
    # made-up names around the 2026 clock changes in the board's zone
    df = spark.createDataFrame(
        [("snap/a/2026-03-08 02:30:00.5.rds",), ("snap/a/2026-11-01 01:30:00.rds",), ("snap/a/junk.rds",),
         ("snap/a/2026-03-02 10:00:00.123456.rds",), ("snap/a/2026-13-02 10:00:00.rds",)],
        "path string",
    )
    got = {r.path: str(r.name_time) for r in jobs.name_times(df, None).collect()}
    assert got == {
        "snap/a/2026-11-01 01:30:00.rds": "2026-11-01 05:30:00",
        "snap/a/2026-03-02 10:00:00.123456.rds": "2026-03-02 15:00:00.123456",
    }


def test_merge_keeps_latest_arrival_then_larger_score(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    later = t0 + dt.timedelta(minutes=5)
    schema = "path string, row_no int, mtime timestamp_ntz, score string, loaded_at timestamp_ntz"
    # made-up rows: a repeated copy, a key re-sent later with another score, a tie on arrival time
    existing = spark.createDataFrame(
        [("p1", 1, t0, "0 - 0", t0), ("p1", 1, t0, "0 - 0", t0), ("p1", 2, t0, "1 - 0", t0), ("p2", 1, t0, "0 - 1", later)],
        schema,
    )
    incoming = spark.createDataFrame(
        [("p1", 2, t0, "1 - 1", later), ("p2", 1, t0, "0 - 2", later), ("p3", 1, t0, None, t0)], schema
    )
    got = sorted(tuple(r) for r in jobs.merge_rows(existing, incoming).select("path", "row_no", "score").collect())
    assert got == [("p1", 1, "0 - 0"), ("p1", 2, "1 - 1"), ("p2", 1, "0 - 2"), ("p3", 1, None)]


def test_page_cut_inside_a_tag_leaves_no_tag_in_the_cells():
    from boardfeed.sources.pages import board_rows

    page = "<table><tr><td>ESP D1</td><td>20:00</td><td>12'</td><td>Foo"  # made-up page
    for end in ("", "<", "</", "</t", "</td", '<b class="x'):
        assert board_rows(page + end)[1][0]["t1"] == "Foo", end


def test_few_pages_are_parsed_at_once():
    """A batch can hold hundreds of pages, whose cells take many times its size."""
    import pyarrow as pa

    n, page = 3 * pages.PAGES_AT_ONCE + 1, "<table><tr><td>L</td><td>10:00</td></tr></table>"
    html = [page] * (n - 2) + [None, "no table"]
    batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(n)], "mtime": [None] * n, "length": [1] * n, "html": html})
    parts = list(pages._parse_batches(iter([batch])))
    assert [len(p) for p in parts] == [pages.PAGES_AT_ONCE] * 3 + [1]
    parsed = pa.Table.from_batches(parts).to_pylist()
    assert [r["path"] for r in parsed] == [str(i) for i in range(n)]
    assert [r["has_table"] for r in parsed] == [True] * (n - 2) + [False] * 2
    assert parsed[0]["rows"][0] == {"row_no": 1, "league": "L", "ko": "10:00", "status": None, "t1": None, "score": None, "t2": None}


def _save_pages(spark, folder):
    """Made-up pages, more than are parsed at once: with a game, without a table and without rows in turn."""
    texts = ["<table><tr><td>L</td><td>10:00</td></tr></table>", "<p>busy</p>", "<table></table>"]
    found = [(f"p{i:03}", texts[i % 3]) for i in range(3 * pages.PAGES_AT_ONCE)]
    df = spark.createDataFrame(found, "path string, html string")
    at = F.lit("2026-03-01 10:00:00").cast("timestamp_ntz")
    df.select("path", at.alias("mtime"), F.octet_length("html").cast("long").alias("length"), "html").coalesce(1).write.parquet(f"{folder}/snap_pages.parquet")
    return [p for p, _ in found]


def test_quarantine_lists_pages_of_every_part_of_a_batch(spark, scratch_dir):
    paths = _save_pages(spark, scratch_dir)
    got = {r.path: r.reason for r in jobs.page_quarantine(spark, scratch_dir).collect()}
    assert got == {p: ("no_table", "no_rows")[i % 3 - 1] for i, p in enumerate(paths) if i % 3}


def test_ingest_reports_pages_of_every_part_of_a_batch(spark, scratch_dir):
    paths = _save_pages(spark, scratch_dir)
    got = {r.path: (r.outcome, r.n_rows) for r in jobs.snapshot_ingest(spark, scratch_dir).collect()}
    assert got == {p: (("parsed", 1), ("no_table", 0), ("empty", 0))[i % 3] for i, p in enumerate(paths)}
