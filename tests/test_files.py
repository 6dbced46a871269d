import datetime as dt
import os

import pyarrow.parquet as pq

from boardfeed.sources import files, pages


def _utc_seconds(ts: dt.datetime) -> float:
    return ts.replace(tzinfo=dt.timezone.utc).timestamp()


def _land(root, agent, name, html, when):
    folder = os.path.join(root, agent)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(html)
    os.utime(path, (_utc_seconds(when), _utc_seconds(when)))
    return path


def _some_pages(odd, n):
    html = pq.read_table(os.path.join(odd, "snap_pages.parquet"), columns=["html"]).column(0).to_pylist()
    with_rows = [h for h in html if pages.board_rows(h)[1]]
    return with_rows[:n]


def test_page_files_batch_read_with_cutoff(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "snap")
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    h = _some_pages(odd, 3)
    _land(root, "a001", "board_20260301_050000.html", h[0], t0)
    _land(root, "a001", "board_20260301_050200.html", h[1], t0 + dt.timedelta(minutes=2))
    _land(root, "a002", "board_20260301_050400.html", h[2], t0 + dt.timedelta(minutes=4))
    # stray files of a capture folder: parsed snapshot, log, screenshot
    _land(root, "a001", "2026-03-01 05:00:00.0000.rds", "x", t0)
    _land(root, "a001", "capture.log", "x", t0)
    got = {os.path.basename(r.path): r for r in files.read_page_files(spark, root).collect()}
    assert sorted(got) == ["board_20260301_050000.html", "board_20260301_050200.html", "board_20260301_050400.html"]
    first = got["board_20260301_050000.html"]
    assert first.mtime == t0 and first.html == h[0] and first.length == len(h[0].encode("utf-8"))
    since = files.read_page_files(spark, root, since=t0 + dt.timedelta(minutes=2)).collect()
    assert sorted(os.path.basename(r.path) for r in since) == ["board_20260301_050200.html", "board_20260301_050400.html"]
    rows = pages.page_rows(pages.parse_pages(files.read_page_files(spark, root))).collect()
    assert len(rows) == sum(len(pages.board_rows(x)[1]) for x in h)
