"""Jobs over raw board pages: row extraction, ingest with quarantine, merge, scans."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardfeed.functions.columns import BOARD_ZONE
from boardfeed.operators import daytable, params
from boardfeed.operators.storage import broadcast_if_small, materialize
from boardfeed.sources import pages, tables


def page_rows_extract(spark: SparkSession, base: str) -> DataFrame:
    """Board rows of every raw page; a page stored twice counts once."""
    parsed = pages.parse_pages(tables.snap_pages(spark, base))
    return pages.page_rows(parsed).distinct()


def page_outcomes(raw_pages: DataFrame) -> DataFrame:
    """Outcome per distinct path (its latest copy): rows kept and 'no_table' / 'empty' / 'parsed'.

    Pages are parsed where they are read and only the small parse results
    are shuffled to pick each path's latest copy; the raw html never moves.
    """
    parsed = pages.parse_pages(raw_pages.select("path", "mtime", "html"))
    summary = parsed.select("path", "mtime", "length", "has_table", F.size("rows").alias("_n"))
    latest = summary.groupBy("path").agg(
        F.max_by(F.struct("mtime", "length", "has_table", "_n"), F.col("mtime")).alias("_r")
    )
    n = F.col("_r._n").cast("int")
    return latest.select(
        "path", F.col("_r.mtime").alias("mtime"), F.col("_r.length").alias("length"), n.alias("n_rows"),
        F.when(~F.col("_r.has_table"), F.lit("no_table")).when(n == 0, F.lit("empty")).otherwise(F.lit("parsed")).alias("outcome"),
    )


def snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of parsing every raw page once (see ``ingest_pages`` for the writing job)."""
    return page_outcomes(tables.snap_pages(spark, base))


INGESTED_SCHEMA = "path string, mtime timestamp_ntz, length bigint, n_rows int, outcome string, run string"


def _ingested(spark: SparkSession, out: str) -> DataFrame | None:
    """Outcomes of all pages that finished runs have ingested; None before the first run."""
    try:
        return spark.read.schema(INGESTED_SCHEMA).parquet(f"{out.rstrip('/')}/ingested")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingested_table(spark: SparkSession, out: str, name: str = "rows") -> DataFrame:
    """What finished runs of ``ingest_pages`` wrote to ``rows`` or ``quarantine``; leftovers of stopped runs don't count."""
    finished = _ingested(spark, out).select("run").distinct()
    return spark.read.parquet(f"{out.rstrip('/')}/{name}").join(finished, "run", "left_semi").drop("run")


def ingest_pages(raw_pages: DataFrame, out: str) -> DataFrame:
    """Parse pages not ingested before and add them to the parsed-rows table.

    ``out`` holds ``rows/`` (board rows by run and capture day, all cells
    text), ``quarantine/`` (pages without a table or without board rows: path,
    mtime, reason) and ``ingested/`` (one outcome row per page). A run counts
    once its outcomes are written, last of all: read the tables with
    ``ingested_table``, which leaves out what a stopped run wrote. Pages already
    ingested are skipped by path, so a rerun writes nothing new. Returns the
    outcome of every page of ``raw_pages``, from this run or an earlier one.
    """
    spark, root, run = raw_pages.sparkSession, out.rstrip("/"), F.lit(f"run-{uuid.uuid4().hex}")
    done, todo = _ingested(spark, out), raw_pages
    if done is not None:
        # the small listing tells what is new, so that known pages are neither parsed nor moved
        fresh = raw_pages.select("path").distinct().join(done, "path", "left_anti")
        todo = raw_pages.join(broadcast_if_small(fresh), "path", "left_semi")
    parsed = materialize(pages.latest_per_path(pages.parse_pages(todo)))
    if not parsed.isEmpty():
        rows = pages.page_rows(parsed).withColumns({"day": F.to_date("mtime"), "run": run})
        rows.write.mode("append").partitionBy("run", "day").parquet(f"{root}/rows")
        outcomes = pages.outcome(parsed).withColumn("run", run)
        quarantined(outcomes).withColumn("run", run).write.mode("append").partitionBy("run").parquet(f"{root}/quarantine")
        outcomes.write.mode("append").parquet(f"{root}/ingested")
        done = _ingested(spark, out)
    if done is None:
        return pages.outcome(parsed)
    return done.drop("run").join(raw_pages.select("path").distinct(), "path", "left_semi")


def quarantined(outcomes: DataFrame) -> DataFrame:
    """path, mtime and reason ('no_table' or 'no_rows') of the pages that gave no board rows."""
    reason = F.when(F.col("outcome") == "no_table", "no_table").otherwise("no_rows")
    return outcomes.where(F.col("outcome") != "parsed").select("path", "mtime", reason.alias("reason"))


def page_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Pages that cannot yield board rows: 'no_table' or 'no_rows'."""
    return quarantined(page_outcomes(tables.snap_pages(spark, base)))


def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` rows into ``existing`` keyed by (path, row_no).

    Columns are matched by name (missing ones NULL). Equal repeats collapse;
    for one key with different values the latest ``loaded_at`` wins, ties
    to the larger score text. Merging the same input again changes nothing.
    """
    both = existing.unionByName(incoming, allowMissingColumns=True)
    cols = [c for c in both.columns]
    win = F.max_by(F.struct(*cols), F.struct(F.col("loaded_at"), F.col("score")))
    return both.groupBy("path", "row_no").agg(win.alias("_r")).select("_r.*")


def _rows_of_pages(spark: SparkSession, base: str) -> DataFrame:
    """Board rows of the raw pages, which arrive at their capture time."""
    return pages.page_rows(pages.parse_pages(tables.snap_pages(spark, base))).withColumn("loaded_at", F.col("mtime"))


def snapshot_rows_merge(spark: SparkSession, base: str) -> DataFrame:
    """Parsed-rows table merged with the rows of raw pages (page rows arrive at their mtime)."""
    merged = merge_rows(tables.snap_rows(spark, base), _rows_of_pages(spark, base))
    return merged.select(*[f.name for f in tables.SNAP_ROWS.fields])


def update_stored_rows(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Merge parsed rows and the rows of raw pages into the day table under ``root``; returns the changed days."""
    incoming = tables.snap_rows(spark, base).unionByName(_rows_of_pages(spark, base), allowMissingColumns=True)
    return daytable.merge_days(spark, root, incoming, merge_rows)


def with_ordinal(df: DataFrame, order: list[str], parts: int | None = None) -> DataFrame:
    """Add a 1-based ``ordinal`` by ``order`` without funnelling rows through one task.

    Rows are range-partitioned and numbered inside each partition; each
    partition's offset is the row count of the partitions before it.
    """
    spark = df.sparkSession
    n = parts or max(spark.sparkContext.defaultParallelism, 1)
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    w = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    return numbered.join(F.broadcast(offsets), "_pid").withColumn("ordinal", (F.col("_off") + F.col("_rn")).cast("bigint")).drop(
        "_pid", "_rn", "_off"
    )


def capture_scan_since(spark: SparkSession, base: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Board pages captured at or after ``cutoff`` (default: saved mark + 1 s), numbered in capture order."""
    if cutoff is None:
        cutoff = params.cutoff_from_mark(tables.marks(spark, base))
    listing = tables.snap_pages(spark, base).select("path", "mtime")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    pages_since = listing.where(name.startswith("board_") & name.endswith(".html") & (F.col("mtime") >= params.ts_lit(cutoff)))
    latest = pages_since.groupBy("path").agg(F.max("mtime").alias("mtime"))
    return with_ordinal(latest, ["mtime", "path"]).select("ordinal", "path", "mtime")


CAPTURE_SCAN_SINCE_SQL = """
SELECT row_number() OVER (ORDER BY mtime, path) AS ordinal, path, mtime FROM (
  SELECT path, max(mtime) AS mtime FROM snap_pages
  WHERE regexp_extract(path, '([^/]*)$', 1) LIKE 'board\\_%' ESCAPE '\\' AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.html'
    AND mtime >= (SELECT max(last_get) FROM marks) + INTERVAL 1 SECOND
  GROUP BY path)
"""


def capture_time_from_name(spark: SparkSession, base: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Capture instant (UTC) recovered from each parsed snapshot's local-time file name.

    An ambiguous local time takes the earlier instant; a local time that
    does not exist, or a name that does not parse, gives no row. Keeps
    instants at or after ``cutoff`` (default: saved mark + 1 s).
    """
    if cutoff is None:
        cutoff = params.cutoff_from_mark(tables.marks(spark, base))
    # One path per capture file: written once so the name parsing below runs
    # per file rather than being pushed down to every board row.
    paths = materialize(tables.snap_rows(spark, base).select("path").distinct())
    return name_times(paths, cutoff)


# A capture file name: local 'YYYY-MM-DD HH:MM:SS' with an optional fraction of a second.
NAME_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def name_times(paths: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """``path, name_time``: the UTC instant written (as local time) in each file name.

    Names that do not parse and local times skipped by a clock change give
    no row; a repeated local hour takes its earlier instant. The name has a
    fixed layout once it matches ``NAME_TIME_PATTERN``, so its fields are
    cut by position.
    """
    file_name = F.substring_index(F.col("path"), "/", -1)
    name = F.when(file_name.endswith(".rds"), F.expr("substring(substring_index(path, '/', -1), 1, length(substring_index(path, '/', -1)) - 4)")).otherwise(file_name)
    named = paths.select("path", name.alias("_name"))
    n = F.col("_name")

    def field(start: int, length: int):
        return F.substring(n, start, length).cast("int")

    fraction = F.substring(n, 21, 6)
    micros = F.rpad(F.when(fraction == "", F.lit("0")).otherwise(fraction), 6, "0").cast("int")
    secs = (field(18, 2) * F.lit(1_000_000) + micros).cast("decimal(16,6)") / F.lit(1_000_000)
    local = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), secs)
    parsed = named.where(n.rlike(NAME_TIME_PATTERN)).select("path", local.alias("_local"))
    utc = F.convert_timezone(F.lit(BOARD_ZONE), F.lit("UTC"), F.col("_local"))
    out = parsed.select("path", "_local", utc.alias("name_time")).withColumn(
        "_back", F.convert_timezone(F.lit("UTC"), F.lit(BOARD_ZONE), F.col("name_time"))
    )
    keep = F.col("_back") == F.col("_local")
    if cutoff is not None:
        keep = keep & (F.col("name_time") >= params.ts_lit(cutoff))
    return out.where(keep).select("path", "name_time")


CAPTURE_TIME_FROM_NAME_SQL = """
WITH n AS (SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.rds$', '') AS name
           FROM (SELECT DISTINCT path FROM snap_rows)),
p AS (SELECT path, name,
        regexp_extract(name, '^(\\d{4})-(\\d{2})-(\\d{2}) (\\d{2}):(\\d{2}):(\\d{2})(?:\\.(\\d{1,6}))?$',
                       ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS x
      FROM n WHERE regexp_full_match(name, '(\\d{4})-(\\d{2})-(\\d{2}) (\\d{2}):(\\d{2}):(\\d{2})(\\.\\d{1,6})?')),
l AS (SELECT path, make_timestamp(x.y::BIGINT, x.mo::BIGINT, x.d::BIGINT, x.h::BIGINT, x.mi::BIGINT, x.s::DOUBLE)
        + to_microseconds(CAST(rpad(CASE WHEN x.f = '' THEN '0' ELSE x.f END, 6, '0') AS BIGINT)) AS loc FROM p),
u AS (SELECT path, loc, timezone('UTC', timezone('America/Toronto', loc)) AS name_time FROM l)
SELECT path, name_time FROM u
WHERE timezone('America/Toronto', timezone('UTC', name_time)) = loc
  AND name_time >= (SELECT max(last_get) FROM marks) + INTERVAL 1 SECOND
"""
