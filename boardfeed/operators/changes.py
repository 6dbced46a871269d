"""Change feed: which game's score or status changed between consecutive captures.

A game (entity) is identified by trimmed league and trimmed home team, or
by both teams. Observations are ordered by ``(mtime, row_no, path)``.

Skew. A window partitioned by the entity alone puts every observation of a
hot game into one task. ``with_neighbours`` instead partitions by
``(entity, time bucket)`` and computes ``lag``/``lead`` inside each bucket;
only a bucket's first and last rows can have a neighbour in another bucket,
and those come from a small per-entity window over the buckets' edge rows
(the last row of the previous non-empty bucket, the first row of the next).
``changed_rows`` needs no join back to the table: each bucket keeps its
changes and its edge rows, and a window over these few rows settles the edges.
The table is read and shuffled once.

Repeated copies of a capture row are equal in every column and sort next to
each other, so a copy can never be a change against its twin: the previous-
only rule gives the same result on the raw table as on its distinct rows
without a separate distinct pass over the full table. Rules that also look
at the next row drop duplicate output rows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardfeed.functions.columns import game_key, strip

ORDER = ["mtime", "row_no", "path"]
GAME = ["league", "t1"]
FIXTURE = ["league", "t1", "t2"]
# Width of the time buckets that split one game's observations across tasks.
BUCKET_SECONDS = 3600


# Bucket of rows without a capture time: sorts before every real bucket,
# as NULL capture times sort first within a game.
NULL_BUCKET = -(2**62)


def _bucket(order_col: str, seconds: int) -> Column:
    since_epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(order_col))
    return F.coalesce(F.floor(since_epoch / F.lit(seconds)), F.lit(NULL_BUCKET))


def _entity_part(c: str, trim: bool) -> Column:
    """Entity column as a non-NULL join key: 'v' + value, or 'n' for NULL (a value of its own)."""
    v = strip(c) if trim else F.col(c).cast("string")
    return F.coalesce(F.concat(F.lit("v"), v), F.lit("n"))


def with_buckets(df: DataFrame, entity: list[str], order_col: str = "mtime", seconds: int = BUCKET_SECONDS, trim: bool = True) -> DataFrame:
    """Add the entity's key columns ``_e0``, ``_e1``, ... and the time bucket ``_b``.

    Rows dealt out by some of them need no further shuffle for ``detect_changes``.
    """
    keys = [_entity_part(c, trim).alias(f"_e{i}") for i, c in enumerate(entity)]
    return df.select("*", *keys, _bucket(order_col, seconds).alias("_b"))


def _inside_buckets(
    df: DataFrame, entity: list[str], cols: list[str], order: list[str], seconds: int, trim: bool
) -> tuple[list[str], Column, DataFrame]:
    """Entity key columns, the observed values as a struct, and the rows with their bucket ``_b``
    and the values of the neighbours inside it, ``_p`` and ``_n``."""
    ent = [f"_e{i}" for i in range(len(entity))]
    tagged = df if "_b" in df.columns else with_buckets(df, entity, order[0], seconds, trim)
    vals = F.struct(*[F.col(c).alias(c) for c in cols])
    w = Window.partitionBy(*ent, "_b").orderBy(*order)
    return ent, vals, tagged.select("*", F.lag(vals).over(w).alias("_p"), F.lead(vals).over(w).alias("_n"))


def with_neighbours(
    df: DataFrame,
    entity: list[str],
    cols: list[str],
    order: list[str] = ORDER,
    want_next: bool = False,
    bucket_seconds: int = BUCKET_SECONDS,
    trim_entity: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` (and ``next_<c>``) of the entity's neighbouring observation.

    Entity parts are compared after trimming (``trim_entity``); NULL is a
    value of its own. The result has the input's columns plus the neighbour
    columns, with exactly the values ``lag``/``lead`` over a window
    partitioned by the entity would give.

    Plan: one shuffle of the rows by (entity, bucket) and a window inside
    each bucket. The bucket's first and last rows (one or two per bucket)
    are the only rows whose neighbour lies in another bucket; they go
    through a small window per entity ordered by bucket, and the result
    joins back on (entity, bucket), a partitioning the rows already have.
    """
    ent, vals, inner = _inside_buckets(df, entity, cols, order, bucket_seconds, trim_entity)
    keys = ent + ["_b"]
    edge_rows = inner.where(F.col("_p").isNull() | F.col("_n").isNull()).select(
        *keys,
        F.when(F.col("_n").isNull(), vals).alias("_last"),
        F.when(F.col("_p").isNull(), vals).alias("_first"),
    )
    edges = edge_rows.groupBy(*keys).agg(F.max("_last").alias("_last"), F.max("_first").alias("_first"))
    wb = Window.partitionBy(*ent).orderBy("_b")
    links = edges.select(
        *keys,
        F.lag("_last").over(wb).alias("_pl"),
        *([F.lead("_first").over(wb).alias("_nf")] if want_next else []),
    )
    joined = inner.join(links, keys, "left")
    neigh = [
        F.when(F.col("_p").isNull(), F.col("_pl")[c]).otherwise(F.col("_p")[c]).alias(f"prev_{c}") for c in cols
    ]
    if want_next:
        neigh += [
            F.when(F.col("_n").isNull(), F.col("_nf")[c]).otherwise(F.col("_n")[c]).alias(f"next_{c}") for c in cols
        ]
    return joined.select(*df.columns, *neigh)


def changed_from_previous() -> Column:
    """Score differs from the previous observation, or full time was just reached.

    Any comparison with NULL (including a missing previous row) is unknown,
    so the first observation of a game is never a change.
    """
    return (F.col("score") != F.col("prev_score")) | (
        (F.col("status") == F.lit("FT")) & (F.col("prev_status") != F.lit("FT"))
    )


def changed_around() -> Column:
    """Previous-only rule, or the score differs from the next observation."""
    return changed_from_previous() | (F.col("score") != F.col("next_score"))


def changed_rows(df: DataFrame, entity: list[str], around: bool = False, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Rows of ``df`` that are changes, with ``prev_`` and ``next_`` score and status.

    ``around`` also keeps the row just before each change. Inside a bucket only
    its changes, first row and last row are kept; ordered by bucket, a first
    row then follows the last row of the bucket before it.
    """
    rule = changed_around() if around else changed_from_previous()
    cols = ["score", "status"]
    ent, vals, inner = _inside_buckets(df, entity, cols, ORDER, bucket_seconds, True)

    def beside(prev: Column, following: Column) -> dict[str, Column]:
        return {f"prev_{c}": prev[c] for c in cols} | {f"next_{c}": following[c] for c in cols}

    first, last = F.col("_p").isNull(), F.col("_n").isNull()
    few = inner.withColumns(beside(F.col("_p"), F.col("_n"))).where(rule | first | last)
    place = F.when(first, 0).when(last, 2).otherwise(1)
    w = Window.partitionBy(*ent).orderBy("_b", place)
    settled = few.withColumns({"_p": F.coalesce("_p", F.lag(vals).over(w)), "_n": F.coalesce("_n", F.lead(vals).over(w))})
    return settled.withColumns(beside(F.col("_p"), F.col("_n"))).where(rule).drop(*ent, "_b", "_p", "_n")


def detect_changes(
    rows: DataFrame,
    entity: list[str] = GAME,
    mode: str = "lag",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Observations that are score changes or first full-time rows.

    ``mode='lag'`` keeps rows that differ from the previous observation and
    adds ``prev_score``/``prev_status``; ``mode='both'`` also keeps the row
    just before each change (the rows on both sides of it).
    """
    if mode == "both":
        out = changed_rows(rows, entity, True, bucket_seconds)
        return out.drop("prev_score", "prev_status", "next_score", "next_status").dropDuplicates()
    return changed_rows(rows, entity, False, bucket_seconds).drop("next_score", "next_status")


def flag_new(cutoff: Column) -> Column:
    """'new' for observations at or after the cutoff, else ''."""
    return F.when(F.col("mtime") >= cutoff, F.lit("new")).otherwise(F.lit(""))


def changes_with_history(
    rows_enriched: DataFrame, cutoff: Column, entity: list[str] = GAME, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Previous-only changes, flagged new after ``cutoff``, keeping the whole
    change history of every game that has at least one new change.

    The input carries ``info`` already; it is part of the entity so that a
    league listed with two patterns forms two separate, complete histories.
    """
    ent = entity + ["info"]
    feed = changed_rows(rows_enriched, ent, False, bucket_seconds).drop("next_score", "next_status")
    feed = feed.withColumn("is_new", flag_new(cutoff))
    # Games with a new change: a distinct set (combined before the shuffle),
    # then a semi-join; no window has to hold a whole game's history.
    keyed = feed.select("*", *[_entity_part(c, True).alias(f"_g{i}") for i, c in enumerate(entity)])
    games = [f"_g{i}" for i in range(len(entity))]
    fresh = keyed.where(F.col("is_new") == F.lit("new")).select(*games, F.col("info").alias("_gi")).distinct()
    cond = [keyed[g] == fresh[g] for g in games] + [keyed["info"].eqNullSafe(fresh["_gi"])]
    return keyed.join(fresh, cond, "left_semi").drop(*games).withColumn("key", game_key())


def collapse_runs(feed: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Blank team names that repeat the row above, for grouped reports.

    Report order is trimmed league, trimmed home team, then observation
    order. The first row of a trimmed home team always differs from the row
    above in raw text, so comparing within ``(league, t1)`` groups is the
    same as comparing along the whole report; equality is null-safe.
    """
    with_prev = with_neighbours(feed.drop("prev_score", "prev_status"), GAME, ["t1", "t2"], bucket_seconds=bucket_seconds)
    return with_prev.select(
        "path", "row_no", "league",
        F.when(F.col("t1").eqNullSafe(F.col("prev_t1")), F.lit(None).cast("string")).otherwise(F.col("t1")).alias("t1_shown"),
        F.when(F.col("t2").eqNullSafe(F.col("prev_t2")), F.lit(None).cast("string")).otherwise(F.col("t2")).alias("t2_shown"),
        "score", "status", "mtime",
    )
