"""Data-quality checks of the snapshot table, the reference list and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardfeed.functions.columns import SEASON_PATTERN, strip, strip_season, valid_regex
from boardfeed.functions.scores import NOT_STARTED, _result
from boardfeed.operators.reference import reference_pairs, wanted_only
from boardfeed.operators.snapshots import copies_together, distinct_rows
from boardfeed.operators.storage import broadcast_if_small

FEED_CHECKS = ["repeated_row", "null_entity", "unparsed_score", "untrimmed_text", "unknown_league", "bad_clock"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip(c) == F.lit(""))


def _padded(c: str) -> Column:
    return F.coalesce(F.col(c) != strip(c), F.lit(False))


def feed_quality(rows: DataFrame, league_list: DataFrame) -> DataFrame:
    """Rows failing each of six checks (repeats counted); always all six checks.

    Per-row checks are summed in one pass (the list of known leagues joins
    by broadcast); extra copies of repeated rows are counted by grouping on
    all columns.
    """
    names = reference_pairs(league_list).select(F.col("league").alias("_known")).distinct()
    keyed = rows.withColumn("_lk", strip("league"))
    flagged = keyed.join(names, keyed["_lk"] == names["_known"], "left")
    parsed, _ = _result("score")
    checks = {
        "null_entity": _blank("league") | _blank("t1"),
        "unparsed_score": ~F.coalesce(F.col("score").isin(*NOT_STARTED), F.lit(False)) & ~parsed,
        "untrimmed_text": _padded("league") | _padded("t1") | _padded("t2"),
        "unknown_league": F.col("_known").isNull(),
        "bad_clock": ~F.coalesce(F.col("time").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit(False)),
    }
    sums = flagged.agg(*[F.sum(F.when(c, 1).otherwise(0)).alias(n) for n, c in checks.items()])
    per_check = sums.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("n")) for n in checks]))
    ).select("col.check", "col.n")
    repeated = (
        copies_together(rows).groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("n"))
        .select(F.lit("repeated_row").alias("check"), "n")
    )
    return repeated.unionByName(per_check)


def reference_list_quality(league_list: DataFrame) -> DataFrame:
    """(check, trimmed league, n) for list entries that cannot work as intended.

    Checks: duplicate_key, case_variant, padded, season_pattern,
    invalid_pattern, not_ascii. ``n`` is the number of list rows with that
    trimmed league. The list has a fixed size, so this is a small job.
    """
    base = league_list.select(
        strip("league").alias("key"), "league", strip("info").alias("info")
    ).withColumn("_bad", ~F.coalesce(valid_regex("info"), F.lit(True)))
    per_key = base.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(_padded("league")).alias("padded"),
        F.bool_or(F.col("info").rlike(SEASON_PATTERN)).alias("season_pattern"),
        F.bool_or("_bad").alias("invalid_pattern"),
        F.bool_or(F.col("key").rlike("[^\\x00-\\x7F]")).alias("not_ascii"),
    )
    variants = per_key.groupBy(F.lower("key").alias("_low")).agg(F.count(F.lit(1)).alias("_variants"))
    flagged = per_key.join(variants, F.lower(per_key["key"]) == variants["_low"], "left").withColumns(
        {"duplicate_key": F.col("n") > 1, "case_variant": F.col("_variants") > 1}
    )
    names = ["duplicate_key", "case_variant", "padded", "season_pattern", "invalid_pattern", "not_ascii"]
    exploded = flagged.select(
        F.col("key").alias("league"), "n",
        F.explode(F.array(*[F.when(F.col(c), F.lit(c)) for c in names])).alias("check"),
    )
    return exploded.where(F.col("check").isNotNull()).select("check", "league", "n")


def competition_leagues(forecasts: DataFrame, league_list: DataFrame) -> DataFrame:
    """(fname, name_no_year, league, info) where the season-free file name matches the league pattern.

    The pattern side is the reference list (fixed size, about 170 wanted
    patterns), broadcast after a size check and evaluated per file name; file names are
    distinct first. Invalid patterns match nothing.
    """
    names = forecasts.where(F.col("fname").isNotNull()).select("fname").distinct().withColumn(
        "name_no_year", strip_season("fname")
    )
    patterns = reference_pairs(league_list).where(wanted_only()).withColumn("_valid", valid_regex("info"))
    cond = patterns["_valid"] & F.regexp_like(names["name_no_year"], patterns["info"])
    return names.join(broadcast_if_small(patterns), cond, "inner").select("fname", "name_no_year", "league", "info")


def wanted_without_forecasts(rows: DataFrame, forecasts: DataFrame, league_list: DataFrame) -> DataFrame:
    """Wanted (league, info) pairs seen on the board that no forecast file name matches, with row counts."""
    patterns = reference_pairs(league_list).where(wanted_only())
    seen = distinct_rows(rows).select(strip("league").alias("league")).groupBy("league").agg(F.count(F.lit(1)).alias("n_rows"))
    on_board = seen.join(broadcast_if_small(patterns), "league", "inner")
    covered = competition_leagues(forecasts, league_list).select("league", "info").distinct()
    return on_board.join(covered, ["league", "info"], "left_anti").select("league", "info", "n_rows")
