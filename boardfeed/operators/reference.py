"""League reference list: load, build, and attach to snapshot rows.

The list says per league code whether it is unwanted (``info = 'no'``) or
which competition-file pattern (a regular expression) belongs to it. Rows of
leagues the list does not know are kept visible (``info`` NULL) so that new
leagues show up in reports instead of vanishing.

The list has a fixed size (about 1,700 rows), so joins against it are left to
Spark's size-checked broadcast: the planner broadcasts it while its estimated
size stays under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardfeed.functions.columns import strip


def reference_pairs(league_list: DataFrame) -> DataFrame:
    """Distinct (trimmed league, trimmed info) pairs; case and Unicode kept.

    A league with two different info values keeps both pairs. Rows whose
    trimmed league is NULL are dropped, they can never join.
    """
    return (
        league_list.select(strip("league").alias("league"), strip("info").alias("info"))
        .where(F.col("league").isNotNull())
        .distinct()
    )


def load_reference_list(league_list: DataFrame) -> DataFrame:
    """Clean lookup: distinct trimmed pairs, no NULL or empty league."""
    return reference_pairs(league_list).where(F.col("league") != F.lit(""))


def build_reference_list(old_list: DataFrame) -> DataFrame:
    """Two-column list from the older raw exclusion list, every league unwanted.

    One row per input row (repeats kept); the league is trimmed and an empty
    value becomes NULL.
    """
    league = strip("not_these")
    return old_list.select(
        F.when(league == F.lit(""), F.lit(None).cast("string")).otherwise(league).alias("league"),
        F.lit("no").alias("info"),
    )


REFERENCE_CSV_SCHEMA = "league string, info string"


def write_reference_list(ref: DataFrame, out: str) -> None:
    """Write the two-column list as CSV with a header row ``league,info``.

    The list has a fixed, small size, so it is written as one file that
    people can edit. Names keep their blanks; NULL and the empty name are
    both written as an empty field and read back as NULL (an empty name can
    never match a league anyway).
    """
    (
        ref.select("league", "info").coalesce(1).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )


def read_reference_list(spark, path: str) -> DataFrame:
    """Read a reference list CSV (header ``league,info``) with a declared schema.

    Only the first two columns are used; names keep their blanks here, the
    joins trim them.
    """
    return (
        spark.read.schema(REFERENCE_CSV_SCHEMA).option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def with_league_info(rows: DataFrame, league_list: DataFrame, key_col: str = "league_key") -> DataFrame:
    """Left join rows to the reference pairs on trimmed league.

    Adds ``key_col`` (the row's trimmed league) and ``info``. A row matching
    several pairs gives one row per pair; an unknown or NULL league gives one
    row with ``info`` NULL.
    """
    ref = reference_pairs(league_list).withColumnRenamed("league", "_ref_league")
    keyed = rows.withColumn(key_col, strip("league"))
    return keyed.join(ref, keyed[key_col] == ref["_ref_league"], "left").drop("_ref_league")


def wanted_or_unknown(info: str = "info"):
    """Predicate: league not marked unwanted (unknown leagues stay)."""
    return F.col(info).isNull() | (F.col(info) != F.lit("no"))


def wanted_only(info: str = "info"):
    """Predicate: league carries a competition pattern."""
    return F.col(info).isNotNull() & (F.col(info) != F.lit("no"))


def exclude_unwanted(rows: DataFrame, league_list: DataFrame) -> DataFrame:
    """Rows of wanted or unknown leagues, with their info attached."""
    return with_league_info(rows, league_list).where(wanted_or_unknown())


def keep_wanted(rows: DataFrame, league_list: DataFrame) -> DataFrame:
    """Rows of leagues the list marks as wanted, one row per matching pair."""
    return with_league_info(rows, league_list).where(wanted_only())
