"""Column expressions shared by the operators.

All helpers return ``Column`` objects so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture file names and board clocks are written in this zone; stored
# timestamps are zone-less UTC.
BOARD_ZONE = "America/Toronto"

# Characters removed by ``strip``: ASCII space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# First season in a competition file name, e.g. ``_2025-2026`` or ``_2026``;
# '.' is any character.
SEASON_PATTERN = "_20[0-9].(-20..)?"

# Separator between home and away team in a game key.
KEY_SEPARATOR = " - "


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.trim(col(c), F.lit(WHITESPACE))


def game_key(t1: str | Column = "t1", t2: str | Column = "t2") -> Column:
    """``t1 - t2`` as stored; NULL when either team is NULL."""
    return F.concat(col(t1), F.lit(KEY_SEPARATOR), col(t2))


def local_clock(ts: str | Column) -> Column:
    """Clock text 'HH:MM:SS' of a UTC timestamp in the board's zone.

    Seconds keep their fraction and are rounded half-even, so 59.7 s prints
    as '60', the way the board's own clock column was written.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(BOARD_ZONE), col(ts))
    seconds = F.bround(F.date_part(F.lit("SECOND"), local), 0).cast("int")
    return F.format_string("%02d:%02d:%02d", F.hour(local), F.minute(local), seconds)


def title_time(ts: str | Column) -> Column:
    """A UTC timestamp as the report title shows it: local 'HH:mm dd MMM' (e.g. '14:05 02 Mar')."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(BOARD_ZONE), col(ts))
    return F.date_format(local, "HH:mm dd MMM")


def strip_season(c: str | Column) -> Column:
    """Remove only the first season match from a competition file name."""
    return F.regexp_replace(col(c), F.lit(f"(?s)^(.*?){SEASON_PATTERN}"), F.lit("$1"))


def has_season(c: str | Column) -> Column:
    return col(c).rlike(SEASON_PATTERN)


def valid_regex(c: str | Column) -> Column:
    """TRUE when the text compiles as a Java regular expression, NULL for NULL."""
    return F.when(col(c).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), col(c)).isNotNull()
    )


def regex_found(text: str | Column, pattern: str | Column) -> Column:
    """Whether ``text`` contains a match of the regular expression ``pattern``.

    NULL when either side is NULL; an invalid pattern matches nothing instead
    of failing the job.
    """
    t, p = col(text), col(pattern)
    return (
        F.when(t.isNull() | p.isNull(), F.lit(None).cast("boolean"))
        .when(valid_regex(p), F.regexp_like(t, p))
        .otherwise(F.lit(False))
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (microseconds / 86,400,000,000)."""
    return micros_between(start, end).cast("double") / F.lit(86_400_000_000.0)
