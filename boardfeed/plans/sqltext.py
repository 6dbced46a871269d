"""Building blocks of the reference SQL (DuckDB dialect) stated next to each job.

The reference SQL says what a job returns over the same tables registered
as views; tests run it and compare. It is never used by the jobs themselves.
"""

from __future__ import annotations

# The same white-space set as ``functions.columns.WHITESPACE``.
_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"


def t(x: str) -> str:
    """Trim white space from both ends."""
    return f"trim({x}, {_WS})"


def clock(x: str) -> str:
    """'HH:MM:SS' of a UTC timestamp in the board's zone, seconds half-even."""
    loc = f"timezone('America/Toronto', timezone('UTC', {x}))"
    return (
        f"printf('%02d:%02d:%02d', hour({loc}), minute({loc}), "
        f"CAST(round_even(extract('microseconds' FROM {loc}) / 1000000.0, 0) AS INTEGER))"
    )


def strip_season(x: str) -> str:
    return f"regexp_replace({x}, '(?s)^(.*?)_20[0-9].(-20..)?', '\\1')"


NOW = "(SELECT max(mtime) FROM snap_rows)"
MARK = "(SELECT max(last_get) FROM marks)"

REF_PAIRS = f"(SELECT DISTINCT {t('league')} AS league, {t('info')} AS info FROM league_list WHERE {t('league')} IS NOT NULL)"
