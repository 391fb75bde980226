"""Pattern matching on free text and argument checks."""

from __future__ import annotations

import numbers
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comment text the site's thank-you report looks for, by default.
THANK_YOU = "thank you"


# Characters that give a regular expression a meaning beyond its literal text.
_REGEX_METACHARACTERS = set(".^$*+?{}[]\\|()")


def _is_plain_text(pattern: str) -> bool:
    return not any(ch in _REGEX_METACHARACTERS for ch in pattern)


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the regular expression matches the whole text, case-sensitive, untrimmed.

    A pattern without regex metacharacters becomes a plain equality, which the
    Parquet reader can push down to skip row groups. Anything else is anchored
    with ``\\A`` and ``\\z`` (``^``/``$`` would accept a trailing newline).
    """
    text = F.col(c) if isinstance(c, str) else c
    if _is_plain_text(pattern):
        return text == F.lit(pattern)
    return text.rlike(r"\A(?:" + pattern + r")\z")


def contains_pattern(c: str | Column, pattern: str) -> Column:
    """True when the regular expression matches some part of the text, case-sensitive."""
    text = F.col(c) if isinstance(c, str) else c
    if _is_plain_text(pattern):
        return text.contains(F.lit(pattern))
    return text.rlike(pattern)


def require_year(year) -> int:
    """Validate a calendar-year argument before any Spark work starts."""
    if isinstance(year, bool):
        raise ValueError(f"year must be an integer, got {year!r}")
    if isinstance(year, numbers.Integral):
        return int(year)
    if isinstance(year, str) and re.fullmatch(r"[+-]?[0-9]+", year.strip()):
        return int(year.strip())
    raise ValueError(f"year must be an integer, got {year!r}")
