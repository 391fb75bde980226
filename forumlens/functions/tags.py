"""Unpacking the site's packed tag lists such as ``<algebra><limits>``.

A tag is each non-empty run of characters other than ``<`` and ``>`` lying
directly between ``<`` and ``>``. Case, inner spaces, accents and repeats are
kept and nothing is trimmed: ``<a b><c>`` gives ``a b`` and ``c``; ``<a><a>``
gives ``a`` twice; ``<>`` gives nothing; a missing final ``>`` loses only the
last tag. A null list gives null (no rows once exploded); an empty one gives
an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One tag: text between '<' and '>' that contains neither bracket.
TAG_REGEX = "<([^<>]+)>"


def tag_array(c: str | Column) -> Column:
    """The tags of a packed list, in order, as ``array<string>``."""
    text = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(text, F.lit(TAG_REGEX), 1)
