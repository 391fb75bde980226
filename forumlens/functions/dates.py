"""Creation dates as the site exports them, and UTC calendar fields of timestamps.

Posts carry ``creation_date`` as zoneless text ``yyyy-MM-ddTHH:mm:ss.SSS``.
A value is valid only when the whole text has exactly that shape and names a
real date and time; everything else (missing milliseconds, month 13, a
trailing ``Z``, a space for ``T``, junk) is invalid and never rolled over.
Year and month are read as written, with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's timestamp layout, as a Spark datetime pattern.
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# The exact textual shape of a valid export timestamp (the parser alone would
# also accept one or two fraction digits).
_EXPORT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def export_time(c: str | Column) -> Column:
    """The instant an export timestamp names, read as UTC; null when invalid.

    The text is parsed with an explicit ``+00:00`` offset, so the result does
    not depend on the session time zone.
    """
    text = _col(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(EXPORT_TIME_FORMAT + "XXX"))
    return F.when(text.rlike(_EXPORT_TIME_SHAPE), parsed)


def is_valid_export_time(c: str | Column) -> Column:
    """True when the text is a valid export timestamp, false otherwise (never null)."""
    return F.coalesce(export_time(c).isNotNull(), F.lit(False))


def export_year(c: str | Column) -> Column:
    """Calendar year as written in a valid export timestamp, else null."""
    text = _col(c)
    return F.when(export_time(text).isNotNull(), F.substring(text, 1, 4).cast("int"))


def export_month(c: str | Column) -> Column:
    """Calendar month (1-12) as written in a valid export timestamp, else null."""
    text = _col(c)
    return F.when(export_time(text).isNotNull(), F.substring(text, 6, 2).cast("int"))


def written_year(c: str | Column) -> Column:
    """Year digits of an export timestamp already known to be valid (no re-validation)."""
    return F.substring(_col(c), 1, 4).cast("int")


def written_month(c: str | Column) -> Column:
    """Month digits of an export timestamp already known to be valid (no re-validation)."""
    return F.substring(_col(c), 6, 2).cast("int")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(ts: str | Column) -> Column:
    """Midnight UTC of the day a timestamp falls on."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))
    return F.timestamp_micros(days * F.lit(_MICROS_PER_DAY))
