"""Column expressions shared by the operators: export timestamps, tag lists and text matching."""

from forumlens.functions.dates import (
    EXPORT_TIME_FORMAT,
    export_month,
    export_time,
    export_year,
    is_valid_export_time,
    utc_date,
    utc_day_start,
    written_month,
    written_year,
)
from forumlens.functions.tags import TAG_REGEX, tag_array
from forumlens.functions.text import contains_pattern, full_match, require_year

__all__ = [
    "EXPORT_TIME_FORMAT",
    "TAG_REGEX",
    "contains_pattern",
    "export_month",
    "export_time",
    "export_year",
    "full_match",
    "is_valid_export_time",
    "require_year",
    "tag_array",
    "utc_date",
    "utc_day_start",
    "written_month",
    "written_year",
]
