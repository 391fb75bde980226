"""Shared fragments of the DuckDB statements that restate what each operator returns.

The statements run over views named after the tables (``posts``, ``votes``,
``comments``, ...) and serve as independent checks of the Spark operators.
"""

# A valid export timestamp: the exact shape and a real date and time.
VALID_CREATION_DATE = (
    "(regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')"
    " AND try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL)"
)
WRITTEN_YEAR = "CAST(substr(creation_date, 1, 4) AS INTEGER)"
WRITTEN_MONTH = "CAST(substr(creation_date, 6, 2) AS INTEGER)"
TAG_LIST = "regexp_extract_all(tags, '<([^<>]+)>', 1)"


def bind(sql: str, **params) -> str:
    """Fill ``{name}`` placeholders (plain integers only) in one of the statements.

    ``str.format`` cannot be used because the statements hold regex braces.
    """
    for name, value in params.items():
        if not isinstance(value, int) or isinstance(value, bool):
            raise ValueError(f"{name} must be an integer, got {value!r}")
        sql = sql.replace("{" + name + "}", str(value))
    return sql
