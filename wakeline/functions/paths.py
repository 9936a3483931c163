"""Column expressions for parsing slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)


def base_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """Return the parent directory, or null if the path contains no slash."""
    return when(
        path.contains("/"), left(path, length(path) - length(base_name(path)) - 1)
    )


def unescaped(uri_text: Column) -> Column:
    """Decode a percent-encoded file name or path from Spark's `_metadata` column."""
    decoded = url_decode(replace(uri_text, lit("+"), lit("%2B")))
    return when(uri_text.contains("%"), decoded).otherwise(uri_text)
