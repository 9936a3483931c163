"""A content hash that other systems can use to identify duplicate reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    printf,
    regexp_replace,
    sha2,
    when,
)

from wakeline.schema import MEASURES

# Field delimiter and null placeholder used in the hash input.
FIELD_SEPARATOR = "||"
NULL_TEXT = "<NULL>"


def shortest_text(value: Column) -> Column:
    """Format a double as its shortest round-trip string, such as `90.0`, `23.61` or `1.5E-4`.

    Before Java 19, casting to string adds extra digits to some very large and very small numbers (2e23 becomes
    `1.9999999999999998E23`), which would make hashes depend on the JVM version. Values of those magnitudes instead
    use the first of 15, 16 or 17 significant digits that round-trips.
    """
    magnitude = F.abs(value)
    has_exponent = ((magnitude > 0.0) & (magnitude < 1e-3)) | (
        (magnitude >= 1e7) & (magnitude < math.inf)
    )
    lossless_formats = [
        when(format_string(fmt, value).cast("double") == value, fmt)
        for fmt in ("%.14E", "%.15E")
    ]
    padded = printf(coalesce(*lossless_formats, lit("%.16E")), value)
    trimmed = regexp_replace(padded, r"(\.\d+?)0*E\+?(-?)0*(?=\d)", "$1E$2")
    return when(has_exponent, trimmed).otherwise(value.cast("string"))


def record_signature() -> Column:
    """Return the hex-encoded SHA-256 hash of the seven report fields."""
    fields = [
        col("timestamp").cast("string"),
        col("vessel_id"),
        *[shortest_text(col(m)) for m in MEASURES],
    ]
    return sha2(array_join(array(*fields), FIELD_SEPARATOR, NULL_TEXT), 256)
