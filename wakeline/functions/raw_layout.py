"""The raw CSV layout and column expressions for parsing and validating individual lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    from_csv,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from wakeline.schema import MEASURES, REPORT_FIELDS, REPORT_SCHEMA

HEADER = ",".join(REPORT_FIELDS)
# Files with this marker in their path are samples of other files and must not be loaded together with them.
SAMPLE_MARKER = "sample"
# Matches the marker in the file name only, not in parent directories.
SAMPLE_FILE_PATTERN = f"{SAMPLE_MARKER}[^/]*$"
# Embedded quotes are escaped by doubling. Empty and unparsable fields become null without dropping the row.
CSV_DIALECT = {"escape": '"', "nullValue": "", "mode": "PERMISSIVE"}
# Spark's CSV parser fails the job above 20,480 fields. Lines up to this size cannot exceed that limit.
_SAFE_LINE_BYTES = 20_000

_INTEGER_PATTERN = r"[+-]?+\d++"
_FLOAT_PATTERN = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN)"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_FAST_PATH_LINE_PATTERN = (
    rf'\A\d{{0,18}},[^,"]*+(?:,{_FLOAT_PATTERN}?+){{{len(MEASURES)}}}\z'
)


def is_data_file(file_name: Column) -> Column:
    """Check whether preprocessing reads a file with this name by default."""
    return file_name.endswith(".csv") & ~file_name.contains(SAMPLE_MARKER)


def _strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending, preserving any others."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    return regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or all spaces."""
    return ltrim(line).isin("", "\r")


def _truncate_to_report_fields(line: Column) -> Column:
    """Truncate a line to the report fields and re-quote each one so the parser cannot split it further."""
    prefix_pattern = rf"\A(?:{_CSV_FIELD_PATTERN}){{0,{len(REPORT_FIELDS)}}}"
    prefix = regexp_extract(concat(line, lit(",")), prefix_pattern, 0)
    fields = regexp_extract_all(prefix, lit(_CSV_FIELD_PATTERN), 1)
    escaped = transform(
        fields, lambda field: regexp_replace(_unquote(field), '""?', '""')
    )
    return concat(lit('"'), array_join(escaped, '","'), lit('"'))


def parse_report(line: Column) -> Column:
    """Return a generator expression that parses a line into the seven report fields, ignoring extra fields."""
    content = _strip_trailing_cr(line)
    safe_line = when(octet_length(line) <= _SAFE_LINE_BYTES, content).otherwise(
        _truncate_to_report_fields(content)
    )
    # Use a generator to parse the line once; otherwise the optimizer repeats the parse for each field.
    return inline(array(from_csv(safe_line, REPORT_SCHEMA, CSV_DIALECT)))


def passes_fast_validation(line: Column) -> Column:
    """Apply a fast regex check that accepts most valid lines, so only the rest need field-level validation."""
    return _strip_trailing_cr(line).rlike(_FAST_PATH_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas inside quoted fields are not delimiters."""
    return regexp_extract_all(
        concat(_strip_trailing_cr(line), lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )


def unparsable_fields(fields: Column) -> Column:
    """Return the names of non-empty numeric fields that fail to parse as their type, in schema order."""
    invalid_names = []
    for index, name in enumerate(REPORT_FIELDS):
        raw_value = _unquote(get(fields, index))
        if name == "timestamp":
            is_parsable = (
                raw_value.rlike(rf"\A{_INTEGER_PATTERN}\z")
                & raw_value.try_cast("bigint").isNotNull()
            )
        elif name in MEASURES:
            is_parsable = raw_value.rlike(rf"\A{_FLOAT_PATTERN}\z")
        else:
            continue
        invalid_names.append(when((raw_value != "") & ~is_parsable, name))
    return array_compact(array(*invalid_names))
