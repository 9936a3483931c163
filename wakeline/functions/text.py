"""Column expressions that format numbers and labels for display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    translate,
    when,
)

NOT_AVAILABLE = "n/a"
# Binary size units, in increasing powers of 1024.
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")


def label(text: Column) -> Column:
    """Return the text, or `n/a` if it is null or empty."""
    return when(text != "", text).otherwise(NOT_AVAILABLE)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double to `decimals` decimal places. Half-even rounding applies only to exact binary ties."""
    # Java treats half a unit in the last place as an exact tie if no nonzero digit precedes it, so special-case it.
    half_unit = float(f"5e-{decimals + 1}")
    formatted = call_function("format_number", value, lit("0." + "0" * decimals))
    return when(value == half_unit, f"{half_unit:.{decimals}f}").otherwise(formatted)


def seconds_text(seconds: Column) -> Column:
    """Format a duration in seconds to three decimal places, or `n/a` if null."""
    return label(format_fixed_point(seconds, 3))


def format_ratio(numerator: Column, denominator: Column) -> Column:
    """Format two counts as a ratio, such as `2/3`."""
    return concat_ws(
        "/", label(numerator.cast("string")), label(denominator.cast("string"))
    )


def size_text(size_bytes: Column) -> Column:
    """Format a byte count in the largest applicable binary unit, such as `0 B` or `1.12 KiB`."""
    scaled_sizes = [
        when(
            size_bytes >= 1024**power,
            concat(format_fixed_point(size_bytes / 1024**power, 2), lit(f" {unit}")),
        )
        for power, unit in enumerate(SIZE_UNITS[1:], start=1)
    ]
    return coalesce(
        *reversed(scaled_sizes),
        concat(size_bytes.cast("string"), lit(f" {SIZE_UNITS[0]}")),
    )


def markdown_row(*cells: Column) -> Column:
    """Format a Markdown table row, escaping pipes and replacing line breaks in cells with spaces."""
    escaped = [
        replace(translate(label(c.cast("string")), "\r\n", "  "), lit("|"), lit("\\|"))
        for c in cells
    ]
    return concat(lit("| "), concat_ws(" | ", *escaped), lit(" |"))
