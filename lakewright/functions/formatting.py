"""Human-readable formatting of numbers and string templates."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match, rounded_ratio

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def duration_text(milliseconds: Column) -> Column:
    """Format a duration as ``1.5m`` (at least a minute), ``2.35s`` (at least a second) or ``870ms``, rounding half up."""

    def format_in_unit(unit_ms: int, scale: int, suffix: str) -> Column:
        return F.concat(
            rounded_ratio(milliseconds, F.lit(unit_ms), scale).cast("string"),
            F.lit(suffix),
        )

    return first_match(
        [
            (milliseconds >= 60_000, format_in_unit(60_000, 1, "m")),
            (milliseconds >= 1_000, format_in_unit(1_000, 2, "s")),
        ],
        F.concat(milliseconds.cast("string"), F.lit("ms")),
    )


def currency_text(amount: Column, symbol: str = "$") -> Column:
    """Format an amount as currency, e.g. ``-$1,234.50``."""
    return F.concat(
        F.when(amount < 0, "-").otherwise(""),
        F.lit(symbol),
        F.format_number(F.abs(amount), 2),
    )


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to at least ``width`` digits. Longer numbers are not truncated."""
    return F.format_string(f"%0{width}d", number)


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` placeholder with its column's value, verbatim. Nulls render as empty strings.

    Braces inside the values are never interpreted. The placeholders must match the keys of ``values`` exactly.
    """
    segments = list(Formatter().parse(template))
    placeholders = {name for _, name, _, _ in segments if name is not None}
    if placeholders != set(values):
        raise ValueError(
            f"the template has places for {sorted(placeholders)}, but the values are {sorted(values)}"
        )
    parts = []
    for literal, name, _, _ in segments:
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name].cast("string"))
    return F.concat_ws("", *parts)
