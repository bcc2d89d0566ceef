"""Exact decimal arithmetic for money, safe division and binning."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(25,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def to_amount(value: Column | str) -> Column:
    """Cast a floating-point price to decimal(15,2), rounding half away from zero; null if invalid or out of range."""
    return as_column(value).try_cast("decimal(15,2)")


def total(
    value: Column | str, where: Column | None = None, as_type: str = MONEY
) -> Column:
    """Return the exact sum over rows matching ``where``, or null if there are no values."""
    value = as_column(value)
    return F.sum(value if where is None else F.when(where, value)).cast(as_type)


def total_or_zero(
    value: Column | str, where: Column | None = None, as_type: str = MONEY
) -> Column:
    """Like ``total``, but return 0 if there are no values."""
    return F.coalesce(total(value, where, as_type), F.lit(0).cast(as_type))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if either operand is null or the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def mean(value: Column | str) -> Column:
    """Return the mean as a double. ``avg`` on a decimal would limit the result to the input scale plus four."""
    return ratio(F.sum(value), F.count(value))


def rounded_ratio(
    dividend: Column | str, divisor: Column | str, scale: int, precision: int = 18
) -> Column:
    """Divide two amounts or counts exactly, rounding half away from zero to ``scale`` decimal places.

    Decimal division already limits the scale of its result, so rounding it again could cause a double-rounding error.
    Integer division is used instead. Returns null if either operand is null or the divisor is 0.
    """
    numerator, denominator = (
        as_column(operand).cast("decimal(28,2)") for operand in (dividend, divisor)
    )
    scaled_numerator = F.abs(numerator) * F.lit(Decimal(2 * 10**scale))
    abs_unscaled = F.call_function(
        "div",
        scaled_numerator + F.abs(denominator),
        F.abs(denominator) * F.lit(Decimal(2)),
    )
    unscaled = F.when((numerator < 0) != (denominator < 0), -abs_unscaled).otherwise(
        abs_unscaled
    )
    quotient = unscaled.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(denominator != 0, quotient).cast(f"decimal({precision},{scale})")


def compare_to_scaled_mean(
    value: Column | str, factor: Decimal, sum_col: Column | str, count_col: Column | str
) -> Column:
    """Compare to a multiple of a mean, returning a number with the exact sign of value - factor * sum_col / count_col.

    Only integer multipliers are used. Multiplying by ``factor`` directly would give a larger scale than that of a
    38-digit sum, and Spark would round the product to compare the two.
    """
    numerator, denominator = factor.as_integer_ratio()
    return (
        as_column(value) * as_column(count_col) * denominator
        - as_column(sum_col) * numerator
    )


def first_match(
    cases: Sequence[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) pair."""
    if not cases:
        return F.lit(otherwise)
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def tier(
    value: Column, thresholds: Sequence[tuple[float, str]], default_label: str
) -> Column:
    """Return the label of the highest threshold the value strictly exceeds; ``default_label`` if none or null."""
    return first_match(
        [
            (value > threshold, label)
            for threshold, label in sorted(thresholds, reverse=True)
        ],
        default_label,
    )
