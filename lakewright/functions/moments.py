"""Mean and standard deviation of integers, computed from partial aggregates that can be merged and weighted."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio

_EXACT_SUM_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of one measure, stored in columns NAME_count, NAME_sum and NAME_squares.

    The sums are exact, so identical values have a standard deviation of exactly 0 and threshold comparisons have no
    rounding error.
    """

    name: str

    @property
    def _names(self) -> list[str]:
        return [f"{self.name}_{suffix}" for suffix in ("count", "sum", "squares")]

    @property
    def _parts(self) -> list[Column]:
        return [F.col(name).cast(_EXACT_SUM_TYPE) for name in self._names]

    def of(self, column: str) -> list[Column]:
        """Return aggregate expressions for the count, sum and sum of squares of an int column."""
        value = F.col(column).cast("bigint")
        aggregates = (
            F.count(value),
            F.sum(value),
            F.sum((value * value).cast("decimal(19,0)")),
        )
        return [agg.alias(name) for agg, name in zip(aggregates, self._names)]

    def repeated(self, weight_col: str) -> list[Column]:
        """Return aggregate expressions that merge partial aggregates, weighting each by ``weight_col``."""
        return [
            F.sum(partial_agg * F.col(weight_col)).alias(name)
            for partial_agg, name in zip(self._parts, self._names)
        ]

    @property
    def mean(self) -> Column:
        """The mean, or null if there are no values."""
        count, total, _ = self._parts
        return ratio(total, count)

    @property
    def stddev(self) -> Column:
        """The sample standard deviation, or null if there are fewer than two values."""
        count, total, sum_sq = self._parts
        # Center on the integer part of the mean to stay within 38 digits; count * sum_sq could overflow.
        int_mean = F.call_function("div", total, count)
        remainder = total - int_mean * count
        sum_sq_dev = (sum_sq - int_mean * (total + remainder)).cast("double") - ratio(
            remainder, count
        ) * remainder.cast("double")
        return F.when(count > 1, F.sqrt(ratio(sum_sq_dev, count - 1)))

    @property
    def stddev_exceeds_mean(self) -> Column:
        """Whether the standard deviation strictly exceeds the absolute value of the mean, using integer arithmetic."""
        count, total, sum_sq = self._parts
        return (count > 1) & (
            count * (count * sum_sq - total * total) > (count - 1) * total * total
        )
