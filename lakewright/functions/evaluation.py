"""Helpers that ensure expensive expressions are evaluated only once per row.

Predicate pushdown moves a filter below a projection by inlining the projected expression into the filter. That is fine
for arithmetic, but it would re-parse a document or re-run a Python UDF for every predicate that references the result.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def once(value: Column) -> Column:
    """Wrap ``value`` so downstream filters don't recompute it. Use as a top-level column, once per ``select``."""
    return F.explode(F.array(value))


def arrow_function(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so the optimizer never inlines it into a filter."""
    return F.arrow_udf(func, return_type).asNondeterministic()
