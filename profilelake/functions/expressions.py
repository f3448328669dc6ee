"""Built-in Spark expressions for the report arithmetic.

Everything here compiles to JVM expressions inside whole-stage code generation; no Python runs
per row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Doubles are summed as decimals: the cast takes each double at its shortest decimal form, and
# decimal addition is exact, so a total does not depend on partitioning or row order.
EXACT_DECIMAL = T.DecimalType(38, 18)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_positive(*columns: str | Column) -> Column:
    """True when at least one column is > 0; a null beside a positive still passes."""
    return reduce(or_, [_col(c) > 0 for c in columns])


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating-point division that yields null, never an error, for a zero or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_up(column: str | Column, scale: int) -> Column:
    """Round to `scale` places (negative for tens and above), halves away from zero.

    Spark rounds a double through its shortest decimal form, so 1.005 to 2 places is 1.01. The
    result keeps the input's type.
    """
    return F.round(_col(column), scale)


def exact_sum(column: str | Column) -> Column:
    """Total of a double column, as double; null when no value is set.

    The sum is exact, whatever the order of the rows, while every value has at most 18 decimals
    and the total stays below 1e20. Otherwise it is the floating-point sum, so that no digit is
    cut and no value is left out: 1e30 counts in full, and a NaN makes the total NaN.
    """
    value = _col(column).cast("double")
    decimal = value.try_cast(EXACT_DECIMAL)
    fits = F.every(decimal.cast("double").eqNullSafe(value))
    return F.coalesce(F.when(fits, F.try_sum(decimal).cast("double")), F.sum(value))


def exact_mean(column: str | Column) -> Column:
    """Mean of the non-null values of a double column, from an exact sum; null without values."""
    return ratio(exact_sum(column), F.count(_col(column)))


def money_text(column: str | Column) -> Column:
    """Text with thousands separators and two decimals, e.g. 1,234,567.89.

    Doubles round on their exact binary value with halves to even (0.125 gives 0.12); decimals
    round on their exact value.
    """
    return F.format_number(_col(column), 2)


def message(template: str, metric: str | Column) -> Column:
    """Put a metric with exactly two decimals into a sentence; a null metric gives null.

    `template` holds one `%s` where the number goes.
    """
    value = _col(metric)
    return F.when(value.isNotNull(), F.format_string(template, F.format_string("%.2f", value)))
