"""Arithmetic on columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(a: Column, b: Column) -> Column:
    """Percent change of ``a`` against base ``b``: a / b * 100 - 100.

    The operation order is kept as written so doubles agree with other
    engines; a zero or NULL base gives NULL rather than an error.
    """
    return F.try_divide(a, b) * F.lit(100) - F.lit(100)


def relative_spread(values: Column) -> Column:
    """Sample standard deviation over mean of an aggregate's input.

    NULL for fewer than two values or a zero mean.
    """
    return F.try_divide(F.stddev_samp(values), F.avg(values))
