"""Exact means for ranking.

A floating-point ``avg`` depends on the order in which partial sums are
combined, so two groups whose true means are equal (say 4.36 and 4.36) can
come out one ulp apart and take different ranks, and the split can change
from run to run with the partitioning. ``exact_mean`` sums the values as
decimals instead: the sum is exact and order-free, and the mean is rounded
once, to 16 decimal places, so equal true means always give equal keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Values are summed with 12 decimal places and up to 12 integer digits.
EXACT_VALUE_TYPE = "decimal(24,12)"
MEAN_TYPE = "decimal(38,16)"


def exact_mean(c) -> Column:
    """Aggregate: mean of a numeric column as a decimal with 16 decimal places.

    If any value is too large for the exact sum, the floating-point mean of all
    values is returned instead.
    """
    value = col_of(c)
    exact = value.try_cast(EXACT_VALUE_TYPE)
    return F.when(F.count(exact) == F.count(value), F.avg(exact).cast(MEAN_TYPE)).otherwise(F.avg(value).try_cast(MEAN_TYPE))
