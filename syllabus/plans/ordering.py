"""Sort keys with explicit NULL placement.

Descending keys put NULLs first and ascending keys put them last, the
convention of the SQL dialect the catalogue reports were first written in;
Spark's defaults are the opposite for descending keys, so every report
spells the placement out.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def desc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_first()


def asc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()
