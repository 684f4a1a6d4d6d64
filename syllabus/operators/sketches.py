"""Bounded-memory frequency summaries.

``heavy_hitters`` implements the Misra-Gries frequent-items summary in its
mergeable form (Agarwal et al., "Mergeable Summaries", 2012): each task
keeps at most ``capacity`` counters for the items it sees, folding every
Arrow batch into them with vectorised pandas operations; the per-task
summaries are then merged by summing counters per item. Each reported count
underestimates the true count by at most total / (capacity + 1), whatever
the number of tasks.
"""

from collections.abc import Iterator
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from ..session import checkpoint_root

# Python code of this module runs inside executors; ship it with the task
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "item string, approx_count long, seen long"


def _reduce_to_capacity(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries merge step: subtract the (capacity+1)-th largest counter."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarise(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            items = batch["item"]
            seen += len(items)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            counts = _reduce_to_capacity(counts, capacity)
        out = pd.DataFrame({"item": counts.index.astype(str), "approx_count": counts.values, "seen": 0})
        # One extra row carries the number of items this task read.
        yield pd.concat([out, pd.DataFrame({"item": [None], "approx_count": [0], "seen": [seen]})])

    return run


def heavy_hitters(items: DataFrame, capacity: int) -> DataFrame:
    """Merged Misra-Gries summary of column ``item``: (item, approx_count) and the total.

    Returns rows (item, approx_count, total) for every surviving counter,
    where total is the number of items summarised.
    """
    per_task = items.select(F.col(items.columns[0]).cast("string").alias("item")).mapInPandas(
        _summarise(capacity), _SUMMARY_SCHEMA
    )
    # The total is read from the stored summaries, so that the items are read once.
    checkpoint_root(items.sparkSession)
    per_task = per_task.checkpoint()
    merged = per_task.groupBy("item").agg(F.sum("approx_count").alias("approx_count"), F.sum("seen").alias("seen"))
    total = merged.agg(F.sum("seen")).scalar()
    return merged.where(F.col("item").isNotNull()).select("item", "approx_count", total.alias("total"))
