"""Search in grouped vectors: packed blocks of a group are compared with the queries routed to it.

Callers decide how vectors are grouped and which groups a query must see. A group
of any size is split into blocks of bounded size, so one task holds one block and
up to ``QUERY_ROWS`` queries at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 256

#: From query rows and block rows to a matrix of values, smallest first; and exact values of chosen pairs.
Closeness = Callable[[np.ndarray, np.ndarray], np.ndarray]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared.

    Left out are rows without an id, vectors that are null, empty or hold a null or
    non-finite component, and vectors of another length than most have.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    vectors = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).where(~odd)
    return vectors.where(F.size("vector") == vectors.agg(F.mode(F.size("vector"), True)).scalar())


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """A fixed sample of distinct vectors, at most ``rows``, in the order of their hash."""
    hashed = vectors.select("vector", F.xxhash64("vector").alias("turn"))
    # Copies are removed before the limit, and only hashes are compared for it.
    last = hashed.select("turn").distinct().orderBy("turn").limit(rows).agg(F.max("turn")).scalar()
    chosen = hashed.where(F.col("turn") <= last).dropDuplicates(["turn"]).toArrow()
    return matrix(chosen["vector"].combine_chunks().take(pa.array(np.argsort(chosen["turn"].to_numpy()))))


def nearest_in_groups(grouped: DataFrame, routed: DataFrame, count: int, closeness: Closeness, exact: Closeness) -> DataFrame:
    """The ``count`` smallest values for each query among the rows of the groups it is routed to.

    ``grouped`` has ``group``, ``vec_id`` and ``vector``; ``routed`` has ``group``,
    ``query_id`` and ``vector``. ``closeness`` compares all rows quickly and may round;
    ``exact`` gives the values to return, for pairs of rows. A row with the query's
    id is no candidate, and rows that share an id count once. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``value``; equal values are ranked by ``vec_id``.
    """

    def packed(rows: DataFrame, name: str, most: int, id_column: str) -> DataFrame:
        sizes = rows.groupBy("group").agg(F.ceil(F.count("*") / most).alias("blocks"))
        placed = rows.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64(id_column), "blocks"))
        return placed.groupBy("group", "block").agg(F.collect_list(F.struct(F.col(id_column).alias("id"), "vector")).alias(name)).drop("block")

    pairs = packed(grouped, "rows", BLOCK_ROWS, "vec_id").join(packed(routed, "queries", QUERY_ROWS, "query_id"), "group")
    found = pairs.select("rows", "queries").mapInArrow(_search(count, closeness, exact), "query_id long, vec_id long, value double")
    best = Window.partitionBy("query_id").orderBy("value", "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.min("value").alias("value"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "value")


def _search(count: int, closeness: Closeness, exact: Closeness):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sides = [batch[name][row].values for name in ("queries", "rows")]
                (query_ids, queries), (ids, rows) = ((side.field("id").to_numpy(), matrix(side.field("vector"))) for side in sides)
                # Copies of a row stand beside each other and only the first counts.
                ids, first = np.unique(ids, return_index=True)
                rows = rows[first]
                values = closeness(queries, rows)
                values[query_ids[:, None] == ids] = np.inf
                last = min(count, len(ids)) - 1
                limit = np.partition(values, last, axis=1)[:, last]
                limit = np.where(np.isfinite(limit), limit + 1e-9 * (1 + np.abs(limit)), np.finfo(float).max)
                query, near = np.nonzero(values <= limit[:, None])
                values = exact(queries[query], rows[near])
                order = np.lexsort((ids[near], values, query))
                query, near, values = query[order], near[order], values[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                kept = place < count
                columns = query_ids[query[kept]], ids[near[kept]], values[kept]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "value"])

    return search
