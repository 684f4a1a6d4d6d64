"""Exact top-k search by inner product, as a kNN join over Voronoi cells.

Vectors are assigned to their nearest pivot. From each cell's summary (its radius
and the distances of its innermost rows) follow a bound that enough rows reach for
a query, and one that no row of a cell exceeds. A query is sent only to cells that
may hold one of its best rows, and is answered there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syllabus.llm.vectors import matrix, nearest_in_groups, sample_vectors, usable_vectors
from syllabus.session import checkpoint_root

PIVOTS = 64
SAMPLE_ROWS = 2048
SCALE = 256


def top_products(embeddings: DataFrame, query_ids, count: int = 5) -> DataFrame:
    """The ``count`` highest inner products of each query with all other rows.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are dropped. A
    component x counts as floor(256 x), so products are whole numbers. ``query_ids``
    is a condition on ``vec_id``. Rows that can't be compared take no part (see
    ``usable_vectors``). Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties
    ranked by ``vec_id``; fewer rows if there are fewer candidates.
    """
    checkpoint_root(embeddings.sparkSession)
    whole = usable_vectors(embeddings).select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))
    pivots = _pivots(sample_vectors(whole, SAMPLE_ROWS))
    placed = whole.mapInArrow(_assign(pivots), "vec_id long, vector array<double>, group int, distance double").checkpoint()
    inner = Window.partitionBy("group").orderBy("distance")
    # Repeated rows are one candidate, so they count once towards the bound.
    once = placed.groupBy("vec_id").agg(F.min(F.struct("distance", "group")).alias("nearest")).select("nearest.*")
    innermost = once.withColumn("place", F.row_number().over(inner)).where(F.col("place") <= count + 1)
    cells = placed.groupBy("group").agg(F.max("distance").alias("radius"))
    # One row for each pivot, with a few distances.
    summary = innermost.groupBy("group").agg(F.sort_array(F.collect_list("distance")).alias("inner")).join(cells, "group").collect()
    queries = placed.where(query_ids).select(F.col("vec_id").alias("query_id"), "vector")
    routed = queries.mapInArrow(_route(pivots, summary, count), "query_id long, vector array<double>, group int")
    found = nearest_in_groups(placed.select("group", "vec_id", "vector"), routed, count, lambda a, b: -(a @ b.T), lambda a, b: -(a * b).sum(axis=1))
    return found.select("query_id", "rank", "vec_id", (-F.col("value")).cast("long").alias("score"))


def _pivots(sample: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Means of a few rounds of k-means over the sample."""
    pivots = sample[:PIVOTS].copy()
    for _ in range(rounds if len(sample) else 0):
        near = _distances(sample, pivots).argmin(axis=1)
        for cell in np.unique(near):
            pivots[cell] = sample[near == cell].mean(axis=0)
    return pivots


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _assign(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = _distances(matrix(batch["vector"]), pivots)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(away.min(axis=1))],
                    ["vec_id", "vector", "group", "distance"],
                )

    return assign


def _route(pivots: np.ndarray, summary: list, count: int):
    """Send each query to the cells whose upper bound reaches the query's lower bound.

    For a row x at distance d from pivot p, the product q x lies within |q| d of q p.
    One more row than wanted must reach the lower bound, as the query may be among them.
    """
    cells = np.array([row["group"] for row in summary], np.int32)
    radius = np.array([row["radius"] for row in summary])
    owner = np.repeat(np.arange(len(summary)), [len(row["inner"]) for row in summary])
    inner = np.array([distance for row in summary for distance in row["inner"]])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                queries = matrix(batch["vector"])
                length = np.sqrt((queries**2).sum(axis=1))[:, None]
                middle = queries @ pivots[cells].T
                reached = np.sort(middle[:, owner] - length * inner, axis=1)
                least = reached[:, -min(count + 1, reached.shape[1])]
                if len(inner) <= count:
                    least[:] = -np.inf
                most = middle + length * radius
                query, cell = np.nonzero(most + 1e-6 * (1 + np.abs(most)) >= least[:, None])
                rows = pa.array(query)
                yield pa.RecordBatch.from_arrays([batch["query_id"].take(rows), batch["vector"].take(rows), pa.array(cells[cell])], ["query_id", "vector", "group"])

    return route


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners, by inner product, of every fiftieth vector."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
