"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into partitions of equal size that
separate few neighbours. A small network learns which partitions hold a vector's
neighbours. It places every vector in its most probable partition and sends a query
to several of them, where all rows are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.llm.vectors import matrix, nearest_in_groups, sample_vectors, usable_vectors
from syllabus.session import checkpoint_root

#: Vectors that the graph and the network are fitted on; all others are only placed.
SAMPLE_ROWS = 4000
#: Partitions are two to this power.
CUTS = 5
#: A query sees partitions until they hold this part of its neighbours, as the network
#: expects. Clustered vectors need few partitions, evenly spread ones need most.
COVER = 0.99
GRAPH_NEIGHBOURS = 10
HIDDEN_UNITS = 128


def approximate_neighbours(embeddings: DataFrame, query_ids, count: int = 10, cover: float = COVER) -> DataFrame:
    """The ``count`` nearest rows found for each query, by Euclidean distance.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are dropped. Zero
    vectors and rows that can't be compared take no part (see ``usable_vectors``).
    ``query_ids`` is a condition on ``vec_id``. A query sees its most probable
    partitions, up to a summed probability of ``cover``, and more where these hold
    too few rows. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, ties ranked by ``vec_id``; fewer rows
    if there are fewer candidates.
    """
    checkpoint_root(embeddings.sparkSession)
    vectors = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    network = _fit(sample_vectors(vectors, SAMPLE_ROWS))
    placed = vectors.mapInArrow(_place(network), "vec_id long, vector array<double>, group int").checkpoint()
    sizes = np.zeros(1 << CUTS, np.int64)
    for row in placed.groupBy("group").agg(F.count_distinct("vec_id").alias("rows")).collect():
        sizes[row["group"]] = row["rows"]
    queries = placed.where(query_ids).select(F.col("vec_id").alias("query_id"), "vector")
    routed = queries.mapInArrow(_route(network, sizes, count, cover), "query_id long, vector array<double>, group int")
    found = nearest_in_groups(placed, routed, count, _square_distances, lambda a, b: np.sqrt(((a - b) ** 2).sum(axis=1)))
    return found.withColumnRenamed("value", "score")


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def _neighbour_graph(sample: np.ndarray) -> np.ndarray:
    """For each row, the places of its nearest other rows."""
    near = []
    for low in range(0, len(sample), 500):
        away = _square_distances(sample[low : low + 500], sample)
        away[np.arange(len(away)), np.arange(low, low + len(away))] = np.inf
        near.append(np.argsort(away, axis=1)[:, : min(GRAPH_NEIGHBOURS, len(sample) - 1)])
    return np.concatenate(near)


def _halve(links: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Two equal halves of a graph with few links between them: a median cut of its second eigenvector."""
    degree = np.maximum(links.sum(axis=1), 1e-9)
    root = np.sqrt(degree)
    walk = links / root[:, None] / root + np.eye(len(links), dtype=links.dtype)
    first = root / np.linalg.norm(root)
    second = np.cos(np.arange(len(links)) * 2.399)
    for _ in range(rounds):
        second = walk @ (second - first * (first @ second))
        second /= np.linalg.norm(second) + 1e-30
    half = np.zeros(len(links), bool)
    half[np.argsort(second / root, kind="stable")[len(links) // 2 :]] = True
    return half


def _balanced_partitions(near: np.ndarray) -> np.ndarray:
    links = np.zeros((len(near), len(near)), np.float32)
    links[np.arange(len(near))[:, None], near] = 1
    links = np.maximum(links, links.T)
    parts = np.zeros(len(near), np.int64)
    for _ in range(CUTS):
        halves = np.zeros(len(near), np.int64)
        for part in np.unique(parts):
            inside = np.flatnonzero(parts == part)
            if len(inside) > 1:
                halves[inside] = _halve(links[np.ix_(inside, inside)])
        parts = 2 * parts + halves
    return parts


def _fit(sample: np.ndarray, rounds: int = 300, rate: float = 0.01) -> dict[str, np.ndarray]:
    """A network with one hidden layer that predicts the partitions of a vector's neighbours."""
    parts = 1 << CUTS
    rng = np.random.default_rng(7)
    width = sample.shape[1] if sample.size else 1
    scale = np.sqrt((sample**2).sum(axis=1).mean()) if sample.size else 1.0
    weights = {
        "scale": np.array(scale), "in": rng.normal(0, 1, (width, HIDDEN_UNITS)), "shift": np.zeros(HIDDEN_UNITS),
        "out": rng.normal(0, 0.05, (HIDDEN_UNITS, parts)), "base": np.zeros(parts),
    }
    if len(sample) < 2:
        return weights
    near = _neighbour_graph(sample)
    own = _balanced_partitions(near)
    wanted = np.eye(parts)[own] + np.eye(parts)[own[near]].sum(axis=1)
    wanted /= wanted.sum(axis=1, keepdims=True)
    learned = ("in", "shift", "out", "base")
    means, squares = ({name: np.zeros_like(weights[name]) for name in learned} for _ in range(2))
    for turn in range(1, rounds + 1):
        hidden = np.maximum(sample / scale @ weights["in"] + weights["shift"], 0)
        error = (_softmax(hidden @ weights["out"] + weights["base"]) - wanted) / len(sample)
        back = (error @ weights["out"].T) * (hidden > 0)
        slopes = {"in": (sample / scale).T @ back, "shift": back.sum(axis=0), "out": hidden.T @ error, "base": error.sum(axis=0)}
        for name in learned:
            means[name] = 0.9 * means[name] + 0.1 * slopes[name]
            squares[name] = 0.99 * squares[name] + 0.01 * slopes[name] ** 2
            step = means[name] / (1 - 0.9**turn) / (np.sqrt(squares[name] / (1 - 0.99**turn)) + 1e-8)
            weights[name] = weights[name] - rate * step - 1e-4 * rate * weights[name]
    return weights


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def _probabilities(network: dict[str, np.ndarray], vectors: np.ndarray) -> np.ndarray:
    return _softmax(np.maximum(vectors / network["scale"] @ network["in"] + network["shift"], 0) @ network["out"] + network["base"])


def _place(network: dict[str, np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                best = _probabilities(network, matrix(batch["vector"])).argmax(axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(best)], ["vec_id", "vector", "group"])

    return place


def _route(network: dict[str, np.ndarray], sizes: np.ndarray, count: int, cover: float):
    """Each query with its most probable partitions; these hold more rows than wanted, if there are so many."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                likely = _probabilities(network, matrix(batch["vector"]))
                order = np.argsort(-likely, axis=1)
                likely = np.take_along_axis(likely, order, axis=1)
                covered = np.cumsum(likely, axis=1) - likely
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                query, turn = np.nonzero(((covered < cover) | (before <= count)) & (sizes[order] > 0))
                rows = pa.array(query)
                groups = pa.array(order[query, turn].astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["query_id"].take(rows), batch["vector"].take(rows), groups], ["query_id", "vector", "group"])

    return route


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    return approximate_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
