"""Packing of documents into training sequences by power-of-two decomposition.

A document's ids are cut into full sequences and then into pieces as long as the
binary digits of the rest. Each piece is a sequence of its own, so no sequence
crosses documents and none needs padding. Sequences of one length form a bucket,
from which a trainer draws batches; ``sequence_id`` numbers bucket after bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.llm.storage import limit_batches
from syllabus.llm.tokens import byte_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
#: A batch of pieces is handed to Spark at this many ids.
_FLUSH_IDS = 1 << 20


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, ``end_id`` last, into sequences of power-of-two length up to ``longest``.

    ``docs`` has ``doc_id`` and ``text``; other columns are dropped and a null text
    counts as empty. ``tokenizer_dir`` holds the vocabulary files and defaults to
    the environment variable TOKENIZER_DIR on each executor. Returns one row for
    each piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (0). Repeated rows are packed each time.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    limit_batches(docs.sparkSession)
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        _pieces(tokenizer_dir, longest, end_id), "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    # Rows are numbered in the stage that makes them; the bucket stands in the top bits.
    bucket = F.shiftleft(F.log2("length").cast("long"), 58)
    return pieces.select("*", (bucket + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def piece_lengths(total: int, longest: int) -> list[int]:
    """Full sequences first, then the binary digits of the rest, largest first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _pieces(tokenizer_dir: str | None, longest: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"], True)

        def flush() -> pa.RecordBatch:
            lengths = np.array([size for _, sizes in held for size in sizes], np.int64)
            counts = [len(sizes) for _, sizes in held]
            totals = np.array([sum(sizes) for _, sizes in held], np.int64)
            ends = np.cumsum(lengths)
            starts = ends - lengths - np.repeat(np.cumsum(totals) - totals, counts)
            offsets = np.concatenate([[0], 4 * ends])
            ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(encoded))])
            owners = pa.array([doc for doc, _ in held], pa.int64()).take(pa.array(np.repeat(np.arange(len(held)), counts)))
            columns = [owners, pa.array(starts), pa.array(lengths), ids.cast(pa.binary()), pa.array(np.repeat(totals, counts))]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])

        held: list[tuple[int | None, list[int]]] = []
        encoded: list[bytes] = []
        waiting = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.encode(text.as_py() or "")
                ids.append(end_id)
                encoded.append(np.array(ids, "<u4").tobytes())
                held.append((doc, piece_lengths(len(ids), longest)))
                waiting += len(ids)
                if waiting >= _FLUSH_IDS:
                    yield flush()
                    held, encoded, waiting = [], [], 0
        if held:
            yield flush()

    return cut


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document went, with the CRC-32 of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
