"""Removal of long passages that an earlier document already holds.

Two passes over the texts find every run of ``length`` words that starts in
more than one document:

1. A count-min sketch. Equal windows have the same anchor, the run with the
   smallest hash among those of just over half their length. Each partition
   counts its anchors in hashed cells and Spark adds the partitions' sketches up.
   A cell's sum is never below the count of any window that falls in it.
2. Only windows whose cells all hold two or more are grouped exactly, by a
   128-bit hash. Their group's smallest document id keeps the passage.

A small sketch lets more windows through to the second pass but loses none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.llm.bitmaps import bitmap, has, hashed_bitmap, is_set
from syllabus.llm.storage import limit_batches
from syllabus.llm.words import Words, mix, run_hashes, text_batches, texts_of_runs
from syllabus.session import checkpoint_root

WINDOW_WORDS = 50
SKETCH_ROWS = 2
#: Cells of one sketch row are two to a power from the first to the second number. What is
#: broadcast has one bit for each cell: from 16 MB up to 256 MB.
SKETCH_BITS = (26, 30)
#: One anchor stands for about 13 words, so this leaves several cells for each.
BYTES_PER_CELL = 16


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS, sketch_bits: int | None = None, others: Sequence[str] = ()) -> DataFrame:
    """Cut each word that lies in a window also starting in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; of its other columns only ``others`` are kept.
    Returns ``doc_id``, ``text`` (what is left, with its white space), ``n_words``
    (before the cut), ``n_removed`` and ``others``, one row for each input row. Windows are judged on
    the input texts. A null text stays null and has no words. Rows without a
    ``doc_id`` stay unchanged and count for no other row; rows that share one
    must be copies. An empty table gives an empty result. The sketch grows with the
    texts unless ``sketch_bits`` is given.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"), F.struct(F.lit(0), *others).alias("others"))
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    if sketch_bits is None:
        sketch_bits = _bits_for(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    repeated = _repeated_cells(known, length, sketch_bits)
    windows = known.mapInArrow(_suspect_windows(length, sketch_bits, repeated), "hash_a long, hash_b long, doc_id long, at int")
    first = windows.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("windows")).where("windows > 1")
    # Joined by other columns than grouped by, so that Spark can split the rows of a very common window.
    key = F.col("hash_a").bitwiseXOR(F.col("hash_b")).alias("key")
    later = windows.select(key, "hash_b", "doc_id", "at").join(first.select(key, "hash_b", "first_doc"), ["key", "hash_b"]).where("doc_id > first_doc")
    cuts = later.groupBy("doc_id").agg(F.collect_set("at").alias("cuts")).checkpoint()
    changed = hashed_bitmap(cuts, "doc_id")
    kept = docs.schema.add("n_words", "long").add("n_removed", "long")
    rows = docs.select("doc_id", "text", "others", F.xxhash64("doc_id").alias("doc_hash"))
    # Only documents that may have cuts are shuffled to them.
    parted = rows.mapInArrow(_changed_rows(changed), docs.select("doc_id", "text", "others").schema).join(cuts, "doc_id", "left").mapInArrow(_cut(length), kept)
    left = parted.unionByName(rows.mapInArrow(_unchanged_rows(changed), kept))
    return left.select("doc_id", "text", "n_words", "n_removed", *[F.col("others").getField(name).alias(name) for name in others])


def _bits_for(text_bytes: int) -> int:
    """The size of a sketch that rules out about as many windows of a large corpus as of a small one."""
    lowest, highest = SKETCH_BITS
    return min(max((text_bytes // BYTES_PER_CELL).bit_length(), lowest), highest)


def _changed_rows(ids: np.ndarray):
    """Rows whose ``doc_id`` may be in a hashed bitmap."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ids)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(has(shared.value, batch["doc_hash"].to_numpy()))).drop_columns(["doc_hash"])

    return choose


def _unchanged_rows(ids: np.ndarray):
    """All other rows, with their number of words."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~has(shared.value, batch["doc_hash"].to_numpy())))
            total = np.zeros(len(batch), np.int64)
            for low, high, words in text_batches(batch["text"]):
                total[low:high] = np.diff(words.first)
            columns = [batch["doc_id"], batch["text"], batch["others"], pa.array(total), pa.array(np.zeros_like(total))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "others", "n_words", "n_removed"])

    return count


def _window_anchors(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window inside one text: its first word, its text's number and its anchor's hash."""
    start, text = texts_of_runs(words.first, length)
    part = length // 2 + 1
    lowest, size, span = run_hashes(hashes, part), 1, length - part + 1
    count = max(len(hashes) - length + 1, 0)
    while 2 * size <= span:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    lowest = np.minimum(lowest[:count], lowest[span - size : span - size + count])
    return start, text, lowest[start]


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits) for row in range(SKETCH_ROWS)]


def _repeated_cells(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether it counts two anchors or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in text_batches(batch["text"]):
                _, text, anchors = _window_anchors(words, words.hashes(), length)
                if len(anchors):
                    new = np.ones(len(anchors), bool)
                    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                    cells, counts = np.unique(np.concatenate(_cells(anchors[new], bits)), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.astype(np.int64))], ["cell", "anchors"])

    merged = docs.select("text").mapInArrow(sketch, "cell long, anchors long").groupBy("cell").agg(F.sum("anchors").alias("anchors"))
    return bitmap(merged.where("anchors > 1"), F.col("cell"), SKETCH_ROWS << bits)


def _suspect_windows(length: int, bits: int, repeated: np.ndarray):
    """Windows that the sketch can't rule out, each with two independent hashes of its words."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(repeated)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for low, _, words in text_batches(batch["text"]):
                hashes = words.hashes()
                start, text, anchors = _window_anchors(words, hashes, length)
                seen = np.ones(len(start), bool)
                for cells in _cells(anchors, bits):
                    seen &= is_set(shared.value, cells)
                start, text = start[seen], text[seen]
                if len(start):
                    both = [pa.array(run_hashes(hashes, length, seed)[start].view(np.int64)) for seed in (1, 2)]
                    at = (start - words.first[text]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*both, pa.array(ids[low + text]), pa.array(at)], ["hash_a", "hash_b", "doc_id", "at"])

    return find


def _cut(length: int):
    """Remove the words that the windows starting at ``cuts`` cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, shorter = batch["cuts"], []
            total, removed = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            is_cut = cuts.is_valid()
            marked = np.flatnonzero(is_cut.to_numpy(zero_copy_only=False))
            for low, high, words in text_batches(batch["text"]):
                total[low:high] = np.diff(words.first)
                for row in marked[(marked >= low) & (marked < high)]:
                    begin, end = words.first[row - low], words.first[row - low + 1]
                    edges = np.zeros(end - begin + 1, np.int64)
                    at = cuts[row].values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + length, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    removed[row] = gone.sum()
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    raw = batch["text"][row].as_buffer().to_pybytes()
                    places = np.append(words.starts[begin:end] - words.starts[begin] + _lead(raw), len(raw))
                    bounds = [0, *places[turns], len(raw)]
                    shorter.append(b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2])).decode())
            texts = pc.replace_with_mask(batch["text"], is_cut, pa.array(shorter, pa.string()))
            columns = [batch["doc_id"], texts, batch["others"], pa.array(total), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "others", "n_words", "n_removed"])

    return cut


def _lead(raw: bytes) -> int:
    """Bytes of white space before the first word."""
    return len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))


def kept_digest(text):
    """SHA-256 of a text's words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), 256)


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 50 words held by earlier documents are cut.

    One row for each document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the kept words joined by one space.
    """
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", kept_digest(F.col("text")).alias("kept_sha256"))
