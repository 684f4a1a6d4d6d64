"""Alignment of two tokenizers' ids, and how often their ids are linked in a corpus.

Both tokenizers encode the whole text. Where a token of each ends at the same byte and
the next token of each starts with a space, the text is cut into windows, about one for
each word. A window's alignment depends on its ids alone and is worked out once for
all windows of a batch that have the same ids. Inside a window every end that both share
closes a group, and each token is linked to all tokens of the other side in its group.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.llm.tokens import byte_tokenizer, piece_tokenizer
from syllabus.llm.words import mix
from syllabus.session import checkpoint_root

#: Longer texts are encoded in parts of about this many characters, for less memory.
PART_CHARS = 1 << 20
#: Neither tokenizer joins what is left and right of such a space.
_CUT = re.compile(r"(?<=\w) (?=\w)")
#: Texts are aligned together up to about this many tokens.
_BATCH_TOKENS = 1 << 19
#: Links of a group that are written one by one.
_GROUP_LINKS = 1024
#: So many of the most frequent pairs are broadcast; links of all others are joined.
FREQUENT_PAIRS = 1 << 19

_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, links array<long>"


@dataclass
class Alignment:
    """What is known so far of a document; its parts are added in order."""

    doc_id: int | None
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: list[str] = field(default_factory=list)
    pairs: list[np.ndarray] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)
    lost: bool = False


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its count, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _code(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """One 64-bit number for each window's ids, as a sum over ids scrambled with their place in it."""
    place = np.arange(len(ids)) - np.repeat(starts, counts)
    return np.add.reduceat(mix(ids.astype(np.uint64) << np.uint64(32) | (2 * place + seed).astype(np.uint64)), starts)


def _crowd(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a group with very many links, and the links of each."""
    (ids_a, times_a), (ids_b, times_b) = (np.unique(ids, return_counts=True) for ids in (a, b))
    return (ids_a[:, None] << 32 | ids_b).ravel(), (times_a[:, None] * times_b).ravel()


def count_links(pairs: list[np.ndarray], links: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, ascending, with the sum of their links."""
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, place = np.unique(np.concatenate(pairs), return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, place, np.concatenate(links))
    return found, sums


class Aligner:
    """Aligns texts with the two vocabularies of a folder."""

    def __init__(self, folder: str):
        self._bytes = byte_tokenizer(folder, False)
        self._pieces = piece_tokenizer(folder)
        ranks = self._bytes.ranks
        text_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            text_a[rank] = token
        self._text_b = [self._piece_bytes(i) for i in range(self._pieces.vocab_size())]
        self._size_a, self._size_b = (np.array(list(map(len, texts))) for texts in (text_a, self._text_b))
        self._space_a, self._space_b = (np.array([text.startswith(b" ") for text in texts]) for texts in (text_a, self._text_b))
        # How each id is written inside and at the end of its side of a group, B after A.
        ends = [(len(text_a), ",|"), (len(self._text_b), ",;")]
        self._written = [f"{i}{end}" for count, both in ends for i in range(count) for end in both]

    def _piece_bytes(self, token: int) -> bytes:
        if self._pieces.is_control(token) or self._pieces.is_unknown(token):
            return b""
        piece = self._pieces.id_to_piece(token)
        return bytes([int(piece[1:-1], 16)]) if self._pieces.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both tokenizers, or None if B's pieces don't give back the text; A's bytes always do."""
        ids = self._pieces.encode(text)
        whole = b"".join(map(self._text_b.__getitem__, ids)) == (" " + text).encode()
        return (self._bytes.encode(" " + text), ids) if whole else None

    def align(self, parts: list[tuple[Alignment, list[int], list[int]]]) -> None:
        """Add the groups and links of encoded texts to their documents."""
        if not parts:
            return
        a, b = (np.array(list(chain.from_iterable(part[side] for part in parts)), np.int64) for side in (1, 2))
        # Both sides of each text have the same number of bytes, so positions agree throughout.
        end_a, end_b = np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b])
        place = np.searchsorted(end_b, end_a)
        shared = np.flatnonzero(end_b[place] == end_a)
        stop_a, stop_b = shared + 1, place[shared] + 1
        start_a, start_b = np.append(0, stop_a[:-1]), np.append(0, stop_b[:-1])
        in_a, in_b = stop_a - start_a, stop_b - start_b

        # Windows are runs of groups. Every text starts with a space on both sides.
        last = np.append(np.flatnonzero(self._space_a[a[start_a[1:]]] & self._space_b[b[start_b[1:]]]), len(stop_a) - 1)
        first = np.append(0, last[:-1] + 1)
        from_a, from_b, size_a, size_b = start_a[first], start_b[first], stop_a[last] - start_a[first], stop_b[last] - start_b[first]
        codes = mix(_code(a, from_a, size_a, 0)) + _code(b, from_b, size_b, 1)
        _, known, window = np.unique(codes, return_index=True, return_inverse=True)

        # Ids in the order in which they are written: group by group, A before B.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(start_b, in_a)] = 2 * a
        written[np.arange(len(b)) + np.repeat(stop_a, in_b)] = 2 * (b + len(self._size_a))
        written[stop_a + start_b - 1] += 1
        written[stop_a + stop_b - 1] += 1
        sizes = (size_a + size_b)[known]
        tokens = list(map(self._written.__getitem__, written[_ranges((from_a + from_b)[known], sizes)].tolist()))
        stops = np.cumsum(sizes).tolist()
        texts = ["".join(tokens[start:stop]) for start, stop in zip([0, *stops], stops)]

        # Links of each distinct window; groups with very many are left for later.
        many = in_a * in_b
        crowds = np.flatnonzero(many > _GROUP_LINKS)
        many[crowds] = 0
        before = np.append(0, np.cumsum(many))
        groups = _ranges(first[known], (last - first + 1)[known])
        at = _ranges(np.zeros(len(groups), np.int64), many[groups])
        wide = np.repeat(in_b[groups], many[groups])
        pairs = a[np.repeat(start_a[groups], many[groups]) + at // wide] << 32 | b[np.repeat(start_b[groups], many[groups]) + at % wide]
        held = (before[last + 1] - before[first])[known]
        from_pair = np.cumsum(held) - held

        ends = np.cumsum([len(part[1]) for part in parts])
        last_window = np.searchsorted(from_a + size_a, ends, "right")
        last_group = np.searchsorted(stop_a, ends, "right")
        done_window = done_group = 0
        for (doc, ids_a, ids_b), stop_window, stop_group in zip(parts, last_window.tolist(), last_group.tolist()):
            own = window[done_window:stop_window]
            doc.groups.append("".join(map(texts.__getitem__, own.tolist())))
            found = np.unique(pairs[_ranges(from_pair[own], held[own])], return_counts=True)
            inside = crowds[(crowds >= done_group) & (crowds < stop_group)]
            for found in [found, *[_crowd(a[start_a[i] : stop_a[i]], b[start_b[i] : stop_b[i]]) for i in inside]]:
                doc.pairs.append(found[0])
                doc.links.append(found[1])
            doc.n_a += len(ids_a)
            doc.n_b += len(ids_b)
            doc.n_groups += stop_group - done_group
            done_window, done_group = stop_window, stop_group


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text cut at single spaces between words, which are left out; parts may be longer than ``size``."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end + 1


@lru_cache(maxsize=1)
def _aligner(folder: str) -> Aligner:
    return Aligner(folder)


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the ids that a byte-level tokenizer (A) and a piece tokenizer (B) give each text.

    ``docs`` has ``doc_id`` and ``text``; other columns are dropped, and repeated rows are
    aligned each time. A encodes the text after a space, as B adds one itself. Strings
    of special tokens are plain text. Texts that are null or empty, or that the ids
    of A or B don't give back, have no tokens. Returns ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links between tokens, ``groups`` (written as
    ``a1,a2|b1;a3|b2``), and the distinct linked ids: ``pairs`` (A's id times 2^32 plus
    B's) with their number of ``links``. ``tokenizer_dir`` holds the vocabulary files
    and defaults to the environment variable TOKENIZER_DIR on each executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        found: list[Alignment] = []
        parts: list[tuple[Alignment, list[int], list[int]]] = []
        waiting = done = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found.append(doc := Alignment(doc_id))
                for part in text_parts(text.as_py() or ""):
                    ids = aligner.encode(part)
                    if ids is None:
                        doc.lost = True
                        break
                    parts.append((doc, *ids))
                    waiting += len(ids[0])
                    if waiting >= _BATCH_TOKENS:
                        aligner.align(parts)
                        done += waiting
                        parts, waiting = [], 0
                if done >= _BATCH_TOKENS or len(found) >= _BATCH_TOKENS:
                    aligner.align(parts)
                    yield _as_batch(found)
                    found, parts, waiting, done = [], [], 0, 0
        if found:
            aligner.align(parts)
            yield _as_batch(found)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(run, _SCHEMA)


def _as_batch(found: list[Alignment]) -> pa.RecordBatch:
    docs = [Alignment(doc.doc_id) if doc.lost else doc for doc in found]
    counts = [count_links(doc.pairs, doc.links) if len(doc.pairs) != 1 else (doc.pairs[0], doc.links[0]) for doc in docs]
    ends = pa.array(np.cumsum([0, *[len(pairs) for pairs, _ in counts]]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).astype(np.int64))) for values in zip(*counts)]
    totals = [int(links.sum()) for _, links in counts]
    numbers = [[doc.doc_id for doc in docs], [doc.n_a for doc in docs], [doc.n_b for doc in docs], [doc.n_groups for doc in docs], totals]
    # Every group ends with a semicolon, the last one too.
    groups = pa.array(["".join(doc.groups)[:-1] for doc in docs], pa.string())
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"]
    return pa.RecordBatch.from_arrays([*[pa.array(column, pa.int64()) for column in numbers], groups, *lists], names)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``docs``, the number of documents that link each pair, and whether it is ``best``: no other pair of its A id has more."""
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    pairs = pairs.withColumn("a", F.shiftright("pair", 32)).checkpoint()
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    return pairs.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with how common its links are in all of it, without ``pairs`` and ``links``.

    ``n_best`` counts the links whose pair no other pair of the same A id exceeds in
    documents, ``count_sum`` adds up the documents of every link's pair. A pair found
    in most documents is looked up in a broadcast table of bounded size; the links of
    all pairs beyond it, of which none is frequent, are joined.
    """
    folder = f"{checkpoint_root(aligned.sparkSession)}/aligned-{uuid4().hex}"
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = aligned.sparkSession.read.parquet(folder)
    counts = pair_counts(stored).checkpoint()
    frequent = F.broadcast(counts.orderBy(F.desc("docs"), "pair").limit(frequent_pairs).checkpoint())
    links = stored.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    rare = links.join(frequent, "pair", "left_anti").join(counts.join(frequent, "pair", "left_anti"), "pair")
    found = links.join(frequent, "pair").unionByName(rare)
    sums = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("docs")).alias("count_sum"))
    scored = stored.drop("pairs", "links").join(sums, "row", "left").drop("row")
    return scored.fillna(0, ["n_best", "count_sum"])


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document, with a digest of its groups."""
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
