"""Exact Jaccard join of documents on word shingles, through a token-group matrix.

Every document becomes the set of its five-word shingles. Equal sets count as
one. The join then works in two steps, and both only miss pairs that can't be
similar enough:

* Two similar sets share a token among the first fifth of their tokens, in any
  order common to all sets (prefix filter). Frequent tokens come last in this
  order, so common lines rarely bring documents together. The smallest document
  at each shared token is its hub; documents are compared with their hubs,
  which joins most copies of one text in a linear number of checks.
* What is left are documents that share a token but are not connected yet. They
  are partitioned into groups of similar documents, at most ``GROUP_DOCUMENTS``
  in each. The matrix tells which tokens each group holds. A document is
  compared with a group only if the group's figures allow a partner, and looks
  at the members only if it shares enough tokens with the union of all of them.

Comparisons within one component of documents are never needed, so only one
link is returned for each component that a document meets in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.llm.bitmaps import BITS, bitmap, has, hashed_bitmap, is_set
from syllabus.llm.storage import limit_batches, stored
from syllabus.llm.words import mix, run_hashes, text_batches, texts_of_runs
from syllabus.plans.duplicates import connected_components
from syllabus.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_PERCENT = 80
GROUP_DOCUMENTS = 64
#: Tokens that may be listed as frequent; the list only sets the order of tokens.
FREQUENT_TOKENS = 1 << 18
_TOKEN_BITS = 52
_ROWS = 1 << (64 - _TOKEN_BITS)


def similar_components(docs: DataFrame, percent: int = MIN_PERCENT, length: int = SHINGLE_WORDS) -> DataFrame:
    """Connected components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are dropped. A to Z are
    lower-cased. A text shorter than a shingle is one shingle as a whole; a text
    without words, or null, has none and is linked with nothing. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the
    component, one row for each input row. Rows without a ``doc_id`` are linked
    with nothing. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    columns = "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>"
    summaries = stored(docs.mapInArrow(_summaries(_frequent_tokens(docs, length), percent, length), columns))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = summaries.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    links = _links(docs, _postings(summaries, classes), percent, length)
    labels = connected_components(links, "a", "b").select(F.col("node").alias("first"), "label")
    named = classes.join(labels, "first", "left").select(*same_set, F.coalesce("label", "first").alias("component"))
    known = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return summaries.drop("prefix").join(named, same_set, "left").select("doc_id", "n_shingles", F.coalesce(known, "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each component of similar documents, all columns kept.

    Rows without a ``doc_id`` stay. Each id is either kept or not, so two bitmaps of
    hashed ids settle most rows in place; only rows that both may hold are joined.
    """
    found = similar_components(docs, percent).where("doc_id is not null").select("doc_id", (F.col("component_id") == F.col("doc_id")).alias("first")).checkpoint()
    doc_id = docs["doc_id"].cast("long")
    fate = _fate(hashed_bitmap(found.where("first"), "doc_id"), hashed_bitmap(found.where("not first"), "doc_id"))(F.xxhash64(doc_id))
    first = found.where("first").select(F.col("doc_id").alias("kept_id"))
    unsure = docs.where(doc_id.isNotNull() & (fate == _KEPT + _DROPPED))
    return docs.where(doc_id.isNull() | (fate == _KEPT)).unionByName(unsure.join(first, doc_id == first["kept_id"], "left_semi"))


_KEPT, _DROPPED = 1, 2


def _fate(kept: np.ndarray, dropped: np.ndarray):
    """In which of two hashed bitmaps an id may be: ``_KEPT``, ``_DROPPED`` or the sum of both."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast((kept, dropped))

    @F.arrow_udf("int")
    def fate(hashes: pa.Array) -> pa.Array:
        first, second = (has(ids, hashes.to_numpy(zero_copy_only=False)) for ids in shared.value)
        return pa.array(_KEPT * first + _DROPPED * second, pa.int32())

    return fate


def _token_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, text number of each token, tokens): distinct tokens, ascending in each text."""
    for low, high, words in text_batches(texts, pc.ascii_lower, _ROWS):
        hashes = words.hashes()
        start, text = texts_of_runs(words.first, length)
        tokens = [run_hashes(hashes, length)[start]]
        rows = [text]
        counts = np.diff(words.first)
        for short in range(1, length):
            whole = np.flatnonzero(counts == short)
            if len(whole):
                tokens.append(run_hashes(hashes, short)[words.first[whole]])
                rows.append(whole)
        keys = np.concatenate(rows).astype(np.uint64) << np.uint64(_TOKEN_BITS) | np.concatenate(tokens) >> np.uint64(64 - _TOKEN_BITS)
        keys.sort()
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        keys = keys[new]
        yield low, high, (keys >> np.uint64(_TOKEN_BITS)).astype(np.int64), keys & np.uint64(2**_TOKEN_BITS - 1)


def _frequent_tokens(docs: DataFrame, length: int, at_once: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens, ascending, and how frequent each is on a scale of powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            """Tokens held three times or more; they are few, so most of the memory is one sorted copy."""
            tokens = np.concatenate(held)
            held.clear()
            tokens.sort()
            often = np.unique(tokens[2:][tokens[2:] == tokens[:-2]])
            counts = np.searchsorted(tokens, often, "right") - np.searchsorted(tokens, often)
            return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(counts)], ["token", "docs"])

        held, size = [], 0
        for batch in batches:
            for _, _, _, tokens in _token_sets(batch["text"], length):
                held.append(tokens)
                size += len(tokens)
                if size >= at_once:
                    yield repeated()
                    size = 0
        if held:
            yield repeated()

    level = F.floor(F.log2("docs")).cast("int")
    counted = stored(docs.select("text").mapInArrow(count, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs")).withColumn("level", level))
    lowest, total = 63, 0
    for row in sorted(counted.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT_TOKENS:
            break
        lowest = row["level"]
    table = counted.where(F.col("level") >= lowest).select("token", "level").toArrow().sort_by("token")
    return table["token"].to_numpy().view(np.uint64), table["level"].to_numpy()


def _prefix_size(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)


def _summaries(frequent: tuple[np.ndarray, np.ndarray], percent: int, length: int):
    """Set size, 128-bit digest of the set, and its first tokens with the frequent ones last."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(frequent)
    low_bits = np.uint64((1 << 22) - 1)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, levels = shared.value
        maybe = np.zeros(1 << 22, bool)
        maybe[known & low_bits] = True
        for batch in batches:
            for low, high, text, tokens in _token_sets(batch["text"], length):
                sizes = np.bincount(text, minlength=high - low)
                first = np.concatenate([[0], np.cumsum(sizes)])
                digests = []
                for seed in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(seed)), dtype=np.uint64)])
                    digests.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
                look = np.flatnonzero(maybe[tokens & low_bits])
                found = np.searchsorted(known, tokens[look])
                hit = known[np.minimum(found, len(known) - 1)] == tokens[look] if len(known) else np.zeros(0, bool)
                late, rank = look[hit], levels[found[hit]]
                rare = np.ones(len(tokens), bool)
                rare[late] = False
                place = np.cumsum(rare) - 1
                before = np.concatenate([[0], np.cumsum(rare)])[first]
                place -= before[text]
                order = np.lexsort((tokens[late], rank, text[late]))
                late = late[order]
                behind = np.bincount(text[late], minlength=high - low)
                place[late] = (before[1:] - before[:-1])[text[late]] + np.arange(len(late)) - (np.cumsum(behind) - behind)[text[late]]
                prefix = _prefix_size(sizes, percent)
                offsets = np.concatenate([[0], np.cumsum(prefix)])
                chosen = place < prefix[text]
                lists = np.empty(offsets[-1], np.int64)
                lists[offsets[text[chosen]] + place[chosen]] = tokens[chosen].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], pa.array(sizes), *digests, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(lists))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "prefix"],
                )

    return summarise


def _enough(common, size_a, size_b, percent: int):
    """Whether two sets can be similar that have ``common`` shared tokens among their first ones.

    Further shared tokens must stand behind the first ones of one of the sets.
    """
    behind = F.ceil(F.greatest(size_a, size_b) * percent / 100)
    return (common + behind) * (100 + percent) >= (size_a + size_b) * percent


def _postings(summaries: DataFrame, classes: DataFrame) -> DataFrame:
    """First tokens that several sets share: ``token``, ``doc_id`` and the set's ``size``."""
    context = SparkSession.getActiveSession().sparkContext
    first = context.broadcast(hashed_bitmap(classes, "first"))
    place = (1 << BITS) - 1
    rows = summaries.where("doc_id is not null").select("doc_id", "n_shingles", "prefix", F.xxhash64("doc_id").alias("doc_hash"))

    def listed(shared=None):
        def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(has(first.value, batch["doc_hash"].to_numpy(zero_copy_only=False))))
                lists = batch["prefix"]
                tokens, counts = lists.flatten().to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                doc = np.repeat(np.arange(len(batch)), counts)
                if shared:
                    kept = is_set(shared.value, tokens & place)
                    tokens, doc = tokens[kept], doc[kept]
                doc = pa.array(doc)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), batch["doc_id"].take(doc), batch["n_shingles"].take(doc)], ["token", "doc_id", "size"])

        return explode

    columns = "token long, doc_id long, size long"
    common = rows.mapInArrow(listed(), columns).groupBy("token").count().where("count > 1")
    bits = bitmap(common, F.col("token").bitwiseAND(F.lit(place)), 1 << BITS)
    return rows.mapInArrow(listed(context.broadcast(bits)), columns)


def _links(docs: DataFrame, postings: DataFrame, percent: int, length: int) -> DataFrame:
    """Links (a, b) that connect the same documents as all similar pairs do."""
    size = F.col("size")
    postings = stored(postings)
    hubs = (
        postings.groupBy("token")
        .agg(F.count("*").alias("docs"), F.min("doc_id").alias("hub"), F.min_by("size", "doc_id").alias("hub_size"))
        .where("docs > 1")
        .drop("docs")
    )
    shared = stored(postings.join(hubs, "token"))
    alike = (size * 100 >= F.col("hub_size") * percent) & (F.col("hub_size") * 100 >= size * percent)
    pairs = (
        shared.where(alike & (F.col("doc_id") != F.col("hub")))
        .groupBy(F.col("doc_id").alias("a"), F.col("hub").alias("b"), "size", "hub_size").count()
        .where(_enough(F.col("count"), size, F.col("hub_size"), percent))
        .select("a", "b").checkpoint()
    )
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), length)
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .where(common * (100 + percent) >= (F.size("set_a") + F.size("set_b")) * percent)
        .select("a", "b")
        .checkpoint()
    )
    component = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), F.col("label").alias("component"))
    nearest = pairs.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("near"))
    members = (
        shared.select("doc_id").distinct()
        .join(component, "doc_id", "left").join(nearest, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("component", "doc_id").alias("component"),
            F.struct(F.col("component").isNotNull().alias("linked"), F.coalesce("component", "near", "doc_id").alias("near")).alias("kind"),
        )
    )
    # Linked documents are grouped by component, so that they never meet their own kind again.
    blocks = members.groupBy("kind").agg(F.ceil(F.count("*") / GROUP_DOCUMENTS).alias("blocks"))
    group = F.struct("kind.linked", "kind.near", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")).alias("group")
    members = members.join(blocks, "kind").select("doc_id", "component", group).checkpoint()
    opened = _openings(shared.drop("hub", "hub_size").join(members, "doc_id"), percent)
    return links.unionByName(_open_groups(docs, opened, members, percent, length))


def _openings(postings: DataFrame, percent: int) -> DataFrame:
    """Documents and the groups that may hold a similar document of another component."""
    parts = postings.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    postings = postings.join(parts, "token")
    matrix = postings.groupBy("token", F.col("group").alias("other")).agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    size = F.col("size")
    elsewhere = (F.col("low") != F.col("component")) | (F.col("high") != F.col("component"))
    alike = (F.col("most") * 100 >= size * percent) & (size * 100 >= F.col("least") * percent)
    met = (
        postings.join(matrix, "token").where((F.col("group") <= F.col("other")) & elsewhere & alike)
        .groupBy("doc_id", "component", "size", F.col("other").alias("group"))
        .agg(F.count("*").alias("common"), F.min("least").alias("least"), F.max("most").alias("most"))
    )
    # The bound is loosest at one end of the sizes that a similar member can have.
    smallest = F.greatest("least", F.ceil(size * percent / 100))
    largest = F.least("most", F.floor(size * 100 / percent))
    common = F.col("common")
    return met.where(_enough(common, size, smallest, percent) | _enough(common, size, largest, percent)).select("doc_id", "component", "group").checkpoint()


def _open_groups(docs: DataFrame, opened: DataFrame, members: DataFrame, percent: int, length: int) -> DataFrame:
    """Compare each document with the groups opened for it, up to ``GROUP_DOCUMENTS`` documents at a time."""
    members = members.join(opened.select("group").distinct(), "group")
    sets = _sets_of(docs, members.select("doc_id").unionByName(opened.select("doc_id")), length)

    def packed(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        rows = rows.join(sets, "doc_id")
        return rows.groupBy("group", *keys).agg(F.collect_list(F.struct("doc_id", "component", "tokens")).alias(name)).drop(*keys)

    turns = opened.groupBy("group").agg(F.ceil(F.count("*") / GROUP_DOCUMENTS).alias("turns"))
    queries = opened.join(turns, "group").withColumn("turn", F.pmod(F.xxhash64("doc_id"), "turns"))
    both = packed(queries, "queries", "turn").join(packed(members, "members"), "group")
    return both.select("queries", "members").mapInArrow(_compare(percent), "a long, b long")


def _compare(percent: int):
    def columns(lists: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows = lists[row].values
        tokens = rows.field("tokens")
        sizes = tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        return rows.field("doc_id").to_numpy(), rows.field("component").to_numpy(), sizes, tokens.flatten().to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in range(len(batch)):
                ids, parts, sizes, tokens = columns(batch["members"], row)
                owner = np.repeat(np.arange(len(ids)), sizes)
                order = np.argsort(tokens, kind="stable")
                tokens, owner = tokens[order], owner[order]
                union, begin = np.unique(tokens, return_index=True)
                begin = np.append(begin, len(tokens))
                query_ids, query_parts, query_sizes, query_tokens = columns(batch["queries"], row)
                at = 0
                for query, part, size in zip(query_ids, query_parts, query_sizes):
                    own, at = query_tokens[at : at + size], at + size
                    place = np.minimum(np.searchsorted(union, own), len(union) - 1)
                    place = place[union[place] == own]
                    if len(place) * 100 < size * percent:
                        continue
                    runs = begin[place + 1] - begin[place]
                    shift = np.repeat(begin[place] - np.cumsum(runs) + runs, runs)
                    common = np.bincount(owner[shift + np.arange(len(shift))], minlength=len(ids))
                    near = np.flatnonzero((common * (100 + percent) >= (sizes + size) * percent) & (parts != part))
                    _, one = np.unique(parts[near], return_index=True)
                    found.extend((int(query), int(ids[i])) for i in near[one])
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return compare


def _sets_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(doc_id, tokens) of the wanted documents and perhaps a few others, from one more scan of the texts."""
    bits = SparkSession.getActiveSession().sparkContext.broadcast(hashed_bitmap(wanted, "doc_id"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has(bits.value, batch["doc_hash"].to_numpy(zero_copy_only=False))))
            for low, high, text, tokens in _token_sets(batch["text"], length):
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=high - low))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], lists], ["doc_id", "tokens"])

    found = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("doc_id").alias("doc_hash"))
    return found.mapInArrow(collect, "doc_id long, tokens array<long>").checkpoint()


def component_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct five-word shingles and its component of near duplicates (0.8 or more)."""
    return similar_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
