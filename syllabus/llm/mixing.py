"""Mixing of sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled order, several times over if its
target is larger than the source. A copy's virtual finish time is the number of
words that its source has served up to it, divided by the source's target. All
copies are put in order of finish time, and the mix ends where the budget is
used up. Running totals are taken in blocks of bounded size, so that a source
with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syllabus.session import checkpoint_root

#: Weights of the sources in code-point order, null last; repeated for further sources.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: About as many rows are in each block of a running total.
BLOCK_ROWS = 20_000
#: Up to this many sources, their totals are broadcast; beyond it they are joined.
BROADCAST_SOURCES = 100_000


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often each document is taken so that sources come near their share of all words.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are left alone.
    The budget is the number of words of all documents. No source gets more than
    ``most_copies`` times its words; what it can't use is shared among the others by
    weight. Returns one row for each input row: ``row`` (all its columns),
    ``size``, ``source_size``, ``target`` and ``copies``. A null text has no words, and
    documents without words are never taken. The order depends on ``doc_id`` and
    the text only, so that reruns agree. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    # Equal rows stand at one place of the shuffled order and are taken together.
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / F.lit(float(1 << 53))).alias("place"),
    )
    sources = _targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, most_copies).checkpoint()
    few = F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources
    rows = rows.join(few, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    served = _running_total(rows, ["source"], F.floor(F.col("place") * F.ceil(F.col("docs") / BLOCK_ROWS)), "place", "size")
    finish = [(F.col("served") + F.lit(turn) * F.col("source_size")) / F.col("target") for turn in range(most_copies)]
    last = _last_finish(served.where("size > 0").select("size", F.explode(F.array(*finish)).alias("finish")), sources)
    taken = sum((F.when((F.col("size") > 0) & (time <= F.col("last")), 1).otherwise(0) for time in finish), F.lit(0))
    return served.crossJoin(F.broadcast(last)).select("row", "size", "source_size", "target", taken.alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The mixed documents, each as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, weights, most_copies).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _targets(sources: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Share all words by weight, with no source above ``most_copies`` times its own words.

    Going through the sources by how soon they reach their limit, take all earlier
    ones as being at it and share the rest by weight. This share for one unit of
    weight is largest at the first source that stays below its limit.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    share = (F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
        .withColumn("most", F.col("source_size") * most_copies)
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("share", share)
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("share").over(everything) * F.col("weight")))
        .select("source", "source_size", "docs", "target", "budget")
    )


def _running_total(rows: DataFrame, keys: list[str], block: Column, order: str, value: str) -> DataFrame:
    """``served``: the sum of ``value`` up to and including each row and those that tie with it.

    ``block`` numbers runs of rows in the same order. Each block is summed up by
    itself; the sums of the blocks before it come from one row for each block.
    """
    rows = rows.withColumn("block", block)
    blocks = rows.groupBy(*keys, "block").agg(F.sum(value).alias("block_sum"))
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("block").alias("of_block"), F.coalesce(F.sum("block_sum").over(before), F.lit(0)).alias("before"))
    same = F.col("block") == F.col("of_block")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"of_{key}"))
    inside = F.sum(value).over(Window.partitionBy(*keys, "block", "before").orderBy(order))
    return rows.join(blocks, same).withColumn("served", inside + F.col("before"))


def _last_finish(copies: DataFrame, sources: DataFrame) -> DataFrame:
    """One row: the finish time at which the copies in order have used up the budget."""
    count = sources.agg(F.ceil(F.sum("docs") / BLOCK_ROWS).alias("blocks"), F.max("budget").alias("budget"))
    copies = copies.crossJoin(F.broadcast(count)).withColumn("block", F.floor(F.least("finish", F.lit(2.0)) * F.col("blocks")))
    blocks = copies.groupBy("block", "budget").agg(F.sum("size").alias("size"), F.max("finish").alias("finish"))
    total = F.sum("size").over(Window.orderBy("block"))
    blocks = blocks.withColumn("after", total).withColumn("before", F.col("after") - F.col("size"))
    # Only the block in which the budget ends is looked at copy by copy.
    ending = copies.drop("budget").join(F.broadcast(blocks.where("before < budget and after > budget").select("block", "before", "budget")), "block")
    used = F.sum("size").over(Window.partitionBy("block").orderBy("finish")) + F.col("before")
    inside = ending.withColumn("used", used).where("used <= budget").select("finish")
    return blocks.where("after <= budget").select("finish").unionByName(inside).agg(F.coalesce(F.max("finish"), F.lit(0.0)).alias("last"))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's words and target."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
