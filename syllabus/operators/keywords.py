"""Matching course titles to topic keywords.

A title matches a keyword when its simple-lower-cased text contains the
lower-cased keyword as a literal substring. Two strategies give the same
pairs:

* ``match_keywords`` broadcasts the keyword list and tests every keyword
  against each title inside the scan's pipeline (a broadcast nested-loop
  join on ``contains``). Lower-casing is done once per title and once per
  keyword, never per pair. The keyword list is only broadcast after its row
  count has been checked against ``broadcast_limit``.
* ``match_keywords_by_ngrams`` handles keyword lists of any size with
  equi-joins only: each title is exploded into its distinct character
  n-grams; a keyword of one or two characters matches exactly when it is one
  of the title's unigrams or bigrams, and a longer keyword is joined on its
  rarest trigram (counted over the titles themselves) and then re-checked
  with ``contains``. When the keyword side has a checked, bounded size, its
  n-gram tables are broadcast and titles are probed map-side, so title
  n-grams are never shuffled; otherwise every join is a shuffle join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import simple_lower

# Keyword lists up to this many rows are broadcast to every task.
BROADCAST_KEYWORD_LIMIT = 10_000
# The n-gram matcher broadcasts its per-keyword tables (one short row per
# keyword) up to this many keywords.
NGRAM_BROADCAST_LIMIT = 100_000


def _lowered_titles(courses: DataFrame, title_col: str) -> DataFrame:
    return courses.where(F.col(title_col).isNotNull()).withColumn("_title_lc", simple_lower(title_col))


def _lowered_keywords(keywords: DataFrame) -> DataFrame:
    return keywords.select("keyword", simple_lower("keyword").alias("_kw_lc")).where(F.col("_kw_lc").isNotNull())


def match_keywords_broadcast(courses: DataFrame, keywords: DataFrame, title_col: str = "courses_title") -> DataFrame:
    """Rows of ``courses`` paired with each keyword their title contains."""
    titles = _lowered_titles(courses, title_col)
    kws = F.broadcast(_lowered_keywords(keywords))
    return titles.join(kws, F.col("_title_lc").contains(F.col("_kw_lc"))).drop("_title_lc", "_kw_lc")


def _ngrams(text_col: str, n: int):
    """Distinct character n-grams of a string column, as an array."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text_col) - n + 1, F.lit(1))),
            lambda i: F.substring(F.col(text_col), i, n),
        )
    )


def match_keywords_by_ngrams(
    courses: DataFrame,
    keywords: DataFrame,
    title_col: str = "courses_title",
    id_col: str = "course_id",
    broadcast_limit: int = NGRAM_BROADCAST_LIMIT,
) -> DataFrame:
    """Same pairs as ``match_keywords_broadcast`` for keyword lists of any size."""
    titles = _lowered_titles(courses, title_col)
    kws = _lowered_keywords(keywords).withColumn("_kw_len", F.length("_kw_lc"))

    if keyword_count_within(keywords, broadcast_limit):
        # One row for each keyword: probe it from each title in place, keeping the course's own columns.
        own = F.explode(F.when(F.col("_kw_len") <= 2, F.array("_kw_lc")).otherwise(_ngrams("_kw_lc", 3))).alias("_gram")
        kw_grams = kws.select("keyword", "_kw_lc", own)
        shared = kw_grams.groupBy("_gram").agg(F.count("*").alias("_freq"))
        probes = kw_grams.join(shared, "_gram").groupBy("keyword", "_kw_lc").agg(F.min_by("_gram", F.struct("_freq", "_gram")).alias("_gram"))
        grams = F.array_union(F.array(F.lit("")), F.concat(*[_ngrams("_title_lc", n) for n in (1, 2, 3)]))
        found = titles.select("*", F.explode(grams).alias("_gram")).join(F.broadcast(probes), "_gram")
        return found.where(F.col("_title_lc").contains(F.col("_kw_lc"))).drop("_gram", "_title_lc", "_kw_lc")

    # Keywords of up to two characters: exact membership in the title's n-grams.
    # Every title contains the empty keyword.
    short_kws = kws.where(F.col("_kw_len") <= 2).select("keyword", F.col("_kw_lc").alias("_gram"))
    short_grams = F.explode(F.array_union(F.array(F.lit("")), F.array_union(_ngrams("_title_lc", 1), _ngrams("_title_lc", 2)))).alias("_gram")

    # Longer keywords: join on the keyword's rarest trigram, then re-check.
    title_tris = titles.select(id_col, F.explode(_ngrams("_title_lc", 3)).alias("_gram")).where(
        F.length("_gram") == 3
    )
    tri_freq = title_tris.groupBy("_gram").agg(F.count("*").alias("_freq"))
    long_kws = kws.where(F.col("_kw_len") >= 3)
    kw_tris = long_kws.select("keyword", "_kw_lc", F.explode(_ngrams("_kw_lc", 3)).alias("_gram"))
    rarest = (
        kw_tris.join(tri_freq, "_gram")
        .groupBy("keyword", "_kw_lc")
        .agg(F.min_by("_gram", F.struct("_freq", "_gram")).alias("_gram"))
    )

    short_pairs = titles.select(id_col, short_grams).join(short_kws, "_gram").select(id_col, "keyword")
    candidates = title_tris.join(rarest, "_gram").select(id_col, "keyword", "_kw_lc")
    long_pairs = (
        candidates.join(titles.select(id_col, "_title_lc"), id_col)
        .where(F.col("_title_lc").contains(F.col("_kw_lc")))
        .select(id_col, "keyword")
    )
    pairs = short_pairs.unionByName(long_pairs)
    return courses.join(pairs, id_col)


def keyword_count_within(keywords: DataFrame, limit: int) -> bool:
    """True when the keyword list has at most ``limit`` rows (one small job)."""
    return keywords.limit(limit + 1).count() <= limit


def match_keywords(courses: DataFrame, keywords: DataFrame, title_col: str = "courses_title", broadcast_limit: int = BROADCAST_KEYWORD_LIMIT) -> DataFrame:
    """Course and keyword pairs, broadcasting the list only when it is small."""
    if keyword_count_within(keywords, broadcast_limit):
        return match_keywords_broadcast(courses, keywords, title_col)
    return match_keywords_by_ngrams(courses, keywords, title_col)


def top_rows_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows per group; planned as a group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
