"""For each course, the other courses whose titles are most alike.

A word weighs more the fewer courses have it. Two titles are as alike as the weight of
the words both have, divided by that of the words at least one has.

No pairs of titles are tried out. Among all titles that hold a given set of words, the
lightest ones are most alike to any other holder of that set, since they add the least of
their own. So each set of words keeps its few lightest titles only, and each title looks
up the sets that it holds itself. The work grows with the number of titles, however
common a word is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .duplicates import normalized_titles

#: A title with more words than this is taken in parts, from its heaviest words to its lightest.
KEY_WORDS = 10
#: First, only sets with this share of a title's weight are looked at.
MAIN_SHARE = 0.6
#: Rounding of a sum of weights must never drop a set.
SLACK = 1e-9


def related_courses(courses: DataFrame, count: int = 5, key_words: int = KEY_WORDS) -> DataFrame:
    """``course_id``, ``rank`` (from 1), ``related_id`` and ``similarity`` of the ``count`` most alike courses.

    Courses without words in their title take no part. Courses that share no word are
    never related, so some may have fewer than ``count`` rows. The result is exact if no title has
    more than ``key_words`` different words. Longer ones are looked up by each part's words, so a
    partner that is alike by words of several parts may lose its place to a less similar
    one; the similarities given are exact all the same.
    """
    checkpoint_root(courses.sparkSession)
    titles = normalized_titles(courses).select("course_id", F.array_sort(F.array_distinct(F.split("normalized_title", " ", -1))).alias("words")).checkpoint()
    # One title with the same words as thousands of others needs only some of them.
    first = titles.withColumn("place", F.row_number().over(Window.partitionBy("words").orderBy("course_id"))).where(F.col("place") <= count + 1)
    groups = first.groupBy("words").agg(F.min("course_id").alias("title_id"), F.collect_list("course_id").alias("members")).checkpoint()
    weighed = _weigh(titles, groups).checkpoint()

    near = _most_alike(weighed.withColumn("wanted", F.lit(True)), MAIN_SHARE, count, key_words).checkpoint()
    settled = near.groupBy("title_id").count().where(F.col("count") == count)
    rest = weighed.join(settled, "title_id", "left").withColumn("wanted", F.col("count").isNull()).drop("count")
    near = near.join(settled, "title_id", "left_semi").unionByName(_most_alike(rest, 0.0, count, key_words))

    a, b = weighed.select("title_id", "words", "weight"), weighed.select(F.col("title_id").alias("other_id"), F.col("words").alias("other_words"), F.col("weight").alias("other_weight"))
    shared = _sum(F.array_intersect("words", "other_words"))
    near = near.join(a, "title_id").join(b, "other_id").select("title_id", "other_id", (shared / (F.col("weight") + F.col("other_weight") - shared)).alias("similarity"))
    others = groups.select(F.col("title_id").alias("other_id"), F.explode("members").alias("related_id"))
    near = near.join(others, "other_id").select("title_id", "similarity", "related_id")
    same = groups.select("title_id", F.lit(1.0).alias("similarity"), F.explode("members").alias("related_id"))
    # One more than asked for, as a course may find itself among them.
    related = same.unionByName(near).groupBy("title_id").agg(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "related_id")).alias("related"))
    related = groups.select("title_id", "words").join(related, "title_id").select("words", F.slice(F.array_sort("related"), 1, count + 1).alias("related"))
    found = titles.join(related, "words").select("course_id", F.filter("related", lambda other: other["related_id"] != F.col("course_id")).alias("related"))
    ranked = found.select("course_id", F.posexplode(F.slice("related", 1, count)).alias("place", "other"))
    return ranked.select("course_id", (F.col("place") + 1).alias("rank"), "other.related_id", (-F.col("other.distance")).alias("similarity"))


def _sum(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])


def _weigh(titles: DataFrame, groups: DataFrame) -> DataFrame:
    """``title_id``, its ``words`` with their weights, heaviest first, and their total ``weight``."""
    counts = titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("courses"))
    total = titles.agg(F.count("*").alias("total"))
    weights = counts.crossJoin(F.broadcast(total)).select("word", F.log1p(F.col("total") / F.col("courses")).alias("weight"))
    words = groups.select("title_id", F.explode("words").alias("word")).join(weights, "word")
    words = words.groupBy("title_id").agg(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words"))
    return words.withColumn("weight", _sum(F.col("words")))


def _word_sets(titles: DataFrame, share: float, key_words: int) -> DataFrame:
    """One row for each set of words in a part of a title that has ``share`` of its weight: the set's hash and weight.

    A title has many more sets than words. So it is sent to each of its words (``first``) with
    the lighter ones of its part, and the sets whose heaviest word that is are made there.
    """

    def with_and_without(sets: Column, word: Column) -> Column:
        added = F.transform(sets, lambda s: F.struct(s["hash"].bitwiseXOR(word["hash"]).alias("hash"), (s["weight"] + word["weight"]).alias("weight")))
        return F.concat(sets, added)

    def enough(weight: Column) -> Column:
        return (weight > 0) & (weight >= share * F.col("weight"))

    hashed = F.transform("words", lambda word: F.struct(F.xxhash64(word["word"]).alias("hash"), word["weight"].alias("weight")))
    parts = F.transform("words", lambda word, i: F.slice("words", i + 1, key_words - i % key_words))
    words = titles.withColumn("words", hashed).select("title_id", "weight", "wanted", F.explode(parts).alias("part")).where(enough(_sum(F.col("part")) * (1 + SLACK)))
    # A fixed number of partitions: few bytes arrive there, but many sets are made of them.
    partitions = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = words.withColumn("first", F.col("part")[0]["hash"]).repartition(partitions, "first")
    sets = F.aggregate(F.slice("part", 2, key_words), F.slice("part", 1, 1), with_and_without)
    sets = words.select("first", "title_id", "weight", "wanted", F.explode(F.filter(sets, lambda s: enough(s["weight"]))).alias("set"))
    return sets.select("first", "title_id", "weight", "wanted", F.col("set.hash").alias("hash"), F.col("set.weight").alias("shared"))


def _most_alike(titles: DataFrame, share: float, count: int, key_words: int) -> DataFrame:
    """``title_id`` and ``other_id`` of the titles most alike to each ``wanted`` one, if their similarity is ``share`` or more."""
    holders = Window.partitionBy("first", "hash").orderBy("weight", "title_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    holder = F.struct(F.col("title_id").alias("id"), F.col("weight").alias("weight"))
    lightest = F.array(*[F.nth_value(holder, place).over(holders) for place in range(1, count + 2)])
    pairs = _word_sets(titles, share, key_words).withColumn("lightest", lightest).where("wanted")
    pairs = pairs.select("first", "title_id", "weight", "shared", F.explode("lightest").alias("other")).where("title_id != other.id")
    similarity = F.col("shared") / (F.col("weight") + F.col("other.weight") - F.col("shared"))
    pairs = pairs.select("first", "title_id", F.col("other.id").alias("other_id"), similarity.alias("similarity")).where(F.col("similarity") >= share)
    # The best by each word are picked where they were found; only these are compared with those by other words.
    best = _best(pairs, ["first", "title_id"], count).select("title_id", "other_id", "similarity").repartition("title_id")
    return _best(best, ["title_id"], count).select("title_id", "other_id")


def _best(pairs: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` most similar others for each of ``keys``, each once."""
    best = pairs.groupBy(*keys, "other_id").agg(F.max("similarity").alias("similarity"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("similarity"), "other_id"))
    return best.withColumn("place", place).where(F.col("place") <= count).drop("place")
