"""How many reviews a course should have, judged by all other courses.

The logarithm of a course's reviews is explained by effects that add up: of its
category, its rating, the year of its creation and its instructor. Each effect is the
median of what the effects before it leave unexplained (median polish). Courses are
dealt into folds, and each fold is estimated by effects learned from the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .categories import known_categories

FOLDS = 5
#: A group of fewer courses than this has no effect of its own.
MIN_GROUP = 30
#: Year and instructor come twice, since each changes what the other leaves.
EFFECTS = ("category", "stars", "year", "instructors_id", "year", "instructors_id")


#: Effects of up to this many groups are sent to every task, so that the courses stay where they are.
FEW_GROUPS = 100_000


def _median():
    """Exact median of values rounded to hundredths, so that a task holds few distinct ones of a group."""
    return F.median(F.round(F.col("reviews_log") - F.col("estimate"), 2))


def _taught(rows: DataFrame, *names: str) -> DataFrame:
    """Each course once for each model that learns from it, with that model's ``estimate``."""
    rows = rows.where(F.col("reviews_log").isNotNull())
    return rows.select(*names, "fold", "reviews_log", F.posexplode("estimates").alias("model", "estimate")).where("fold != model")


def _add_effect(rows: DataFrame, name: str, min_group: int) -> DataFrame:
    """``rows`` with the effect of their group by ``name`` added to each model's estimate."""
    learned = _taught(rows.where(F.col(name).isNotNull()), name).groupBy(name, "model").agg(_median().alias("effect"), F.count("*").alias("size"))
    effects = learned.where(F.col("size") >= min_group).groupBy(name).agg(F.map_from_entries(F.collect_list(F.struct("model", "effect"))).alias("effects")).checkpoint()
    if effects.count() <= FEW_GROUPS:
        effects = F.broadcast(effects)
    added = F.transform("estimates", lambda estimate, model: estimate + F.coalesce(F.col("effects")[model], F.lit(0.0)))
    return rows.join(effects, name, "left").withColumn("estimates", added).drop("effects").checkpoint()


def expected_reviews(courses: DataFrame, offers: DataFrame, folds: int = FOLDS, min_group: int = MIN_GROUP) -> DataFrame:
    """``course_id``, ``num_reviews`` and ``expected_reviews`` (0 or more) of each course.

    A course's own reviews have no influence on its estimate. Null or negative numbers
    of reviews teach nothing; such courses get an estimate as well. It is null if no
    other course has a number of reviews.
    """
    checkpoint_root(courses.sparkSession)
    known = F.when(F.col("num_reviews") >= 0, F.col("num_reviews"))
    rows = courses.join(known_categories(offers), "course_id", "left").select(
        "course_id", "num_reviews", "instructors_id", "category",
        F.round(F.col("rating") * 2).alias("stars"), F.year("created_date").alias("year"),
        F.log1p(known.cast("double")).alias("reviews_log"), F.pmod(F.xxhash64("course_id"), F.lit(folds)).cast("int").alias("fold"),
    )
    # Each model sees all courses: it learns from those outside its fold and estimates the others.
    rows = rows.withColumn("estimates", F.array_repeat(F.lit(0.0), folds)).checkpoint()
    middle = _taught(rows).groupBy("model").agg(_median().alias("effect"))
    middle = middle.agg(F.map_from_entries(F.collect_list(F.struct("model", "effect"))).alias("effects"))
    rows = rows.crossJoin(F.broadcast(middle)).withColumn("estimates", F.transform("estimates", lambda _, model: F.col("effects")[model])).drop("effects").checkpoint()
    for name in EFFECTS:
        rows = _add_effect(rows, name, min_group)
    # The mean of all others, in whole numbers, where all of them are in the course's own fold.
    total = courses.agg(F.sum(known).alias("total"), F.count(known).alias("counted"))
    others = F.try_divide(F.col("total") - F.coalesce(known, F.lit(0)), F.col("counted") - F.when(known.isNotNull(), 1).otherwise(0))
    rows = rows.withColumn("estimate", F.col("estimates")[F.col("fold")])
    estimate = F.coalesce(F.when(F.col("estimate") < 0, 0.0).otherwise(F.expm1("estimate")), others)
    return rows.crossJoin(F.broadcast(total)).select("course_id", "num_reviews", estimate.alias("expected_reviews"))
