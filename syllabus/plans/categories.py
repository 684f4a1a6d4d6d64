"""Subject categories of courses: as shown in the shop, or predicted from the title.

A course without a shown category takes the one that most courses with the same title
have. For all other titles a naive Bayes model decides, trained on the words of the
courses with a known category. Its accuracy is measured on known courses that a first
model hasn't seen; the final model then learns from all of them.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, simple_lower
from ..sources.catalog import save_tables

#: Words are hashed to this many columns, which bounds the model's size for each category.
WORD_COLUMNS = 1 << 16
#: Up to this many categories are learned, the most frequent first; the rest are predicted by equal titles only.
MODEL_CATEGORIES = 200
#: One known course in so many is held out to measure accuracy.
HOLD_OUT = 5


def known_categories(offers: DataFrame) -> DataFrame:
    """Each course's category as its latest page shows it."""
    shown = offers.where(F.col("category").isNotNull() & ~is_blank("category"))
    return shown.groupBy("course_id").agg(F.max_by("category", F.struct("seen_at", "offer_seq")).alias("category"))


def _with_words(courses: DataFrame) -> DataFrame:
    """Lower-cased words and pairs of neighbouring words of each title."""
    words = F.regexp_extract_all(simple_lower(F.coalesce("courses_title", F.lit(""))), F.lit(r"[\p{L}\p{N}+#]+"), 0)
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return courses.withColumn("words", words).withColumn("words", F.concat("words", pairs))


def _fit(known: DataFrame):
    """A model from ``words`` to ``predicted``, or None if there is nothing to learn from."""
    frequent = known.groupBy("category").count().orderBy(F.desc("count"), "category").limit(MODEL_CATEGORIES)
    rows = known.join(F.broadcast(frequent.select("category")), "category")
    if rows.isEmpty():
        return None
    labels = StringIndexer(inputCol="category", outputCol="label").fit(rows)
    stages = [HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_COLUMNS), NaiveBayes(modelType="multinomial")]
    model = Pipeline(stages=stages).fit(labels.transform(rows))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    return lambda courses: names.transform(model.transform(courses)).drop("features", "rawPrediction", "probability", "prediction")


def _predict(courses: DataFrame, known: DataFrame) -> DataFrame:
    """``courses`` with ``predicted``, learned from ``known``; both have ``courses_title`` and ``words``."""
    by_title = known.where(F.col("courses_title").isNotNull()).groupBy("courses_title", "category").count()
    first = Window.partitionBy("courses_title").orderBy(F.desc("count"), "category")
    by_title = by_title.withColumn("place", F.row_number().over(first)).where("place = 1").select("courses_title", F.col("category").alias("same_title"))
    model = _fit(known)
    guessed = model(courses) if model else courses.withColumn("predicted", F.lit(None).cast("string"))
    return guessed.join(by_title, "courses_title", "left").withColumn("predicted", F.coalesce("same_title", "predicted")).drop("same_title")


def categorize_courses(courses: DataFrame, offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Category of every course, and the accuracy measured on held-out courses.

    The first table has ``course_id``, ``category`` and whether it is ``known``. The second has
    one row: ``held_out`` known courses, how many were predicted ``right``, and ``accuracy``.
    Without any known category all are null.
    """
    rows = _with_words(courses.select("course_id", "courses_title").join(known_categories(offers), "course_id", "left")).checkpoint()
    known = rows.where(F.col("category").isNotNull())
    held_out = F.pmod(F.xxhash64("course_id"), F.lit(HOLD_OUT)) == 0
    tried = _predict(known.where(held_out), known.where(~held_out))
    accuracy = tried.agg(F.count("*").alias("held_out"), F.count_if(F.col("predicted") == F.col("category")).alias("right"))
    accuracy = accuracy.withColumn("accuracy", F.try_divide("right", "held_out"))
    predicted = _predict(rows.where(F.col("category").isNull()), known).select("course_id", F.col("predicted").alias("category"), F.lit(False).alias("known"))
    return known.select("course_id", "category", F.lit(True).alias("known")).unionByName(predicted), accuracy


def store_categories(courses: DataFrame, offers: DataFrame, database: str) -> DataFrame:
    """Replace the tables ``course_categories`` and ``category_accuracy``; the first one is returned."""
    categories, accuracy = categorize_courses(courses, offers)
    return save_tables({"course_categories": categories, "category_accuracy": accuracy}, database)["course_categories"]
