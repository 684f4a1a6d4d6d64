"""Topics worth a new course: title words and phrases whose courses succeed more often than others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_plain_word, space_tokens
from ..operators.cleaning import CLEAN_TABLES_SQL
from ..session import checkpoint_root
from ..vocab import STOPWORDS
from .ordering import asc, desc

TOP_COURSES = 100
TOP_RATING = 4.5


def title_terms(title: str) -> Column:
    """Distinct kept words of a title, and pairs of kept words with nothing but spaces between them."""

    def kept(word: Column) -> Column:
        return is_plain_word(word) & ~word.isin(*STOPWORDS)

    words = F.filter(space_tokens(title), lambda word: word != "")
    others = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, others), F.slice(words, 2, others), lambda a, b: F.when(kept(a) & kept(b), F.concat_ws(" ", a, b)))
    return F.array_compact(F.array_distinct(F.concat(F.filter(words, kept), pairs)))


def topic_suggestions(courses: DataFrame, min_courses: int = 50) -> DataFrame:
    """Terms of at least ``min_courses`` courses that succeed more often than chance explains.

    A course succeeds if it is among the most reviewed ones or rated well. A term's
    share of successful courses must exceed the catalogue's by two standard errors.
    """
    checkpoint_root(courses.sparkSession)
    courses = courses.select("course_id", "courses_title", "num_reviews", "rating").checkpoint()
    top = courses.orderBy(desc("num_reviews"), desc("rating"), asc("course_id")).limit(TOP_COURSES).select(F.col("course_id").alias("top_id"), F.lit(1).alias("top"))
    judged = courses.join(F.broadcast(top), F.col("course_id").eqNullSafe(F.col("top_id")), "left").select(
        "courses_title", "num_reviews", (F.col("top").isNotNull() | F.coalesce(F.col("rating") >= TOP_RATING, F.lit(False))).cast("int").alias("success")
    )
    terms = judged.select(F.explode(title_terms("courses_title")).alias("term"), "success", "num_reviews").groupBy("term").agg(
        F.count("*").alias("courses"), F.avg("success").alias("success_share"), F.avg("num_reviews").alias("mean_reviews")
    )
    # One row, joined to every term.
    overall = judged.agg(F.avg("success").alias("p"))
    by_chance = 2 * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("courses"))
    found = terms.where(F.col("courses") >= min_courses).crossJoin(F.broadcast(overall)).where(F.col("success_share") > F.col("p") + by_chance)
    return found.select("term", "courses", "success_share", "mean_reviews")


_STOPWORD_LIST = ", ".join(f"'{word}'" for word in STOPWORDS)
TOPIC_SUGGESTIONS_SQL = CLEAN_TABLES_SQL + f""",
S AS (
    SELECT course_id, num_reviews, list_filter(string_split(lower(courses_title), ' '), lambda x: x <> '') AS words,
        CASE WHEN row_number() OVER (ORDER BY num_reviews DESC NULLS FIRST, rating DESC NULLS FIRST, course_id) <= {TOP_COURSES} OR rating >= {TOP_RATING}
             THEN 1 ELSE 0 END AS success
    FROM C
),
W AS (SELECT course_id, num_reviews, success, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM S),
V AS (SELECT * FROM W WHERE regexp_full_match(word, '[a-z0-9]+') AND word NOT IN ({_STOPWORD_LIST})),
T AS (
    SELECT course_id, num_reviews, success, word AS term FROM V
    UNION
    SELECT a.course_id, a.num_reviews, a.success, a.word || ' ' || b.word
    FROM V a JOIN V b ON a.course_id IS NOT DISTINCT FROM b.course_id AND b.place = a.place + 1
),
P AS (SELECT avg(success) AS p FROM S)
SELECT term, count(*) AS courses, avg(success) AS success_share, avg(num_reviews) AS mean_reviews
FROM T, P GROUP BY term, p HAVING count(*) >= 50 AND avg(success) > p + 2 * sqrt(p * (1 - p) / count(*))
"""
