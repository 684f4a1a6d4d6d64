"""Course-level reports over the clean courses table ``C``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_of_date
from ..functions.text import is_plain_word, simple_lower, space_tokens
from ..operators.cleaning import CLEAN_TABLES_SQL
from ..vocab import MENTION_TERMS, STOPWORDS
from .ordering import asc, desc


def question_course_share(courses: DataFrame) -> DataFrame:
    """Percentage of courses whose length is given in questions."""
    return courses.agg(
        (F.try_divide(F.count("duration_questions"), F.count(F.lit(1))) * 100)
        .cast("double")
        .alias("percent_of_duration_question")
    )


QUESTION_COURSE_SHARE_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(count(duration_questions) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS percent_of_duration_question FROM C
"""


def course_overview(courses: DataFrame) -> DataFrame:
    """Every course with title, rating, review count and creation date."""
    return courses.select("courses_title", "rating", "num_reviews", "created_date")


COURSE_OVERVIEW_SQL = CLEAN_TABLES_SQL + "SELECT courses_title, rating, num_reviews, created_date FROM C"


def most_reviewed_courses(courses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` courses with most reviews (unknown counts first)."""
    return (
        courses.orderBy(desc("num_reviews"), asc("course_id"))
        .limit(n)
        .select("courses_title", "num_reviews")
    )


MOST_REVIEWED_COURSES_SQL = CLEAN_TABLES_SQL + """
SELECT courses_title, num_reviews FROM C ORDER BY num_reviews DESC NULLS FIRST, course_id LIMIT 5
"""


def oldest_courses(courses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest-created courses."""
    return (
        courses.orderBy(asc("created_date"), asc("course_id"))
        .limit(n)
        .select("courses_title", "created_date")
    )


OLDEST_COURSES_SQL = CLEAN_TABLES_SQL + """
SELECT courses_title, created_date FROM C ORDER BY created_date NULLS LAST, course_id LIMIT 5
"""


def duration_vs_average(courses: DataFrame) -> DataFrame:
    """Courses with hours, labelled above or below the mean length.

    The mean is a scalar subquery: Spark runs it once and uses the value as
    a constant, so no row-to-row join is needed.
    """
    mean_hours = courses.agg(F.avg("duration_hours")).scalar()
    return courses.where(F.col("duration_hours").isNotNull()).select(
        "courses_title",
        "duration_hours",
        mean_hours.alias("general_average"),
        F.when(F.col("duration_hours") > mean_hours, "above").otherwise("below").alias("compared_to_average"),
    )


DURATION_VS_AVERAGE_SQL = CLEAN_TABLES_SQL + """
SELECT courses_title, duration_hours, (SELECT avg(duration_hours) FROM C) AS general_average,
    CASE WHEN duration_hours > (SELECT avg(duration_hours) FROM C) THEN 'above' ELSE 'below' END AS compared_to_average
FROM C WHERE duration_hours IS NOT NULL
"""


def courses_per_year(courses: DataFrame) -> DataFrame:
    """Titled courses per creation year, oldest year first."""
    return (
        courses.groupBy(F.year("created_date").alias("year_of_creation"))
        .agg(F.count("courses_title").alias("number_of_courses"))
        .orderBy(asc("year_of_creation"))
    )


COURSES_PER_YEAR_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(year(created_date) AS INTEGER) AS year_of_creation, count(courses_title) AS number_of_courses
FROM C GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def creation_date_range(courses: DataFrame) -> DataFrame:
    """Earliest and latest creation date."""
    return courses.agg(
        F.min("created_date").alias("min_created_date"),
        F.max("created_date").alias("max_created_date"),
    )


CREATION_DATE_RANGE_SQL = CLEAN_TABLES_SQL + """
SELECT min(created_date) AS min_created_date, max(created_date) AS max_created_date FROM C
"""


def topic_mention_counts(courses: DataFrame, terms=MENTION_TERMS) -> DataFrame:
    """Titles mentioning each term (case-insensitive substring), one row."""
    title = simple_lower("courses_title")
    return courses.agg(
        *[F.sum(F.when(title.contains(term), 1).otherwise(0)).alias(name) for name, term in terms]
    )


TOPIC_MENTION_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT
    CAST(sum(CASE WHEN contains(lower(courses_title), 'python') THEN 1 ELSE 0 END) AS BIGINT) AS python_related,
    CAST(sum(CASE WHEN contains(lower(courses_title), 'javascript') THEN 1 ELSE 0 END) AS BIGINT) AS java_related,
    CAST(sum(CASE WHEN contains(lower(courses_title), 'data') THEN 1 ELSE 0 END) AS BIGINT) AS data_related
FROM C
"""


def title_tokens(courses: DataFrame) -> DataFrame:
    """One row per space-separated token of each non-empty title."""
    return (
        courses.where(F.col("courses_title").isNotNull() & (F.col("courses_title") != ""))
        .select("course_id", F.posexplode(space_tokens("courses_title")).alias("_pos", "token"))
        .select("course_id", (F.col("_pos") + 1).cast("int").alias("position"), "token")
    )


TITLE_TOKENS_SQL = CLEAN_TABLES_SQL + """
SELECT course_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT course_id, string_split(lower(courses_title), ' ') AS toks FROM C
      WHERE courses_title IS NOT NULL AND courses_title <> '')
"""


def title_words(courses: DataFrame, stopwords=STOPWORDS) -> DataFrame:
    """Kept title words, one row per occurrence: plain a-z0-9, no stopword."""
    return (
        courses.where(F.col("courses_title").isNotNull())
        .select(F.explode(space_tokens("courses_title")).alias("word"))
        .where(is_plain_word("word") & ~F.col("word").isin(*stopwords))
    )


def word_counts(courses: DataFrame, stopwords=STOPWORDS) -> DataFrame:
    return title_words(courses, stopwords).groupBy("word").agg(F.count("*").alias("word_count"))


def title_word_frequency(courses: DataFrame, n: int = 100, stopwords=STOPWORDS) -> DataFrame:
    """The ``n`` most frequent kept title words."""
    return word_counts(courses, stopwords).orderBy(desc("word_count"), asc("word")).limit(n)


_STOPWORD_LIST_SQL = ", ".join(f"'{w}'" for w in STOPWORDS)
TITLE_WORDS_SQL_CTE = f""",
W AS (
    SELECT word FROM (SELECT unnest(string_split(lower(courses_title), ' ')) AS word FROM C WHERE courses_title IS NOT NULL)
    WHERE regexp_full_match(word, '[a-z0-9]+') AND word NOT IN ({_STOPWORD_LIST_SQL})
),
WC AS (SELECT word, count(*) AS word_count FROM W GROUP BY word)
"""
TITLE_WORD_FREQUENCY_SQL = CLEAN_TABLES_SQL + TITLE_WORDS_SQL_CTE + """
SELECT word, word_count FROM WC ORDER BY word_count DESC, word LIMIT 100
"""


def update_age_profile(courses: DataFrame, as_of=None) -> DataFrame:
    """Courses per whole years since their last update (365-day years)."""
    age_days = F.datediff(F.lit(as_of_date(as_of)), F.col("last_update_date"))
    return (
        courses.groupBy(F.floor(age_days / 365).cast("int").alias("years_since_update"))
        .agg(F.count("*").alias("course_count"))
        .orderBy(asc("years_since_update"))
    )


UPDATE_AGE_PROFILE_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(floor((DATE '2024-01-01' - last_update_date) / 365) AS INTEGER) AS years_since_update, count(*) AS course_count
FROM C GROUP BY 1
"""


def approx_title_word_heavy_hitters(courses: DataFrame, min_share: float = 0.005, capacity: int = 2000) -> DataFrame:
    """Title words holding at least ``min_share`` of all kept tokens, in one pass.

    A mergeable Misra-Gries summary with ``capacity`` counters per task
    undercounts each word by at most total / (capacity + 1). Every word whose
    true count reaches ``min_share`` of the total is reported; reported
    counts add back half of that error bound.
    """
    from ..operators.sketches import heavy_hitters

    summary = heavy_hitters(title_words(courses), capacity)
    err = F.col("total") / (capacity + 1)
    return summary.where(F.col("approx_count") >= F.col("total") * min_share - err).select(
        F.col("item").alias("word"),
        (F.col("approx_count") + F.floor(err / 2)).cast("long").alias("approx_count"),
    )


CLUSTERED_COURSES_SQL = CLEAN_TABLES_SQL + "SELECT *, CAST(year(created_date) AS INTEGER) AS created_year FROM C"
