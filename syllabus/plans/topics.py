"""Keyword (topic) reports: titles matched to the keyword table ``K``.

Matching is a case-insensitive literal substring test (see
``syllabus.operators.keywords``). The keyword table is small and checked
before it is broadcast; every report below aggregates the matched pairs
partially before any shuffle, so a keyword that matches most titles (a
one-letter keyword such as 'R') does not overload one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.means import exact_mean
from ..functions.search import count_terms_by_group
from ..functions.text import lower_title, simple_lower, space_tokens
from ..operators.cleaning import CLEAN_TABLES_SQL
from ..operators.keywords import (
    BROADCAST_KEYWORD_LIMIT,
    keyword_count_within,
    match_keywords,
    match_keywords_by_ngrams,
    top_rows_per_group,
)
from ..vocab import ROLES
from .courses import TITLE_WORDS_SQL_CTE, word_counts
from .ordering import asc, desc
from .saved_views import SHORT_LIST, analysis

# DuckDB form of the matching rule, shared by the reference queries below.
_MATCH_SQL = "contains(lower(C.courses_title), lower(K.keyword))"
MATCHES_SQL_CTE = f""",
M AS (SELECT C.*, K.keyword FROM C JOIN K ON {_MATCH_SQL} WHERE C.courses_title IS NOT NULL)
"""


def popular_keywords(courses: DataFrame, keywords: DataFrame, totals: bool = False, short_list: int = SHORT_LIST) -> DataFrame:
    """Matching courses per creation year and keyword, latest year first.

    With ``totals`` each year also has a row without a keyword that counts all its courses.
    A short list of keywords is searched for in whole batches of titles, which are counted
    on the spot, so that the courses are cleaned and read once for all these rows.
    """
    created = F.year("created_date").alias("year")
    wanted = keywords.select("keyword", simple_lower("keyword").alias("term")).where(F.col("term").isNotNull())
    listed = wanted.limit(short_list + 1).collect()
    if len(listed) > short_list:
        counts = analysis("popular_keywords", courses=courses, keywords=keywords)
        if totals:
            every = courses.groupBy(created).agg(F.count(F.lit(1)).alias("course_count"))
            counts = counts.unionByName(every.withColumn("keyword", F.lit(None).cast("string")))
        return counts.orderBy(desc("year"))
    count = count_terms_by_group([k.keyword for k in listed], [k.term.encode() for k in listed])
    titles = courses.select(created, lower_title("courses_title"))
    found = titles.mapInArrow(count, "group int, name string, count long")
    counts = found.groupBy(F.col("group").alias("year"), F.col("name").alias("keyword")).agg(F.sum("count").alias("course_count"))
    return (counts if totals else counts.where(F.col("keyword").isNotNull())).orderBy(desc("year"))


POPULAR_KEYWORDS_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """
SELECT CAST(year(created_date) AS INTEGER) AS year, keyword, count(*) AS course_count FROM M
GROUP BY 1, 2 ORDER BY 1 DESC NULLS FIRST
"""


def successful_courses(courses: DataFrame, top_n: int = 100, rating: float = 4.5) -> DataFrame:
    """Courses in the top ``top_n`` by (reviews, rating) or rated at least ``rating``.

    Written as a union of two disjoint branches: the rows rated at least
    ``rating`` (a filter) and the top-n rows that are not (a per-partition
    top-k merged on one task, bounded by ``top_n``). A rank over the whole
    table would instead send every row through a single task.
    """
    rated = courses.where(F.col("rating") >= rating)
    top = (
        courses.orderBy(desc("num_reviews"), desc("rating"), asc("course_id"))
        .limit(top_n)
        .where(~F.coalesce(F.col("rating") >= rating, F.lit(False)))
    )
    return rated.unionByName(top)


def successful_course_keywords(courses: DataFrame, keywords: DataFrame, top_n: int = 100, rating: float = 4.5) -> DataFrame:
    """Keyword counts over successful courses, largest first."""
    good = successful_courses(courses.select("course_id", "courses_title", "num_reviews", "rating"), top_n, rating)
    return (
        match_keywords(good, keywords)
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("course_count"))
        .orderBy(desc("course_count"))
    )


SUCCESSFUL_COURSE_KEYWORDS_SQL = CLEAN_TABLES_SQL + """,
R AS (SELECT *, row_number() OVER (ORDER BY num_reviews DESC NULLS FIRST, rating DESC NULLS FIRST, course_id) AS rk FROM C),
S AS (SELECT * FROM R WHERE rk <= 100 OR rating >= 4.5)
SELECT K.keyword, count(*) AS course_count FROM S JOIN K ON contains(lower(S.courses_title), lower(K.keyword))
GROUP BY 1 ORDER BY 2 DESC
"""


#: What the keyword reports add up of each course.
MATCH_COLUMNS = ("course_id", "created_date", "num_reviews", "rating", "duration_hours")


def keyword_matches(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each course with each keyword in its title, and the columns that keyword reports add up.

    Stored once, it serves all of them without another look at the titles.
    """
    return match_keywords(courses.select("courses_title", *MATCH_COLUMNS), keywords).select("keyword", *MATCH_COLUMNS)


def courses_by_year(matches: DataFrame) -> DataFrame:
    """The rows of ``popular_keywords`` from stored matches."""
    counts = matches.groupBy(F.year("created_date").alias("year"), "keyword").agg(F.count(F.lit(1)).alias("course_count"))
    return counts.orderBy(desc("year"))


def keyword_figures(matches: DataFrame) -> DataFrame:
    """The figures of ``keyword_exploration`` plus ``rating_mean_exact``, the decimal mean used for ranking.

    ``average_rating`` is that exact mean as a double, so keywords whose true
    means are equal report the same value however the rows were partitioned.
    """
    return (
        matches.where(F.col("duration_hours").isNotNull())
        .groupBy("keyword")
        .agg(
            F.sum("num_reviews").alias("total_reviews"),
            exact_mean("rating").alias("rating_mean_exact"),
            F.avg("duration_hours").alias("average_duration"),
        )
        .select(
            "keyword",
            "total_reviews",
            F.col("rating_mean_exact").cast("double").alias("average_rating"),
            "average_duration",
            "rating_mean_exact",
        )
    )


def keyword_exploration(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per keyword: reviews, mean rating and mean hours of matching courses with hours."""
    return analysis("keyword_exploration", courses=courses, keywords=keywords)


KEYWORD_EXPLORATION_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """
SELECT keyword, CAST(sum(num_reviews) AS BIGINT) AS total_reviews, avg(rating) AS average_rating,
    avg(duration_hours) AS average_duration
FROM M WHERE duration_hours IS NOT NULL GROUP BY keyword
"""


def keyword_coverage(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct titles matching at least one keyword."""
    titles = match_keywords(courses.select("course_id", "courses_title"), keywords).select("courses_title")
    return titles.agg(F.count_distinct("courses_title").alias("keyword_course"))


KEYWORD_COVERAGE_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """
SELECT count(DISTINCT courses_title) AS keyword_course FROM M
"""


def course_keyword_pairs(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every (title, keyword) pair where the title contains the keyword."""
    return match_keywords(courses.select("course_id", "courses_title"), keywords).select(
        F.col("courses_title").alias("title"), "keyword"
    )


COURSE_KEYWORD_PAIRS_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + "SELECT courses_title AS title, keyword FROM M"


def keyword_match_large_list(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """(course_id, keyword) matches through n-gram equi-joins, for any list size."""
    return match_keywords_by_ngrams(courses.select("course_id", "courses_title"), keywords).select(
        "course_id", "keyword"
    )


KEYWORD_MATCH_LARGE_LIST_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + "SELECT course_id, keyword FROM M"


def job_title_frequency(instructors: DataFrame, roles=ROLES) -> DataFrame:
    """Occurrences of each role word among job-title tokens."""
    return (
        instructors.where(F.col("job_title").isNotNull())
        .select(F.explode(space_tokens("job_title")).alias("key_title"))
        .where(F.col("key_title").isin(*roles))
        .groupBy("key_title")
        .agg(F.count(F.lit(1)).alias("popular_title"))
        .orderBy(desc("popular_title"))
    )


_ROLE_LIST_SQL = ", ".join(f"'{w}'" for w in ROLES)
JOB_TITLE_FREQUENCY_SQL = CLEAN_TABLES_SQL + f"""
SELECT key_title, count(*) AS popular_title FROM (
    SELECT unnest(string_split(lower(job_title), ' ')) AS key_title FROM I WHERE job_title IS NOT NULL
) WHERE key_title IN ({_ROLE_LIST_SQL}) GROUP BY 1 ORDER BY 2 DESC
"""


def keyword_year_growth(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Year-over-year change of each keyword's course count (adjacent years only)."""
    pk = popular_keywords(courses, keywords).where(F.col("year").isNotNull())
    # The frame holds the year before only.
    before = Window.partitionBy("keyword").orderBy("year").rangeBetween(-1, -1)
    compared = pk.withColumn("previous_count", F.max("course_count").over(before)).where(F.col("previous_count").isNotNull())
    return compared.select(
        "keyword",
        "year",
        "course_count",
        "previous_count",
        ((F.col("course_count") - F.col("previous_count")).cast("double") / F.col("previous_count") * 100).alias(
            "growth_pct"
        ),
    )


KEYWORD_YEAR_GROWTH_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """,
P AS (SELECT CAST(year(created_date) AS INTEGER) AS year, keyword, count(*) AS course_count FROM M
      WHERE created_date IS NOT NULL GROUP BY 1, 2)
SELECT a.keyword, a.year, a.course_count, b.course_count AS previous_count,
    CAST(a.course_count - b.course_count AS DOUBLE) / b.course_count * 100 AS growth_pct
FROM P a JOIN P b ON a.keyword = b.keyword AND b.year = a.year - 1
"""


def keyword_cooccurrence(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Courses matching each unordered pair of different keywords.

    Pairs are formed inside each course's own (small, keyword-bounded) list
    of matched keywords, then counted with a partial aggregation.
    """
    per_course = (
        match_keywords(courses.select("course_id", "courses_title"), keywords)
        .groupBy("course_id")
        .agg(F.array_sort(F.collect_list("keyword")).alias("_kws"))
        .where(F.size("_kws") >= 2)
    )
    pairs = per_course.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("_kws") - 1),
                    lambda i: F.transform(
                        F.slice("_kws", i + 1, F.size("_kws")),
                        lambda b: F.struct(F.element_at("_kws", i).alias("keyword_a"), b.alias("keyword_b")),
                    ),
                )
            )
        ).alias("_p")
    )
    return pairs.groupBy("_p.keyword_a", "_p.keyword_b").agg(F.count(F.lit(1)).alias("course_count"))


KEYWORD_COOCCURRENCE_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS course_count
FROM M a JOIN M b ON a.course_id = b.course_id AND a.keyword < b.keyword GROUP BY 1, 2
"""


def instructor_keyword_specialization(courses: DataFrame, instructors: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each instructor's most frequent keyword and its share of their courses.

    Courses are counted before anything is grouped by instructor alone, so that an
    instructor with very many courses brings one row per keyword.
    """
    totals = courses.groupBy("instructors_id").agg(F.count(F.lit(1)).alias("_total"))
    per_kw = (
        match_keywords(courses.select("course_id", "courses_title", "instructors_id"), keywords)
        .groupBy("instructors_id", "keyword")
        .agg(F.count(F.lit(1)).alias("keyword_courses"))
    )
    best = per_kw.groupBy("instructors_id").agg(F.min(F.struct((-F.col("keyword_courses")).alias("rank"), "keyword", "keyword_courses")).alias("best"))
    known = instructors.select(F.col("instructor_id").alias("instructors_id"))
    return best.join(totals, "instructors_id").join(known, "instructors_id", "left_semi").select(
        F.col("instructors_id").alias("instructor_id"),
        F.col("best.keyword").alias("top_keyword"),
        "best.keyword_courses",
        (F.col("best.keyword_courses") / F.col("_total")).alias("share"),
    )


INSTRUCTOR_KEYWORD_SPECIALIZATION_SQL = CLEAN_TABLES_SQL + """,
J AS (SELECT C.* FROM C JOIN I ON C.instructors_id = I.instructor_id),
T AS (SELECT instructors_id, count(*) AS total FROM J GROUP BY 1),
P AS (SELECT instructors_id, K.keyword, count(*) AS n FROM J JOIN K ON contains(lower(J.courses_title), lower(K.keyword))
      WHERE J.courses_title IS NOT NULL GROUP BY 1, 2)
SELECT P.instructors_id AS instructor_id, keyword AS top_keyword, n AS keyword_courses, n / total AS share
FROM P JOIN T USING (instructors_id)
QUALIFY row_number() OVER (PARTITION BY P.instructors_id ORDER BY n DESC, keyword) = 1
"""


def top_courses_per_keyword(courses: DataFrame, keywords: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most reviewed courses per keyword.

    ``row_number() <= n`` over a window per keyword is planned with a group
    limit before the shuffle, so each task forwards at most ``n`` rows per
    keyword however many titles a keyword matches.
    """
    reviewed = courses.where(F.col("num_reviews").isNotNull()).select("course_id", "courses_title", "num_reviews")
    ranked = top_rows_per_group(
        match_keywords(reviewed, keywords), ["keyword"], [F.col("num_reviews").desc(), F.col("course_id").asc()], n
    )
    return ranked.select("keyword", F.col("rank").cast("int").alias("rank"), "course_id", "courses_title", "num_reviews")


TOP_COURSES_PER_KEYWORD_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """
SELECT keyword, CAST(rank AS INTEGER) AS rank, course_id, courses_title, num_reviews FROM (
    SELECT keyword, course_id, courses_title, num_reviews,
        row_number() OVER (PARTITION BY keyword ORDER BY num_reviews DESC, course_id) AS rank
    FROM M WHERE num_reviews IS NOT NULL
) WHERE rank <= 10
"""


def keyword_share_by_year(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Share of each year's new courses matching each keyword."""
    counts = popular_keywords(courses, keywords, totals=True).where(F.col("year").isNotNull())
    total = F.max(F.when(F.col("keyword").isNull(), F.col("course_count"))).over(Window.partitionBy("year"))
    return counts.withColumn("year_courses", total).where(F.col("keyword").isNotNull()).select(
        "year",
        "keyword",
        "course_count",
        "year_courses",
        (F.col("course_count") / F.col("year_courses")).alias("share"),
    )


KEYWORD_SHARE_BY_YEAR_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """,
P AS (SELECT CAST(year(created_date) AS INTEGER) AS year, keyword, count(*) AS course_count FROM M
      WHERE created_date IS NOT NULL GROUP BY 1, 2),
Y AS (SELECT CAST(year(created_date) AS INTEGER) AS year, count(*) AS year_courses FROM C
      WHERE created_date IS NOT NULL GROUP BY 1)
SELECT year, keyword, course_count, year_courses, course_count / year_courses AS share FROM P JOIN Y USING (year)
"""


def keyword_suggestions(courses: DataFrame, keywords: DataFrame, n: int = 50) -> DataFrame:
    """Frequent title words no keyword covers, as candidates for new keywords."""
    covered = keywords.select(F.explode(F.split(simple_lower("keyword"), " ", -1)).alias("word")).distinct()
    if keyword_count_within(keywords, BROADCAST_KEYWORD_LIMIT):
        covered = F.broadcast(covered)
    return (
        word_counts(courses)
        .join(covered, "word", "left_anti")
        .orderBy(desc("word_count"), asc("word"))
        .limit(n)
    )


KEYWORD_SUGGESTIONS_SQL = CLEAN_TABLES_SQL + TITLE_WORDS_SQL_CTE + """,
KW AS (SELECT DISTINCT unnest(string_split(lower(keyword), ' ')) AS word FROM K)
SELECT word, word_count FROM WC WHERE word NOT IN (SELECT word FROM KW) ORDER BY word_count DESC, word LIMIT 50
"""


def approx_rating_quantiles_by_keyword(courses: DataFrame, keywords: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile rating per keyword.

    ``percentile_approx`` keeps a bounded quantile summary per keyword and
    merges summaries across tasks; its rank error is at most n / accuracy.
    """
    rated = courses.where(F.col("rating").isNotNull()).select("course_id", "courses_title", "rating")
    return (
        match_keywords(rated, keywords)
        .groupBy("keyword")
        .agg(
            F.count(F.lit(1)).alias("rated_courses"),
            F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "keyword",
            "rated_courses",
            F.col("_q")[0].alias("approx_median"),
            F.col("_q")[1].alias("approx_p90"),
        )
    )


def keyword_rating_trend(courses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Mean rating per keyword and creation year, beside that of the year before."""
    rated = courses.where(F.col("rating").isNotNull() & F.col("created_date").isNotNull())
    by_year = (
        match_keywords(rated.select("course_id", "courses_title", "rating", "created_date"), keywords)
        .groupBy("keyword", F.year("created_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("rated_courses"), F.avg("rating").alias("mean_rating"))
    )
    year_before = Window.partitionBy("keyword").orderBy("year").rangeBetween(-1, -1)
    return by_year.withColumn("previous_mean_rating", F.max("mean_rating").over(year_before))


KEYWORD_RATING_TREND_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """,
Y AS (
    SELECT keyword, CAST(year(created_date) AS INTEGER) AS year, count(*) AS rated_courses, avg(rating) AS mean_rating
    FROM M WHERE rating IS NOT NULL AND created_date IS NOT NULL GROUP BY ALL
)
SELECT Y.*, P.mean_rating AS previous_mean_rating FROM Y LEFT JOIN Y P ON P.keyword = Y.keyword AND P.year = Y.year - 1
"""
