"""Totals for every combination of the dashboard's filters, with all subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_stale, stale_cutoff_date
from ..operators.cleaning import CLEAN_TABLES_SQL
from ..operators.keywords import match_keywords
from .saved_views import NOT_UPDATED, UPDATED
from .topics import MATCHES_SQL_CTE

_SHOWN = ("year", "keyword", "update_status", "all_years", "all_keywords", "all_statuses", "courses", "instructors", "total_reviews", "mean_rating")


def dashboard_cube(courses: DataFrame, instructors: DataFrame, keywords: DataFrame, as_of=None, days: int = 720) -> DataFrame:
    """Courses, instructors, reviews and mean rating by creation year, keyword and update status.

    A dimension taken together is null and its flag true. A course counts under each of its
    keywords, but once where keywords are taken together, so the two cases are added up
    from different rows: courses, and courses with each keyword.
    """
    known = instructors.select(F.col("instructor_id").alias("instructors_id"), F.col("instructor_id").alias("known_id")).distinct()
    rows = courses.select(
        "course_id",
        "courses_title",
        "instructors_id",
        "num_reviews",
        "rating",
        F.year("created_date").alias("year"),
        F.when(is_stale("last_update_date", as_of, days), NOT_UPDATED).otherwise(UPDATED).alias("update_status"),
    ).join(known, "instructors_id", "left")
    together = _subtotals(rows.withColumn("keyword", F.lit(None).cast("string")), F.lit(True))
    return together.unionByName(_subtotals(match_keywords(rows, keywords), F.lit(False)))


def _subtotals(rows: DataFrame, all_keywords: Column) -> DataFrame:
    """Totals by keyword, with each choice of year and status taken together or not."""
    year, status, keyword = F.col("year"), F.col("update_status"), F.col("keyword")
    sets = [[keyword, year, status], [keyword, year], [keyword, status], [keyword]]
    totals = rows.groupingSets(sets, keyword, year, status).agg(
        (F.grouping("year") == 1).alias("all_years"),
        (F.grouping("update_status") == 1).alias("all_statuses"),
        F.count("*").alias("courses"),
        F.count_distinct("known_id").alias("instructors"),
        F.sum("num_reviews").alias("total_reviews"),
        F.avg("rating").alias("mean_rating"),
    )
    return totals.withColumn("all_keywords", all_keywords).select(*_SHOWN)


DASHBOARD_CUBE_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + f""",
S AS (
    SELECT course_id, CAST(year(created_date) AS INTEGER) AS year, num_reviews, rating,
        CASE WHEN instructors_id IN (SELECT instructor_id FROM I) THEN instructors_id END AS known_id,
        CASE WHEN last_update_date < DATE '{stale_cutoff_date().isoformat()}' THEN '{NOT_UPDATED}' ELSE '{UPDATED}' END AS update_status
    FROM C
),
R AS (
    SELECT *, NULL AS keyword, true AS all_keywords FROM S
    UNION ALL SELECT S.*, keyword, false FROM S JOIN (SELECT course_id, keyword FROM M) USING (course_id)
)
SELECT year, keyword, update_status, grouping(year) = 1 AS all_years, all_keywords, grouping(update_status) = 1 AS all_statuses,
    count(*) AS courses, count(DISTINCT known_id) AS instructors, CAST(sum(num_reviews) AS BIGINT) AS total_reviews, avg(rating) AS mean_rating
FROM R GROUP BY keyword, all_keywords, CUBE (year, update_status)
"""
