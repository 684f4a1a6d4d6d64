"""The job for each day's delivery: courses and dashboard totals up to date, while reports go on reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import CLEAN_TABLES_SQL
from ..sources.catalog import save_tables
from ..sources.tables import read_listings
from .feed import job_locations
from .incremental import IncrementalCourseTable, load_new_days


def daily_catalogue_refresh(spark: SparkSession, data_dir: str, instructors: DataFrame, database: str, root: str | None = None) -> DataFrame:
    """Merge all days that are new or have changed, and replace the dashboard's tables.

    Returns the headline figures after each day with listings. The tables
    ``overview_kpis``, ``review_summary`` and ``metric_distribution`` follow from the totals
    stored with the courses, so that a day's refresh reads that day's listings only.
    """
    table = IncrementalCourseTable(spark, root or job_locations(spark, "daily_catalogue_refresh", data_dir)[1])
    load_new_days(table, read_listings(spark, data_dir))
    figures = table.daily_figures(instructors)
    latest = figures.orderBy(F.desc("load_date")).limit(1).drop("load_date", "new_courses")
    save_tables({"overview_kpis": latest, "review_summary": table.review_summary(), "metric_distribution": table.metric_distribution()}, database)
    return figures


_DAY = "CAST(scraped_at AS TIMESTAMP)::DATE"

# The clean courses are worked out anew for each day from all listings up to it.
DAILY_FIGURES_SQL = (
    CLEAN_TABLES_SQL.replace("FROM course_listings", f"FROM (SELECT *, {_DAY} AS day FROM course_listings)").split("C AS (")[0]
    + """DAYS AS (SELECT DISTINCT day AS load_date FROM listing_parsed),
T AS (
    SELECT load_date, course_id, num_reviews, instructors_id,
        CASE WHEN regexp_full_match(_rating_trim, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(_rating_trim AS DOUBLE) END AS rating,
        CASE WHEN strpos(lower(duration), 'hour') > 0 AND regexp_full_match(_token, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(_token AS DOUBLE) END AS hours
    FROM DAYS JOIN listing_parsed ON day <= load_date
    QUALIFY row_number() OVER (PARTITION BY load_date, course_id ORDER BY load_seq) = 1
), N AS (SELECT first_day AS load_date, count(*) AS new_courses FROM (SELECT min(day) AS first_day FROM listing_parsed GROUP BY course_id) GROUP BY 1)
SELECT load_date, coalesce(any_value(new_courses), 0) AS new_courses, count(*) AS courses,
    count(DISTINCT CASE WHEN instructors_id IN (SELECT instructor_id FROM instructor_profiles) THEN instructors_id END) AS instructors,
    CAST(sum(num_reviews) AS BIGINT) AS total_reviews, avg(rating) AS mean_rating, sum(hours) AS total_hours, avg(hours) AS mean_hours
FROM T LEFT JOIN N USING (load_date) GROUP BY load_date
"""
)
