"""The clean catalogue as linked fact and dimension tables for a reporting tool.

Every key in a fact or link table has its row in a dimension table. Courses whose
instructor is missing or has no profile get the key of an extra "unknown" row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import CLEAN_TABLES_SQL
from ..operators.keywords import match_keywords
from ..sources.catalog import row_counts, save_tables
from .topics import MATCHES_SQL_CTE

UNKNOWN_INSTRUCTOR = "Unknown instructor"
_LOWEST_ID = -(2**63)
#: (table, its key, dimension table, its key)
LINKS = (
    ("fact_courses", "instructor_key", "dim_instructors", "instructor_key"),
    ("fact_courses", "created_date", "dim_dates", "date"),
    ("fact_courses", "last_update_date", "dim_dates", "date"),
    ("course_keywords", "keyword", "dim_keywords", "keyword"),
    ("course_keywords", "course_id", "fact_courses", "course_id"),
)


class MissingDimensionRow(ValueError):
    """A fact or link table has a key without its dimension row."""


def _free_key() -> Column:
    """A key below all ids, or above them if there is no lower number."""
    low = F.least(F.min("instructor_id"), F.lit(0))
    return F.when(F.coalesce(low, F.lit(0)) > _LOWEST_ID, F.coalesce(low, F.lit(0)) - 1).otherwise(F.max("instructor_id") + 1)


def calendar(courses: DataFrame) -> DataFrame:
    """One row for each day from the earliest to the latest date of any course."""
    span = courses.agg(
        F.min(F.least("created_date", "last_update_date")).alias("first"), F.max(F.greatest("created_date", "last_update_date")).alias("last")
    )
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"), F.day("date").alias("day"), F.weekday("date").alias("weekday")
    )


def star_schema(courses: DataFrame, instructors: DataFrame, keywords: DataFrame) -> dict[str, DataFrame]:
    """The five tables by name."""
    unknown = instructors.agg(_free_key().alias("unknown_key"))
    known = instructors.select(F.col("instructor_id").alias("instructor_key"), "full_name", "job_title")
    extra = unknown.select(F.col("unknown_key").alias("instructor_key"), F.lit(UNKNOWN_INSTRUCTOR).alias("full_name"), F.lit(None).cast("string").alias("job_title"))
    ids = instructors.select(F.col("instructor_id").alias("known_id"))
    # The free key is a single row.
    facts = courses.join(ids, courses["instructors_id"] == ids["known_id"], "left").crossJoin(F.broadcast(unknown))
    return {
        "dim_instructors": known.unionByName(extra),
        "dim_dates": calendar(courses),
        "dim_keywords": keywords.select("keyword"),
        "fact_courses": facts.select(*courses.columns, F.coalesce("known_id", "unknown_key").alias("instructor_key")),
        "course_keywords": match_keywords(courses.select("course_id", "courses_title"), keywords).select("course_id", "keyword"),
    }


def check_links(tables: dict[str, DataFrame]) -> None:
    """Raise an error if a key other than null lacks its dimension row."""
    for table, key, dimension, its_key in LINKS:
        wanted = tables[table].select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
        lost = wanted.join(tables[dimension].select(F.col(its_key).alias("key")), "key", "left_anti").limit(1).collect()
        if lost:
            raise MissingDimensionRow(f"{table}.{key} = {lost[0]['key']!r} is not in {dimension}")


def store_star_schema(courses: DataFrame, instructors: DataFrame, keywords: DataFrame, database: str) -> DataFrame:
    """Write, check and then replace the five tables together; (table_name, row_count) rows."""
    return row_counts(save_tables(star_schema(courses, instructors, keywords), database, check_links), "table_name")


STAR_SCHEMA_COUNTS_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """,
D AS (SELECT unnest([created_date, last_update_date]) AS day FROM C)
SELECT 'dim_instructors' AS table_name, count(*) + 1 AS row_count FROM I
UNION ALL SELECT 'dim_dates', coalesce(date_diff('day', min(day), max(day)) + 1, 0) FROM D
UNION ALL SELECT 'dim_keywords', count(*) FROM K
UNION ALL SELECT 'fact_courses', count(*) FROM C
UNION ALL SELECT 'course_keywords', count(*) FROM M
"""
