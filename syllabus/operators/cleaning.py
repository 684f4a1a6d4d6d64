"""Cleaning jobs: raw listings and profiles to the clean catalogue tables.

Deduplication keeps, per course id, the listing with the smallest
``load_seq`` (the first delivered). It is written as ``row_number() = 1``
over a window, which Spark plans as a window group limit on both sides of
the single shuffle on ``course_id``: each map task already drops all but one
row per key, so a course id repeated many times never piles up in one task.
Parsing and column pruning happen before that shuffle so that only compact
typed columns travel, never the long URLs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_duration_hours, parse_duration_questions, parse_rating
from ..functions.text import WHITESPACE_CLASS, is_blank, simple_lower
from ..schemas import COURSE_COLUMNS
from ..session import checkpoint_root

# Column whose ascending order decides which delivery of a course is "first".
FIRST_DELIVERY = ("load_seq",)
# Up to this many ids of unknown instructors are sent to every task.
BROADCAST_UNKNOWN_LIMIT = 1_000_000


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep one row per key: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() if isinstance(c, str) else c for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_keep_first(listings: DataFrame) -> DataFrame:
    """One raw listing per course id, the one with the smallest load_seq."""
    return first_per_key(listings, ["course_id"], FIRST_DELIVERY)


def parse_listing_columns(listings: DataFrame, *others: str) -> DataFrame:
    """Typed course columns of each listing, plus its load_seq and ``others`` unchanged."""
    return listings.select(
        "course_id",
        "courses_title",
        parse_rating("rating").alias("rating"),
        "num_reviews",
        parse_duration_hours("duration").alias("duration_hours"),
        parse_duration_questions("duration").alias("duration_questions"),
        "created_date",
        "last_update_date",
        "instructors_id",
        "load_seq",
        *others,
    )


def clean_courses(listings: DataFrame) -> DataFrame:
    """The clean courses table: first listing per course, parsed columns."""
    parsed = parse_listing_columns(listings)
    return dedup_keep_first(parsed).select(*COURSE_COLUMNS)


def clean_instructors(profiles: DataFrame) -> DataFrame:
    """The clean instructors table: profiles without the picture column."""
    return profiles.select("instructor_id", "full_name", "job_title")


def removed_duplicates(listings: DataFrame) -> DataFrame:
    """Every delivered row that deduplication drops, with the kept load_seq.

    The kept load_seq per course is a partial-then-final aggregate, so a hot
    course id never gathers in one task. Later versions are removed outright;
    of the kept version's verbatim copies all but one are removed, which is
    emitted from the copy count since copies are identical.
    """
    rows = listings.select("course_id", "load_seq", "scraped_at")
    kept = rows.groupBy("course_id").agg(F.min("load_seq").alias("kept_load_seq"))
    joined = rows.join(kept, "course_id")
    later = joined.where(F.col("load_seq") > F.col("kept_load_seq"))
    extra_copies = (
        joined.where(F.col("load_seq") == F.col("kept_load_seq"))
        .groupBy("course_id", "load_seq", "scraped_at", "kept_load_seq")
        .count()
        .where(F.col("count") > 1)
        .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("count").cast("int"))))
        .drop("count", "_copy")
    )
    return later.unionByName(extra_copies).select("course_id", "load_seq", "scraped_at", "kept_load_seq")


# Quarantine rule codes, in the order they are checked.
RULES = (
    "dates_inverted",
    "duration_invalid",
    "instructor_missing",
    "instructor_unknown",
    "rating_invalid",
    "rating_out_of_range",
    "title_missing",
)


def _broken_rules(listings: DataFrame, instructors: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Listings with a helper column ``_unknown_id``, and for each data rule whether a listing breaks it.

    Ids that no instructor has are found first, from the ids alone. They are few as a
    rule and sent to every task then, so that the whole listings stay where they are.
    """
    checkpoint_root(listings.sparkSession)
    known = instructors.select(F.col("instructor_id").alias("_unknown_id"))
    unknown = listings.select(F.col("instructors_id").alias("_unknown_id")).dropna().distinct().join(known, "_unknown_id", "left_anti").checkpoint()
    if unknown.count() <= BROADCAST_UNKNOWN_LIMIT:
        unknown = F.broadcast(unknown)
    joined = listings.join(unknown, listings["instructors_id"] == unknown["_unknown_id"], "left")
    rating = parse_rating("rating")
    hours = parse_duration_hours("duration")
    questions = parse_duration_questions("duration")
    lowered = simple_lower("duration")
    checks = {
        "rating_invalid": F.col("rating").isNotNull() & rating.isNull(),
        "rating_out_of_range": rating > 5,
        "duration_invalid": F.col("duration").isNull()
        | is_blank("duration")
        | ((lowered.contains("hour") | lowered.contains("question")) & hours.isNull() & questions.isNull()),
        "title_missing": F.col("courses_title").isNull() | is_blank("courses_title"),
        "dates_inverted": F.col("last_update_date") < F.col("created_date"),
        "instructor_missing": F.col("instructors_id").isNull(),
        "instructor_unknown": F.col("_unknown_id").isNotNull(),
    }
    return joined, {code: F.coalesce(checks[code], F.lit(False)) for code in RULES}


def validate_listings(listings: DataFrame, instructors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into (passed rows unchanged, quarantined rows).

    Quarantined rows carry load_seq, course_id and their sorted reasons, one
    row per distinct load_seq (verbatim copies collapse).
    """
    checked, broken = _broken_rules(listings, instructors)
    # One filter for each rule: all in one expression make code too large for the JVM to compile.
    passed = reduce(lambda rows, code: rows.where(~broken[code]), RULES, checked).drop("_unknown_id")
    reasons = F.array_compact(F.array(*[F.when(broken[code], F.lit(code)) for code in RULES]))
    failed = (
        checked.select("load_seq", "course_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .dropDuplicates(["load_seq"])
    )
    return passed, failed


# Reference SQL (DuckDB) for the clean tables, shared by the report checks.
# Views course_listings, instructor_profiles and topic_keywords must exist.
CLEAN_TABLES_SQL = rf"""
WITH listing_parsed AS (
    SELECT *,
        regexp_replace(rating, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS _rating_trim,
        CASE WHEN strpos(duration, ' ') > 0 THEN split_part(duration, ' ', 1) END AS _token
    FROM course_listings
),
C AS (
    SELECT course_id, courses_title,
        CASE WHEN regexp_full_match(_rating_trim, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(_rating_trim AS DOUBLE) END AS rating,
        num_reviews,
        CASE WHEN strpos(lower(duration), 'hour') > 0 AND regexp_full_match(_token, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(_token AS DOUBLE) END AS duration_hours,
        CASE WHEN strpos(lower(duration), 'question') > 0 AND regexp_full_match(_token, '[0-9]+') THEN TRY_CAST(_token AS INTEGER) END AS duration_questions,
        created_date, last_update_date, instructors_id
    FROM listing_parsed
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY load_seq) = 1
),
I AS (SELECT instructor_id, full_name, job_title FROM instructor_profiles),
K AS (SELECT keyword FROM topic_keywords)
"""

CLEAN_COURSES_SQL = CLEAN_TABLES_SQL + "SELECT * FROM C"
CLEAN_INSTRUCTORS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM I"
DEDUP_KEEP_FIRST_SQL = """
SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY load_seq) AS _rn FROM course_listings
) WHERE _rn = 1
"""
REMOVED_DUPLICATES_SQL = """
SELECT course_id, load_seq, scraped_at, kept_load_seq FROM (
    SELECT course_id, load_seq, scraped_at,
        row_number() OVER (PARTITION BY course_id ORDER BY load_seq) AS _rn,
        min(load_seq) OVER (PARTITION BY course_id) AS kept_load_seq
    FROM course_listings
) WHERE _rn > 1
"""

RAW_LISTINGS_SQL = "SELECT * FROM course_listings"
RAW_INSTRUCTORS_SQL = "SELECT * FROM instructor_profiles"
KEYWORD_TABLE_SQL = "SELECT keyword FROM topic_keywords"
NORMALIZE_RATING_SQL = rf"""
SELECT load_seq, course_id, rating_text,
    CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS rating
FROM (SELECT DISTINCT load_seq, course_id, rating AS rating_text,
          regexp_replace(rating, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS t FROM course_listings)
"""
PARSE_DURATION_SQL = r"""
SELECT load_seq, course_id, duration,
    CASE WHEN strpos(lower(duration), 'hour') > 0 AND regexp_full_match(tok, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(tok AS DOUBLE) END AS duration_hours,
    CASE WHEN strpos(lower(duration), 'question') > 0 AND regexp_full_match(tok, '[0-9]+') THEN TRY_CAST(tok AS INTEGER) END AS duration_questions
FROM (SELECT DISTINCT load_seq, course_id, duration,
          CASE WHEN strpos(duration, ' ') > 0 THEN split_part(duration, ' ', 1) END AS tok FROM course_listings)
"""
VALIDATE_COURSE_LISTINGS_SQL = rf"""
WITH P AS (
    SELECT DISTINCT load_seq, course_id, courses_title, rating, duration, created_date, last_update_date, instructors_id,
        regexp_replace(rating, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS rt,
        CASE WHEN strpos(duration, ' ') > 0 THEN split_part(duration, ' ', 1) END AS tok
    FROM course_listings
), Q AS (
    SELECT *, CASE WHEN regexp_full_match(rt, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(rt AS DOUBLE) END AS r,
        CASE WHEN strpos(lower(duration), 'hour') > 0 AND regexp_full_match(tok, '[0-9]+(\.[0-9]+)?') THEN 1 END AS h,
        CASE WHEN strpos(lower(duration), 'question') > 0 AND regexp_full_match(tok, '[0-9]+') THEN 1 END AS q
    FROM P
), R AS (
    SELECT load_seq, course_id, list_filter([
        CASE WHEN last_update_date < created_date THEN 'dates_inverted' END,
        CASE WHEN duration IS NULL OR regexp_full_match(duration, '{WHITESPACE_CLASS}*')
              OR ((strpos(lower(duration), 'hour') > 0 OR strpos(lower(duration), 'question') > 0) AND h IS NULL AND q IS NULL)
             THEN 'duration_invalid' END,
        CASE WHEN instructors_id IS NULL THEN 'instructor_missing' END,
        CASE WHEN instructors_id IS NOT NULL AND instructors_id NOT IN (SELECT instructor_id FROM instructor_profiles) THEN 'instructor_unknown' END,
        CASE WHEN rating IS NOT NULL AND r IS NULL THEN 'rating_invalid' END,
        CASE WHEN r > 5 THEN 'rating_out_of_range' END,
        CASE WHEN courses_title IS NULL OR regexp_full_match(courses_title, '{WHITESPACE_CLASS}*') THEN 'title_missing' END
    ], lambda x: x IS NOT NULL) AS reasons FROM Q
)
SELECT * FROM R WHERE len(reasons) > 0
"""
