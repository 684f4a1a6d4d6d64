"""Declared schemas of the raw and clean catalogue tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw listings as delivered by the scraper: one row per delivery.
LISTINGS_RAW = StructType(
    [
        StructField("course_id", LongType()),
        StructField("courses_title", StringType()),
        StructField("rating", StringType()),
        StructField("num_reviews", LongType()),
        StructField("duration", StringType()),
        StructField("created_date", DateType()),
        StructField("last_update_date", DateType()),
        StructField("instructors_id", LongType()),
        StructField("course_url", StringType()),
        StructField("scraped_at", TimestampType()),
        StructField("load_seq", LongType()),
    ]
)

# Raw instructor profiles: one row per instructor id.
INSTRUCTORS_RAW = StructType(
    [
        StructField("instructor_id", LongType()),
        StructField("full_name", StringType()),
        StructField("job_title", StringType()),
        StructField("image_url", StringType()),
    ]
)

# List prices and categories as seen on the shop's pages: one row per sighting.
OFFERS_RAW = StructType(
    [
        StructField("course_id", LongType()),
        StructField("category", StringType()),
        StructField("list_price", StringType()),
        StructField("seen_at", TimestampType()),
        StructField("offer_seq", LongType()),
    ]
)

# The keyword lookup table.
KEYWORDS = StructType([StructField("keyword", StringType())])

# Clean courses: one row per course id.
COURSES = StructType(
    [
        StructField("course_id", LongType()),
        StructField("courses_title", StringType()),
        StructField("rating", DoubleType()),
        StructField("num_reviews", LongType()),
        StructField("duration_hours", DoubleType()),
        StructField("duration_questions", IntegerType()),
        StructField("created_date", DateType()),
        StructField("last_update_date", DateType()),
        StructField("instructors_id", LongType()),
    ]
)

# Clean instructors: one row per instructor id.
INSTRUCTORS = StructType(
    [
        StructField("instructor_id", LongType()),
        StructField("full_name", StringType()),
        StructField("job_title", StringType()),
    ]
)

COURSE_COLUMNS = [f.name for f in COURSES.fields]
