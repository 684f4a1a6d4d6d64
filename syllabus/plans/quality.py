"""Data-quality reports over the raw listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from ..functions.text import WHITESPACE_CLASS, is_blank


def data_quality_summary(listings: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, blank strings and distinct non-null values.

    The table is unpivoted into (column, value) pairs and counted per pair
    first; that partial aggregate removes repeats before the shuffle, and a
    second aggregate per column yields the figures. A value is known by a
    128-bit hash, so that long texts take no more memory than numbers. Values are compared in
    their string form, timestamps as microseconds, since local times repeat when
    clocks change. An empty table gives zeros.
    """
    string_cols = {f.name for f in listings.schema.fields if isinstance(f.dataType, StringType)}
    instants = {f.name for f in listings.schema.fields if isinstance(f.dataType, TimestampType)}

    # Each column has three slots: for nulls, blank strings and other values.
    def pair(place: int, name: str):
        value = (F.unix_micros(name) if name in instants else F.col(name)).cast("string")
        blank = F.coalesce(is_blank(value), F.lit(False)) if name in string_cols else F.lit(False)
        slot = F.when(value.isNull(), 3 * place).when(blank, 3 * place + 1).otherwise(3 * place + 2).alias("slot")
        return F.struct(slot, F.xxhash64(value).alias("hash_a"), F.xxhash64(F.lit(1), value).alias("hash_b"))

    pairs = F.array(*[pair(place, name) for place, name in enumerate(listings.columns)])
    per_value = listings.select(F.inline(pairs)).groupBy("slot", "hash_a", "hash_b").agg(F.count(F.lit(1)).alias("_n"))
    none_yet = listings.sparkSession.range(len(listings.columns)).select((3 * F.col("id")).cast("int").alias("slot"), F.lit(0).alias("_n"))
    kind = F.col("slot") % 3
    summary = per_value.select("slot", "_n").unionByName(none_yet).groupBy(F.floor(F.col("slot") / 3).cast("int").alias("place")).agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(kind == 0, F.col("_n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(kind == 1, F.col("_n")).otherwise(0)).alias("blank_count"),
        F.count_if(kind != 0).alias("distinct_count"),
    )
    names = F.array(*map(F.lit, listings.columns))
    return summary.orderBy("place").select(
        F.get(names, F.col("place")).alias("column_name"),
        F.col("row_count").cast("long"),
        F.col("null_count").cast("long"),
        F.col("blank_count").cast("long"),
        "distinct_count",
    )


def _quality_sql() -> str:
    parts = []
    text_cols = ("courses_title", "rating", "duration", "course_url")
    for name in (
        "course_id", "courses_title", "rating", "num_reviews", "duration", "created_date",
        "last_update_date", "instructors_id", "course_url", "scraped_at", "load_seq",
    ):
        blank = (
            f"count(CASE WHEN regexp_full_match({name}, '{WHITESPACE_CLASS}*') THEN 1 END)"
            if name in text_cols
            else "0"
        )
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
            f"CAST({blank} AS BIGINT) AS blank_count, count(DISTINCT {name}) AS distinct_count FROM course_listings"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_SUMMARY_SQL = _quality_sql()


def listing_revisions(listings: DataFrame) -> DataFrame:
    """For courses delivered in several versions, the first and last version side by side."""
    version = F.struct("load_seq", "num_reviews", "rating")
    per_course = (
        listings.groupBy("course_id")
        .agg(
            F.count_distinct("load_seq").alias("versions"),
            F.min_by(version, F.col("load_seq")).alias("_first"),
            F.max_by(version, F.col("load_seq")).alias("_last"),
        )
        .where(F.col("versions") >= 2)
    )
    return per_course.select(
        "course_id",
        "versions",
        F.col("_first.load_seq").alias("first_load_seq"),
        F.col("_last.load_seq").alias("last_load_seq"),
        F.col("_first.num_reviews").alias("first_reviews"),
        F.col("_last.num_reviews").alias("last_reviews"),
        (F.col("_last.num_reviews") - F.col("_first.num_reviews")).alias("review_gain"),
        (~F.col("_first.rating").eqNullSafe(F.col("_last.rating"))).alias("rating_changed"),
    )


LISTING_REVISIONS_SQL = """
SELECT course_id, count(DISTINCT load_seq) AS versions, min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq,
    arg_min_null(num_reviews, load_seq) AS first_reviews, arg_max_null(num_reviews, load_seq) AS last_reviews,
    arg_max_null(num_reviews, load_seq) - arg_min_null(num_reviews, load_seq) AS review_gain,
    arg_min_null(rating, load_seq) IS DISTINCT FROM arg_max_null(rating, load_seq) AS rating_changed
FROM course_listings GROUP BY course_id HAVING count(DISTINCT load_seq) >= 2
"""
