"""Streaming ingest of the listing feed into the clean courses table.

Each micro-batch is cleaned row by row as in the batch job, reduced to the
first listing per course within the batch, and stripped of courses already
stored by earlier batches (an anti-join on course id). The rows left are
the courses first seen in this batch; they are stored in the batch's own
folder, so the sink only ever grows and a replayed batch rewrites exactly
the rows it wrote before.

Per-batch aggregates (keyword counts per year, revenue per instructor name)
are computed from those first-seen courses only, stored per batch the same
way, and summed at read time. A later listing of a course already counted
therefore never changes a total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..operators.keywords import match_keywords
from ..plans.instructors import with_instructor
from ..schemas import COURSE_COLUMNS
from ..sources.tables import read_instructors, read_keywords
from ..vocab import PRICE_PER_REVIEW
from .feed import BatchStore, job_locations, listing_stream, run_available


def new_courses_in_batch(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Clean first listings of courses not stored by any earlier batch."""
    cleaned = cleaning.clean_courses(batch)
    if stored is None:
        return cleaned
    return cleaned.join(stored.select("course_id"), "course_id", "left_anti")


def keyword_partials(new: DataFrame, keywords: DataFrame) -> DataFrame:
    return (
        match_keywords(new.select("course_id", "courses_title", "created_date"), keywords)
        .groupBy(F.year("created_date").alias("year"), "keyword")
        .agg(F.count(F.lit(1)).alias("course_count"))
    )


def revenue_partials(new: DataFrame, instructors: DataFrame, price: int = PRICE_PER_REVIEW) -> DataFrame:
    return (
        with_instructor(new.select("instructors_id", "num_reviews"), instructors)
        .groupBy("full_name")
        .agg(F.sum(F.col("num_reviews") * F.lit(price).cast("long")).alias("revenue"))
    )


class CatalogueStream:
    """The streaming ingest and the aggregates it keeps current."""

    def __init__(self, spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.max_files = max_files_per_trigger
        self.checkpoint, out = job_locations(spark, "course_stream", data_dir)
        self.courses = BatchStore(spark, f"{out}/courses")
        self.keyword_counts = BatchStore(spark, f"{out}/keyword_counts")
        self.revenue = BatchStore(spark, f"{out}/revenue")
        self.keywords = read_keywords(spark, data_dir)
        self.instructors = cleaning.clean_instructors(read_instructors(spark, data_dir))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.courses.read(before=batch_id)
        new = new_courses_in_batch(batch, stored)
        # Materialise the batch's new courses once; the aggregates read them back.
        self.courses.write(new, batch_id)
        written = self.spark.read.parquet(f"{self.courses.root}/batch_id={batch_id}")
        self.keyword_counts.write(keyword_partials(written, self.keywords), batch_id)
        self.revenue.write(revenue_partials(written, self.instructors), batch_id)

    def run(self) -> None:
        stream = listing_stream(self.spark, self.data_dir, self.max_files)
        run_available(stream.writeStream.foreachBatch(self._process), self.checkpoint)

    def clean_courses(self) -> DataFrame:
        return self.courses.read().select(*COURSE_COLUMNS)

    def popular_keywords(self) -> DataFrame:
        return (
            self.keyword_counts.read()
            .groupBy("year", "keyword")
            .agg(F.sum("course_count").cast("long").alias("course_count"))
        )

    def instructor_revenue(self) -> DataFrame:
        return (
            self.revenue.read()
            .groupBy("full_name")
            .agg(F.sum("revenue").cast("long").alias("estimated_revenue_in_euro"))
        )


def streaming_course_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    job = CatalogueStream(spark, data_dir, max_files_per_trigger)
    job.run()
    return job.clean_courses()


def streaming_keyword_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    job = CatalogueStream(spark, data_dir, max_files_per_trigger)
    job.run()
    return job.popular_keywords()


def streaming_instructor_revenue(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    job = CatalogueStream(spark, data_dir, max_files_per_trigger)
    job.run()
    return job.instructor_revenue()
