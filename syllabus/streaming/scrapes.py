"""Scrape counts per UTC day from the listing feed, with late rows set aside.

A listing is late when its ``scraped_at`` lies more than the allowed
lateness before the latest ``scraped_at`` among listings earlier in the
delivery order (smaller ``load_seq``). This is a per-row watermark in
delivery order; Spark's built-in watermark only advances between
micro-batches and silently drops late rows, so the rule is applied
explicitly in each micro-batch. The running maximum carried between batches
is stored per batch, like the counts and the late rows themselves.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import max_before
from .feed import BatchStore, job_locations, listing_stream, run_available

ALLOWED_LATENESS = dt.timedelta(hours=48)


def utc_day(ts_col: str):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def flag_late(rows: DataFrame, prior_max=None, lateness: dt.timedelta = ALLOWED_LATENESS) -> DataFrame:
    """Rows with ``is_late``, given the latest scrape time of earlier batches."""
    ranked = max_before(rows, "load_seq", "scraped_at", "_seen_max")
    seen = ranked["_seen_max"] if prior_max is None else F.greatest(F.col("_seen_max"), F.lit(prior_max))
    late = F.coalesce(F.col("scraped_at") < seen - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS"), F.lit(False))
    return ranked.withColumn("is_late", late).drop("_seen_max")


def day_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy(utc_day("scraped_at").alias("day")).agg(
        F.count(F.when(~F.col("is_late"), 1)).alias("listings"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_listings"),
    )


class ScrapeCountStream:
    def __init__(self, spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.max_files = max_files_per_trigger
        self.checkpoint, out = job_locations(spark, "scrape_counts", data_dir)
        self.counts = BatchStore(spark, f"{out}/counts")
        self.late_rows = BatchStore(spark, f"{out}/late_rows")
        self.progress = BatchStore(spark, f"{out}/progress")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.progress.read(before=batch_id)
        prior = earlier.agg(F.max("max_scraped_at")).collect()[0][0] if earlier is not None else None
        rows = batch.select("load_seq", "course_id", "scraped_at")
        flagged = flag_late(rows, prior)
        self.late_rows.write(flagged.where("is_late").drop("is_late"), batch_id)
        self.counts.write(day_counts(flagged), batch_id)
        self.progress.write(rows.agg(F.max("scraped_at").alias("max_scraped_at")), batch_id)

    def run(self) -> None:
        stream = listing_stream(self.spark, self.data_dir, self.max_files)
        run_available(stream.writeStream.foreachBatch(self._process), self.checkpoint)

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy("day")
            .agg(F.sum("listings").cast("long").alias("listings"), F.sum("late_listings").cast("long").alias("late_listings"))
        )


def streaming_scrape_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    job = ScrapeCountStream(spark, data_dir, max_files_per_trigger)
    job.run()
    return job.result()


def scrape_counts(listings: DataFrame) -> DataFrame:
    """The same counts computed over a static table in one batch."""
    return day_counts(flag_late(listings.select("load_seq", "course_id", "scraped_at")))


SCRAPE_COUNTS_SQL = """
WITH R AS (
    SELECT scraped_at, max(scraped_at) OVER (ORDER BY load_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM course_listings
), L AS (
    SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(scraped_at < seen - INTERVAL 48 HOUR, false) AS late FROM R
)
SELECT day, count(CASE WHEN NOT late THEN 1 END) AS listings, count(CASE WHEN late THEN 1 END) AS late_listings
FROM L GROUP BY day
"""
