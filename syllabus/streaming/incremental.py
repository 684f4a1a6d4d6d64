"""Daily deliveries merged into a stored courses table, with the dashboard's totals beside it.

The table keeps, for each course, the listing that counted from each day on: a later
day's listing only takes over if it was delivered earlier (smaller ``load_seq``). The rows
without an end are the clean courses. What is stored depends only on the listings that
have been applied, not on their order or on how often they came.

Courses are spread over parts by a hash of their id. A load rewrites the parts that its
listings touch, into a new folder, and then adds its record to the log. Until then, and
after a stop, the table is the one before; readers keep the files they began with. For
each rewritten part its totals are stored as well: the changes of each day, summed up by
instructor and creation year. Dashboard figures merge these sums and read no course.
"""

import datetime as dt
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ..operators.cleaning import CLEAN_COURSES_SQL, first_per_key, parse_listing_columns
from ..plans.dashboard import HISTOGRAMS, metric_distribution
from ..plans.ordering import asc
from ..schemas import COURSE_COLUMNS, COURSES
from ..sources.tables import read_listings
from .feed import job_locations, path_exists
from .scrapes import utc_day

#: Parts of a new table. A load of few courses rewrites few of them.
PARTS = 32
DEFAULT_WITHDRAWN = dt.date(2023, 12, 10)

STORED = StructType([*COURSES.fields, StructField("load_seq", LongType()), StructField("valid_from", DateType()), StructField("valid_to", DateType())])
LOG_COLUMNS = "load int, batch_date date, digest long, withdrawn boolean, folder string, parts array<int>"
_SUMS = ("courses", "new_courses", "reviews", "reviewed", "unreviewed", "rating", "rated", "hours", "timed")


class IncrementalCourseTable:
    """The stored table under ``root``; several readers and one writer may use it at a time."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts
        self._log_folder = f"{self.root}/_log"
        self._log = self._read_log()

    def _read_log(self) -> list:
        """One small row for each load and day."""
        if not path_exists(self.spark, self._log_folder):
            return []
        return sorted(self.spark.read.schema(LOG_COLUMNS).parquet(self._log_folder).collect(), key=lambda row: row["load"])

    def commits(self) -> list[tuple[dt.date, int]]:
        """(day, load) of every day that was applied or withdrawn."""
        return [(row["batch_date"], row["load"]) for row in self._log]

    def latest_version(self) -> int:
        return max((row["load"] for row in self._log), default=0)

    def _latest(self) -> dict[dt.date, tuple[int, bool]]:
        """What last happened to each day: the digest of its rows, and whether they were withdrawn."""
        return {row["batch_date"]: (row["digest"], row["withdrawn"]) for row in self._log}

    def applied(self, day: dt.date, digest: int) -> bool:
        """Whether exactly these rows of a day have been applied, or the day was withdrawn."""
        known = self._latest().get(day)
        return known is not None and (known[1] or known[0] == digest)

    def withdrawn(self) -> list[dt.date]:
        return [day for day, (_, withdrawn) in self._latest().items() if withdrawn]

    def _folders(self) -> dict[int, str]:
        """The folder that holds each part."""
        return {part: row["folder"] for row in self._log for part in row["parts"]}

    def history(self, parts: list[int] | None = None) -> DataFrame:
        """The stored listings with the days from and up to which they counted."""
        folders = self._folders()
        paths = [f"{self.root}/{folders[part]}/courses/part={part}" for part in sorted(folders) if parts is None or part in parts]
        # A part is missing if its last course was withdrawn.
        paths = [path for path in paths if not self.withdrawn() or path_exists(self.spark, path)]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def table(self) -> DataFrame:
        """The clean courses as of the last load."""
        return self.history().where(F.col("valid_to").isNull()).select(*COURSE_COLUMNS)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("course_id"), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, parts: list[int], days: dict[dt.date, int], withdrawn: bool = False) -> int:
        """Store the listings of whole parts, with what each day changed, and record the load."""
        folder = uuid4().hex
        base = f"{self.root}/{folder}"
        by_part = rows.withColumn("part", self._part()).repartition("part")
        first = first_per_key(by_part, ["part", "course_id", "valid_from"], ["load_seq"])
        in_time = Window.partitionBy("part", "course_id").orderBy("valid_from")
        before = F.min("load_seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
        steps = first.withColumn("before", before).where(F.col("before").isNull() | (F.col("load_seq") < F.col("before")))
        steps = steps.withColumn("valid_to", F.lead("valid_from").over(in_time))
        steps.select(*STORED.names, "part").write.partitionBy("part").parquet(f"{base}/courses")
        stored = self.spark.read.schema(StructType([*STORED.fields, StructField("part", LongType())])).parquet(f"{base}/courses")
        changes_by_day(stored).write.parquet(f"{base}/totals")
        current = stored.where(F.col("valid_to").isNull())
        metric_distribution(current, HISTOGRAMS, by=("part",)).write.parquet(f"{base}/histograms")

        load = self.latest_version() + 1
        log = self.spark.createDataFrame([(load, day, digest, withdrawn, folder, parts) for day, digest in days.items()], LOG_COLUMNS)
        log.coalesce(1).write.mode("append").parquet(self._log_folder)
        self._log += log.collect()
        return load

    def load(self, batch: DataFrame, days: dict[dt.date, int]) -> int:
        """Merge raw listings of one or more days, given with a digest of their rows; the number of the load."""
        new = parse_listing_columns(batch, "scraped_at").withColumn("valid_from", utc_day("scraped_at")).drop("scraped_at")
        parts = sorted(row[0] for row in new.select(self._part()).distinct().collect())
        return self._write(self.history(parts).drop("valid_to").unionByName(new), parts, days)

    def apply(self, batch: DataFrame, batch_date: dt.date, digest: int = 0) -> int:
        """Merge the listings of one day, also of one that was withdrawn."""
        return self.load(batch, {batch_date: digest})

    def withdraw(self, listings: DataFrame, day: dt.date) -> None:
        """Take back a day's listings. Courses that one of them stands for fall back to what remains in ``listings``."""
        if day in self.withdrawn():
            return
        gone = [*self.withdrawn(), day]
        history = self.history()
        hit = history.where(F.col("valid_from") == F.lit(day)).select("course_id").distinct()
        parts = sorted(row[0] for row in hit.select(self._part()).distinct().collect())
        left = listings.withColumn("valid_from", utc_day("scraped_at")).where(~F.col("valid_from").isin(gone))
        left = parse_listing_columns(left.join(hit, "course_id", "left_semi"), "valid_from")
        others = self.history(parts).join(hit, "course_id", "left_anti").drop("valid_to")
        self._write(others.unionByName(left), parts, {day: 0}, withdrawn=True)

    def _totals(self, name: str) -> DataFrame | None:
        """The stored totals of all parts, each from the load that wrote it last."""
        parts: dict[str, list[int]] = {}
        for part, folder in self._folders().items():
            parts.setdefault(folder, []).append(part)
        read = [self.spark.read.parquet(f"{self.root}/{folder}/{name}").where(F.col("part").isin(own)) for folder, own in parts.items()]
        return reduce(DataFrame.unionByName, read) if read else None

    def daily_figures(self, instructors: DataFrame) -> DataFrame:
        """For each day with listings, its new courses and the headline figures after it."""
        days = self.spark.createDataFrame([(day,) for day, (_, gone) in self._latest().items() if not gone], "load_date date")
        totals = self._totals("totals")
        if totals is None:
            return _headline(days.select("load_date", *[F.lit(0).alias(name) for name in (*_SUMS, "instructors")]))
        ids = instructors.select(F.col("instructor_id").alias("instructors_id")).distinct()
        # An instructor counts from the day of their first course to that of their last.
        own = Window.partitionBy("instructors_id").orderBy("day")
        after = F.sum("courses").over(own)
        began = (after > 0).cast("int") - (after - F.col("courses") > 0).cast("int")
        active = totals.groupBy("instructors_id", "day").agg(F.sum("courses").alias("courses")).join(ids, "instructors_id", "left_semi")
        active = active.select("day", began.alias("instructors")).groupBy("day").agg(F.sum("instructors").alias("instructors"))
        per_day = totals.groupBy("day").agg(*[F.sum(name).alias(name) for name in _SUMS]).join(active, "day", "left")
        per_day = days.join(per_day, days["load_date"] == per_day["day"], "left").drop("day").fillna(0)
        # One row for each day, so that a single task is enough.
        so_far = Window.orderBy("load_date")
        sums = [F.sum(name).over(so_far).alias(name) for name in (*_SUMS, "instructors") if name != "new_courses"]
        return _headline(per_day.select("load_date", "new_courses", *sums))

    def review_summary(self) -> DataFrame:
        """The report of that name, from the stored totals."""
        totals = self._totals("totals")
        years = totals.groupBy("year").agg(*[F.sum(name).alias(name) for name in _SUMS]).where(F.col("courses") > 0)
        return years.select(
            "year",
            "courses",
            F.when(F.col("reviewed") > 0, F.col("reviews")).alias("total_reviews"),
            F.try_divide("reviews", "reviewed").alias("mean_reviews"),
            F.try_divide("unreviewed", "reviewed").alias("zero_review_share"),
        ).orderBy(asc("year"))

    def metric_distribution(self) -> DataFrame:
        """The report of that name, from the stored totals."""
        bins = ["metric", "bucket", "lower_bound", "upper_bound"]
        return self._totals("histograms").groupBy(*bins).agg(F.sum("course_count").alias("course_count"))


def changes_by_day(stored: DataFrame) -> DataFrame:
    """What each day adds to and takes from the totals of a part, instructor and creation year."""
    began = F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("sign"))
    ended = F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("sign"))
    first = F.min("valid_from").over(Window.partitionBy("part", "course_id"))
    rows = stored.withColumn("is_first", F.col("valid_from") == first).select("*", F.inline(F.array(began, ended))).where(F.col("day").isNotNull())
    sign = F.col("sign")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(sign * value), F.lit(0))

    def known(name: str) -> Column:
        return F.col(name).isNotNull().cast("long")

    return rows.groupBy("part", "day", "instructors_id", F.year("created_date").alias("year")).agg(
        F.sum(sign).alias("courses"),
        F.count_if((sign > 0) & F.col("is_first")).alias("new_courses"),
        total(F.col("num_reviews")).alias("reviews"),
        total(known("num_reviews")).alias("reviewed"),
        total((F.col("num_reviews") == 0).cast("long")).alias("unreviewed"),
        total(F.col("rating")).alias("rating"),
        total(known("rating")).alias("rated"),
        total(F.col("duration_hours")).alias("hours"),
        total(known("duration_hours")).alias("timed"),
    )


def _headline(sums: DataFrame) -> DataFrame:
    """Headline figures from sums; those of no values are null."""
    return sums.select(
        "load_date",
        F.col("new_courses").cast("long").alias("new_courses"),
        F.col("courses").cast("long").alias("courses"),
        F.col("instructors").cast("long").alias("instructors"),
        F.when(F.col("reviewed") > 0, F.col("reviews").cast("long")).alias("total_reviews"),
        F.try_divide(F.col("rating").cast("double"), "rated").alias("mean_rating"),
        F.when(F.col("timed") > 0, F.col("hours").cast("double")).alias("total_hours"),
        F.try_divide(F.col("hours").cast("double"), "timed").alias("mean_hours"),
    )


def load_new_days(table: IncrementalCourseTable, listings: DataFrame) -> None:
    """Merge every day that is new or has received more rows, all in one load."""
    day = utc_day("scraped_at")
    # Rows with one load_seq are copies, so the numbers tell which rows a day has.
    digest = F.sum(F.pmod(F.xxhash64("load_seq"), F.lit(1 << 31)))
    days = listings.groupBy(day.alias("day")).agg(digest.alias("digest")).collect()
    new = {row["day"]: row["digest"] for row in days if not table.applied(row["day"], row["digest"])}
    if new:
        table.load(listings if len(new) == len(days) else listings.where(day.isin(list(new))), new)


def incremental_course_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the daily batches that are new or have changed; the courses table afterwards."""
    table = IncrementalCourseTable(spark, root or job_locations(spark, "incremental_course_load", data_dir)[1])
    load_new_days(table, read_listings(spark, data_dir))
    return table.table()


def withdraw_delivery(spark: SparkSession, data_dir: str, load_date: dt.date = DEFAULT_WITHDRAWN, root: str | None = None) -> DataFrame:
    """Bring a courses table up to date, take one day's delivery back out of it, and return it.

    Later loads leave the day out, until ``IncrementalCourseTable.apply`` is called for it.
    """
    table = IncrementalCourseTable(spark, root or job_locations(spark, "withdraw_delivery", data_dir)[1])
    listings = read_listings(spark, data_dir)
    load_new_days(table, listings)
    table.withdraw(listings, load_date)
    return table.table()


WITHDRAWN_COURSES_SQL = CLEAN_COURSES_SQL.replace(
    "FROM course_listings", f"FROM (SELECT * FROM course_listings WHERE CAST(scraped_at AS TIMESTAMP)::DATE <> DATE '{DEFAULT_WITHDRAWN}')"
)
