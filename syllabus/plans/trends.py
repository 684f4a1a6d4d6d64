"""Time-series reports over creation and update dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.cleaning import CLEAN_TABLES_SQL
from ..vocab import FIRST_YEAR, LAST_YEAR
from .ordering import asc


def cumulative_courses_by_year(courses: DataFrame) -> DataFrame:
    """Courses per creation year with the running total.

    The running sum is a window over the yearly counts: one row per year,
    so the single-partition window handles a handful of rows.
    """
    per_year = (
        courses.where(F.col("created_date").isNotNull())
        .groupBy(F.year("created_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("courses"))
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("year", "courses", F.sum("courses").over(running).alias("cumulative_courses")).orderBy(
        asc("year")
    )


CUMULATIVE_COURSES_BY_YEAR_SQL = CLEAN_TABLES_SQL + """
SELECT year, courses, CAST(sum(courses) OVER (ORDER BY year) AS BIGINT) AS cumulative_courses FROM (
    SELECT CAST(year(created_date) AS INTEGER) AS year, count(*) AS courses FROM C WHERE created_date IS NOT NULL GROUP BY 1
)
"""


def monthly_rating_moving_average(courses: DataFrame) -> DataFrame:
    """Monthly counts and mean rating, plus a trailing twelve-month mean rating.

    Monthly sums and counts are aggregated first; the trailing mean then
    divides twelve-month sums of those, which is the mean over courses.
    """
    month = F.trunc("created_date", "month")
    per_month = (
        courses.where(F.col("created_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("courses"),
            F.sum("rating").alias("_rsum"),
            F.count("rating").alias("_rcnt"),
        )
        .withColumn("_idx", F.year("month") * 12 + F.month("month"))
    )
    trailing = Window.orderBy("_idx").rangeBetween(-11, 0)
    return per_month.select(
        "month",
        "courses",
        F.try_divide(F.col("_rsum"), F.col("_rcnt").cast("double")).alias("mean_rating"),
        F.try_divide(F.sum("_rsum").over(trailing), F.sum("_rcnt").over(trailing).cast("double")).alias(
            "trailing_12m_mean_rating"
        ),
    ).orderBy(asc("month"))


MONTHLY_RATING_MOVING_AVERAGE_SQL = CLEAN_TABLES_SQL + """,
P AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, count(*) AS courses,
          sum(rating) AS rsum, count(rating) AS rcnt FROM C WHERE created_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.courses, a.rsum / NULLIF(a.rcnt, 0) AS mean_rating,
    (SELECT sum(b.rsum) / NULLIF(sum(b.rcnt), 0) FROM P b
     WHERE b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month) AS trailing_12m_mean_rating
FROM P a
"""


def update_lag_by_year(courses: DataFrame) -> DataFrame:
    """Per creation year: days from publication to last update, and inverted dates."""
    lag = F.datediff("last_update_date", "created_date")
    ok = lag >= 0
    return (
        courses.where(F.col("created_date").isNotNull() & F.col("last_update_date").isNotNull())
        .groupBy(F.year("created_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("dated_courses"),
            F.avg(F.when(ok, lag)).alias("mean_lag_days"),
            F.max(F.when(ok, lag)).alias("max_lag_days"),
            F.count(F.when(~ok, 1)).alias("inverted_courses"),
        )
        .orderBy(asc("year"))
    )


UPDATE_LAG_BY_YEAR_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(year(created_date) AS INTEGER) AS year, count(*) AS dated_courses,
    avg(CASE WHEN lag >= 0 THEN lag END) AS mean_lag_days, CAST(max(CASE WHEN lag >= 0 THEN lag END) AS INTEGER) AS max_lag_days,
    count(CASE WHEN lag < 0 THEN 1 END) AS inverted_courses
FROM (SELECT *, CAST(last_update_date - created_date AS BIGINT) AS lag FROM C
      WHERE created_date IS NOT NULL AND last_update_date IS NOT NULL) GROUP BY 1
"""


def course_volume_forecast(courses: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of new courses for the years after ``last_year``.

    The yearly counts (zero-filled over the fitted range) form a table of a
    dozen rows; slope and intercept come from population covariance and
    variance aggregates over it, and the forecast rows are generated from
    that single fitted row.
    """
    spark = courses.sparkSession
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    counts = (
        courses.where(F.col("created_date").isNotNull())
        .groupBy(F.year("created_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    series = years.join(counts, "year", "left").select("year", F.coalesce("n", F.lit(0)).cast("double").alias("n"))
    fit = series.agg(
        (F.covar_pop("year", "n") / F.var_pop("year")).alias("slope"),
        F.avg("year").alias("_my"),
        F.avg("n").alias("_mn"),
    ).withColumn("_intercept", F.col("_mn") - F.col("slope") * F.col("_my"))
    return fit.select(
        F.explode(F.sequence(F.lit(last_year + 1), F.lit(last_year + horizon))).alias("year"),
        "slope",
        "_intercept",
    ).select(
        "year",
        (F.col("_intercept") + F.col("slope") * F.col("year")).alias("forecast_courses"),
        "slope",
    )


COURSE_VOLUME_FORECAST_SQL = CLEAN_TABLES_SQL + """,
S AS (SELECT y AS year, CAST(coalesce(n, 0) AS DOUBLE) AS n FROM (SELECT unnest(range(2010, 2024)) AS y) g
      LEFT JOIN (SELECT year(created_date) AS yr, count(*) AS n FROM C WHERE created_date IS NOT NULL GROUP BY 1) c ON g.y = c.yr),
F AS (SELECT regr_slope(n, year) AS slope, regr_intercept(n, year) AS intercept FROM S)
SELECT CAST(y AS INTEGER) AS year, intercept + slope * y AS forecast_courses, slope
FROM F, (SELECT unnest([2024, 2025, 2026]) AS y)
"""
