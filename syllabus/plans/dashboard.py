"""Dashboard tables: the figures behind the catalogue's report pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.cleaning import CLEAN_TABLES_SQL
from .instructors import update_history
from .ordering import asc
from .topics import MATCHES_SQL_CTE, courses_by_year, keyword_figures, keyword_matches


def overview_kpis(courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """One row of headline figures.

    Courses are summed per instructor id first; the known-instructor flag
    then comes from a one-to-one join on those per-id rows, and a final
    global aggregate folds everything into one row.
    """
    ids = instructors.select(F.col("instructor_id").alias("instructors_id"), F.lit(True).alias("_known"))
    per_id = (
        courses.groupBy("instructors_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("num_reviews").alias("reviews"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_cnt"),
            F.sum("duration_hours").alias("hours_sum"),
            F.count("duration_hours").alias("hours_cnt"),
        )
        .join(ids, "instructors_id", "left")
    )
    return per_id.agg(
        F.sum("n").alias("courses"),
        F.count(F.when(F.col("_known") & F.col("instructors_id").isNotNull(), 1)).alias("instructors"),
        F.sum("reviews").alias("total_reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_cnt").cast("double")).alias("mean_rating"),
        F.sum("hours_sum").alias("total_hours"),
        F.try_divide(F.sum("hours_sum"), F.sum("hours_cnt").cast("double")).alias("mean_hours"),
    ).select(
        F.coalesce("courses", F.lit(0)).cast("long").alias("courses"),
        "instructors",
        "total_reviews",
        "mean_rating",
        "total_hours",
        "mean_hours",
    )


OVERVIEW_KPIS_SQL = CLEAN_TABLES_SQL + """
SELECT count(*) AS courses,
    (SELECT count(DISTINCT instructors_id) FROM C WHERE instructors_id IN (SELECT instructor_id FROM I)) AS instructors,
    CAST(sum(num_reviews) AS BIGINT) AS total_reviews, avg(rating) AS mean_rating,
    sum(duration_hours) AS total_hours, avg(duration_hours) AS mean_hours
FROM C
"""


def subject_performance(courses: DataFrame, keywords: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Keyword exploration with dense ranks by mean rating and by total reviews, nulls last.

    Ratings are ranked by their exact decimal mean, so keywords with equal
    true means share a rank whatever the order of summation. The ranking
    window is unpartitioned but runs over one row per keyword, an aggregated
    table whose size is the keyword list's.
    """
    ke = keyword_figures(matches or keyword_matches(courses, keywords))
    return ke.select(
        "keyword",
        "total_reviews",
        "average_rating",
        "average_duration",
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("rating_mean_exact"))).cast("int").alias("rating_rank"),
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("total_reviews"))).cast("int").alias("reviews_rank"),
    )


# The rating rank orders by an exact key: ratings in units of 1e-12 summed as
# integers, and the mean taken in units of 1e-16, so equal means tie.
SUBJECT_PERFORMANCE_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """,
E AS (SELECT keyword, CAST(sum(num_reviews) AS BIGINT) AS total_reviews, avg(rating) AS average_rating,
          avg(duration_hours) AS average_duration,
          sum(CAST(round(rating * 1e12) AS HUGEINT)) * 10000 // count(rating) AS rating_key
      FROM M WHERE duration_hours IS NOT NULL GROUP BY keyword)
SELECT keyword, total_reviews, average_rating, average_duration,
    CAST(dense_rank() OVER (ORDER BY rating_key DESC NULLS LAST) AS INTEGER) AS rating_rank,
    CAST(dense_rank() OVER (ORDER BY total_reviews DESC NULLS LAST) AS INTEGER) AS reviews_rank
FROM E
"""


def subject_rank_by_year(courses: DataFrame, keywords: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Dense rank of each keyword's course count within its creation year."""
    pk = courses_by_year(matches or keyword_matches(courses, keywords))
    w = Window.partitionBy("year").orderBy(F.col("course_count").desc())
    return pk.select("year", "keyword", "course_count", F.dense_rank().over(w).cast("int").alias("rank_in_year"))


SUBJECT_RANK_BY_YEAR_SQL = CLEAN_TABLES_SQL + MATCHES_SQL_CTE + """,
P AS (SELECT CAST(year(created_date) AS INTEGER) AS year, keyword, count(*) AS course_count FROM M GROUP BY 1, 2)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY course_count DESC) AS INTEGER) AS rank_in_year FROM P
"""

# Histogram settings per metric: (column, lower bound, upper bound, bins).
HISTOGRAMS = (("rating", 0.0, 5.0, 10), ("duration_hours", 0.0, 50.0, 10), ("num_reviews", 0.0, 100000.0, 20))


def metric_distribution(courses: DataFrame, histograms=HISTOGRAMS, by: tuple[str, ...] = ()) -> DataFrame:
    """Histogram rows (metric, bucket, bounds, count) for several metrics in one pass, for each value of ``by``."""
    specs = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(name).cast("double").alias("v"),
                F.lit(lo).alias("lo"),
                F.lit(hi).alias("hi"),
                F.lit(bins).alias("bins"),
            )
            for name, lo, hi, bins in histograms
        ]
    )
    values = courses.select(*by, F.inline(specs)).where(F.col("v").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    bucket = (
        F.when(F.col("v") < F.col("lo"), 0)
        .when(F.col("v") >= F.col("hi"), F.col("bins") + 1)
        .otherwise(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1)
    )
    counted = values.groupBy(*by, "metric", "lo", "hi", "bins", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("course_count")
    )
    lower = F.when(F.col("bucket") == 0, F.lit(None).cast("double")).otherwise(
        F.col("lo") + (F.col("bucket") - 1) * width
    )
    upper = (
        F.when(F.col("bucket") == 0, F.col("lo"))
        .when(F.col("bucket") == F.col("bins") + 1, F.lit(None).cast("double"))
        .otherwise(F.col("lo") + (F.col("bucket") - 1) * width + width)
    )
    return counted.select(
        *by,
        "metric",
        F.col("bucket").cast("int").alias("bucket"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        "course_count",
    )


def _histogram_sql(name: str, lo: float, hi: float, bins: int) -> str:
    width = (hi - lo) / bins
    return f"""
SELECT '{name}' AS metric, CAST(bucket AS INTEGER) AS bucket,
    CASE WHEN bucket = 0 THEN NULL ELSE {lo} + (bucket - 1) * {width} END AS lower_bound,
    CASE WHEN bucket = 0 THEN {lo} WHEN bucket = {bins + 1} THEN NULL ELSE {lo} + (bucket - 1) * {width} + {width} END AS upper_bound,
    count(*) AS course_count
FROM (SELECT CASE WHEN v < {lo} THEN 0 WHEN v >= {hi} THEN {bins + 1} ELSE CAST(floor((v - {lo}) / {width}) AS INTEGER) + 1 END AS bucket
      FROM (SELECT CAST({name} AS DOUBLE) AS v FROM C) WHERE v IS NOT NULL)
GROUP BY bucket"""


METRIC_DISTRIBUTION_SQL = CLEAN_TABLES_SQL + "\nUNION ALL".join(_histogram_sql(*h) for h in HISTOGRAMS)

# Metric pairs whose correlation is reported, in output order.
CORRELATION_PAIRS = (("rating", "num_reviews"), ("rating", "duration_hours"), ("num_reviews", "duration_hours"))


def metric_correlations(courses: DataFrame, pairs=CORRELATION_PAIRS) -> DataFrame:
    """Pearson correlation of each metric pair over rows where both are set.

    One aggregate computes all pairs. The ratio uses population moments and
    ``try_divide``, so a constant column or a single row yields NULL.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.covar_pop(x, y).alias(f"c{i}"),
            F.stddev_pop(x).alias(f"sx{i}"),
            F.stddev_pop(y).alias(f"sy{i}"),
        ]
    stats = courses.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("metric_a"),
                F.lit(b).alias("metric_b"),
                F.col(f"n{i}").alias("pair_count"),
                F.when(
                    F.col(f"n{i}") >= 2,
                    F.try_divide(F.col(f"c{i}"), F.col(f"sx{i}") * F.col(f"sy{i}")),
                ).alias("correlation"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return stats.select(F.inline(rows))


METRIC_CORRELATIONS_SQL = CLEAN_TABLES_SQL + "\nUNION ALL".join(
    f"""
SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS pair_count,
    CASE WHEN count(*) >= 2 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0
         THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS correlation
FROM C WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in CORRELATION_PAIRS
)


def review_summary(courses: DataFrame) -> DataFrame:
    """Per creation year: courses, total and mean reviews, share without reviews."""
    return (
        courses.groupBy(F.year("created_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("courses"),
            F.sum("num_reviews").alias("total_reviews"),
            F.avg("num_reviews").alias("mean_reviews"),
            F.try_divide(
                F.count(F.when(F.col("num_reviews") == 0, 1)).cast("double"),
                F.count("num_reviews").cast("double"),
            ).alias("zero_review_share"),
        )
        .orderBy(asc("year"))
    )


REVIEW_SUMMARY_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(year(created_date) AS INTEGER) AS year, count(*) AS courses, CAST(sum(num_reviews) AS BIGINT) AS total_reviews,
    avg(num_reviews) AS mean_reviews,
    count(CASE WHEN num_reviews = 0 THEN 1 END) / NULLIF(count(num_reviews), 0) AS zero_review_share
FROM C GROUP BY 1
"""


def update_status_summary(courses: DataFrame, instructors: DataFrame, as_of=None) -> DataFrame:
    """Per update status of ``update_history``: courses, mean rating and engagement."""
    return (
        update_history(courses, instructors, as_of)
        .groupBy("update_status")
        .agg(
            F.count(F.lit(1)).alias("courses"),
            F.avg("rating").alias("mean_rating"),
            F.avg("course_engagement").alias("mean_engagement"),
        )
    )


def _update_status_summary_sql() -> str:
    from .instructors import UPDATE_HISTORY_SQL

    return f"""
SELECT update_status, count(*) AS courses, avg(rating) AS mean_rating, avg(course_engagement) AS mean_engagement
FROM ({UPDATE_HISTORY_SQL}) GROUP BY update_status
"""


UPDATE_STATUS_SUMMARY_SQL = _update_status_summary_sql()

