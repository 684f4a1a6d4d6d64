"""Distribution, sampling and model reports over the clean courses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.cleaning import CLEAN_TABLES_SQL
from ..operators.ranking import global_row_number, ntile_of
from .ordering import asc


def rating_median_by_year(courses: DataFrame) -> DataFrame:
    """Exact quartiles of rating per creation year (linear interpolation).

    ``percentile`` keeps a value-to-count map per group; ratings take few
    distinct values, so the partial aggregates stay small at any row count.
    """
    q = F.percentile("rating", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        courses.where(F.col("rating").isNotNull())
        .groupBy(F.year("created_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("rated_courses"), q.alias("_q"))
        .select(
            "year",
            "rated_courses",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("p75"),
        )
        .orderBy(asc("year"))
    )


RATING_MEDIAN_BY_YEAR_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(year(created_date) AS INTEGER) AS year, count(*) AS rated_courses,
    quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS p75
FROM C WHERE rating IS NOT NULL GROUP BY 1
"""


def review_concentration(courses: DataFrame) -> DataFrame:
    """Share of reviews held by the top 1% of courses, and the Gini coefficient.

    Both come from the histogram of review counts (one row per distinct
    count), never from a global sort of the courses: cumulative counts over
    that histogram give each value's rank range, from which the top-k sum and
    the Gini numerator sum(2i - n - 1) * x_(i) follow in closed form.
    """
    hist = (
        courses.where(F.col("num_reviews").isNotNull())
        .groupBy(F.col("num_reviews").alias("x"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    everything = Window.partitionBy()
    from_top = Window.orderBy(F.col("x").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("x").cast("double")
    c = F.col("c").cast("double")
    ranked = hist.select(
        "x",
        "c",
        F.sum("c").over(everything).alias("n"),
        F.sum(F.col("x") * F.col("c")).over(everything).alias("total"),
        (F.sum("c").over(from_top) - F.col("c")).alias("above"),
    )
    k = F.ceil(F.col("n") / 100)
    below = F.col("n") - F.col("above") - F.col("c")
    terms = ranked.select(
        "n",
        "total",
        (F.least(F.col("c"), F.greatest(k - F.col("above"), F.lit(0))).cast("double") * x).alias("top_part"),
        (x * c * (2 * below.cast("double") + c - F.col("n").cast("double"))).alias("gini_part"),
    )
    summary = terms.agg(
        F.max("n").alias("n"),
        F.max("total").alias("total"),
        F.sum("top_part").alias("top"),
        F.sum("gini_part").alias("g"),
    )
    return summary.select(
        F.coalesce("n", F.lit(0)).cast("long").alias("courses"),
        F.col("total").cast("long").alias("total_reviews"),
        F.when(F.col("total") > 0, F.col("top") / F.col("total")).alias("top_1pct_share"),
        F.when(F.col("total") > 0, F.col("g") / (F.col("n").cast("double") * F.col("total"))).alias("gini"),
    )


REVIEW_CONCENTRATION_SQL = CLEAN_TABLES_SQL + """,
R AS (SELECT num_reviews AS x, row_number() OVER (ORDER BY num_reviews) AS i,
          row_number() OVER (ORDER BY num_reviews DESC) AS j, count(*) OVER () AS n
      FROM C WHERE num_reviews IS NOT NULL)
SELECT count(*) AS courses, CAST(sum(x) AS BIGINT) AS total_reviews,
    CASE WHEN sum(x) > 0 THEN sum(CASE WHEN j <= ceil(n / 100) THEN x ELSE 0 END) / sum(x) END AS top_1pct_share,
    CASE WHEN sum(x) > 0 THEN sum((2.0 * i - n - 1) * x) / (count(*) * sum(x)) END AS gini
FROM R
"""


def engagement_deciles(courses: DataFrame, tiles: int = 10) -> DataFrame:
    """Decile of reviews per hour for courses with positive hours and known reviews."""
    rows = courses.where((F.col("duration_hours") > 0) & F.col("num_reviews").isNotNull()).select(
        "course_id", (F.col("num_reviews") / F.col("duration_hours")).alias("engagement")
    )
    numbered = global_row_number(rows, [F.col("engagement").asc(), F.col("course_id").asc()], "_rn")
    n = rows.agg(F.count(F.lit(1))).scalar()
    return numbered.withColumn("_n", n).select("course_id", "engagement", ntile_of("_rn", "_n", tiles).alias("decile"))


ENGAGEMENT_DECILES_SQL = CLEAN_TABLES_SQL + """
SELECT course_id, num_reviews / duration_hours AS engagement,
    CAST(ntile(10) OVER (ORDER BY num_reviews / duration_hours, course_id) AS INTEGER) AS decile
FROM C WHERE duration_hours > 0 AND num_reviews IS NOT NULL
"""


def uniform_hash(seed: int, *cols) -> "F.Column":
    """A reproducible value in [0, 1) per row, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_course_sample(courses: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each course kept independently with probability ``fraction``, per year stratum.

    The draw is a hash of (seed, course_id), so the same seed gives the same
    sample whatever the partitioning or the executor that runs a task.
    """
    return courses.where(uniform_hash(seed, F.col("course_id")) < fraction).select(
        "course_id", F.year("created_date").alias("year")
    )


def approx_distinct_instructors_by_year(courses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct instructors per creation year."""
    return (
        courses.where(F.col("created_date").isNotNull() & F.col("instructors_id").isNotNull())
        .groupBy(F.year("created_date").alias("year"))
        .agg(F.approx_count_distinct("instructors_id", rsd).alias("approx_instructors"))
        .orderBy(asc("year"))
    )


REGRESSION_TERMS = ("intercept", "log_reviews", "duration_hours")


def rating_regression(courses: DataFrame) -> DataFrame:
    """Ordinary least squares of rating on ln(1 + reviews) and hours.

    The normal equations are solved in centred form from one pass of
    population covariances (numerically stable streaming moments), so the
    fit is a single aggregate however many rows there are.
    """
    rows = courses.where(
        F.col("rating").isNotNull() & F.col("num_reviews").isNotNull() & F.col("duration_hours").isNotNull()
    ).select(
        F.col("rating").alias("y"),
        F.log1p(F.col("num_reviews").cast("double")).alias("x1"),
        F.col("duration_hours").alias("x2"),
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("s11"),
        F.var_pop("x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"),
        F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det)
    b2 = F.try_divide(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det)
    fit = m.select("n", "my", "m1", "m2", b1.alias("b1"), b2.alias("b2")).withColumn(
        "b0", F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    )
    terms = F.array(
        *[F.struct(F.lit(t).alias("term"), F.col(c).alias("coefficient")) for t, c in zip(REGRESSION_TERMS, ("b0", "b1", "b2"))]
    )
    return fit.select(F.inline(terms), F.col("n").alias("training_rows"))


def course_segments(courses: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """K-means segments of courses by rating, ln(1 + reviews) and hours.

    Features are standardised so no metric dominates; MLlib's k-means runs
    distributed (k-means|| initialisation, one aggregate per iteration).
    Each course with all three metrics gets a segment number 0..k-1.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rows = courses.where(
        F.col("rating").isNotNull() & F.col("num_reviews").isNotNull() & F.col("duration_hours").isNotNull()
    ).select(
        "course_id",
        "rating",
        "num_reviews",
        "duration_hours",
        F.log1p(F.col("num_reviews").cast("double")).alias("_log_reviews"),
    )
    raw = VectorAssembler(inputCols=["rating", "_log_reviews", "duration_hours"], outputCol="_raw").transform(rows)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(raw).transform(raw)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "course_id", "rating", "num_reviews", "duration_hours", F.col("segment").cast("int").alias("segment")
    )
