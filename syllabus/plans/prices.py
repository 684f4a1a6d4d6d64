"""Reports on list prices, from what was seen on the shop's pages over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE_CLASS, strip_ws
from ..operators.cleaning import CLEAN_TABLES_SQL
from ..vocab import PRICE_PER_REVIEW
from .instructors import with_instructor
from .quality import listing_revisions

PRICE_BOUNDS = (20, 50, 100)


def parse_price(c: str) -> Column:
    """Price in euro of a text such as '€19.99', '20 €' or 'Free'; null for any other text."""
    text = strip_ws(c)
    amount = strip_ws(
        F.when(text.startswith("€"), F.substring(text, 2, 2**31 - 1)).when(text.endswith("€"), F.regexp_replace(text, r"€\z", "")).otherwise(text)
    )
    return F.when(F.lower(amount) == "free", 0.0).when(amount.rlike(r"^[0-9]+(\.[0-9]+)?\z"), amount.try_cast("double"))


def course_price_history(offers: DataFrame) -> DataFrame:
    """Each course's list prices and when they held; the last one has no end.

    Of several prices seen at one instant the latest delivery counts. Equal prices
    in a row are one period.
    """
    seen = (
        offers.select("course_id", "seen_at", "offer_seq", parse_price("list_price").alias("price"))
        .where(F.col("price").isNotNull())
        .groupBy("course_id", "seen_at")
        .agg(F.max_by("price", "offer_seq").alias("price"))
    )
    in_time = Window.partitionBy("course_id").orderBy("seen_at")
    changes = seen.withColumn("before", F.lag("price").over(in_time)).where(~F.col("price").eqNullSafe(F.col("before")))
    return changes.select("course_id", "price", F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(in_time).alias("valid_to"))


def current_prices(offers: DataFrame) -> DataFrame:
    return course_price_history(offers).where(F.col("valid_to").isNull()).select("course_id", "price")


def price_band_summary(courses: DataFrame, offers: DataFrame, bounds: tuple[int, ...] = PRICE_BOUNDS) -> DataFrame:
    """Courses and their reviews for each band of current list price."""
    price = F.col("price")
    band = F.when(price.isNull(), "unknown").when(price == 0, "free").when(price < bounds[0], f"under {bounds[0]}")
    for low, high in zip(bounds, bounds[1:]):
        band = band.when(price < high, f"{low} to under {high}")
    return (
        courses.join(current_prices(offers), "course_id", "left")
        .groupBy(band.otherwise(f"{bounds[-1]} and over").alias("price_band"))
        .agg(F.count(F.lit(1)).alias("courses"), F.sum("num_reviews").alias("total_reviews"))
    )


def course_revenue(courses: DataFrame, instructors: DataFrame, offers: DataFrame, default_price: float = PRICE_PER_REVIEW) -> DataFrame:
    """Revenue of each course if every review stands for one purchase at its current price."""
    price = F.coalesce("price", F.lit(float(default_price)))
    return (
        with_instructor(courses, instructors)
        .join(current_prices(offers), "course_id", "left")
        .select("course_id", "courses_title", "full_name", "num_reviews", price.alias("price"), (F.col("num_reviews") * price).alias("estimated_revenue_in_euro"))
    )


def price_change_effect(listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Mean gain in reviews between a course's first and last listing, by how its price moved."""
    scrapes = listings.groupBy("course_id").agg(F.min_by("scraped_at", "load_seq").alias("first_at"), F.max_by("scraped_at", "load_seq").alias("last_at"))
    gains = listing_revisions(listings).where(F.col("review_gain").isNotNull()).select("course_id", "review_gain")

    def price_at(instant: str) -> Column:
        holds = (F.col("valid_from") <= F.col(instant)) & (F.col("valid_to").isNull() | (F.col(instant) < F.col("valid_to")))
        return F.max(F.when(holds, F.col("price")))

    moved = (
        gains.join(scrapes, "course_id")
        .join(course_price_history(offers), "course_id")
        .groupBy("course_id", "review_gain")
        .agg(price_at("first_at").alias("first"), price_at("last_at").alias("last"))
        .where(F.col("first").isNotNull() & F.col("last").isNotNull())
    )
    change = F.when(F.col("last") < F.col("first"), "cut").when(F.col("last") > F.col("first"), "raised").otherwise("unchanged")
    return moved.groupBy(change.alias("price_change")).agg(F.count(F.lit(1)).alias("courses"), F.avg("review_gain").alias("mean_review_gain"))


_TRIM = f"'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'"
_PRICES_SQL = f"""
AMOUNTS AS (
    SELECT course_id, seen_at, offer_seq, lower(regexp_replace(regexp_replace(trimmed, CASE WHEN trimmed LIKE '€%' THEN '^€' ELSE '€$' END, ''), {_TRIM})) AS amount
    FROM (SELECT *, regexp_replace(list_price, {_TRIM}) AS trimmed FROM course_offers)
),
SEEN AS (
    SELECT course_id, seen_at, arg_max(CASE amount WHEN 'free' THEN 0 ELSE TRY_CAST(amount AS DOUBLE) END, offer_seq) AS price
    FROM AMOUNTS WHERE amount = 'free' OR regexp_full_match(amount, '[0-9]+([.][0-9]+)?') GROUP BY ALL
),
STEPS AS (SELECT *, lag(price) OVER (PARTITION BY course_id ORDER BY seen_at) IS DISTINCT FROM price AS starts FROM SEEN),
H AS (
    SELECT course_id, price, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY course_id ORDER BY seen_at) AS valid_to
    FROM STEPS WHERE starts
)"""

COURSE_PRICE_HISTORY_SQL = f"WITH {_PRICES_SQL} SELECT * FROM H"

PRICE_BAND_SUMMARY_SQL = f"""{CLEAN_TABLES_SQL}, {_PRICES_SQL}
SELECT CASE WHEN price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free' WHEN price < 20 THEN 'under 20'
    WHEN price < 50 THEN '20 to under 50' WHEN price < 100 THEN '50 to under 100' ELSE '100 and over' END AS price_band,
    count(*) AS courses, CAST(sum(num_reviews) AS BIGINT) AS total_reviews
FROM C LEFT JOIN (SELECT course_id, price FROM H WHERE valid_to IS NULL) USING (course_id) GROUP BY 1
"""

COURSE_REVENUE_SQL = f"""{CLEAN_TABLES_SQL}, {_PRICES_SQL}
SELECT C.course_id, courses_title, full_name, num_reviews, coalesce(price, 50) AS price, num_reviews * coalesce(price, 50) AS estimated_revenue_in_euro
FROM C JOIN I ON instructors_id = instructor_id LEFT JOIN H ON H.course_id = C.course_id AND valid_to IS NULL
"""

PRICE_CHANGE_EFFECT_SQL = f"""WITH {_PRICES_SQL},
L AS (
    SELECT course_id, arg_min(scraped_at, load_seq) AS first_at, arg_max(scraped_at, load_seq) AS last_at,
        arg_max_null(num_reviews, load_seq) - arg_min_null(num_reviews, load_seq) AS gain
    FROM course_listings GROUP BY course_id HAVING count(DISTINCT load_seq) >= 2
)
SELECT CASE WHEN b.price < a.price THEN 'cut' WHEN b.price > a.price THEN 'raised' ELSE 'unchanged' END AS price_change,
    count(*) AS courses, avg(gain) AS mean_review_gain
FROM L JOIN H a ON a.course_id = L.course_id AND a.valid_from <= first_at AND (a.valid_to IS NULL OR first_at < a.valid_to)
JOIN H b ON b.course_id = L.course_id AND b.valid_from <= last_at AND (b.valid_to IS NULL OR last_at < b.valid_to)
WHERE gain IS NOT NULL GROUP BY 1
"""
