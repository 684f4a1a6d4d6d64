"""Runnable jobs: one function per report, each taking (spark, data_dir).

``data_dir`` is a folder holding the raw tables ``course_listings``,
``instructor_profiles`` and ``topic_keywords`` as Parquet. Each job reads
them with the declared schemas, cleans them (the clean tables are lazy
DataFrames, so Spark prunes every column a report does not use) and returns
the report as a DataFrame without collecting it.
"""

from pyspark.sql import DataFrame, SparkSession

from . import schemas
from .operators import cleaning
from .plans import categories, cube
from .plans import courses as course_reports
from .plans import dashboard, distribution, duplicates, expected, prices, quality, suggestions, topics, trends
from .plans import instructors as instructor_reports
from .plans import refresh, related, star_schema
from .sources import catalog
from .sources.catalog import database_of
from .streaming import catalogue as catalogue_stream
from .streaming import daily, incremental, scrapes
from .sources.tables import read_instructors, read_keywords, read_listings, read_offers


def clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(courses, instructors, keywords) as clean lazy DataFrames."""
    c = cleaning.clean_courses(read_listings(spark, data_dir))
    i = cleaning.clean_instructors(read_instructors(spark, data_dir))
    k = read_keywords(spark, data_dir)
    return c, i, k


def _courses(spark, data_dir):
    return cleaning.clean_courses(read_listings(spark, data_dir))


def _ci(spark, data_dir):
    c, i, _ = clean_tables(spark, data_dir)
    return c, i


def _ck(spark, data_dir):
    c, _, k = clean_tables(spark, data_dir)
    return c, k


# Cleaning steps that return DataFrames without writing anything.
def normalize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from .functions.parsing import parse_rating

    return (
        read_listings(spark, data_dir)
        .select("load_seq", "course_id", F.col("rating").alias("rating_text"))
        .dropDuplicates(["load_seq"])
        .withColumn("rating", parse_rating("rating_text"))
    )


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    from .functions.parsing import parse_duration_hours, parse_duration_questions

    return (
        read_listings(spark, data_dir)
        .select("load_seq", "course_id", "duration")
        .dropDuplicates(["load_seq"])
        .withColumn("duration_hours", parse_duration_hours("duration"))
        .withColumn("duration_questions", parse_duration_questions("duration"))
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_keep_first(read_listings(spark, data_dir))


def removed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.removed_duplicates(read_listings(spark, data_dir))


# Course reports.
def question_course_share(spark, data_dir):
    return course_reports.question_course_share(_courses(spark, data_dir))


def course_overview(spark, data_dir):
    return course_reports.course_overview(_courses(spark, data_dir))


def most_reviewed_courses(spark, data_dir):
    return course_reports.most_reviewed_courses(_courses(spark, data_dir))


def oldest_courses(spark, data_dir):
    return course_reports.oldest_courses(_courses(spark, data_dir))


def duration_vs_average(spark, data_dir):
    return course_reports.duration_vs_average(_courses(spark, data_dir))


def courses_per_year(spark, data_dir):
    return course_reports.courses_per_year(_courses(spark, data_dir))


def creation_date_range(spark, data_dir):
    return course_reports.creation_date_range(_courses(spark, data_dir))


def topic_mention_counts(spark, data_dir):
    return course_reports.topic_mention_counts(_courses(spark, data_dir))


def title_tokens(spark, data_dir):
    return course_reports.title_tokens(_courses(spark, data_dir))


def title_word_frequency(spark, data_dir):
    return course_reports.title_word_frequency(_courses(spark, data_dir))


def update_age_profile(spark, data_dir):
    return course_reports.update_age_profile(_courses(spark, data_dir))


# Instructor reports.
def instructor_average_rating(spark, data_dir):
    return instructor_reports.instructor_average_rating(*_ci(spark, data_dir))


def prolific_instructors(spark, data_dir):
    return instructor_reports.prolific_instructors(*_ci(spark, data_dir))


def instructor_revenue(spark, data_dir):
    return instructor_reports.instructor_revenue(*_ci(spark, data_dir))


def instructor_total_hours(spark, data_dir):
    return instructor_reports.instructor_total_hours(*_ci(spark, data_dir))


def instructor_rating_vs_reviews(spark, data_dir):
    return instructor_reports.instructor_rating_vs_reviews(*_ci(spark, data_dir))


def rating_consistency(spark, data_dir):
    return instructor_reports.rating_consistency(*_ci(spark, data_dir))


def top_rated_popular_courses(spark, data_dir):
    return instructor_reports.top_rated_popular_courses(*_ci(spark, data_dir))


def recently_updated_courses(spark, data_dir):
    return instructor_reports.recently_updated_courses(*_ci(spark, data_dir))


def engagement_score(spark, data_dir):
    return refresh.saved_view(spark, data_dir, "engagement_score", database_of(data_dir))


def stale_courses(spark, data_dir):
    return instructor_reports.stale_courses(*_ci(spark, data_dir))


def update_history(spark, data_dir):
    return refresh.saved_view(spark, data_dir, "update_history", database_of(data_dir))


def instructor_year_grid(spark, data_dir):
    return instructor_reports.instructor_year_grid(*_ci(spark, data_dir))


def instructor_growth(spark, data_dir):
    return refresh.saved_view(spark, data_dir, "instructor_growth", database_of(data_dir))


def enriched_courses(spark, data_dir):
    return instructor_reports.enriched_courses(*_ci(spark, data_dir))


def idle_instructors(spark, data_dir):
    return instructor_reports.idle_instructors(*_ci(spark, data_dir))


def orphan_courses(spark, data_dir):
    return instructor_reports.orphan_courses(*_ci(spark, data_dir))


def namesake_instructors(spark, data_dir):
    return instructor_reports.namesake_instructors(*_ci(spark, data_dir))


def instructor_scorecard(spark, data_dir):
    return instructor_reports.instructor_scorecard(*_ci(spark, data_dir))


def instructor_top_course(spark, data_dir):
    return instructor_reports.instructor_top_course(*_ci(spark, data_dir))


def instructor_activity_streaks(spark, data_dir):
    return instructor_reports.instructor_activity_streaks(*_ci(spark, data_dir))


def instructor_cohort_retention(spark, data_dir):
    return instructor_reports.instructor_cohort_retention(*_ci(spark, data_dir))


def stale_course_instructors(spark, data_dir):
    return instructor_reports.stale_course_instructors(*_ci(spark, data_dir))


# Keyword reports.
def popular_keywords(spark, data_dir):
    return refresh.saved_view(spark, data_dir, "popular_keywords", database_of(data_dir))


def successful_course_keywords(spark, data_dir):
    return topics.successful_course_keywords(*_ck(spark, data_dir))


def keyword_exploration(spark, data_dir):
    return refresh.saved_view(spark, data_dir, "keyword_exploration", database_of(data_dir))


def keyword_coverage(spark, data_dir):
    return topics.keyword_coverage(*_ck(spark, data_dir))


def course_keyword_pairs(spark, data_dir):
    return topics.course_keyword_pairs(*_ck(spark, data_dir))


def keyword_match_large_list(spark, data_dir):
    return topics.keyword_match_large_list(*_ck(spark, data_dir))


def job_title_frequency(spark, data_dir):
    return topics.job_title_frequency(cleaning.clean_instructors(read_instructors(spark, data_dir)))


def keyword_year_growth(spark, data_dir):
    return topics.keyword_year_growth(*_ck(spark, data_dir))


def keyword_cooccurrence(spark, data_dir):
    return topics.keyword_cooccurrence(*_ck(spark, data_dir))


def instructor_keyword_specialization(spark, data_dir):
    return topics.instructor_keyword_specialization(*clean_tables(spark, data_dir))


def top_courses_per_keyword(spark, data_dir):
    return topics.top_courses_per_keyword(*_ck(spark, data_dir))


def keyword_share_by_year(spark, data_dir):
    return topics.keyword_share_by_year(*_ck(spark, data_dir))


def keyword_suggestions(spark, data_dir):
    return topics.keyword_suggestions(*_ck(spark, data_dir))


def approx_rating_quantiles_by_keyword(spark, data_dir):
    return topics.approx_rating_quantiles_by_keyword(*_ck(spark, data_dir))


# Dashboard tables.
def overview_kpis(spark, data_dir):
    return dashboard.overview_kpis(*_ci(spark, data_dir))


def subject_performance(spark, data_dir):
    return dashboard.subject_performance(*_ck(spark, data_dir))


def subject_rank_by_year(spark, data_dir):
    return dashboard.subject_rank_by_year(*_ck(spark, data_dir))


def metric_distribution(spark, data_dir):
    return dashboard.metric_distribution(_courses(spark, data_dir))


def metric_correlations(spark, data_dir):
    return dashboard.metric_correlations(_courses(spark, data_dir))


def review_summary(spark, data_dir):
    return dashboard.review_summary(_courses(spark, data_dir))


def update_status_summary(spark, data_dir):
    return dashboard.update_status_summary(*_ci(spark, data_dir))


# Trends, distributions and models.
def cumulative_courses_by_year(spark, data_dir):
    return trends.cumulative_courses_by_year(_courses(spark, data_dir))


def monthly_rating_moving_average(spark, data_dir):
    return trends.monthly_rating_moving_average(_courses(spark, data_dir))


def update_lag_by_year(spark, data_dir):
    return trends.update_lag_by_year(_courses(spark, data_dir))


def course_volume_forecast(spark, data_dir):
    return trends.course_volume_forecast(_courses(spark, data_dir))


def rating_median_by_year(spark, data_dir):
    return distribution.rating_median_by_year(_courses(spark, data_dir))


def review_concentration(spark, data_dir):
    return distribution.review_concentration(_courses(spark, data_dir))


def engagement_deciles(spark, data_dir):
    return distribution.engagement_deciles(_courses(spark, data_dir))


def stratified_course_sample(spark, data_dir):
    return distribution.stratified_course_sample(_courses(spark, data_dir))


def approx_distinct_instructors_by_year(spark, data_dir):
    return distribution.approx_distinct_instructors_by_year(_courses(spark, data_dir))


def rating_regression(spark, data_dir):
    return distribution.rating_regression(_courses(spark, data_dir))


def course_segments(spark, data_dir):
    return distribution.course_segments(_courses(spark, data_dir))


def approx_title_word_heavy_hitters(spark, data_dir):
    return course_reports.approx_title_word_heavy_hitters(_courses(spark, data_dir))


# Raw-data quality and duplicates.
def data_quality_summary(spark, data_dir):
    return quality.data_quality_summary(read_listings(spark, data_dir))


def listing_revisions(spark, data_dir):
    return quality.listing_revisions(read_listings(spark, data_dir))


def duplicate_titles(spark, data_dir):
    return duplicates.duplicate_titles(_courses(spark, data_dir))


def near_duplicate_titles(spark, data_dir):
    return duplicates.near_duplicate_titles(_courses(spark, data_dir))


def title_duplicate_clusters(spark, data_dir):
    return duplicates.title_duplicate_clusters(_courses(spark, data_dir))


# Jobs that store tables, views and report folders. Outputs go to a database
# of the data folder's own and, for exported reports, to a folder in the
# session's warehouse; both are replaced on every run.
def ingest_course_listings(spark, data_dir):
    return refresh.ingest_listings(spark, data_dir, database_of(data_dir))


def ingest_instructor_profiles(spark, data_dir):
    return refresh.ingest_instructors(spark, data_dir, database_of(data_dir))


def clean_courses(spark, data_dir):
    return refresh.store_clean_courses(read_listings(spark, data_dir, verify=True), database_of(data_dir))


def clean_instructors(spark, data_dir):
    return refresh.store_clean_instructors(read_instructors(spark, data_dir, verify=True), database_of(data_dir))


def validate_course_listings(spark, data_dir):
    listings = read_listings(spark, data_dir, verify=True)
    return refresh.quarantine_listings(listings, read_instructors(spark, data_dir, verify=True), database_of(data_dir))


def keyword_table(spark, data_dir):
    return refresh.recreate_keywords(spark, data_dir, database_of(data_dir))


def publish_views(spark, data_dir):
    refresh.build_clean_tables(spark, data_dir, database_of(data_dir))
    return refresh.publish(spark, database_of(data_dir))


def export_reports(spark, data_dir):
    refresh.build_clean_tables(spark, data_dir, database_of(data_dir))
    return refresh.export(spark, refresh.default_export_dir(spark, database_of(data_dir)), database_of(data_dir))


def write_clustered_courses(spark, data_dir):
    stored = catalog.write_clustered(_courses(spark, data_dir), database_of(data_dir))
    return stored.select(*schemas.COURSE_COLUMNS, "created_year")


def catalogue_refresh(spark, data_dir):
    return refresh.catalogue_refresh(spark, data_dir, database_of(data_dir))


# Streaming and incremental loads.
def streaming_course_ingest(spark, data_dir):
    return catalogue_stream.streaming_course_ingest(spark, data_dir)


def streaming_keyword_counts(spark, data_dir):
    return catalogue_stream.streaming_keyword_counts(spark, data_dir)


def streaming_instructor_revenue(spark, data_dir):
    return catalogue_stream.streaming_instructor_revenue(spark, data_dir)


def streaming_scrape_counts(spark, data_dir):
    return scrapes.streaming_scrape_counts(spark, data_dir)


def incremental_course_load(spark, data_dir):
    return incremental.incremental_course_load(spark, data_dir)


def instructor_churn(spark, data_dir):
    return instructor_reports.instructor_churn(*_ci(spark, data_dir))


def keyword_rating_trend(spark, data_dir):
    return topics.keyword_rating_trend(*_ck(spark, data_dir))


# Reports on list prices.
def course_price_history(spark, data_dir):
    return catalog.save_table(prices.course_price_history(read_offers(spark, data_dir)), database_of(data_dir), "price_history")


def price_band_summary(spark, data_dir):
    return prices.price_band_summary(_courses(spark, data_dir), read_offers(spark, data_dir))


def course_revenue(spark, data_dir):
    return prices.course_revenue(*_ci(spark, data_dir), read_offers(spark, data_dir))


def price_change_effect(spark, data_dir):
    return prices.price_change_effect(read_listings(spark, data_dir), read_offers(spark, data_dir))


# Jobs for the dashboard's own storage.
def daily_catalogue_refresh(spark, data_dir):
    instructors = cleaning.clean_instructors(read_instructors(spark, data_dir))
    return daily.daily_catalogue_refresh(spark, data_dir, instructors, database_of(data_dir))


def withdraw_delivery(spark, data_dir):
    return incremental.withdraw_delivery(spark, data_dir)


def dashboard_star_schema(spark, data_dir):
    return star_schema.store_star_schema(*clean_tables(spark, data_dir), database_of(data_dir))


def dashboard_cube(spark, data_dir):
    return cube.dashboard_cube(*clean_tables(spark, data_dir))


def categorize_courses(spark, data_dir):
    return categories.store_categories(_courses(spark, data_dir), read_offers(spark, data_dir), database_of(data_dir))


# Advice for new courses.
def topic_suggestions(spark, data_dir):
    return suggestions.topic_suggestions(_courses(spark, data_dir))


def related_courses(spark, data_dir):
    return related.related_courses(_courses(spark, data_dir))


def expected_reviews(spark, data_dir):
    return expected.expected_reviews(_courses(spark, data_dir), read_offers(spark, data_dir))
