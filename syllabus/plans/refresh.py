"""The batch pipeline: raw files to clean tables, views and exported reports.

Each step reads what the previous step stored in the catalog (not the raw
files again), so published views reflect the clean tables at read time.
All steps replace their outputs, which makes a rerun, or a restart after a
stop at any point, converge to the same tables. Titles are matched to keywords
once; every keyword report reads the stored matches.
"""

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import cleaning
from ..session import warehouse_path
from ..sources import catalog
from ..sources.tables import INSTRUCTORS, KEYWORDS, LISTINGS, read_declared, read_instructors, read_listings, table_path
from . import dashboard, topics
from .saved_views import VIEWS, save_view

RAW_LISTINGS = "listings_raw"
RAW_INSTRUCTORS = "instructors_raw"
COURSES = "courses"
INSTRUCTORS_TABLE = "instructors"
KEYWORDS_TABLE = "keywords"
QUARANTINE = "listings_quarantine"
MATCHES = "keyword_matches"

VALID_LISTINGS = "listings_valid"
DASHBOARD_NAMES = (
    "overview_kpis",
    "subject_performance",
    "subject_rank_by_year",
    "metric_distribution",
    "metric_correlations",
    "review_summary",
    "update_status_summary",
)


def default_export_dir(spark: SparkSession, database: str = catalog.DEFAULT_DATABASE) -> str:
    return warehouse_path(spark, "course_reports", database)


def ingest_listings(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Raw listings, schema-checked, stored unchanged as the raw listings table."""
    raw = read_declared(spark, table_path(data_dir, LISTINGS), schemas.LISTINGS_RAW, verify=True)
    return catalog.save_table(raw, database, RAW_LISTINGS)


def ingest_instructors(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Raw instructor profiles, schema-checked, stored unchanged."""
    raw = read_declared(spark, table_path(data_dir, INSTRUCTORS), schemas.INSTRUCTORS_RAW, verify=True)
    return catalog.save_table(raw, database, RAW_INSTRUCTORS)


def recreate_keywords(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    terms = read_declared(spark, table_path(data_dir, KEYWORDS), schemas.KEYWORDS, verify=True)
    return catalog.write_keyword_table(terms, database, KEYWORDS_TABLE)


def store_clean_courses(listings: DataFrame, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    return catalog.save_table(cleaning.clean_courses(listings), database, COURSES)


def store_clean_instructors(profiles: DataFrame, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    return catalog.save_table(cleaning.clean_instructors(profiles), database, INSTRUCTORS_TABLE)


def quarantine_listings(listings: DataFrame, profiles: DataFrame, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Store listings that break a data rule, with their reasons, and all others unchanged in a table of their own."""
    passed, failed = cleaning.validate_listings(listings, profiles)
    catalog.save_table(passed, database, VALID_LISTINGS)
    return catalog.save_table(failed, database, QUARANTINE)


def clean_catalogue_tables(spark: SparkSession, database: str = catalog.DEFAULT_DATABASE):
    """(courses, instructors, keywords) as stored in the catalog."""
    return tuple(spark.table(catalog.qualified(database, name)) for name in (COURSES, INSTRUCTORS_TABLE, KEYWORDS_TABLE))


def saved_view(spark: SparkSession, data_dir: str, name: str, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Store the clean tables that the view ``name`` reads, save the view and return its rows."""
    store_clean_courses(read_listings(spark, data_dir), database)
    if "{keywords}" in VIEWS[name]:
        recreate_keywords(spark, data_dir, database)
    else:
        store_clean_instructors(read_instructors(spark, data_dir), database)
    return save_view(spark, name, database)


def store_matches(spark: SparkSession, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Match the stored courses to the stored keywords."""
    courses, _, keywords = clean_catalogue_tables(spark, database)
    return catalog.save_table(topics.keyword_matches(courses, keywords), database, MATCHES)


def dashboard_tables(courses: DataFrame, instructors_df: DataFrame, keywords: DataFrame, matches: DataFrame | None = None) -> dict[str, DataFrame]:
    return {
        "overview_kpis": dashboard.overview_kpis(courses, instructors_df),
        "subject_performance": dashboard.subject_performance(courses, keywords, matches),
        "subject_rank_by_year": dashboard.subject_rank_by_year(courses, keywords, matches),
        "metric_distribution": dashboard.metric_distribution(courses),
        "metric_correlations": dashboard.metric_correlations(courses),
        "review_summary": dashboard.review_summary(courses),
        "update_status_summary": dashboard.update_status_summary(courses, instructors_df),
    }


def publish(spark: SparkSession, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Create or replace the five saved views over the stored clean tables; (view_name, row_count) rows."""
    return catalog.row_counts({name: save_view(spark, name, database) for name in VIEWS}, "view_name")


def export(spark: SparkSession, output_dir: str, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Write the five views and seven dashboard tables to their folders."""
    c, i, k = clean_catalogue_tables(spark, database)
    matches = store_matches(spark, database)
    reports = {name: save_view(spark, name, database) for name in VIEWS}
    reports["popular_keywords"] = topics.courses_by_year(matches)
    reports["keyword_exploration"] = topics.keyword_figures(matches).drop("rating_mean_exact")
    reports.update(dashboard_tables(c, i, k, matches))
    return catalog.export_reports(reports, output_dir)


def build_clean_tables(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE) -> None:
    """Ingest, validate and clean the raw files into the catalog tables."""
    listings = ingest_listings(spark, data_dir, database)
    profiles = ingest_instructors(spark, data_dir, database)
    recreate_keywords(spark, data_dir, database)
    quarantine_listings(listings, profiles, database)
    store_clean_courses(listings, database)
    store_clean_instructors(profiles, database)


def catalogue_refresh(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE, output_dir: str | None = None) -> DataFrame:
    """Run the whole batch; (table_name, row_count) of every table left behind."""
    out = output_dir or default_export_dir(spark, database)
    build_clean_tables(spark, data_dir, database)
    exported = export(spark, out, database)
    c, i, k = clean_catalogue_tables(spark, database)
    tables = catalog.row_counts({COURSES: c, INSTRUCTORS_TABLE: i, KEYWORDS_TABLE: k}, "table_name")
    return tables.unionByName(exported.withColumnRenamed("report_name", "table_name"))
