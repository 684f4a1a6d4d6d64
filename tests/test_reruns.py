"""Jobs that write tables can run again: with more rows, and from a new session."""

import os
import subprocess
import sys

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from syllabus import jobs, schemas
from syllabus.functions.means import exact_mean
from syllabus.operators.keywords import match_keywords_broadcast, match_keywords_by_ngrams
from syllabus.plans import refresh, saved_views
from syllabus.plans.quality import data_quality_summary
from syllabus.plans.saved_views import VIEWS
from syllabus.sources.catalog import save_table, write_clustered
from syllabus.sources.tables import SchemaMismatch, read_declared, read_listings
from syllabus.streaming.incremental import incremental_course_load

SECOND_SESSION = """
import sys
from pyspark.sql import SparkSession
from syllabus import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
for job in (jobs.clean_courses, jobs.keyword_table, jobs.validate_course_listings, jobs.write_clustered_courses):
    print("rows", job(spark, sys.argv[2]).count())
"""


def test_tables_are_replaced_from_a_new_session(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = [sys.executable, "-c", SECOND_SESSION, f"{scratch_dir}/warehouse", data_dir("sf0.001")]
    found = [subprocess.run(run, cwd=root, capture_output=True, text=True, timeout=600) for _ in range(2)]
    rows = [[line for line in each.stdout.splitlines() if line.startswith("rows")] for each in found]
    assert len(rows[0]) == 4, found[0].stderr[-2000:]
    assert rows[0] == rows[1], found[1].stderr[-2000:]


def test_rows_that_arrive_later_for_a_day_are_loaded(spark, scratch_dir):
    listings = read_listings(spark, data_dir("sf0.001"))
    folder = f"{scratch_dir}/data/course_listings.parquet"
    listings.where("load_seq % 2 = 0").write.parquet(folder)
    incremental_course_load(spark, f"{scratch_dir}/data", f"{scratch_dir}/table")
    listings.where("load_seq % 2 = 1").write.mode("append").parquet(folder)
    loaded = incremental_course_load(spark, f"{scratch_dir}/data", f"{scratch_dir}/table")
    from syllabus.operators.cleaning import clean_courses

    whole = clean_courses(listings)
    assert loaded.exceptAll(whole).isEmpty() and whole.exceptAll(loaded).isEmpty()


def test_no_listings_give_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], schemas.LISTINGS_RAW).write.parquet(f"{scratch_dir}/data/course_listings.parquet")
    assert incremental_course_load(spark, f"{scratch_dir}/data", f"{scratch_dir}/table").count() == 0


def test_large_values_count_in_the_mean(spark):
    rows = spark.createDataFrame([("a", 4.0), ("a", 5e12), ("b", 4.5), ("b", None)], "k string, v double")
    found = {r.k: float(r.m) for r in rows.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert found == {"a": pytest.approx(2500000000002.0), "b": 4.5}


def test_a_file_without_a_column_is_refused(spark, scratch_dir):
    profiles = spark.createDataFrame([(1, "Ann", "Cook", None)], schemas.INSTRUCTORS_RAW)
    profiles.write.parquet(scratch_dir + "/t")
    profiles.drop("job_title").write.mode("append").parquet(scratch_dir + "/t")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, scratch_dir + "/t", schemas.INSTRUCTORS_RAW)


def test_every_title_contains_the_empty_keyword(spark):
    courses = spark.createDataFrame([(1, "Baking"), (2, ""), (3, None)], "course_id long, courses_title string")
    keywords = spark.createDataFrame([("",), ("bak",)], "keyword string")
    for match in (match_keywords_broadcast, match_keywords_by_ngrams):
        found = sorted((r.course_id, r.keyword) for r in match(courses, keywords).collect())
        assert found == [(1, ""), (1, "bak"), (2, "")]


def test_rows_that_pass_validation_are_stored(spark):
    listings = read_listings(spark, data_dir("sf0.001"))
    from syllabus.sources.tables import read_instructors

    refresh.quarantine_listings(listings, read_instructors(spark, data_dir("sf0.001")), "validated")
    failed = spark.table("validated.listings_quarantine").select("load_seq")
    passed = spark.table("validated.listings_valid")
    assert passed.columns == listings.columns
    assert passed.exceptAll(listings.join(failed, "load_seq", "left_anti").select(listings.columns)).isEmpty()
    assert passed.select(F.count_distinct("load_seq")).first()[0] + failed.distinct().count() == listings.select("load_seq").distinct().count()


def test_views_follow_their_tables_in_every_session(spark):
    courses = spark.createDataFrame([(1, "Baking", 5)], "course_id long, courses_title string, num_reviews long")
    rest = "cast(4.5 as double) as rating", "cast(2 as double) as duration_hours", "date'2020-01-01' as created_date", "date'2020-01-01' as last_update_date", "cast(1 as long) as instructors_id"
    save_table(courses.selectExpr("*", *rest), "viewed", "courses")
    save_table(spark.createDataFrame([(1, "Ann Lee", None)], schemas.INSTRUCTORS), "viewed", "instructors")
    save_table(spark.createDataFrame([("bak",), ("",), ("baking!",)], schemas.KEYWORDS), "viewed", "keywords")
    found = {r.view_name: r.row_count for r in refresh.publish(spark, "viewed").collect()}
    assert found == {"popular_keywords": 2, "keyword_exploration": 2, "engagement_score": 0, "update_history": 1, "instructor_growth": 0}
    more = courses.union(spark.createDataFrame([(2, "More baking", 8), (3, None, 0)], courses.schema))
    save_table(more.selectExpr("*", *rest), "viewed", "courses")
    other = spark.newSession()
    assert other.table("viewed.update_history").count() == 3
    assert {(r.keyword, r.course_count) for r in other.table("viewed.popular_keywords").collect()} == {("bak", 2), ("", 2)}


def test_short_and_long_keyword_lists_match_alike(spark, monkeypatch, capsys):
    courses, _, keywords = jobs.clean_tables(spark, data_dir("sf0.001"))
    short = saved_views.analysis("popular_keywords", courses=courses, keywords=keywords)
    # A short list is searched for in each title, which is not cut to pieces.
    short.explain()
    assert "Generate" not in capsys.readouterr().out
    monkeypatch.setattr(saved_views, "SHORT_LIST", 0)
    long = saved_views.analysis("popular_keywords", courses=courses, keywords=keywords)
    assert sorted(short.collect(), key=str) == sorted(long.collect(), key=str)


def test_keyword_pairs_take_one_pass_over_the_titles(spark, capsys):
    courses, _, keywords = jobs.clean_tables(spark, data_dir("sf0.001"))
    match_keywords_by_ngrams(courses, keywords).explain()
    assert capsys.readouterr().out.count("FileScan parquet [course_id") == 1


def test_quality_summary_groups_numbers_only(spark, capsys):
    # Long texts would take many times the memory of their hashes.
    data_quality_summary(read_listings(spark, data_dir("sf0.001"))).explain()
    assert "hashpartitioning(slot" in capsys.readouterr().out


def test_clustered_courses_have_few_files(spark):
    # Made-up courses of 300 instructors in two years.
    courses = spark.range(3000).selectExpr("id as course_id", "id % 300 as instructors_id", "make_date(2019 + id % 2, 1, 1) as created_date")
    stored = write_clustered(courses, "clustered", buckets=6)
    assert stored.count() == 3000
    assert len(stored.inputFiles()) <= 6 * 2


def test_exported_reports_read_back_equal(spark, scratch_dir):
    refresh.build_clean_tables(spark, data_dir("sf0.001"), "exported")
    counts = {r.report_name: r.row_count for r in refresh.export(spark, scratch_dir, "exported").collect()}
    assert len(counts) == 12
    for name in VIEWS:
        stored = spark.read.parquet(f"{scratch_dir}/{name}")
        assert stored.count() == counts[name] > 0
        columns = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in stored.dtypes]
        assert stored.select(columns).exceptAll(spark.table(f"exported.{name}").select(columns)).isEmpty()


def test_quality_of_an_empty_table(spark):
    rows = data_quality_summary(spark.createDataFrame([], schemas.LISTINGS_RAW)).collect()
    assert [tuple(r) for r in rows] == [(name, 0, 0, 0, 0) for name in schemas.LISTINGS_RAW.names]


def test_files_in_a_folder_with_a_space_are_verified(spark, scratch_dir):
    path = f"{scratch_dir}/new files/100%/keywords.parquet"
    spark.createDataFrame([("python",)], schemas.KEYWORDS).write.parquet(path)
    assert read_declared(spark, path, schemas.KEYWORDS).count() == 1
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schemas.INSTRUCTORS_RAW)
