"""Stored tables: replacing them under readers, daily loads, the star schema and categories."""

import datetime as dt

import pytest
from compare import diff_rows
from conftest import data_dir
from pyspark.sql import functions as F

from syllabus import jobs, schemas
from syllabus.operators.cleaning import clean_courses, clean_instructors
from syllabus.plans import dashboard
from syllabus.plans.categories import categorize_courses
from syllabus.plans.star_schema import MissingDimensionRow, check_links, star_schema
from syllabus.sources import catalog
from syllabus.sources.tables import read_instructors, read_listings
from syllabus.streaming.incremental import IncrementalCourseTable, load_new_days
from syllabus.streaming.scrapes import utc_day


def numbers(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "n long")


def test_a_reader_keeps_the_rows_it_began_with(spark):
    before = catalog.save_table(numbers(spark, 1, 2), "replaced", "t")
    after = catalog.save_table(numbers(spark, 3), "replaced", "t")
    text = catalog.save_table(spark.createDataFrame([("x",)], "s string"), "replaced", "t")
    assert sorted(row.n for row in before.collect()) == [1, 2]
    assert [row.n for row in after.collect()] == [3]
    assert [row.s for row in text.collect()] == ["x"] == [row.s for row in spark.table("replaced.t").collect()]
    assert catalog.remove_replaced_versions(spark) >= 2
    assert text.count() == 1


def test_tables_stay_if_a_check_of_the_new_ones_fails(spark):
    catalog.save_tables({"a": numbers(spark, 1)}, "checked")

    def refuse(tables):
        raise ValueError(f"{tables['a'].count()} rows")

    with pytest.raises(ValueError, match="2 rows"):
        catalog.save_tables({"a": numbers(spark, 2, 3)}, "checked", refuse)
    assert [row.n for row in spark.table("checked.a").collect()] == [1]


def test_reports_on_two_folders_do_not_mix(spark, scratch_dir):
    listings = read_listings(spark, data_dir("sf0.001"))
    listings.where("course_id % 2 = 0").write.parquet(f"{scratch_dir}/course_listings.parquet")
    whole, half = jobs.clean_courses(spark, data_dir("sf0.001")), jobs.clean_courses(spark, scratch_dir)
    assert half.count() < whole.count() == listings.select("course_id").distinct().count()


def test_a_small_load_rewrites_few_parts_and_leaves_readers_alone(spark, scratch_dir):
    listings = read_listings(spark, data_dir("sf0.001"))
    table = IncrementalCourseTable(spark, scratch_dir)
    late = listings.orderBy("load_seq").limit(1).withColumn("course_id", F.lit(-1).cast("long"))
    table.apply(listings, dt.date(2023, 12, 1))
    reader, folders = table.table(), table._folders()
    rows = reader.count()
    table.apply(late, dt.date(2024, 1, 1))
    assert sum(table._folders()[part] != folder for part, folder in folders.items()) == 1
    assert (reader.count(), table.table().count()) == (rows, rows + 1)


def test_totals_equal_the_reports_over_the_courses(spark, scratch_dir):
    listings, profiles = read_listings(spark, data_dir("sf0.001")), clean_instructors(read_instructors(spark, data_dir("sf0.001")))
    table = IncrementalCourseTable(spark, scratch_dir)
    day = utc_day("scraped_at")
    for part in (day < "2023-12-05", day < "2023-12-20", F.lit(True)):
        load_new_days(table, listings.where(part))
    courses = clean_courses(listings)
    assert diff_rows(table.review_summary().collect(), dashboard.review_summary(courses).collect()) == []
    assert diff_rows(table.metric_distribution().collect(), dashboard.metric_distribution(courses).collect()) == []
    figures = table.daily_figures(profiles).orderBy("load_date").collect()
    assert diff_rows([figures[-1][2:]], dashboard.overview_kpis(courses, profiles).collect()) == []
    assert sum(row.new_courses for row in figures) == figures[-1].courses
    loads = table.latest_version()
    load_new_days(table, listings)
    assert table.latest_version() == loads


def test_a_withdrawn_day_stays_out_until_it_is_applied_again(spark, scratch_dir):
    listings = read_listings(spark, data_dir("sf0.001"))
    day = listings.groupBy(utc_day("scraped_at").alias("day")).count().orderBy(F.desc("count")).first().day
    table = IncrementalCourseTable(spark, scratch_dir)
    load_new_days(table, listings)
    want = clean_courses(listings.where(utc_day("scraped_at") != F.lit(day))).collect()
    for _ in range(2):
        table.withdraw(listings, day)
        assert diff_rows(table.table().collect(), want) == []
        table = IncrementalCourseTable(spark, scratch_dir)
        load_new_days(table, listings)
    table.apply(listings.where(utc_day("scraped_at") == F.lit(day)), day)
    assert diff_rows(table.table().collect(), clean_courses(listings).collect()) == []


def test_subjects_without_figures_rank_last(spark):
    rows = [(1, "Baking", None, None, 2.0), (2, "Chess", 4.0, 7, 1.0), (3, "Chess again", 5.0, 1, 1.0)]
    courses = spark.createDataFrame(rows, "course_id long, courses_title string, rating double, num_reviews long, duration_hours double")
    courses = courses.withColumn("created_date", F.lit(dt.date(2020, 1, 1)))
    found = dashboard.subject_performance(courses, spark.createDataFrame([("baking",), ("chess",)], schemas.KEYWORDS)).collect()
    assert {row.keyword: (row.rating_rank, row.reviews_rank) for row in found} == {"chess": (1, 1), "baking": (2, 2)}


def test_every_key_of_the_star_schema_has_its_row(spark):
    courses = spark.createDataFrame([(1, "Tea", 4, dt.date(2020, 1, 1)), (2, "Tea", None, None), (3, None, -9, None)], "course_id long, courses_title string, instructors_id long, created_date date")
    courses = courses.withColumn("last_update_date", F.date_add("created_date", 2))
    people = spark.createDataFrame([(4, "Ann Lee", None), (-1, "Bo Ek", None), (-(2**62), "Cy Do", None)], schemas.INSTRUCTORS)
    tables = star_schema(courses, people, spark.createDataFrame([("tea",), ("x",)], schemas.KEYWORDS))
    check_links(tables)
    assert {name: df.count() for name, df in tables.items()} == {"dim_instructors": 4, "dim_dates": 3, "dim_keywords": 2, "fact_courses": 3, "course_keywords": 2}
    keys = {row.course_id: row.instructor_key for row in tables["fact_courses"].collect()}
    assert keys[1] == 4 and keys[2] == keys[3] == -(2**62) - 1
    with pytest.raises(MissingDimensionRow):
        check_links({**tables, "dim_keywords": tables["dim_keywords"].where("keyword = 'x'")})


def test_categories_are_known_or_learned_from_titles(spark):
    # Made-up titles: two subjects with words of their own.
    subjects = {"Cooking": ["soup", "bread", "oven", "knife"], "Music": ["piano", "song", "choir", "drum"]}
    rows = [(i * 10 + j, f"{words[j % 4]} {words[(i + j) % 4]} number {i}", name) for i in range(12) for j, (name, words) in enumerate(list(subjects.items()) * 4)]
    rows += [(1000, "bread and knife", None), (1001, "a song for choir", None), (1002, "odd title", None), (1003, None, None)]
    rows += [(1100 + i, "odd title", "Music") for i in range(3)]
    courses = spark.createDataFrame([row[:2] for row in rows], "course_id long, courses_title string")
    now = dt.datetime(2023, 12, 1)
    offers = [(course, name, "", now, 1) for course, _, name in rows] + [(0, " ", "", dt.datetime(2024, 1, 1), 9), (1, "Old", "", dt.datetime(2023, 1, 1), 9)]
    found, accuracy = categorize_courses(courses, spark.createDataFrame(offers, schemas.OFFERS_RAW))
    found = {row.course_id: (row.category, row.known) for row in found.collect()}
    assert len(found) == len({row[0] for row in rows})
    assert found[0] == ("Cooking", True) and found[1] == ("Music", True)
    assert (found[1000], found[1001], found[1002]) == (("Cooking", False), ("Music", False), ("Music", False))
    assert found[1003][0] in subjects
    assert accuracy.first().accuracy > 0.9
    none, _ = categorize_courses(courses, spark.createDataFrame([], schemas.OFFERS_RAW))
    assert none.where("category is not null or known").isEmpty() and none.count() == courses.count()
