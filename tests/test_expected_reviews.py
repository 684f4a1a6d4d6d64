"""Expected reviews: accuracy over large groups, and no influence of a course's own reviews."""

import math
from collections import defaultdict
from statistics import median

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from syllabus import jobs, schemas
from syllabus.operators.cleaning import clean_courses
from syllabus.plans import expected
from syllabus.plans.expected import expected_reviews
from syllabus.sources.tables import read_listings, read_offers


@pytest.fixture(scope="module")
def tables(spark):
    return clean_courses(read_listings(spark, data_dir("sf0.01"))), read_offers(spark, data_dir("sf0.01"))


def test_estimates_beat_the_median_of_each_large_group(tables):
    courses, offers = tables
    rows = expected_reviews(courses, offers).join(courses.select("course_id", "instructors_id", F.year("created_date").alias("year")), "course_id").collect()
    groups = defaultdict(list)
    for row in rows:
        assert row.expected_reviews >= 0
        if row.num_reviews is not None and row.num_reviews >= 0:
            groups["instructor", row.instructors_id].append(row)
            groups["year", row.year].append(row)
    large = {key: group for key, group in groups.items() if len(group) >= 100 and key[1] is not None}
    assert len(large) > 5
    for key, group in large.items():
        middle = math.log1p(median(row.num_reviews for row in group))
        plain = sum(abs(middle - math.log1p(row.num_reviews)) for row in group) / len(group)
        found = sum(abs(math.log1p(row.expected_reviews) - math.log1p(row.num_reviews)) for row in group) / len(group)
        assert found <= 1.1 * plain + 0.01, (key, found, plain)


def test_own_reviews_have_no_influence(tables):
    courses, offers = tables
    before = {row.course_id: row.expected_reviews for row in expected_reviews(courses, offers).collect()}
    changed = courses.agg(F.min("course_id")).first()[0]
    altered = courses.withColumn("num_reviews", F.when(F.col("course_id") == changed, F.lit(10**9)).otherwise(F.col("num_reviews")))
    after = {row.course_id: row.expected_reviews for row in expected_reviews(altered, offers).where(F.col("course_id") == changed).collect()}
    assert after == {changed: before[changed]}


def test_few_courses(spark, tables):
    def estimates(*reviews):
        rows = [(i, None, None, n, None, None, None, None, None) for i, n in enumerate(reviews)]
        found = expected_reviews(spark.createDataFrame(rows, schemas.COURSES), tables[1].limit(0)).collect()
        return {row.course_id: row.expected_reviews for row in found}

    assert estimates() == {}
    assert estimates(7) == {0: None}
    assert estimates(None, -1) == {0: None, 1: None}
    two = estimates(7, None)
    assert two[0] is None and two[1] == pytest.approx(7, abs=0.1)


def test_odd_tables(spark):
    assert jobs.expected_reviews(spark, data_dir("odd")).count() == clean_courses(read_listings(spark, data_dir("odd"))).count()


def test_courses_are_not_multiplied(tables, monkeypatch):
    """Each step keeps one row for each course, and gives the same whether or not its groups are few."""
    found, steps = [], []
    add_effect = expected._add_effect

    def counted(rows, *args):
        steps.append(rows.count())
        return add_effect(rows, *args)

    monkeypatch.setattr(expected, "_add_effect", counted)
    for few in (expected.FEW_GROUPS, 0):
        monkeypatch.setattr(expected, "FEW_GROUPS", few)
        found.append({row.course_id: row.expected_reviews for row in expected_reviews(*tables).collect()})
    assert found[0] == found[1]
    assert set(steps) == {tables[0].count()}
