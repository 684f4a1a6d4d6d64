"""Counting keywords in batches of titles."""

import datetime
import random

import pyarrow as pa
import pytest

from conftest import data_dir
from syllabus import jobs
from syllabus.functions.search import texts_with_terms
from syllabus.plans import saved_views, topics


def test_terms_are_found_inside_single_texts_only():
    draw = random.Random(5)
    texts = [draw.choice([None, "", "aé", "".join(draw.choices("abé\0", k=draw.randrange(9)))]) for _ in range(3000)]
    terms = ["", "a", "é", "ab", "bé", "aba", "éab", "\0", "b\0", "abababab", "c"]
    for part in (pa.array(texts, pa.string()), pa.array(texts, pa.string()).slice(7, 900), pa.array([None, ""], pa.string()), pa.array([], pa.string())):
        found = [list(places) for places in texts_with_terms(part, [term.encode() for term in terms])]
        assert found == [[i for i, text in enumerate(part.to_pylist()) if text is not None and term in text] for term in terms]
    assert list(texts_with_terms(pa.array(texts, pa.string()), [])) == []


@pytest.mark.parametrize("short_list", [1000, 0])
def test_totals_count_courses_without_title_or_keyword(spark, short_list):
    day = datetime.date(2020, 5, 1)
    rows = [(1, "Learn PY", day), (2, "thon R", day), (3, None, day), (4, "ΣİR", day), (5, "python", None), (6, "", datetime.date(2021, 1, 1))]
    courses = spark.createDataFrame(rows, "course_id long, courses_title string, created_date date")
    keywords = spark.createDataFrame([("Python",), ("R",), ("σi",), ("",)], "keyword string")
    found = {(r.year, r.keyword): r.course_count for r in topics.popular_keywords(courses, keywords, totals=True, short_list=short_list).collect()}
    assert found == {
        (2020, None): 4, (2020, "R"): 3, (2020, "σi"): 1, (2020, ""): 3,
        (2021, None): 1, (2021, ""): 1,
        (None, None): 1, (None, "Python"): 1, (None, ""): 1,
    }
    shares = {(r.year, r.keyword): (r.course_count, r.year_courses, r.share) for r in topics.keyword_share_by_year(courses, keywords).collect()}
    assert shares == {(2020, "R"): (3, 4, 0.75), (2020, "σi"): (1, 4, 0.25), (2020, ""): (3, 4, 0.75), (2021, ""): (1, 1, 1.0)}


def test_counts_are_those_of_the_saved_analysis(spark):
    courses, _, keywords = jobs.clean_tables(spark, data_dir("sf0.001"))
    saved = saved_views.analysis("popular_keywords", courses=courses, keywords=keywords)
    counted = topics.popular_keywords(courses, keywords)
    assert counted.dtypes == saved.dtypes
    assert sorted(counted.collect(), key=str) == sorted(saved.collect(), key=str)


def test_shares_read_the_listings_once(spark, capsys):
    jobs.keyword_share_by_year(spark, data_dir("sf0.001")).explain()
    assert capsys.readouterr().out.count("FileScan parquet [course_id") == 1
