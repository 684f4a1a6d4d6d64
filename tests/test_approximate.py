"""Approximate and sampled reports stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from syllabus import jobs
from syllabus.plans import courses as course_reports
from syllabus.plans import distribution, topics
from syllabus.vocab import STOPWORDS

FOLDERS = ["sf0.01", "odd"]


def _words(c):
    return [r.word for r in course_reports.title_words(c).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    c = jobs._courses(spark, data_dir(folder))
    exact = Counter(_words(c))
    total = sum(exact.values())
    got = {r.word: r.approx_count for r in course_reports.approx_title_word_heavy_hitters(c).collect()}
    for w, n in exact.items():
        if n >= 0.005 * total:
            assert w in got
    for w, n in got.items():
        assert exact[w] >= 0.0025 * total
        assert abs(n - exact[w]) <= 0.001 * total


def test_heavy_hitters_with_tiny_capacity(spark):
    from syllabus.operators.sketches import heavy_hitters

    items = ["a"] * 500 + ["b"] * 300 + [f"x{i}" for i in range(400)]
    df = spark.createDataFrame([(w,) for w in items], "item string").repartition(4)
    rows = {r.item: (r.approx_count, r.total) for r in heavy_hitters(df, capacity=10).collect()}
    total = len(items)
    assert all(t == total for _, t in rows.values())
    assert total / 11 >= 500 - rows["a"][0] >= 0
    assert total / 11 >= 300 - rows["b"][0] >= 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_instructors(spark, folder):
    c = jobs._courses(spark, data_dir(folder))
    got = {r.year: r.approx_instructors for r in distribution.approx_distinct_instructors_by_year(c).collect()}
    exact = {
        r.year: r.n
        for r in c.where(F.col("created_date").isNotNull() & F.col("instructors_id").isNotNull())
        .groupBy(F.year("created_date").alias("year"))
        .agg(F.count_distinct("instructors_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rating_quantiles(spark, folder):
    c, _, k = jobs.clean_tables(spark, data_dir(folder))
    got = topics.approx_rating_quantiles_by_keyword(c, k).collect()
    from syllabus.operators.keywords import match_keywords

    groups = {}
    for r in match_keywords(c.where(F.col("rating").isNotNull()), k).select("keyword", "rating").collect():
        groups.setdefault(r.keyword, []).append(r.rating)
    assert {r.keyword for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.keyword])
        n = len(values)
        assert r.rated_courses == n
        for p, v in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = p * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, folder):
    c = jobs._courses(spark, data_dir(folder))
    a = distribution.stratified_course_sample(c, 0.01, seed=3)
    b = distribution.stratified_course_sample(c.repartition(7), 0.01, seed=3)
    rows = [tuple(r) for r in a.collect()]
    assert sorted(rows) == sorted(tuple(r) for r in b.collect())
    assert len({r[0] for r in rows}) == len(rows)
    sizes = Counter(r.year for r in c.select(F.year("created_date").alias("year")).collect())
    got = Counter(r[1] for r in rows)
    for year, n in sizes.items():
        mean = n * 0.01
        assert abs(got.get(year, 0) - mean) <= 4 * math.sqrt(mean * 0.99) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_regression_matches_least_squares(spark, folder):
    c = jobs._courses(spark, data_dir(folder))
    rows = (
        c.where(F.col("rating").isNotNull() & F.col("num_reviews").isNotNull() & F.col("duration_hours").isNotNull())
        .select("rating", "num_reviews", "duration_hours")
        .collect()
    )
    x = np.array([[1.0, math.log1p(r.num_reviews), r.duration_hours] for r in rows])
    y = np.array([r.rating for r in rows])
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: (r.coefficient, r.training_rows) for r in distribution.rating_regression(c).collect()}
    for term, w in zip(("intercept", "log_reviews", "duration_hours"), want):
        assert got[term][0] == pytest.approx(w, rel=1e-6, abs=1e-9)
        assert got[term][1] == len(rows)


def test_course_segments_cover_every_complete_course(spark):
    c = jobs._courses(spark, data_dir("sf0.001"))
    seg = distribution.course_segments(c, k=4)
    complete = c.where(F.col("rating").isNotNull() & F.col("num_reviews").isNotNull() & F.col("duration_hours").isNotNull())
    assert seg.count() == complete.count() == seg.select("course_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_stopwords_are_dropped(spark):
    c = jobs._courses(spark, data_dir("sf0.001"))
    assert not set(_words(c)) & set(STOPWORDS)
