"""Parsing and deduplication of raw listings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from syllabus import schemas
from syllabus.functions.parsing import parse_duration_hours, parse_duration_questions, parse_rating
from syllabus.operators import cleaning

RATINGS = [
    (" 4.5 ", 4.5), ("0", 0.0), ("4.55", 4.55), ("\t5.0\n", 5.0), ("007.50", 7.5),
    ("n/a", None), ("", None), ("4,5", None), ("4.6 out of 5", None), ("４.５", None),
    (None, None), ("4.", None), (".5", None), ("-1", None), ("4.5 ", 4.5),
]

DURATIONS = [
    ("22.5 total hours", 22.5, None), ("1 total HOUR", 1.0, None), ("0 total hours", 0.0, None),
    ("120 Questions", None, 120), ("120 questions", None, 120), ("45 total mins", None, None),
    ("3hours", None, None), ("many hours", None, None), (" 2 total hours", None, None),
    ("", None, None), (None, None, None), ("1.5 questions", None, None), ("12.5 total Hours extra", 12.5, None),
]


def test_parse_rating(spark):
    df = spark.createDataFrame([(t,) for t, _ in RATINGS], "t string")
    got = [r[0] for r in df.select(parse_rating("t")).collect()]
    assert got == [v for _, v in RATINGS]


def test_parse_duration(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DURATIONS], "t string")
    got = [tuple(r) for r in df.select(parse_duration_hours("t"), parse_duration_questions("t")).collect()]
    assert got == [(h, q) for _, h, q in DURATIONS]


def _listing(course_id, load_seq, reviews, scraped_day=1):
    return (
        course_id, f"Course {course_id}", " 4.5 ", reviews, "2 total hours", dt.date(2020, 1, 1), None, 7,
        f"/c/{course_id}", dt.datetime(2023, 11, scraped_day), load_seq,
    )


@pytest.fixture()
def repeated(spark):
    rows = [
        _listing(1, 10, 5), _listing(1, 10, 5), _listing(1, 10, 5),  # three verbatim copies
        _listing(1, 30, 50, 20),  # later re-scrape with more reviews
        _listing(2, 20, 7), _listing(2, 5, 1, 25),  # late row with a smaller load_seq
        _listing(3, 40, 0),
    ]
    return spark.createDataFrame(rows, schemas.LISTINGS_RAW)


def test_dedup_keeps_first_delivery(repeated):
    kept = {r.course_id: (r.load_seq, r.num_reviews) for r in cleaning.dedup_keep_first(repeated).collect()}
    assert kept == {1: (10, 5), 2: (5, 1), 3: (40, 0)}


def test_dedup_is_idempotent(repeated):
    once = cleaning.dedup_keep_first(repeated)
    twice = cleaning.dedup_keep_first(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_removed_duplicates(repeated):
    rows = sorted((r.course_id, r.load_seq, r.kept_load_seq) for r in cleaning.removed_duplicates(repeated).collect())
    assert rows == [(1, 10, 10), (1, 10, 10), (1, 30, 10), (2, 20, 5)]
    assert len(rows) == repeated.count() - repeated.select("course_id").distinct().count()


def test_clean_courses_shape(repeated):
    c = cleaning.clean_courses(repeated)
    assert c.columns == schemas.COURSE_COLUMNS
    assert c.schema == schemas.COURSES or [f.dataType for f in c.schema] == [f.dataType for f in schemas.COURSES]
    assert c.where(F.col("rating") == 4.5).count() == 3


def test_clean_courses_is_stable_under_repartition(repeated):
    a = sorted(map(tuple, cleaning.clean_courses(repeated).collect()))
    b = sorted(map(tuple, cleaning.clean_courses(repeated.repartition(5)).collect()))
    assert a == b


def test_validation_reasons(spark):
    rows = [
        (1, "  ", "4,5", 1, "many hours", dt.date(2020, 1, 2), dt.date(2020, 1, 1), None, "/c", dt.datetime(2023, 11, 1), 1),
        (2, "Ok", "7.5", 1, "3 total hours", dt.date(2020, 1, 1), None, 99, "/c", dt.datetime(2023, 11, 1), 2),
        (3, "Ok", "4.5", 1, "3 total hours", dt.date(2020, 1, 1), None, 7, "/c", dt.datetime(2023, 11, 1), 3),
    ]
    listings = spark.createDataFrame(rows, schemas.LISTINGS_RAW)
    profiles = spark.createDataFrame([(7, "A", None, None)], schemas.INSTRUCTORS_RAW)
    passed, failed = cleaning.validate_listings(listings, profiles)
    reasons = {r.load_seq: r.reasons for r in failed.collect()}
    assert reasons == {
        1: ["dates_inverted", "duration_invalid", "instructor_missing", "rating_invalid", "title_missing"],
        2: ["instructor_unknown", "rating_out_of_range"],
    }
    assert [r.load_seq for r in passed.collect()] == [3]


@pytest.mark.parametrize("limit", [cleaning.BROADCAST_UNKNOWN_LIMIT, 0])
def test_validation_leaves_listings_in_place(spark, monkeypatch, capsys, limit):
    """However many instructors there are, whole listings are only moved if very many ids are unknown."""
    monkeypatch.setattr(cleaning, "BROADCAST_UNKNOWN_LIMIT", limit)
    rows = [(i, "Ok", "4.5", 1, "3 total hours", None, None, instructor, "/c", dt.datetime(2023, 11, 1), i) for i, instructor in enumerate([7, 7, 99, None])]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        passed, failed = cleaning.validate_listings(spark.createDataFrame(rows, schemas.LISTINGS_RAW), spark.createDataFrame([(7, "A", None, None)], schemas.INSTRUCTORS_RAW))
        assert sorted(row.load_seq for row in passed.collect()) == [0, 1]
        assert {row.load_seq: row.reasons for row in failed.collect()} == {2: ["instructor_unknown"], 3: ["instructor_missing"]}
        passed.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == (limit == 0)
