"""Hand-checked answers on a tiny catalogue (as_of 2024-01-01).

The calendar cut-off of "recently updated" is 2022-01-01 and the 720-day
stale cut-off is 2022-01-11. Names and titles are made up for the test.
"""

import datetime as dt

import pytest

from syllabus import schemas
from syllabus.plans import courses as C
from syllabus.plans import topics as T

D = dt.date

INSTRUCTOR_ROWS = [
    (1, "Ann Lee", "Developer and Lead Instructor"),
    (2, "Ann Lee", "Engineer, Teacher teacher"),
    (3, "Bo Chan", None),
    (4, "Cy Diaz", "Gardener"),
]

COURSE_ROWS = [
    (1, "Python for Data Science", 4.75, 60000, 20.0, None, D(2019, 3, 1), D(2023, 6, 1), 1),
    (2, "JavaScript and C++", 4.5, 70000, 40.0, None, D(2020, 2, 1), D(2022, 1, 5), 1),
    (3, "Python for Data Science", 4.0, 100, 1.5, None, D(2020, 7, 1), D(2022, 1, 11), 1),
    (4, "Excellent  Databases", 3.5, 0, 0.0, None, D(2018, 1, 1), None, 2),
    (5, "SQL Practice Tests", 5.0, 10, None, 120, D(2018, 5, 1), D(2021, 12, 31), 3),
    (6, None, None, 50, 11.0, None, D(2020, 1, 1), D(2022, 1, 1), 3),
    (7, "Piano: the Basics", 4.25, None, 2.5, None, D(2020, 9, 1), D(2020, 9, 1), 3),
    (8, "Cooking", 3.0, 40, 2.0, None, D(2024, 1, 1), D(2024, 1, 1), 99),
]

KEYWORDS = ("C++", "Cooking", "Data", "Excel", "Gardening", "Java", "JavaScript", "Piano", "Python", "SQL")


@pytest.fixture(scope="module")
def tiny(spark):
    c = spark.createDataFrame(COURSE_ROWS, schemas.COURSES)
    i = spark.createDataFrame(INSTRUCTOR_ROWS, schemas.INSTRUCTORS)
    k = spark.createDataFrame([(w,) for w in KEYWORDS], schemas.KEYWORDS)
    return c, i, k


def test_question_share(tiny):
    c, _, _ = tiny
    assert C.question_course_share(c).collect()[0][0] == 12.5


def test_question_share_empty(spark):
    empty = spark.createDataFrame([], schemas.COURSES)
    assert C.question_course_share(empty).collect()[0][0] is None


def test_most_reviewed_puts_unknown_first(tiny):
    c, _, _ = tiny
    titles = [r.courses_title for r in C.most_reviewed_courses(c).collect()]
    assert titles == ["Piano: the Basics", "JavaScript and C++", "Python for Data Science", "Python for Data Science", None]


def test_duration_vs_average(tiny):
    c, _, _ = tiny
    rows = C.duration_vs_average(c).collect()
    assert {r.general_average for r in rows} == {11.0}
    above = sorted(r.duration_hours for r in rows if r.compared_to_average == "above")
    assert above == [20.0, 40.0]
    assert len(rows) == 7


def test_topic_mentions(tiny):
    c, _, _ = tiny
    assert tuple(C.topic_mention_counts(c).collect()[0]) == (2, 1, 3)


def test_keyword_coverage_counts_titles_once(tiny):
    c, _, k = tiny
    assert T.keyword_coverage(c, k).collect()[0][0] == 6


def test_title_words(tiny):
    c, _, _ = tiny
    rows = {r.word: r.word_count for r in C.title_word_frequency(c).collect()}
    assert len(rows) == 11
    assert rows["data"] == rows["python"] == rows["science"] == 2
    assert "c++" not in rows and "piano" not in rows and "piano:" not in rows


def test_job_title_roles(tiny):
    _, i, _ = tiny
    rows = {r.key_title: r.popular_title for r in T.job_title_frequency(i).collect()}
    assert rows == {"teacher": 2, "developer": 1, "instructor": 1}


def test_keyword_pairs_are_substrings(tiny):
    c, _, k = tiny
    pairs = [tuple(r) for r in T.course_keyword_pairs(c, k).collect()]
    assert len(pairs) == 12
    assert sorted(kw for t, kw in pairs if t == "JavaScript and C++") == ["C++", "Java", "JavaScript"]


def test_large_list_matching_equals_broadcast_matching(tiny, spark):
    c, _, k = tiny
    extra = spark.createDataFrame([("R",), ("Go",), ("++",), ("%",), ("a_b",), ("  ",)], schemas.KEYWORDS)
    kws = k.unionByName(extra)
    from syllabus.operators.keywords import match_keywords_broadcast, match_keywords_by_ngrams

    a = sorted(tuple(r) for r in match_keywords_broadcast(c, kws).select("course_id", "keyword").collect())
    b = sorted(tuple(r) for r in match_keywords_by_ngrams(c, kws).select("course_id", "keyword").collect())
    assert a == b
    # The same pairs when the keyword tables are too large to broadcast.
    shuffled = match_keywords_by_ngrams(c, kws, broadcast_limit=0).select("course_id", "keyword")
    assert sorted(tuple(r) for r in shuffled.collect()) == a
    assert (2, "++") in a and (8, "Go") not in a


def test_equal_mean_ratings_share_a_rank(spark):
    from syllabus.plans import dashboard as DB

    # Made-up courses: 'Alpha' averages 0.1 and 0.2 while 'Beta' has a single 0.15.
    # Floating-point summation gives 0.15000000000000002 for the first, so a plain
    # double mean would split a true tie.
    rows = [
        (1, "Alpha one", 0.1, 5, 1.0, None, D(2020, 1, 1), None, 1),
        (2, "Alpha two", 0.2, 5, 1.0, None, D(2020, 1, 1), None, 1),
        (3, "Beta", 0.15, 5, 1.0, None, D(2020, 1, 1), None, 1),
        (4, "Gamma", 4.5, 1, 1.0, None, D(2020, 1, 1), None, 1),
    ]
    c = spark.createDataFrame(rows, schemas.COURSES)
    k = spark.createDataFrame([("Alpha",), ("Beta",), ("Gamma",)], schemas.KEYWORDS)
    got = {r.keyword: (r.average_rating, r.rating_rank) for r in DB.subject_performance(c, k).collect()}
    assert got == {"Gamma": (4.5, 1), "Alpha": (0.15, 2), "Beta": (0.15, 2)}
