"""Related courses against a comparison of all pairs."""

import math
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from syllabus import jobs, schemas
from syllabus.operators.cleaning import clean_courses
from syllabus.plans.duplicates import normalized_titles
from syllabus.plans.related import related_courses
from syllabus.sources.tables import read_listings


def check(courses, count=5, right=1.0):
    """Every similarity is right for its pair, and for a share ``right`` of the ranks it is the highest possible."""
    words = {row.course_id: frozenset(row.normalized_title.split(" ")) for row in normalized_titles(courses).collect()}
    held = Counter(word for title in words.values() for word in title)
    weight = {word: math.log(1 + len(words) / n) for word, n in held.items()}

    def similarity(a, b):
        return sum(weight[word] for word in a & b) / sum(weight[word] for word in a | b)

    found = defaultdict(list)
    for row in sorted(related_courses(courses, count).collect(), key=lambda row: row["rank"]):
        found[row.course_id].append(row)
    sets = Counter(words.values())
    best = {}
    for title in sets:
        alike = sorted(((similarity(title, other), n - (other == title)) for other, n in sets.items() if title & other), reverse=True)
        best[title] = [value for value, n in alike for _ in range(min(n, count))][:count]
    assert found.keys() == {course for course, title in words.items() if best[title]}
    reached = wanted = 0
    for course, rows in found.items():
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert len({row.related_id for row in rows} - {course}) == len(rows)
        assert [row.similarity for row in rows] == pytest.approx([similarity(words[course], words[row.related_id]) for row in rows])
        wanted += len(best[words[course]])
        reached += sum(row.similarity > value - 1e-9 for row, value in zip(rows, best[words[course]]))
    assert reached >= right * wanted
    return found


def made_up(spark, titles):
    rows = [(i, title, None, None, None, None, None, None, None) for i, title in enumerate(titles)]
    return spark.createDataFrame(rows, schemas.COURSES)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_same_as_all_pairs(spark, name):
    """A few of these titles are long, and may miss a partner. All pairs of 1000 courses are compared."""
    assert check(clean_courses(read_listings(spark, data_dir(name))).orderBy("course_id").limit(1000), right=0.99)


def test_odd_titles(spark):
    titles = [None, "", "  ", "alone", "Go", "go ", "GO go", "go fast", "fast cars", *["sql for all"] * 9, "sql", "all cars and bikes"]
    found = check(made_up(spark, titles))
    assert 3 not in found and len(found[8]) == 2 and {row.similarity for row in found[9]} == {1.0}
    assert related_courses(made_up(spark, [])).count() == 0


def test_long_titles(spark):
    long = " ".join(f"word{i}" for i in range(300))
    found = check(made_up(spark, [long, long + " more", "word1 word2", "plain words", "words " + " ".join(f"rare{i}" for i in range(30))]), count=1)
    assert found[0][0].related_id == 1 and found[3][0].related_id == 4


def test_titles_are_sent_not_their_sets(spark):
    """A title has many more sets of words than words, so sets are made where they are compared."""
    plan = related_courses(made_up(spark, ["sql for all", "sql for some", "go fast"]))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(first#" in plan and "hashpartitioning(hash#" not in plan


def test_job(spark):
    rows = jobs.related_courses(spark, data_dir("sf0.001"))
    assert rows.dtypes == [("course_id", "bigint"), ("rank", "int"), ("related_id", "bigint"), ("similarity", "double")]
