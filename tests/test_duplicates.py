"""Duplicate titles, near duplicates and clusters against brute force."""

import itertools

import pytest
from conftest import data_dir

from syllabus import jobs, schemas
from syllabus.functions.text import normalize_title_py
from syllabus.plans import duplicates


def _titles(spark, folder):
    c = jobs._courses(spark, data_dir(folder))
    return c, [(r.course_id, r.courses_title) for r in c.select("course_id", "courses_title").collect()]


def _normalised(rows):
    out = {}
    for cid, t in rows:
        n = normalize_title_py(t)
        if n:
            out.setdefault(n, []).append(cid)
    return out


def _brute_pairs(norms, threshold=0.8):
    sets = {t: set(t.split(" ")) for t in norms}
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            pairs[(a, b)] = j
    return pairs


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_duplicate_titles_brute_force(spark, folder):
    c, rows = _titles(spark, folder)
    want = {t: (len(ids), min(ids)) for t, ids in _normalised(rows).items() if len(ids) >= 2}
    got = {r.normalized_title: (r.course_count, r.first_course_id) for r in duplicates.duplicate_titles(c).collect()}
    assert got == want


def test_normalisation_handles_width_case_and_space(spark):
    # Made-up titles for the test.
    rows = [(1, "ＰＹＴＨＯＮ  Basics"), (2, " python basics\t"), (3, "İSTANBUL Tour"), (4, "istanbul tour"), (5, "   ")]
    c = spark.createDataFrame([(i, t, None, None, None, None, None, None, None) for i, t in rows], schemas.COURSES)
    got = {r.normalized_title: r.course_count for r in duplicates.duplicate_titles(c).collect()}
    assert got == {"python basics": 2, "istanbul tour": 2}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_near_duplicates_brute_force(spark, folder):
    c, rows = _titles(spark, folder)
    want = _brute_pairs(_normalised(rows))
    got = {(r.title_a, r.title_b): r.jaccard for r in duplicates.near_duplicate_titles(c).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_near_duplicates_split_over_grid_cells(spark):
    # Cells of two titles per side put most prefix words on a grid of many
    # cells; every pair must still be found exactly once.
    c, rows = _titles(spark, "sf0.001")
    want = _brute_pairs(_normalised(rows))
    found = [(r.title_a, r.title_b) for r in duplicates.near_duplicate_titles(c, cell_titles=2).collect()]
    assert len(found) == len(set(found))
    assert set(found) == set(want)


def _components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_clusters_brute_force(spark, folder):
    c, rows = _titles(spark, folder)
    norms = _normalised(rows)
    want = _components(list(norms), _brute_pairs(norms))
    got = {r.normalized_title: (r.cluster_id, r.course_count) for r in duplicates.title_duplicate_clusters(c).collect()}
    assert got == {t: (want[t], len(ids)) for t, ids in norms.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y")], "a string, b string")
    labels = {r.node: r.label for r in duplicates.connected_components(edges, "a", "b").collect()}
    assert {labels[f"n{i:03d}"] for i in range(41)} == {"n000"}
    assert labels["y"] == "x"


def test_components_of_random_graphs(spark):
    import random

    rng = random.Random(7)
    for nodes, edge_count in [(60, 40), (120, 150), (200, 400)]:
        names = [f"v{rng.randrange(10**6):06d}" for _ in range(nodes)]
        pairs = [(rng.choice(names), rng.choice(names)) for _ in range(edge_count)]
        pairs += pairs[:5] + [(b, a) for a, b in pairs[5:10]]
        edges = spark.createDataFrame(pairs, "a string, b string")
        got = {r.node: r.label for r in duplicates.connected_components(edges, "a", "b").collect()}
        linked = {n for a, b in pairs if a != b for n in (a, b)}
        want = _components(sorted(linked), [(a, b) for a, b in pairs if a != b])
        assert got == want


def _courses_titled(spark, titles):
    return spark.createDataFrame([(i, t, None, None, None, None, None, None, None) for i, t in enumerate(titles)], schemas.COURSES)


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_made_up_titles_of_all_lengths_brute_force(spark, threshold):
    import random

    # Titles made up for the test: variants of a few word lists, from 1 to 24 words.
    rng, titles = random.Random(3), set()
    for size in range(1, 25):
        base = [f"w{rng.randrange(40)}" for _ in range(size)]
        for _ in range(8):
            variant = [w for w in base if rng.random() > 0.08] + [f"w{rng.randrange(40)}"] * rng.randrange(2)
            titles.add(" ".join(rng.sample(variant, len(variant))) or "w")
    c = _courses_titled(spark, sorted(titles))
    want = _brute_pairs(titles, threshold)
    found = [(r.title_a, r.title_b) for r in duplicates.near_duplicate_titles(c, threshold).collect()]
    assert len(found) == len(set(found)) and set(found) == set(want)
    clusters = {r.normalized_title: r.cluster_id for r in duplicates.title_duplicate_clusters(c, threshold, cell_titles=3).collect()}
    assert clusters == _components(sorted(titles), want)


def test_a_large_family_of_long_titles_needs_few_links(spark):
    # Made-up titles that are all alike: 300 of them form 44,850 pairs.
    c = _courses_titled(spark, [" ".join([f"course{i}", *(f"w{n}" for n in range(20))]) for i in range(300)])
    prefixes = duplicates._prefix_rows(duplicates._numbered_titles(duplicates.normalized_titles(c)), 0.8)
    assert duplicates._links_to_hubs(prefixes, 0.8).distinct().count() <= 300 * duplicates.HUBS * 5
    assert {r.cluster_id for r in duplicates.title_duplicate_clusters(c).collect()} == {"course0 " + " ".join(f"w{n}" for n in range(20))}
