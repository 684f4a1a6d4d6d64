"""Page texts, URL verdicts and vector searches, on small rows made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from syllabus.llm.neighbours import approximate_neighbours
from syllabus.llm.pages import extract_pages, main_text
from syllabus.llm.topk import top_products
from syllabus.llm.urls import judge_urls, mine_rules
from syllabus.llm.vectors import sample_vectors

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="sidebar-left">
<header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="cookie notice">Accept?</div>
<article><h1>Title &amp; more</h1><p><b>First,   long paragraph with a&nbsp;few words.<br><p>Second one &lt;here&gt;.</p>
<ul><li>Point<li>Other</ul><div id="comments"><p>Nice!</p></div></article>
<form><p>Sign up</p></form><aside>Side</aside><footer>&copy; Site</footer>"""


def test_main_text_leaves_out_all_other_parts():
    assert main_text(PAGE).split("\n") == ["Title & more", "First, long paragraph with a few words.", "Second one <here>.", "Point", "Other"]
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("just text") == "just text"
    assert len(main_text("<p>" + "long text, " * 100_000)) == 1_099_999


def test_names_of_a_layout_do_not_hide_the_text():
    text = "A long text, with a few marks. " * 9
    wrappers = ['div class="content has-sidebar"', 'main class="no-sidebar"', 'article class="post category-social tag-search"', 'article class="header"', 'div class="right-sidebar"', 'div id="search"']
    for wrapper in wrappers:
        page = f'<body><div class="site-footer menu">Menu, more.</div><{wrapper}><p>{text}</p><div class="share">Share it, now.</div></{wrapper.split()[0]}></body>'
        assert main_text(page) == text.strip()
    assert main_text(f'<div class="widget"><main><p>Short.</p></main></div><div id="comments"><p>{text}</p></div>') == "Short."
    assert main_text(f'<div class="ad">{text}</div><article><p>Short.</p></article>') == "Short."


def test_short_blocks_stay_with_the_paragraphs_around_them():
    text = ("Some words, then more, and more; so it goes on. " + "word " * 50).strip()
    table = "<table><tr><th>Name<th>Size<tr><td>One<td>1</table>"
    listed = "<div><h2>Points</h2><ul><li>First<li>Second</ul></div>"
    wanted = [text, "Name", "Size", "One", "1", "Points", "First", "Second", text]
    article = f"<p>{text}</p>{table}{listed}<p>{text}</p>"
    for page in (f"<body><div>{article}</div></body>", article, f"<body><section><div><p>{text}</p></div>{table}{listed}<div><p>{text}</p></div></section></body>"):
        assert main_text(page).split("\n") == wanted
    assert main_text(f"<body><div><ul><li>Home<li>About</ul></div><div>{article}</div></body>").split("\n") == wanted


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", PAGE, 0), (1, "u", PAGE, 0), (2, None, None, 0)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert sorted((row.page_id, row.n_chars) for row in found.collect()) == [(1, len(main_text(PAGE)))] * 2 + [(2, 0)]


def test_mined_rules_and_fixed_rules(spark):
    # Addresses and labels made up for this test.
    seen = [(f"http://a{i % 5}.site.{'bad' if i % 3 == 0 else 'good'}/{'win' if i % 2 else 'news'}/{i}", i % 3 == 0 and i % 2 == 1) for i in range(600)]
    mined = mine_rules(spark.createDataFrame([*seen, (None, True), ("x", None)], "url string, bad boolean"))
    asked = {
        "http://new.site.bad/win/1": ("new.site.bad", "/win/1", None, "block"),
        "http://new.site.bad/news/1": ("new.site.bad", "/news/1", None, "allow"),
        "https://WWW.Example.com/en/1?q=/x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
        "http://a.net/fr/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(asked)], "page_id long, url string")
    found = {row.page_id: tuple(row)[1:] for row in judge_urls(pages, mined).collect()}
    assert [found[i] for i in range(len(asked))] == list(asked.values())
    none = mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    assert none.isEmpty() and judge_urls(pages, none).count() == len(asked)


def verdicts(spark, labelled, asked):
    mined = mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"))
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    return [row.verdict for row in judge_urls(pages, mined).orderBy("page_id").collect()]


def test_twenty_bad_urls_prove_a_rule_in_a_table_of_any_size(spark):
    # Addresses and labels made up for this test.
    good = [(f"http://fine.org/news/{i}", False) for i in range(12_000)]
    few = [(f"http://worst.org/{i}", True) for i in range(20)] + [(f"http://unproved.org/{i}", True) for i in range(19)]
    # Fields that always occur together, on a site that is bad in one folder only.
    fields = "&".join(f"{a}{b}=1" for a in "abcdef" for b in "uvwxyz")
    mixed = [(f"http://shop.org/{'win' if i % 2 else 'buy'}/?{fields}", i % 2 == 1) for i in range(60)] + [("http://fine.org/win/", False)] * 40
    asked = ["http://worst.org/new", "http://unproved.org/new", "http://fine.org/new", f"http://shop.org/win/?{fields}", "http://shop.org/buy/", "http://fine.org/win/"]
    assert verdicts(spark, good + few + mixed, asked) == ["block", "allow", "allow", "block", "allow", "allow"]


def test_every_part_of_a_url_can_prove_it_bad(spark):
    # Addresses and labels made up for this test.
    parts = ["http://casino24.a.b.example.org/{}", "http://10.9.8.7/{}", "http://fine.org/a/b/c/win/{}", "http://fine.org/a/b/c/top10/{}", "http://fine.org/{}?a=1&b=1&c=1&d=1&spin2=1"]
    good = ["http://new.a.b.example.org/{}", "http://10.9.8.6/{}", "http://10.9.5.7/{}", "http://fine.org/a/b/c/{}", "http://fine.org/{}?a=1&b=1&c=1&d=1"]
    labelled = [(url.format(i), url in parts) for url in parts + good for i in range(25)]
    assert verdicts(spark, labelled, [url.format("new") for url in parts + good]) == ["block"] * 5 + ["allow"] * 5


def vectors(spark, rows: int):
    """Clustered vectors with copies, and rows that can't be compared."""
    rng = np.random.default_rng(2)
    made = rng.normal(0, 1, (8, 16))[rng.integers(0, 8, rows)] + rng.normal(0, 0.3, (rows, 16))
    made[50:80] = made[50]
    good = {i: vector for i, vector in enumerate(made.astype(np.float32).astype(float))}
    odd = [(9000, None), (9100, [None] * 16), (9200, [float("nan")] * 16), (9300, [float("inf")] * 16), (9400, []), (9500, [1.0]), (None, [1.0] * 16)]
    return good, spark.createDataFrame([*((i, v.tolist()) for i, v in good.items()), (0, good[0].tolist()), *odd], "vec_id long, embedding array<float>")


def test_copies_take_no_place_in_the_sample(spark):
    copies = spark.range(3000).select(F.array((F.col("id") % 30).cast("double")).alias("vector"))
    assert len({*sample_vectors(copies, 20)[:, 0]}) == 20
    assert len(sample_vectors(copies, 50)) == 30 and len(sample_vectors(copies.limit(0), 5)) == 0


def test_top_products_equal_brute_force(spark):
    good, table = vectors(spark, 1500)
    whole = np.floor(256 * np.stack([*good.values()]))
    found = {(row.query_id, row.rank): (row.vec_id, row.score) for row in top_products(table, F.col("vec_id") % 50 == 0).collect()}
    wanted = {}
    for query in range(0, 1500, 50):
        score = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:5]
        wanted |= {(query, rank): (i, int(score[i])) for rank, i in enumerate(order, 1)}
    assert found == wanted
    assert top_products(table.where("vec_id in (0, 1)"), F.col("vec_id") == 0).count() == 1
    assert top_products(table.where("vec_id < 0"), F.col("vec_id") == 0).isEmpty()


def test_repeated_rows_count_once_in_top_products(spark):
    _, table = vectors(spark, 600)
    eight_times = table.join(spark.range(8).select(F.col("id").alias("copy")))
    found, wanted = (sorted(map(tuple, top_products(rows, F.col("vec_id") % 10 == 0).collect())) for rows in (eight_times, table))
    assert len(wanted) == 300 and found == wanted


def test_neighbours_are_mostly_found(spark):
    good, table = vectors(spark, 1500)
    made = np.stack([*good.values()])
    found = approximate_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        away = np.sqrt(((made - made[query]) ** 2).sum(axis=1))
        assert np.allclose(rows.sort_values("rank")["score"], np.sort(away[rows["vec_id"]]), rtol=0, atol=1e-12)
        nearest = [i for i in np.lexsort((np.arange(1500), away)) if i != query][:10]
        hits += len(set(nearest) & set(rows["vec_id"]))
    assert len(found) == 750 and hits >= 0.9 * 750
    assert approximate_neighbours(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).count() == 2
    assert approximate_neighbours(table.where("vec_id < 0"), F.col("vec_id") == 0).isEmpty()
