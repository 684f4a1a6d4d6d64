"""Duplicate and near-duplicate course titles.

Titles are compared in a normalised form: NFKC (so full-width letters become
ASCII), simple lower case, trimmed, inner white space collapsed.

Near duplicates are pairs of distinct normalised titles whose word sets have
a Jaccard similarity of at least a threshold t. They are found exactly, in one
of two ways that depends on how many words the two titles have between them:

* Few words: such titles differ in at most two words, so they become equal once
  these are left out. Each title is looked up by its words without none, one or
  two of them. Only near duplicates meet, however common a word is.
* Many words: prefix filtering (Bayardo et al. 2007; Vernica et al. 2010). Words
  are ordered by ascending global frequency, and two sets with Jaccard >= t must
  share a word among the first |s| - ceil(t * |s|) + 1 words of each. Titles
  are joined on these words only, and each candidate is verified in the same
  join. Each word's titles are spread over a K x K grid of cells (K grows with
  the word's load): a title hashes to one row and one column, is copied along
  them, and every pair meets in exactly one cell.

Clusters are connected components of the near-duplicate graph, found by
alternating large-star and small-star contraction steps over the edge list;
the edges are checkpointed each round so the plan does not grow with the
iterations. They don't need every pair: a family of long titles that are all alike
has a number of pairs that grows with its square. Titles that meet without some words
are linked to one of them. Long titles are first linked to a few titles for each
word, and after that only titles that are still in different clusters are compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import with_normalized_title
from ..operators.ranking import global_row_number
from ..session import checkpoint_root


def normalized_titles(courses: DataFrame) -> DataFrame:
    """(course_id, normalized_title) for titles that are not empty once normalised."""
    titled = courses.where(F.col("courses_title").isNotNull()).select("course_id", "courses_title")
    return (
        with_normalized_title(titled, "courses_title", "normalized_title")
        .select("course_id", "normalized_title")
        .where(F.col("normalized_title") != "")
    )


def duplicate_titles(courses: DataFrame) -> DataFrame:
    """Normalised titles shared by two or more courses."""
    return (
        normalized_titles(courses)
        .groupBy("normalized_title")
        .agg(F.count(F.lit(1)).alias("course_count"), F.min("course_id").alias("first_course_id"))
        .where(F.col("course_count") >= 2)
    )


def _numbered_titles(titles: DataFrame) -> DataFrame:
    """``titles`` with an ``id`` in the order of their normalised titles, their distinct ``words`` and how many (``size``)."""
    words = F.array_distinct(F.split("normalized_title", " ", -1))
    numbered = global_row_number(titles, ["normalized_title"], "id").withColumn("words", words)
    return numbered.withColumn("size", F.size("words")).checkpoint(eager=True)


# Rounding in size * threshold must never drop a pair.
SLACK = 1e-9
# Titles are looked up without up to this many of their words.
MOST_LEFT_OUT = 2
# Two titles with more words than this between them are always found by prefixes.
MOST_WORDS = 14


def _few_words(threshold: float) -> int:
    """The most words between two titles for which near duplicates differ in ``MOST_LEFT_OUT`` words at most."""
    words = 0
    while words < MOST_WORDS and (words + 1) * (1 - threshold) + SLACK < MOST_LEFT_OUT + 1:
        words += 1
    return words


def _partial_sets(titles: DataFrame, threshold: float) -> DataFrame:
    """Each short title without none, one or two words, as far as a near duplicate may lack them.

    ``kept`` words are left, known by the 128-bit hash ``part``; ``cut`` ones are left out, with the hash ``without``.
    """

    def both(x, y):
        return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"), (x["cut"] + y["cut"]).alias("cut"))

    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("cut"))
    hashed = F.transform("words", lambda w: F.struct(F.xxhash64(w).alias("a"), F.xxhash64(F.lit(1), w).alias("b"), F.lit(1).alias("cut")))
    short = titles.where(F.col("size") <= _few_words(threshold)).select("id", "size", hashed.alias("one"))
    two = F.flatten(F.transform("one", lambda x, i: F.transform(F.slice("one", i + 2, F.col("size")), lambda y: both(x, y))))
    may_lack = F.col("size") * (1 - threshold) + SLACK
    without = F.when(may_lack >= 2, F.concat(F.array(none), "one", two)).when(may_lack >= 1, F.concat(F.array(none), "one")).otherwise(F.array(none))
    parts = short.withColumn("whole", F.aggregate("one", none, both)).select("id", "size", "whole", F.explode(without).alias("without"))
    left = both(F.col("whole"), F.col("without"))
    return parts.select("id", F.struct(left["a"].alias("a"), left["b"].alias("b")).alias("part"), "without", F.col("without.cut").alias("cut"), (F.col("size") - F.col("without.cut")).alias("kept"))


def _pairs_of_few_words(titles: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b, jaccard) of near duplicates with few words between them, each pair once."""
    parts = _partial_sets(titles, threshold)
    a, b = parts.alias("a"), parts.alias("b")
    between = F.col("a.kept") + F.col("a.cut") + F.col("b.cut")
    jaccard = F.col("a.kept").cast("double") / between
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.kept") == F.col("b.kept"))
    near = (F.col("a.kept") >= between * threshold - SLACK) & (between <= _few_words(threshold))
    # All words of one title are in the other, or each has one word of its own.
    within = a.where("cut = 0").join(b, same & near & ((F.col("b.cut") > 0) | (F.col("a.id") < F.col("b.id"))))
    beside = a.where("cut = 1").join(b.where("cut = 1"), same & near & (F.col("a.id") < F.col("b.id")) & (F.col("a.without") != F.col("b.without")))
    return _id_pairs(within, jaccard).unionByName(_id_pairs(beside, jaccard))


def _id_pairs(pairs: DataFrame, jaccard) -> DataFrame:
    return pairs.select(F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"), jaccard.alias("jaccard"))


# Titles of one prefix word per grid cell side: a cell checks at most this
# many squared candidate pairs.
CELL_TITLES = 4096


def _prefix_rows(titles: DataFrame, threshold: float, *others: str) -> DataFrame:
    """One row for each prefix ``word`` of each title that may share more than a few words with another.

    ``words`` are numbers in ascending order of the words' frequency, a total order
    shared by all titles; ``word`` is at the 0-based position ``pos``.
    """
    long = titles.where(F.col("size") >= (_few_words(threshold) + 1) * threshold - SLACK)
    exploded = long.select("id", F.explode("words").alias("text"))
    freq = exploded.groupBy("text").agg(F.count(F.lit(1)).alias("freq"))
    ranks = global_row_number(freq, ["freq", "text"], "word").select("text", "word")
    ranked = exploded.join(ranks, "text").groupBy("id").agg(F.array_sort(F.collect_list("word")).alias("words"))
    # A slightly longer prefix is always safe.
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(threshold) - SLACK).cast("int") + 1
    prefixes = long.select("id", "size", *others).join(ranked, "id").withColumn("prefix", F.slice("words", 1, prefix_len))
    return prefixes.select("*", F.posexplode("prefix").alias("pos", "word"))


def near_duplicate_titles(courses: DataFrame, threshold: float = 0.8, cell_titles: int = CELL_TITLES) -> DataFrame:
    """Pairs (title_a < title_b) of normalised titles with word-set Jaccard >= threshold."""
    titles = _numbered_titles(normalized_titles(courses).select("normalized_title").distinct())
    names = titles.select("id", "normalized_title")
    few = (
        _pairs_of_few_words(titles, threshold)
        .join(names.select(F.col("id").alias("id_a"), F.col("normalized_title").alias("title_a")), "id_a")
        .join(names.select(F.col("id").alias("id_b"), F.col("normalized_title").alias("title_b")), "id_b")
        .select("title_a", "title_b", "jaccard")
    )
    return few.unionByName(_pairs_of_many_words(titles, threshold, cell_titles))


def _pairs_of_many_words(titles: DataFrame, threshold: float, cell_titles: int) -> DataFrame:
    """(title_a, title_b, jaccard) of near duplicates with more than a few words between them."""
    slack = SLACK
    prefixes = _prefix_rows(titles.withColumnRenamed("normalized_title", "title"), threshold, "title")
    # Grid side per word from its load (a partial count before the shuffle);
    # the cell of a title is a hash of the title, so reruns agree. Both sides
    # of the self-join read the placed rows, which are stored once.
    load = prefixes.groupBy("word").agg(F.ceil(F.count(F.lit(1)) / F.lit(cell_titles)).cast("int").alias("_k"))
    placed = (
        prefixes.join(load, "word")
        .withColumn("_h", F.pmod(F.xxhash64("title"), F.col("_k")).cast("int"))
        .checkpoint(eager=True)
    )
    every_cell = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
    a = placed.select("*", F.col("_h").alias("_row"), every_cell.alias("_col")).alias("a")
    b = placed.select("*", every_cell.alias("_row"), F.col("_h").alias("_col")).alias("b")
    # The shared word w sits at 0-based positions a.pos and b.pos. Keeping a
    # candidate only when w is the first word the two prefixes share makes
    # every pair appear once; then every other shared word comes after w in
    # both titles, which bounds the overlap (positional filter) and lets the
    # exact overlap be counted on the words after w alone.
    after_a = F.slice("a.words", F.col("a.pos") + 2, F.col("a.size"))
    after_b = F.slice("b.words", F.col("b.pos") + 2, F.col("b.size"))
    overlap = F.size(F.array_intersect(after_a, after_b)) + 1
    jaccard = overlap.cast("double") / (F.col("a.size") + F.col("b.size") - overlap)
    max_overlap = F.least(F.col("a.size") - F.col("a.pos"), F.col("b.size") - F.col("b.pos"))
    first_shared = (
        (F.col("a.pos") == 0)
        | (F.col("b.pos") == 0)
        | ~F.arrays_overlap(F.slice("a.prefix", 1, F.col("a.pos")), F.slice("b.prefix", 1, F.col("b.pos")))
    )
    # Conditions are ordered cheapest first; each is evaluated only when the
    # ones before it hold.
    pairs = a.join(
        b,
        (F.col("a.word") == F.col("b.word"))
        & (F.col("a._row") == F.col("b._row"))
        & (F.col("a._col") == F.col("b._col"))
        & (F.col("a.title") < F.col("b.title"))
        & (F.col("b.size") >= F.col("a.size") * threshold - slack)
        & (F.col("a.size") >= F.col("b.size") * threshold - slack)
        & (max_overlap >= (F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - slack)
        & first_shared
        & (jaccard >= threshold)
        & (F.col("a.size") + F.col("b.size") - overlap > _few_words(threshold)),
    )
    return pairs.select(
        F.col("a.title").alias("title_a"),
        F.col("b.title").alias("title_b"),
        jaccard.alias("jaccard"),
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    """(u, v) for every edge {a, b}, once in each direction."""
    return (
        edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    und = _both_directions(edges)
    smallest = und.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        und.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    lower = _both_directions(edges).where(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    linked = (
        lower.join(smallest, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    )
    own = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge (a, b) joins a leaf a to its one centre b."""
    leaves = edges.groupBy("a").agg(F.count(F.lit(1)).alias("centres"))
    several_centres = leaves.where(F.col("centres") > 1).select("a")
    centre_is_leaf = edges.select(F.col("b").alias("a")).join(leaves.select("a"), "a", "left_semi")
    return several_centres.unionByName(centre_is_leaf).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, label) where label is the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which contract every component into a star around its smallest node in
    O(log^2 n) rounds; the edge list shrinks as the components contract, and
    every step is a grouped minimum plus a join, so a node with very many
    neighbours is aggregated map-side and never gathered into one task. The
    edges are checkpointed after each round, which cuts the lineage and makes
    a lost executor cost at most one round. A star forest is a fixed point of
    both steps, so the loop ends exactly when the components are found.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    centres = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("label"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(centres)


# Titles that all others with the same prefix word are first compared to.
HUBS = 8


def _links_of_few_words(titles: DataFrame, threshold: float) -> DataFrame:
    """(a, b) links that join all near duplicates with few words between them, though not each pair directly.

    Of the titles that are equal without some words, the one that loses the fewest is a near
    duplicate of each title that is one of any of them.
    """
    parts = _partial_sets(titles, threshold).select("id", "part", "kept", "cut").checkpoint(eager=True)
    hubs = parts.groupBy("part", "kept").agg(F.min(F.struct("cut", "id")).alias("hub"), F.count(F.lit(1)).alias("titles")).where("titles > 1")
    near = F.col("kept") >= (F.col("kept") + F.col("cut") + F.col("hub.cut")) * threshold - SLACK
    return parts.join(hubs, ["part", "kept"]).where(near & (F.col("id") != F.col("hub.id"))).select(F.col("id").alias("a"), F.col("hub.id").alias("b"))


def _are_near(threshold: float):
    """Whether the titles ``a`` and ``b``, which share a prefix word, are near duplicates."""
    sizes = F.col("a.size") + F.col("b.size")
    shared = F.size(F.array_intersect("a.words", "b.words"))
    return (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * threshold - SLACK) & (shared >= (sizes - shared) * threshold - SLACK)


def _links_to_hubs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """(a, b) links of titles to near duplicates among a few titles of each prefix word."""
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.xxhash64("id"), "id"))
    hubs = prefixes.withColumn("place", place).where(F.col("place") <= HUBS)
    near = (F.col("a.word") == F.col("b.word")) & (F.col("a.id") != F.col("b.id")) & _are_near(threshold)
    return prefixes.alias("a").join(hubs.alias("b"), near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _links_between(prefixes: DataFrame, labels: DataFrame, threshold: float, cell_titles: int) -> DataFrame:
    """(a, b) links between the labels of clusters that hold near duplicates of each other.

    Of two titles in different clusters at least one is outside the cluster that has most
    titles of their common word, so only those are compared to the others.
    """
    rows = prefixes.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    rows = rows.select("id", "size", "words", "word", "label").checkpoint(eager=True)
    sizes = rows.groupBy("word", "label").agg(F.count(F.lit(1)).alias("titles"))
    main = sizes.groupBy("word").agg(F.max_by("label", F.struct("titles", "label")).alias("main"), F.ceil(F.sum("titles") / cell_titles).cast("int").alias("cells"), F.count(F.lit(1)).alias("labels"))
    rows = rows.join(main.where("labels > 1"), "word")
    outside = rows.where("label != main").withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    others = rows.withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")).cast("int"))
    same_cell = (F.col("a.word") == F.col("b.word")) & (F.col("a.cell") == F.col("b.cell"))
    found = outside.alias("a").join(others.alias("b"), same_cell & (F.col("a.label") != F.col("b.label")) & _are_near(threshold))
    return found.select(F.col("a.label").alias("a"), F.col("b.label").alias("b")).distinct()


def title_duplicate_clusters(courses: DataFrame, threshold: float = 0.8, cell_titles: int = CELL_TITLES) -> DataFrame:
    """Each normalised title with its near-duplicate cluster and course count."""
    counts = normalized_titles(courses).groupBy("normalized_title").agg(F.count(F.lit(1)).alias("course_count"))
    # Ids follow the order of titles, so a cluster's smallest id is that of its smallest title.
    titles = _numbered_titles(counts)
    prefixes = _prefix_rows(titles, threshold).checkpoint(eager=True)
    links = _links_of_few_words(titles, threshold).unionByName(_links_to_hubs(prefixes, threshold))
    labels = connected_components(links, "a", "b").checkpoint(eager=True)
    merged = connected_components(_links_between(prefixes, labels, threshold, cell_titles), "a", "b")
    merged = merged.select(F.col("node").alias("first"), F.col("label").alias("merged"))
    labelled = titles.select("id", "normalized_title", "course_count").join(labels.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.withColumn("first", F.coalesce("label", "id")).join(merged, "first", "left").withColumn("cluster", F.coalesce("merged", "first"))
    names = titles.select(F.col("id").alias("cluster"), F.col("normalized_title").alias("cluster_id"))
    return labelled.join(names, "cluster").select("normalized_title", "cluster_id", "course_count")
