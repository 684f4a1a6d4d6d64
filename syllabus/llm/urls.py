"""URL filter: a list of fixed rules, and association rules mined from labelled URLs.

A URL becomes a set of tokens: the labels of its host, its path folders and the
names of its query fields. FP-growth finds token combinations
that mostly occur in URLs labelled as bad. A rule needs the same number of bad URLs
in a table of any size. Each rule is looked up by its rarest token, and a URL is
blocked if it holds all tokens of a rule.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.session import checkpoint_root

#: (verdict, host, path): a rule holds for its host with all subdomains, and for paths that start like its own.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Bad URLs that prove a rule.
MIN_URLS = 20
MIN_CONFIDENCE = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty if the URL is null or has no ``://``. A to Z in the host are lower-cased."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, group), F.lit("")) for group in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a whole URL. Folders and fields that are numbers name single pages and are left out."""
    host, path = host_and_path(url)
    labels = F.split(host, r"\.")
    folders = F.split(path, "/")
    fields = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1)

    def marked(kind: str, part: Column) -> Column:
        return F.transform(part, lambda token: F.concat(F.lit(kind), token))

    tokens = F.concat(marked("host:", labels), marked("path:", folders), marked("query:", fields))
    named = F.filter(tokens, lambda token: ~token.rlike(r"^(host:|(path|query):\d*)\z"))
    return F.array_distinct(F.coalesce(named, F.array().cast("array<string>")))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations (``tokens``) that lead to bad URLs, with ``confidence`` and ``bad_urls``.

    ``labelled`` has ``url`` and the boolean ``bad``; rows with a null in either are
    left out. ``tokens`` lists sets of tokens, rarest first: a URL fits if it holds one
    token of each set. The tokens of a set occur in the same labelled URLs. ``bad_urls``
    counts the bad URLs that fit. Combinations that only add tokens to one that is a
    rule by itself are left out. Without labelled rows there are no rules.
    """
    checkpoint_root(labelled.sparkSession)
    rows = labelled.where(F.col("url").isNotNull() & F.col("bad").isNotNull())
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "bad", url_tokens(F.col("url")).alias("tokens")).checkpoint()
    held = rows.select("row", "bad", F.explode("tokens").alias("token"))
    # No rule holds a token of fewer bad URLs. Tokens of the same URLs have the same
    # sum and are one item, as n of them would make 2^n combinations.
    same = F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("same")
    counts = held.groupBy("token").agg(F.count("*").alias("urls"), F.count_if("bad").alias("bad_urls"), same).where(F.col("bad_urls") >= min_urls)
    items = counts.groupBy("urls", "bad_urls", "same").agg(F.array_sort(F.collect_list("token")).alias("names")).withColumn("confidence", F.col("bad_urls") / F.col("urls"))
    alone = items.where(F.col("confidence") >= min_confidence).select(F.array("names").alias("tokens"), "confidence", "bad_urls")
    mixed = items.where(F.col("confidence") < min_confidence).select(F.struct("urls", "names").alias("item"), F.explode("names").alias("token"))
    # The item of all bad URLs; it has no names.
    bad = F.struct(F.lit(0).cast("long").alias("urls"), F.array().cast("array<string>").alias("names"))
    baskets = held.join(mixed, "token").groupBy("row", "bad").agg(F.collect_set("item").alias("items"))
    baskets = baskets.select(F.when(F.col("bad"), F.array_append("items", bad)).otherwise(F.col("items")).alias("items")).checkpoint()
    total = baskets.count()
    if not total:
        return alone
    # FP-growth rounds up to whole URLs; half a URL less keeps it from one too many.
    found = FPGrowth(itemsCol="items", minSupport=(min_urls - 0.5) / total, minConfidence=min_confidence).fit(baskets).associationRules
    together = found.where(F.col("consequent")[0]["urls"] == 0).select(
        F.transform(F.array_sort("antecedent"), lambda item: item["names"]).alias("tokens"), "confidence", F.round(F.col("support") * total).cast("long").alias("bad_urls")
    )
    return alone.unionByName(together)


def judge_urls(pages: DataFrame, mined: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``, after its ``page_id``.

    The longest fitting rule decides and is named, as in ``net/``. Where none fits,
    ``rule`` is null and a mined combination blocks; other URLs are allowed, empty
    and null ones too. Other columns are dropped, and repeated rows stay repeated.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url"), host.alias("host"), path.alias("path"))
    listed = mined.select(F.explode(F.element_at("tokens", 1)).alias("token"), F.col("tokens").alias("rule"))
    asked = urls.select("url").distinct().withColumn("tokens", url_tokens(F.col("url"))).withColumn("token", F.explode("tokens"))
    holds_all = F.forall("rule", lambda names: F.arrays_overlap(names, F.col("tokens")))
    blocked = asked.join(listed, "token").where(holds_all).select("url", F.lit("block").alias("mined")).distinct()
    fits = [
        F.when(((F.col("host") == of) | F.col("host").endswith(f".{of}")) & F.col("path").startswith(start), F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, of, start in sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    ]
    return (
        urls.join(blocked, "url", "left")
        .withColumn("fixed", F.coalesce(*fits))
        .select("page_id", "host", "path", F.col("fixed.rule").alias("rule"), F.coalesce("fixed.verdict", "mined", F.lit("allow")).alias("verdict"))
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page.

    The last number in a URL's path is the id of the document on that page. The
    page counts as bad if that document is labelled as toxic or of low quality.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    _, path = host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"(\d{1,18})[^\d/]*/?$", 1).try_cast("long")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.select("url", number.alias("doc_id")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return judge_urls(pages, mine_rules(labelled))
