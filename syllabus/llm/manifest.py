"""Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows are leaves, ordered within their group; every ``ARITY`` consecutive nodes are
hashed together until one is left, and the groups' roots are joined in the same way.

A leaf's rank is written as digits. Blocks of ``ARITY ** BLOCK_DIGITS`` leaves lie
together, and grouping their digit columns away one by one nests the nodes below
each other, so that a block ends as one row that holds its whole subtree. Its
leaves' proofs are then read off on the way down, without joins. The roots of the
blocks are the leaves of the next tree; a block takes the rest of the path from its
own proof there, one row for one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syllabus.session import checkpoint_root

ARITY = 2
BLOCK_DIGITS = 10
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits of a row's number within its partition in ``monotonically_increasing_id``.
_LOCAL_BITS = 33

_PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in front, so that no two rows are written alike."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def merkle_manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Place the digests in column ``leaf`` in one tree and return each row's proof.

    Leaves ascend by ``order`` within ``group`` (rows that tie by their digest), the
    groups by their value, null first. Returns the columns of ``leaves`` with
    ``subroot`` (root of the group), ``root`` and ``proof``: for each level from the leaf
    up, the digests ``before`` and ``after`` the node that are hashed with it. Repeated
    rows are leaves of their own. An empty table gives an empty result.
    """
    checkpoint_root(leaves.sparkSession)

    def group_proofs(roots: DataFrame) -> DataFrame:
        """Paths from the groups' roots to the root of all."""
        nodes = roots.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("order"), "node", F.struct("tree").alias("row"))
        return _proofs(_ranked(nodes), None).select(F.col("row.tree").alias("tree"), "root", "path")

    nodes = leaves.select(F.struct(group).alias("tree"), F.struct(order, leaf).alias("order"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    proofs = _proofs(_ranked(nodes.checkpoint()), group_proofs)
    return proofs.select("row.*", "subroot", "root", F.col("path").alias("proof"))


def _ranked(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``place``, the rank from 0 within their tree, and ``of``, the tree's number of nodes.

    All trees are sorted together, so that a large one is spread over many tasks; the
    nodes before a partition's own come from one row for each partition and tree.
    """
    position = F.monotonically_increasing_id()
    rows = nodes.orderBy("tree", "order").select("*", F.shiftright(position, _LOCAL_BITS).alias("part"), position.alias("at")).drop("order").checkpoint()
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("held"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("of"))
    return rows.join(parts, ["tree", "part"]).select("tree", "of", (F.col("at") + F.col("shift")).alias("place"), "node", "row")


def _proofs(nodes: DataFrame, above: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """``row``, ``tree``, ``subroot``, ``root`` and ``path`` of every node.

    ``above`` gives the path from the trees' roots on; without it they are the end.
    """
    blocks = _blocks(nodes).checkpoint()
    size = ARITY**BLOCK_DIGITS
    if blocks.where(F.col("of") > size).isEmpty():
        tops = blocks.select("tree", F.lit(0).cast("long").alias("block"), F.col("node").alias("subroot"))
        ends = above(blocks.select("tree", "node")) if above else blocks.select("tree", F.col("node").alias("root"), F.array().cast(_PATH).alias("path"))
        rest = tops.join(ends, "tree")
    else:
        upper = blocks.select("tree", F.ceil(F.col("of") / size).alias("of"), F.col("block").alias("place"), "node", F.struct("block").alias("row"))
        rest = _proofs(upper, above).select("tree", "row.block", "subroot", "root", "path")
    found = blocks.join(rest, ["tree", "block"])
    leaves = F.explode(_leaves(F.col("below"), F.col("path"), F.col("of"), BLOCK_DIGITS - 1))
    return found.select("tree", "subroot", "root", leaves.alias("leaf")).select("tree", "subroot", "root", "leaf.row", "leaf.path")


def _is_level(of: Column, digit: int) -> Column:
    """Whether a tree still has several nodes when this digit is grouped away."""
    return of > ARITY**digit


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes: its root ``node``, and ``below`` with all nodes under it."""
    digits = [F.pmod(F.floor(F.col("place") / ARITY**i), F.lit(ARITY)).alias(f"digit_{i}") for i in range(BLOCK_DIGITS)]
    block = F.floor(F.col("place") / ARITY**BLOCK_DIGITS).alias("block")
    # All later groupings keep these keys, so the rows move once only.
    held = nodes.select("tree", block, "of", *digits, "node", F.col("row").alias("below")).repartition("tree", "block")
    for i in range(BLOCK_DIGITS):
        keys = ["tree", "block", "of", *[f"digit_{later}" for later in range(i + 1, BLOCK_DIGITS)]]
        run = F.sort_array(F.collect_list(F.struct(f"digit_{i}", "node", "below")))
        held = held.groupBy(*keys).agg(run.alias("below"))
        joined = digest(F.array_join(F.col("below.node"), ""))
        held = held.select(*keys, F.when(_is_level(F.col("of"), i), joined).otherwise(F.col("below")[0]["node"]).alias("node"), "below")
    return held


def _leaves(run: Column, path: Column, of: Column, digit: int) -> Column:
    """All leaves under a run of nodes with their paths; ``path`` leads on from the run's parent."""

    def under(node: Column, at: Column) -> Column:
        others = [F.array_join(part, "") for part in (F.slice(run["node"], F.lit(1), at), F.slice(run["node"], at + 2, F.lit(ARITY)))]
        step = F.array(F.struct(others[0].alias("before"), others[1].alias("after")))
        longer = F.when(_is_level(of, digit), F.concat(step, path)).otherwise(path)
        if digit == 0:
            return F.array(F.struct(node["below"].alias("row"), longer.alias("path")))
        return F.flatten(F.transform(F.array(longer), lambda own: _leaves(node["below"], own, of, digit - 1)))

    return F.flatten(F.transform(run, under))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, tried on the document with ``n_chars`` changed in about one of seven."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    own = [F.col(name) for name in COLUMNS]
    changed = [column + 1 if name == "n_chars" else column for name, column in zip(COLUMNS, own)]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf_digest(*changed))
    leaves = docs.select("doc_id", "lang", leaf_digest(*own).alias("leaf"), tampered.alias("tampered"))
    proofs = merkle_manifest(leaves, "lang", "doc_id").withColumn("folded_root", folded_root(F.coalesce("tampered", "leaf"), F.col("proof")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
