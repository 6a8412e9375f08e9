"""Merkle manifest of a dataset: one digest that vouches for every row, and a proof per row.

Rows are the leaves of one tree per partition of the dataset; the partitions' roots are the
leaves of a last tree. Each level is pivoted: conditional aggregates spread the children of
a node over ``fanout`` slot columns. All slots joined give the node's digest. All but a
child's own slot give its siblings, which is what its proof needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newswire.llm.storage import stored

_NO_STEPS = "cast(array() as array<struct<left string, right string>>)"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of some columns: each as ``-`` if null, else its byte count, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, from 0 in each tree by ``order``, and ``n``, the tree's number of nodes.

    Ranges of the sorted nodes are numbered side by side and then shifted by the sizes of the
    ranges before them, so a large tree is never sorted in one task.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    # The upper bits of this id are the range, the lower ones count the rows in it.
    ranges = ranges.withColumn("range", F.shiftright("at", 33))
    sizes = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    sizes = sizes.select(
        "tree", "range", F.sum("size").over(tree).alias("n"),
        (F.sum("size").over(tree.orderBy("range")) - F.col("size") - F.col("first")).alias("shift"),
    )
    return ranges.join(sizes, ["tree", "range"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "n", "digest", "row"
    )


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Per level above the leaves ``(tree, place, n, digest, slots)``; trees of one node end below it."""
    levels, nodes = [], leaves
    widest = leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        slot = F.col("place") % fanout
        child = F.struct("digest", "row") if "row" in nodes.columns else F.struct("digest")
        spread = nodes.where("n > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("place")).agg(
            F.ceil(F.max("n") / fanout).alias("n"),
            *(F.first(F.when(slot == s, child), ignorenulls=True).alias(f"slot{s}") for s in range(fanout)),
        )
        joined = F.concat(*(F.coalesce(F.col(f"slot{s}.digest"), F.lit("")) for s in range(fanout)))
        levels.append(stored(spread.withColumn("digest", F.sha2(joined, 256)), "tree-level"))
        nodes = levels[-1].select("tree", "place", "n", "digest")
        widest = -(-widest // fanout)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)``: each tree's root."""
    return reduce(DataFrame.union, (nodes.where("n = 1").select("tree", "digest") for nodes in [leaves, *levels]))


def _proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``(row, digest, roots, proof)`` per leaf; ``above`` has ``(tree, roots, proof)`` for each tree's root."""

    def step(s: int) -> Column:
        others = [F.coalesce(F.col(f"slot{o}.digest"), F.lit("")) for o in range(fanout)]
        side = F.struct(F.concat(F.lit(""), *others[:s]).alias("left"), F.concat(F.lit(""), *others[s + 1 :]).alias("right"))
        return F.struct((F.col("place") * fanout + s).alias("place"), F.col(f"slot{s}").alias("node"), side.alias("step"))

    def roots_of(nodes: DataFrame) -> DataFrame:
        return nodes.where("n = 1").join(above, "tree")

    known = None
    for level in reversed(levels):
        known_roots = roots_of(level.select("tree", "place", "n")).select("tree", "place", "roots", "proof")
        parents = known_roots if known is None else known_roots.union(known.select("tree", "place", "roots", "proof"))
        known = (
            level.join(parents, ["tree", "place"])
            .select("tree", "roots", "proof", F.explode(F.array(*map(step, range(fanout)))).alias("child"))
            .where("child.node is not null")
            .select("tree", "child.place", "roots", F.concat(F.array("child.step"), "proof").alias("proof"), "child.node")
        )
    alone = roots_of(leaves).select("row", "digest", "roots", "proof")
    return alone if known is None else alone.union(known.select("node.row", "node.digest", "roots", "proof"))


def merkle_manifest(
    rows: DataFrame, tree_col: str = "lang", order_col: str = "doc_id", leaf_col: str = "leaf", fanout: int = 8,
) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``; ``leaf_col`` is each row's digest.

    The rows of one ``tree_col`` value, by ``order_col``, are the leaves of a tree; every ``fanout``
    neighbours have the digest of their joined digests as parent. The trees' roots, by the bytes
    of ``tree_col``, are the leaves of the last tree. ``proof`` lists per level the digests left
    and right of the row's own; ``fold_proof`` follows it to the root.

    Null is a ``tree_col`` value of its own and comes first, as do rows with a null ``order_col``.
    Rows that tie are ordered by their digest; repeated rows are leaves of their own. A tree of one
    row is that row's digest. An empty table gives an empty manifest. Columns named like
    the three added ones are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    # The mark in front keeps a null apart from an empty value and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(leaf_col).alias("digest"), F.col(order_col).alias("key"), F.struct("*").alias("row")
    )
    leaves = _numbered(stored(leaves, "leaves"), "key", "digest")
    levels = _levels(leaves, fanout)
    tops = _tops(leaves, levels).select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    tops = _numbered(stored(tops, "subroots"), "row")
    top_levels = _levels(tops, fanout)
    root = _tops(tops, top_levels).select("tree", F.array("digest").alias("roots"), F.expr(_NO_STEPS).alias("proof"))
    above = _proofs(tops, top_levels, root, fanout).select(
        "row.tree", F.concat(F.array("digest"), "roots").alias("roots"), "proof"
    )
    return _proofs(leaves, levels, stored(above, "subroot-proofs"), fanout).select(
        "row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof"
    )
