"""A Merkle manifest of a dataset: what every row needs to prove that it is unchanged.

Each group of rows has a tree of digests, and the groups' roots have one more.
The leaves of a tree are numbered in order, and every node is labelled with the
interval of leaves that it covers. So a node's parent is the one node of the next
level whose interval contains its own, found by a join on the interval's bucket,
and its siblings cover what is left of the parent's interval without its own. No
task ever holds more than ``FANOUT`` nodes of a level together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.session import materialize

#: Nodes that share a parent.
FANOUT = 16


def record_digest(*values: Column) -> Column:
    """The SHA-256 digest, lower-case hex, of a row's values.

    Each value goes in with its length in UTF-8 bytes, and null as a dash, so
    that different rows never give the same input.
    """
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf's to the root's children, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def numbered_leaves(rows: DataFrame) -> DataFrame:
    """``rows`` with their number ``low`` in their ``tree``, by ``place`` and ``digest``, and the tree's ``leaves``.

    Rows are sorted by ranges; numbers follow from how many rows of a tree the
    earlier ranges hold, so a tree may be of any size.
    """
    order = ["tree", "place", "digest"]
    ranges = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("range", F.spark_partition_id())
        .withColumn("at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        name="leaves",
    )
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    starts = starts.select(
        "tree",
        "range",
        (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("start"),
        F.sum("held").over(of_tree).alias("leaves"),
    )
    starts = materialize(starts, name="range-starts")
    return ranges.join(starts, ["tree", "range"]).withColumn("low", F.col("start") + F.col("at")).drop("range", "at", "start")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, leaves first; a parent also has its ``children``."""
    nodes = leaves.select("tree", "leaves", "low", (F.col("low") + 1).alias("high"), "digest")
    levels, width = [nodes], 1
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    while width < most:
        # A tree whose only node of a level covers all its leaves has its root there.
        nodes = (
            nodes.where(F.col("leaves") > width)
            .groupBy("tree", "leaves", F.floor(F.col("low") / (width * FANOUT)).alias("bucket"))
            .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
            .select(
                "tree",
                "leaves",
                F.col("children")[0]["low"].alias("low"),
                F.element_at("children", -1)["high"].alias("high"),
                F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
                "children",
            )
        )
        nodes = materialize(nodes, name="nodes")
        levels.append(nodes)
        width *= FANOUT
    return levels


def _with_proofs(rows: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``rows``, leaves of the trees, with ``root`` and ``proof``; ``roots`` has both for each tree's root."""
    ended = F.array().cast("array<struct<left:string,right:string>>")
    above = None
    for level in reversed(range(len(levels))):
        nodes = rows.withColumn("high", F.col("low") + 1) if level == 0 else levels[level]
        # The root of a tree covers all its leaves and has no parent.
        proven = nodes.where((F.col("low") == 0) & (F.col("high") == F.col("leaves"))).withColumn("proof", ended)
        if above is not None:
            bucket = F.floor(F.col("low") / FANOUT ** (level + 1))
            parents = above.select(
                F.col("tree").alias("of_tree"),
                bucket.alias("of_bucket"),
                F.col("low").alias("from_leaf"),
                F.col("high").alias("to_leaf"),
                F.col("children").alias("family"),
                F.col("proof").alias("rest"),
            )
            contained = (
                (F.col("tree") == F.col("of_tree"))
                & (bucket == F.col("of_bucket"))
                & (F.col("low") >= F.col("from_leaf"))
                & (F.col("high") <= F.col("to_leaf"))
            )
            left = F.filter("family", lambda node: node["high"] <= F.col("low"))
            right = F.filter("family", lambda node: node["low"] >= F.col("high"))
            siblings = F.struct(
                F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right")
            )
            below = nodes.join(parents, contained).withColumn("proof", F.concat(F.array(siblings), "rest"))
            proven = proven.unionByName(below.drop("of_tree", "of_bucket", "from_leaf", "to_leaf", "family", "rest"))
        above = proven
    roots = roots.select(F.col("tree").alias("of_tree"), "subroot", "root", F.col("proof").alias("rest"))
    return (
        above.join(roots, F.col("tree") == F.col("of_tree"))
        .withColumn("proof", F.concat("proof", "rest"))
        .drop("of_tree", "rest", "high")
    )


def _roots(levels: list[DataFrame]) -> DataFrame:
    tops = [n.where((F.col("low") == 0) & (F.col("high") == F.col("leaves"))).select("tree", "digest") for n in levels]
    every = tops[0]
    for more in tops[1:]:
        every = every.unionByName(more)
    return materialize(every, name="roots")


def with_proofs(rows: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot`` (their group's root), the dataset's ``root`` and their ``proof``.

    ``digest`` names the column of the rows' own digests; rows of a group are
    leaves by ``order``, null first, and equal ones by digest. A null group is a
    group and the first one. A proof lists, level by level, the digests to the
    ``left`` and ``right`` that lead to the root. Columns of ``rows`` that have
    one of the new names are replaced; an empty table stays empty.
    """
    kept = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.col(group).cast("string")
    leaves = numbered_leaves(
        rows.select(
            # Null comes before every text, also before the empty one.
            F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
            F.col(order).alias("place"),
            F.col(digest).alias("digest"),
            F.struct(*kept).alias("row"),
        )
    )
    levels = _levels(leaves)
    subroots = _roots(levels)
    groups = numbered_leaves(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest"))
    upper = _levels(groups)
    root = _roots(upper).select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"))
    proven = _with_proofs(groups, upper, root.withColumn("proof", F.array().cast("array<struct<left:string,right:string>>")))
    of_groups = proven.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _with_proofs(leaves, levels, materialize(of_groups, name="groups")).select("row.*", "subroot", "root", "proof")
