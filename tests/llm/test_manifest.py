"""The Merkle manifest against trees built in plain Python from rows made up for these tests."""

import hashlib
import random

from pyspark.sql import functions as F

from obsmart.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of a list of digests, and each one's siblings by level."""
    proofs, nodes = [[] for _ in leaves], [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for place, (_, members) in enumerate(run):
                left, right = ("".join(d for d, _ in part) for part in (run[:place], run[place + 1 :]))
                for i in members:
                    proofs[i].append((left, right))
            above.append((sha("".join(d for d, _ in run)), [i for _, members in run for i in members]))
        nodes = above
    return nodes[0][0], proofs


def test_proofs_match_plain_trees(spark):
    rng = random.Random(6)
    sizes = {None: 1, "": 17, "é": 300, "b": 16, "a": 1, **{f"s{i}": 2 for i in range(20)}}
    rows = [(rng.randrange(10**6), source, rng.choice(["x", "", None])) for source, n in sizes.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("clash"))
    leaves = table.withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("text"))).repartition(3)

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (row[0], row[2])))

    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(r))) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    expected = [
        (row, leaf(row), trees[s][0], root, inner + outer)
        for s, outer in zip(order, above, strict=True)
        for row, inner in zip(groups[s], trees[s][1], strict=True)
    ]
    proven = manifest.with_proofs(leaves).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof")))
    found = proven.withColumn("siblings", manifest.proof_digest(F.col("proof"))).collect()
    as_rows = [((r.doc_id, r.source, r.text), r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found]
    assert sorted(as_rows, key=repr) == sorted(expected, key=repr)
    assert all(r.folded == r.root and r.siblings == sha("".join(a + b for a, b in r.proof)) for r in found)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id long, source string, leaf string")
    row = manifest.with_proofs(one).first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])
    assert manifest.with_proofs(one.limit(0)).count() == 0
