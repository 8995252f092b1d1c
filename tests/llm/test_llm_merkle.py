"""Merkle trees and proofs against a plain version, on rows made up for these tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from glassline.llm import merkle


def _hash(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf the siblings on its way up."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            for at in range(start, min(start + 3, len(nodes))):
                for leaf in groups[at]:
                    paths[leaf] += [n for i, n in enumerate(nodes[start:start + 3], start) if i != at]
        nodes = [_hash(*nodes[s:s + 3]) for s in runs]
        groups = [sum(groups[s:s + 3], []) for s in runs]
    return nodes[0], paths


def _expected(rows):
    leaves = {}
    for key, group, text in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)]
        leaves.setdefault(group, []).append((key, _hash(*fields)))
    names = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for _, leaf in sorted(leaves[g])]) for g in names]
    root, upper = _tree([top for top, _ in trees])
    return root, {(key, g): (leaf, top, _hash(*path, *above))
                  for g, (top, paths), above in zip(names, trees, upper)
                  for (key, leaf), path in zip(sorted(leaves[g]), paths)}


def _proofs(spark, rows):
    docs = spark.createDataFrame(rows, "id long, team string, text string")
    docs = docs.withColumn("path", F.lit("x")).withColumn("tree", F.lit(1))
    leaf = merkle.leaf_digest(F.col("id"), F.col("text"))
    manifest = merkle.build(docs.select("id", "team", leaf.alias("leaf")), "team", "id")
    return manifest, merkle.prove(manifest)


def test_proofs_match_a_plain_tree(spark):
    # One group has over 729 leaves, so its records lie in two tiers; others have 1 to 9.
    sizes = {"a": 2500, None: 1, "": 2, "é": 3, "b": 4, "c": 9, "z": 1}
    rows, key = [], 0
    for team, size in sizes.items():
        for _ in range(size):
            key += 7 if key % 2 else 5
            rows.append((key % 100_003, team, None if key % 11 == 0 else "text\n" * (key % 5)))
    root, expected = _expected(rows)
    manifest, proofs = _proofs(spark, rows)
    found = proofs.select("id", "team", "leaf", "subroot", "root",
                          F.sha2(merkle.proof_text(F.col("path")), 256).alias("proof"),
                          merkle.fold(F.col("leaf"), F.col("path")).alias("folded"),
                          merkle.fold(F.sha2(F.lit("other"), 256), F.col("path")).alias("forged")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.leaf, row.subroot, row.proof) == expected[row.id, row.team]
        assert row.root == row.folded == root != row.forged
    some = merkle.prove(manifest, manifest.leaves.where("row.id % 50 = 0")).collect()
    assert {(r.id, r.team) for r in some} == {(k, t) for k, t, _ in rows if k % 50 == 0}
    assert {r.subroot for r in some} <= {top for _, top, _ in expected.values()}


def test_repeated_rows_single_rows_and_no_rows(spark):
    rows = [(1, "a", "same")] * 5000 + [(None, "a", None), (None, None, None)]
    proofs = _proofs(spark, rows)[1]
    assert proofs.where(merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == len(rows)
    alone = _proofs(spark, [(1, "a", "only")])[1].first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []
    assert _proofs(spark, [])[1].count() == 0
