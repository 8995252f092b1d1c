"""Merkle trees over the rows of a dataset, with a proof for every row.

Rows are leaves. The leaves of a group form a tree, and the roots of all groups form another
one. Each run of three neighbours is hashed into their parent, level by level, until one node
is left.

The trees are stored as records: a node's digest and the digests below it, six levels deep. To
prove rows, requests start at the root and look up one record after the other by its digest.
The digits of a leaf's place name the child to follow; the children beside it join the proof.
Requests for neighbouring leaves go down together until their ways part, so no record is asked
for more than once by the leaves of one group.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glassline.llm.tables import store

_CHILDREN = 3
_DEPTH = 6
_WIDTH = _CHILDREN ** _DEPTH


class Manifest(NamedTuple):
    """Stored trees.

    ``leaves``: the rows given (``row``), with ``tree`` and ``place``. ``groups``: one row per
    group with its ``subroot``. ``records`` and ``group_records``: per six levels, lowest first,
    ``digest`` and ``levels``, the digests under it from its own level down. ``root``: one row.
    """
    leaves: DataFrame
    groups: DataFrame
    records: list[DataFrame]
    group_records: list[DataFrame]
    root: DataFrame


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its size in bytes, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and the tree's ``total``."""
    placed = store(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("part"),
                           F.monotonically_increasing_id().alias("at")), "tree_nodes")
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("total"),
                         (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.join(parts, ["tree", "part"])
            .select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "total"))


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / _WIDTH).cast("long")


def _levels(digests: Column, total: Column) -> Column:
    """The digests over some neighbours, top level first: six levels, or fewer up to the root."""
    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / _CHILDREN).cast("int"))
        return F.transform(runs, lambda i: F.sha2(F.array_join(
            F.slice(nodes, i * _CHILDREN + 1, _CHILDREN), ""), 256))

    steps = F.filter(F.array(*[F.lit(_CHILDREN ** k) for k in range(_DEPTH)]), lambda n: n < total)
    return F.aggregate(steps, F.array(digests),
                       lambda levels, _: F.concat(F.array(parents(levels[0])), levels))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The records over numbered nodes (``tree, place, total, digest``) and each tree's top."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    records = []
    while not records or most > 1:
        below = F.sort_array(F.collect_list(F.struct("place", "digest")))
        packs = store(nodes.groupBy("tree", "total", _block().alias("block"))
                      .agg(below["digest"].alias("digests"))
                      .select("tree", "total", "block",
                              _levels(F.col("digests"), F.col("total")).alias("levels")), "tree_records")
        top = packs.select("tree", F.col("block").alias("place"), "levels",
                           F.ceil(F.col("total") / _WIDTH).alias("total"),
                           F.col("levels")[0][0].alias("digest"))
        # Equal parts of a dataset have one record.
        records.append(top.select("digest", "levels").dropDuplicates(["digest"]))
        nodes = top.drop("levels")
        most = -(-most // _WIDTH)
    return records, nodes.select("tree", "digest")


def build(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf") -> Manifest:
    """Store the trees of a table of leaves.

    Leaves follow each other by id (null first), then digest; groups by name, the rows without
    one first. A table without rows has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    # Hashing whole texts happens once, before the rows are sampled and sorted.
    leaves = store(rows.select(tree.alias("tree"), F.col(id_col).alias("id"),
                               F.col(leaf_col).alias("digest"), F.struct("*").alias("row")), "tree_leaves")
    leaves = store(_numbered(leaves, "id", "digest").drop("id"), "tree_leaves")
    records, tops = _grow(leaves.drop("row"))
    groups = store(_numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"),
                             "group"), "tree_groups")
    group_records, root = _grow(groups.drop("group"))
    return Manifest(leaves.select("tree", "place", "row"),
                    groups.select("tree", "place", F.col("group").alias("row")),
                    records, group_records, root.select(F.col("digest").alias("root")))


def _siblings(levels: Column, place: Column) -> Column:
    """The nodes beside the way from the top of a record to a place, in runs from the top down."""
    powers = F.array(*[F.lit(_CHILDREN ** k) for k in range(_DEPTH)])
    local = place % _WIDTH

    def beside(nodes: Column, depth: Column) -> Column:
        at = F.floor(local / F.element_at(powers, F.size(levels) - 1 - depth)).cast("int")
        own = at % _CHILDREN
        return F.struct(
            F.array_join(F.slice(nodes, at - own + 1, own), "").alias("before"),
            F.array_join(F.slice(nodes, at + 2, _CHILDREN - 1 - own), "").alias("after"))

    return F.transform(F.slice(levels, 2, _DEPTH), beside)


def _descend(requests: DataFrame, leaves: DataFrame, records: list[DataFrame],
             *carried: str) -> DataFrame:
    """Follow requests (``tree, digest, path``) from the tops of trees to some of their leaves."""
    requests = requests.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(range(len(records))):
        if tier:
            place = F.floor(F.col("place") / _WIDTH ** tier).cast("long")
            wanted = leaves.select("tree", place.alias("place"), F.lit(None).alias("row")).distinct()
        else:
            wanted = leaves
        packs = (wanted.groupBy("tree", _block().alias("block"))
                 .agg(F.collect_list(F.struct("place", "row")).alias("wanted")))
        found = requests.join(packs, ["tree", "block"]).join(records[tier], "digest")
        nodes = F.element_at("levels", -1)
        steps = F.transform("wanted", lambda w: F.struct(
            w["place"].alias("block"), w["row"].alias("row"),
            F.get(nodes, (w["place"] % _WIDTH).cast("int")).alias("digest"),
            F.concat("path", _siblings(F.col("levels"), w["place"])).alias("path")))
        requests = found.select("tree", *carried, F.inline(steps))
    return requests


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The proofs of all leaves, or of some rows of ``manifest.leaves``.

    Returns the columns given to ``build`` with ``subroot``, ``root`` and ``path``: for every
    level, from the leaf up, the digests ``before`` and ``after`` the node, each as one text.
    """
    leaves = manifest.leaves if leaves is None else leaves
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    start = manifest.root.select(F.lit("").alias("tree"), F.col("root").alias("digest"), "root",
                                 nothing.alias("path"))
    groups = manifest.groups.join(leaves.select(F.col("tree").alias("row")).distinct(), "row", "left_semi")
    found = store(_descend(start, groups, manifest.group_records, "root"), "tree_requests")
    found = found.select(F.col("row").alias("tree"), "digest", "path", "root",
                         F.col("digest").alias("subroot"))
    return (_descend(found, leaves, manifest.records, "root", "subroot")
            .select("row.*", "subroot", "root", F.reverse("path").alias("path")))


def proof_text(path: Column) -> Column:
    """All digests of a proof in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its proof. It is the dataset's if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(
        F.concat(run["before"], node, run["after"]), 256))
