"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glassline.llm.components import connected_components
from glassline.llm.tables import add_columns, store, utf8

QUARTERS = (0, 16, 32, 48)
TILE_ROWS = 1024
_HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, words_each: int = 3) -> int:
    """The 64-bit SimHash of a text: bit i is set if it is in over half the shingles' hashes.

    Words are runs of characters other than ASCII white space, A-Z count as a-z. Each run of
    ``words_each`` words is a shingle, repeats included; a shorter text is one shingle, and a
    text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(words_each, len(words))))))
    total = len(words) - min(words_each, len(words)) + 1
    counts = np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    for start in range(0, total, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(_HASHES_AT_ONCE, total - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text_col: str = "text", words_each: int = 3) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (64 bits as a long)."""
    def compute():
        def function(texts: pa.Array) -> list[pa.Array]:
            found = np.array([fingerprint(t, words_each) for t in utf8(texts)], np.uint64)
            return [pa.array(found.view(np.int64))]
        return function
    return add_columns(docs, text_col, [T.StructField("fingerprint", T.LongType())], compute)


def spanning_links(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes 0..n-1 and the links between them, the smallest node each can reach."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare_tiles(max_bits: int):
    """For each pair of tiles, links that join the same fingerprints as all close pairs do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
            for one, other in zip(batch["own"], batch["others"]):
                a, b = (np.asarray(x.values).view(np.uint64) for x in (one, other))
                i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
                i, j = i[a[i] != b[j]], j[a[i] != b[j]]  # in one tile each also meets itself
                if len(i):
                    both, spot = np.unique(np.concatenate([a, b]), return_inverse=True)
                    root = spanning_links(spot[i], spot[len(a) + j], len(both))
                    moved = np.flatnonzero(root != np.arange(len(both)))
                    ends[0].append(both[moved].view(np.int64))
                    ends[1].append(both[root[moved]].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(e)) for e in ends],
                                             names=["a", "b"])
    return run


def close_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a, b``) whose components are those of all fingerprints ``max_bits`` apart.

    ``distinct`` has one column of different fingerprints. They are laid out in tiles by the
    population counts of their four 16-bit quarters. These counts differ by at most the
    distance, so a tile meets only the tiles whose counts are that near; all pairs of such
    tiles are compared exactly. Tiles hold about ``TILE_ROWS`` fingerprints, larger ones are
    split by hash. From a pair of tiles come links that span its groups, not all its pairs.
    """
    prints = distinct.toDF("fingerprint").withColumn("tile", F.lit(0))
    for start in QUARTERS:
        quarter = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit(0xFFFF))
        prints = prints.withColumn("tile", F.col("tile") * 32 + F.bit_count(quarter))
    # There are 17 ** 4 tiles at most, so this table stays under 2 MB.
    parts = prints.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = store(prints.join(F.broadcast(parts), "tile")
                  .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
                  .agg(F.collect_list("fingerprint").alias("own")), "tiles")
    steps = range(-max_bits, max_bits + 1)
    near = [d for d in product(steps, repeat=4) if sum(map(abs, d)) <= max_bits]
    offsets = sorted(((a * 32 + b) * 32 + c) * 32 + d for a, b, c, d in near)
    others = tiles.select(
        F.explode(F.array(*[F.col("tile") + x for x in offsets if x >= 0])).alias("tile"),
        F.col("tile").alias("from_tile"), F.col("part").alias("from_part"),
        F.col("own").alias("others"))
    pairs = (tiles.join(others, "tile")
             .where((F.col("tile") != F.col("from_tile")) | (F.col("part") >= F.col("from_part")))
             .select("own", "others"))
    return pairs.mapInArrow(_compare_tiles(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per row of ``docs``: the id, its ``fingerprint`` (long) and the
    ``component_id``, the smallest id reachable over fingerprints that differ in at most
    ``max_bits`` bits. Null and empty texts have fingerprint 0 and are linked like any other.
    Rows without an id are members of their group but never name it; a group of such rows
    alone has a null ``component_id``.
    """
    prints = store(fingerprints(docs.select(F.col(id_col).alias("doc_id"),
                                            F.col(text_col).alias("text")),
                                "text", words_each).select("doc_id", "fingerprint"),
                   "fingerprints")
    smallest = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                     "distinct_fingerprints")
    groups = connected_components(close_fingerprints(smallest.select("fingerprint"), max_bits))
    classes = (smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    named = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(named, "root").select("fingerprint", "component_id")
    return (prints.join(classes, "fingerprint")
            .select(F.col("doc_id").alias(id_col), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, words_each, max_bits)
    extra = (found.groupBy(id_col).agg(F.max("component_id").alias("component_id"))
             .where(F.col("component_id") < F.col(id_col)).select(F.col(id_col).alias("extra id")))
    return docs.join(extra, docs[id_col] == extra["extra id"], "left_anti")
