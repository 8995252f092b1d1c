"""Near-duplicate vectors, found through a pivot-permutation index.

Every vector is described by its nearest pivots, which are a few reference vectors. Vectors
that are close to each other have nearly the same ones, so only those in a common pivot's
list that share several pivots are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassline.llm.components import connected_components
from glassline.llm.simhash import spanning_links
from glassline.llm.tables import store

TILE_ROWS = 1024
MOST_PIVOTS = 1 << 14
_PAIRS_AT_ONCE = 1 << 17
_COSINES_AT_ONCE = 1 << 22


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A list column as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares cannot overflow then
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int, max_cosine: float = 0.7) -> np.ndarray:
    """Up to ``count`` reference vectors, none of them close to another one.

    They come from a sample of four times as many vectors with the smallest hashes.
    ``vectors`` has one column; the result has one unit vector per row.
    """
    (name,) = vectors.columns
    rows = vectors.orderBy(F.xxhash64(name), name).limit(4 * count).toArrow()
    if not rows.num_rows:
        return np.zeros((0, 1))
    sample = _unit(_matrix(rows[name].combine_chunks(), rows.num_rows))
    pivots, found = np.empty((min(count, len(sample)), sample.shape[1])), 0
    for vector in sample:
        if found < count and (pivots[:found] @ vector <= max_cosine).all():
            pivots[found] = vector
            found += 1
    return pivots[:found]


def list_length(pivots: int) -> int:
    """How many nearest pivots describe a vector: 8, and one more each time pivots double from 128.

    With a fixed number, close vectors share fewer of them the more pivots there are.
    """
    return 8 + math.ceil(math.log2(max(pivots, 128) / 128))


def _nearest(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest pivots of each vector, the nearest first."""
    found = []
    step = max(1, _COSINES_AT_ONCE // len(pivots))
    for start in range(0, len(vectors), step):
        far = -(_unit(vectors[start:start + step]) @ pivots.T)
        near = np.argpartition(far, min(count, len(pivots)) - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable")
        found.append(np.take_along_axis(near, order, axis=1))
    return np.concatenate(found)


def _nearest_pivots(pivots: dict[int, np.ndarray], nearest: int | None):
    """The nearest pivots of each vector among those of its length, numbered over all lengths."""
    starts = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                if size in pivots:
                    part, points = batch.filter(pa.array(sizes == size)), pivots[size]
                    near = _nearest(_matrix(part["vector"], part.num_rows), points,
                                    nearest or list_length(len(points)))
                    near = (near + starts[size]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part["node"], part["copies"], part["vector"], pa.array(list(near))],
                        names=["node", "copies", "vector", "near"])
    return run


def _compare_lists(min_cosine: float, min_shared: int):
    """Links between the vectors of two tiles of one pivot's list."""
    def tile(rows: pa.Array) -> tuple[np.ndarray, ...]:
        n = len(rows)
        return (rows.field("node").to_numpy(), rows.field("copies").to_numpy(),
                _unit(_matrix(rows.field("vector"), n)), _matrix(rows.field("near"), n))

    def links(pivot: int, same: bool, a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
        shared = np.zeros((len(a[0]), len(b[0])), np.uint8)
        for one in a[3].T:
            for other in b[3].T:
                shared += one[:, None] == other[None, :]
        least = min(min_shared, a[3].shape[1])  # there may be fewer pivots than that
        left, right = np.nonzero(np.triu(shared, 1) >= least if same else shared >= least)
        kept = []
        for start in range(0, len(left), _PAIRS_AT_ONCE):
            i, j = left[start:start + _PAIRS_AT_ONCE], right[start:start + _PAIRS_AT_ONCE]
            close = np.einsum("ij,ij->i", a[2][i], b[2][j]) >= min_cosine
            i, j = i[close], j[close]
            # A pair stands in the list of each shared pivot and counts in the first of them.
            common = (a[3][i][:, :, None] == b[3][j][:, None, :]).any(axis=2)
            first = np.where(common, a[3][i], np.iinfo(np.int32).max).min(axis=1) == pivot
            kept.append(np.stack([i[first], j[first]]))
        return tuple(np.concatenate(kept, axis=1)) if kept else (left, right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                same = batch["same"][row].as_py()
                a, b = tile(batch["own"][row].values), tile(batch["others"][row].values)
                i, j = links(batch["pivot"][row].as_py(), same, a, b)
                nodes, spot = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
                i, j = spot[i], spot[len(a[0]) + j]
                copies = np.zeros(len(nodes), np.int64)
                copies[spot] = np.concatenate([a[1], b[1]])
                found = (np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes)))
                root = spanning_links(i, j, len(nodes))
                linked = found > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(found[linked].astype(np.int64)),
                     pa.array(nodes[root[linked]])], names=["node", "links", "root"])
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = 0.9, nearest: int | None = None, min_shared: int = 2,
                           pivots: int | None = None) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine``.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its
    own id). No pair below ``min_cosine`` is linked; a pair above it is missed if it shares
    under ``min_shared`` of its ``nearest`` pivots, or not the only one there is (see
    ``list_length`` for how many are the default). By default there are about twice as many
    pivots as the square root of the number of vectors, so lists grow as slowly as pivots do,
    up to ``MOST_PIVOTS``, beyond which only the lists grow. They are chosen by Spark's driver,
    which receives four vectors for each. All vectors are indexed.

    Null and zero vectors and those with a null, infinite or undefined component link with
    nothing, others only with vectors of their own length, which have their own pivots. Equal
    vectors are compared once and counted as often as they occur. A group whose rows all lack
    an id has no ``component_id``.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    classes = store(rows.where(usable).groupBy("vector")
                    .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
                    .withColumn("node", F.monotonically_increasing_id()), "vectors")
    lengths = classes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"))
    points = {size: choose_pivots(classes.where(F.size("vector") == size).select("vector"),
                                  pivots or min(MOST_PIVOTS, 64 * math.ceil(math.sqrt(rows) / 32)))
              for size, rows in lengths.where("rows > 1").orderBy("size").collect()}
    described = f"node long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, near array<int>"
    near = (classes.select("node", "copies", "vector").mapInArrow(
        _nearest_pivots(points, nearest), described)
            if points else spark.createDataFrame([], described))
    near = store(near, "nearest_pivots")
    listed = near.select(F.explode("near").alias("pivot"), F.struct("*").alias("member"))
    # One row for each pivot, of which there are as many as the driver has just sent out.
    parts = (near.select(F.explode("near").alias("pivot")).groupBy("pivot")
             .agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts")))
    tiles = store(listed.join(F.broadcast(parts), "pivot")
                  .groupBy("pivot", F.pmod(F.xxhash64("member.node"), "parts").alias("part"))
                  .agg(F.collect_list("member").alias("own")), "pivot_lists")
    others = tiles.select("pivot", F.col("part").alias("other"), F.col("own").alias("others"))
    pairs = (tiles.join(others, "pivot").where("part <= other")
             .select("pivot", (F.col("part") == F.col("other")).alias("same"), "own", "others"))
    found = store(pairs.mapInArrow(_compare_lists(min_cosine, min_shared),
                                   "node long, links long, root long"), "vector_links")
    groups = connected_components(found.select("node", "root"))
    linked = (classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(named, "root").select(
        "vector", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (rows.join(linked, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))
