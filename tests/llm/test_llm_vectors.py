"""Near-duplicate vectors against all pairs, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np

from glassline.llm.components import connected_components
from glassline.llm.embedding_dups import near_duplicate_vectors


def test_links_and_groups_match_all_pairs(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(150, 16))
    vectors = np.concatenate([centres, centres[:40] + 0.1 * random.normal(size=(40, 16)), centres[:5]])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    table = spark.createDataFrame(rows + [(1000 + i, v, "y") for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<double>, node string")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == table.count()
    wanted = near.sum(axis=1) - 1
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= wanted).all() and links.sum() >= 0.9 * wanted.sum()
    assert all(found[i].kept == (found[i].component_id == i) for i in found)
    assert all(found[i].component_id == i and found[i].n_links == 0 for i in found if i >= 1000)
    assert found[190].component_id == 0
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_in_a_narrow_cone_are_linked(spark):
    random = np.random.default_rng(1)
    vectors = 1 + 0.3 * random.normal(size=(60, 16))
    vectors = np.concatenate([vectors, vectors[:20] + 0.01 * random.normal(size=(20, 16))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (unit @ unit.T).min() > 0.7
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table, min_cosine=0.99).collect()}
    wanted = (unit @ unit.T >= 0.99).sum(axis=1) - 1
    assert wanted.sum() >= 40 and [found[i] for i in range(80)] == wanted.tolist()


def test_close_pairs_are_found_among_many_pivots(spark):
    random = np.random.default_rng(2)
    first, other = random.normal(size=(2, 2000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([first, 0.901 * first + np.sqrt(1 - 0.901 ** 2) * other])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table, pivots=2000).where("n_links > 0").count()
    assert found >= 0.995 * len(vectors)


def test_each_length_has_its_own_links(spark):
    random = np.random.default_rng(3)
    rows = [v for size, n in ((16, 60), (8, 20)) for v in random.normal(size=(n, size))]
    rows += [v + 0.01 for v in rows]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(table, min_cosine=0.99).collect()}
    assert all(found[i].n_links == 1 and found[i].component_id == i % 80 for i in range(160))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1000, 1100)] + [(7, 7), (None, 3)]
    table = spark.createDataFrame(links, "a long, b long")
    roots = {r.node: r.root for r in connected_components(table).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(1000, 1100)}
