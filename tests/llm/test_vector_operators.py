"""Vector operators against comparisons of all pairs, on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from trialscope.llm import embedding_duplicates as embedding_duplicates_module
from trialscope.llm.embedding_duplicates import embedding_duplicates
from trialscope.llm.neighbours import nearest_neighbours

KINDS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 400)] + rng.normal(scale=0.12, size=(400, 16))).astype(np.float32)
    x[7] = x[3]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, x[3].tolist(), None), (905, [], 1)]
    return [(n, v.tolist(), int(n % 2)) for n, v in enumerate(x)] + odd


def test_more_vectors_take_longer_hashes_with_the_same_chance_to_meet():
    plans = [embedding_duplicates_module.hash_plan(64, n, 0.93) for n in (0, 200_000, 200_001, 10_000_000, 10_000_001)]
    assert plans[0] == plans[1] == (8, 2) and plans[2] == plans[3] and [rotations for _, rotations in plans[1::2]] == [2, 3] and plans[4][1] == 4
    assert plans[4][0] > plans[3][0] > 8 and embedding_duplicates_module.hash_plan(768, 0, 0.93)[0] > 8


@pytest.mark.parametrize("few", [200_000, 20])
def test_links_and_components_equal_a_comparison_of_all_pairs(spark, rows, few, monkeypatch):
    monkeypatch.setattr(embedding_duplicates_module, "FEW_VECTORS", few)
    x = np.array([v for _, v, _ in rows[:400]], float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    component = np.arange(400)
    for _ in range(400):
        component = np.minimum(component, np.where(near, component, 400).min(1))
    for block in (512, 8):
        found = {r.vec_id: r for r in embedding_duplicates(spark.createDataFrame(rows, KINDS), block=block).collect()}
        assert [found[n].n_links for n in range(400)] == near.sum(1).tolist()
        assert [found[n].component_id for n in range(400)] == component.tolist()
        assert all(found[n].n_links == 0 and found[n].kept for n in range(900, 906))


def test_most_neighbours_are_found_in_order(spark, rows):
    vectors = spark.createDataFrame(rows, KINDS)
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), neighbours=10, shard_rows=150).collect()
    x = np.array([v for _, v, _ in rows[:400]] + [rows[404][1]], float)
    ids = np.array([*range(400), 904])
    hits = 0
    for query in range(0, 400, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        score = np.where(ids == query, -np.inf, x @ x[query])
        hits += len({r.vec_id for r in own} & set(ids[np.lexsort((ids, -score))[:10]].tolist()))
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
    assert hits >= 0.9 * 200


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], KINDS)
    assert embedding_duplicates(empty).count() == 0
    assert nearest_neighbours(empty, empty).count() == 0
