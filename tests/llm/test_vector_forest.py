import os

import numpy as np
import pytest

from seatwise.llm import vector_forest
from seatwise.llm.vector_forest import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(vectors, threshold):
    """n_links and component of every sound vector, by comparing all."""
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    component = np.arange(len(ids))
    while True:
        low = np.minimum(component, np.where(near, component, len(ids)).min(axis=1, initial=len(ids)))
        if (low == component).all():
            break
        component = low
    return {i: (int(near[k].sum()), ids[component[k]]) for k, i in enumerate(ids)}


def clusters(n, size=24, seed=6):
    r = np.random.default_rng(seed)
    centre = r.standard_normal((n // 6, size))
    x = centre[r.integers(0, len(centre), n)] + 0.2 * r.standard_normal((n, size))
    x[: n // 8] = x[0]
    return {i: v.astype(np.float32).tolist() for i, v in enumerate(x)}


@pytest.mark.parametrize("leaf, hot", [(512, 8192), (64, 40)])
def test_links_match_comparing_all(spark, monkeypatch, leaf, hot):
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", leaf)
    monkeypatch.setattr(vector_forest, "HOT_LEAF", hot)
    vectors = clusters(900)
    odd = {2000: None, 2001: [], 2002: [0.0] * 24, 2003: [float("nan")] * 24, 2004: [None] * 24,
           2005: [float("inf")] * 24}
    rows = [(i, v, 0) for i, v in (vectors | odd).items()]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "2 AS k1", "3 AS links")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(docs).collect()}
    want = all_pairs(vectors, 0.95)
    assert all(got[i] == (0, i) for i in odd)
    assert all(got[i][0] <= want[i][0] for i in want)
    found, there = sum(got[i][0] for i in want), sum(n for n, _ in want.values())
    assert there > 900 and found >= 0.98 * there
    if leaf == 512:  # two leaves at most
        assert np.mean([got[i] == want[i] for i in want]) > 0.99


def test_large_group_of_distinct_near_vectors_stays_linked(spark):
    """A third of the vectors are near each other, about half of their pairs linked."""
    r = np.random.default_rng(8)
    x = r.standard_normal((18000, 64))
    x[:6000] = x[0] + 0.23 * r.standard_normal((6000, 64))
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(x)}
    docs = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(docs).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = [int((unit[k:k + 1000] @ unit.T >= 0.95).sum()) - 1000 for k in range(0, 18000, 1000)]
    assert sum(want) > 6000 * 1000
    assert 0.99 * sum(want) <= sum(got.values()) <= 1.0001 * sum(want)


def test_recall_on_the_embeddings_table(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    want = all_pairs({r["vec_id"]: r["embedding"] for r in docs.collect()}, 0.95)
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(docs).collect()}
    assert sum(got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert all(got[i] <= want[i][0] for i in want)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [1.0, 0.0], 0)], SCHEMA)
    got = sorted((str(r["vec_id"]), r["n_links"]) for r in near_vectors(docs).collect())
    assert got == [("1", 1), ("1", 1), ("None", 0)]
    assert near_vectors(docs.limit(0)).count() == 0
