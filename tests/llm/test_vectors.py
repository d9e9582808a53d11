"""Vector operators against brute force, with equal, scaled, null, zero and
non-finite vectors among random ones."""

import numpy as np
import pytest

from machwatch.llm import components, curve_search, embedding_dedup, grouping


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 16))
    x[100:180] = x[0] + 0.1 * rng.standard_normal((80, 16))
    x[200:240] = x[1]
    x[240] = 3 * x[1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, [], 0)]
    return x, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, id int")


def test_links_and_groups(vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 32)  # the large groups are dealt into blocks
    x, df = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    left, right = np.nonzero(near)
    label = grouping.smallest_labels(len(x), left, right)
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(df, 0.9).collect()}
    assert [got[i]["n_links"] for i in range(600)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(600)] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_links_are_found_across_many_small_buckets(spark, monkeypatch):
    """Keys of several bits: pairs just above the threshold meet in one of many tables."""
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 16)
    rng = np.random.default_rng(8)
    x = rng.standard_normal((400, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.standard_normal(x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    both = np.concatenate([x, 0.901 * x + np.sqrt(1 - 0.901 ** 2) * away])
    assert embedding_dedup.table_sizes(len(both), 0.9)[0] >= 5
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id bigint, embedding array<double>")
    got = embedding_dedup.near_duplicates(df, 0.9).toPandas().set_index("vec_id").sort_index()
    want = (both @ both.T >= 0.9).sum(axis=1) - 1
    assert (got.n_links <= want).all() and got.n_links.sum() >= 0.99 * want.sum() >= 0.99 * 800


def test_nearest_neighbours_are_exact(vectors, monkeypatch):
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 64)
    x, df = vectors
    got = curve_search.nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=10).toPandas()
    assert got.query_id.nunique() == 12
    for query, own in got.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(600), distance))[:10]
        assert own.vec_id.tolist() == want.tolist() and np.allclose(own.score, distance[want], rtol=1e-15)


def test_few_and_no_vectors(spark, vectors):
    few = vectors[1].where("vec_id < 3")
    assert curve_search.nearest_neighbours(few, few, k=10).count() == 6
    assert curve_search.nearest_neighbours(few.limit(0), few, k=10).count() == 0
    assert embedding_dedup.near_duplicates(few.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_search.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(1, 1), (3, 2), (2, 3), (3, 2)]
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {2: 2, 3: 2}
    assert len(got) == len(want) and {r["node"]: r["root"] for r in got} == want
