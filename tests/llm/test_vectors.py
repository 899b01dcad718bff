import numpy as np
import pytest

from slowlens.llm.near_vectors import near_duplicate_vectors, nearest_e8
from slowlens.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def invented_vectors(n=400, dimensions=24):
    """Made-up vectors: random ones, close groups, exact copies and unusable ones."""
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, dimensions))
    vectors[100:160] = vectors[100] + 0.15 * rng.normal(size=(60, dimensions))
    vectors[200:240] = vectors[200]
    rows = [(i, [float(np.float32(x)) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * dimensions, [float("nan")] * dimensions, [None] * dimensions, [1.0], [float("inf")] * dimensions]
    return rows, [(1000 + i, v, "x") for i, v in enumerate(odd)]


@pytest.mark.parametrize("block", [1000, 25])
def test_links_match_all_pairs(spark, block):
    rows, odd = invented_vectors()
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA), block=block).collect()}
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i].component_id == 200 and found[i].kept == (i == 200) for i in range(200, 240))
    assert all(found[i].component_id == 100 for i in np.flatnonzero(linked[100]))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)


def test_lattice_points_are_nearest():
    x = np.random.default_rng(3).normal(size=(200, 8)) * 2
    first, other = nearest_e8(x)
    assert ((first % 2 == first[:, :1] % 2).all() and (first.sum(axis=1) % 4 == 0).all())
    assert ((x - first / 2) ** 2).sum(axis=1).max() <= 1 + 1e-9  # the covering radius is 1
    assert (((x - first / 2) ** 2).sum(axis=1) <= ((x - other / 2) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("cell_rows", [25_000, 90])
def test_neighbours_find_the_largest_products(spark, monkeypatch, cell_rows):
    monkeypatch.setattr("slowlens.llm.neighbours.CELL_ROWS", cell_rows)
    rows, odd = invented_vectors()
    data = spark.createDataFrame(rows + odd, SCHEMA)
    found = nearest_neighbours(data, data.where("vec_id % 10 = 0"), k=5).collect()
    x = np.array([r[1] for r in rows])
    hits, total = 0, 0
    for q in range(0, len(rows), 10):
        products = (x * x[q]).sum(axis=1)
        best = sorted((i for i in range(len(rows)) if i != q), key=lambda i: (-products[i], i))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(products[i] - s) < 1e-12 for _, i, s in own)
        hits, total = hits + len({i for _, i, _ in own} & set(best)), total + 5
        if 200 <= q < 240:
            assert [i for _, i, _ in own] == best
    assert hits / total >= 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0
    assert nearest_neighbours(none, none, 5).count() == 0


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.001
