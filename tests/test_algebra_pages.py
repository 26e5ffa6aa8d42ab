import itertools
import math
from html.parser import HTMLParser

import numpy as np
import pytest

from tessera.operators import linalg as la
from tessera.plans import algebra as A

from oracle import assert_same, duck


@pytest.mark.parametrize("name,sql", [
    ("house_price_fitted_line", A.HOUSE_PRICE_FITTED_LINE_SQL),
    ("house_price_cutoff_fit", A.HOUSE_PRICE_CUTOFF_FIT_SQL),
    ("order_cost_rollup", A.ORDER_COST_ROLLUP_SQL),
])
def test_algebra_matches_sql(spark, small_dir, name, sql):
    assert_same(getattr(A, name)(spark, small_dir), small_dir, sql)


def test_cost_rollup_example(spark):
    items = spark.createDataFrame([(1, 10, 6.0), (1, 11, 14.0), (1, 12, 7.0), (1, 13, 11.0)],
                                  "o long, p long, q double")
    costs = spark.createDataFrame([(10, 2.5), (11, 1.5), (12, 0.006), (13, 0.45)], "k long, c double")
    out = la.cost_rollup(items, costs, "o", "p", "q", "k", "c").collect()
    assert out[0].cost == 40.99


def test_cost_rollup_missing_part_fails(spark):
    items = spark.createDataFrame([(1, 10, 6.0), (1, 99, 1.0)], "o long, p long, q double")
    costs = spark.createDataFrame([(10, 2.5)], "k long, c double")
    with pytest.raises(Exception, match="99"):
        la.cost_rollup(items, costs, "o", "p", "q", "k", "c").collect()


def test_least_squares_matches_numpy(spark, small_dir):
    pdf = duck(small_dir).execute(
        "SELECT sale_price, gr_liv_area, year_built FROM house_sales "
        "WHERE gr_liv_area IS NOT NULL").fetchnumpy()
    X = np.column_stack([np.ones(len(pdf["sale_price"])), pdf["gr_liv_area"], pdf["year_built"]]).astype(float)
    want = np.linalg.lstsq(X, pdf["sale_price"].astype(float), rcond=None)[0]
    got = [r.weight for r in A.house_price_least_squares(spark, small_dir).collect()]
    assert np.allclose(got, want, rtol=1e-6)


def test_least_squares_singular_fails(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0), (2.0, 3.0, 6.0), (3.0, 5.0, 10.0)], "y double, a double, b double")
    with pytest.raises(ValueError):
        la.least_squares(df, "y", ["a", "b"])


def test_gradient_descent_approaches_least_squares(spark, small_dir):
    steps = A.house_price_gradient_descent(spark, small_dir, iterations=500).orderBy("step").collect()
    losses = [r.loss for r in steps]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(losses, losses[1:]))
    assert steps[0].w0 == 0 and steps[0].w1 == 0 and len(steps) == 501
    pdf = duck(small_dir).execute(
        "SELECT sale_price::DOUBLE y, gr_liv_area::DOUBLE x FROM house_sales WHERE sale_price > 50000 "
        "AND sale_price < 1e10 AND gr_liv_area > 0 AND gr_liv_area < 4000").fetchnumpy()
    z = (pdf["x"] - pdf["x"].mean()) / pdf["x"].std(ddof=1)
    X = np.column_stack([np.ones_like(z), z])
    w = np.linalg.lstsq(X, pdf["y"], rcond=None)[0]
    assert np.allclose([steps[-1].w0, steps[-1].w1], w, rtol=1e-4)
    # the recorded loss equals ½‖Xw − y‖² at the recorded weights
    r = steps[7]
    direct = 0.5 * np.sum((X @ np.array([r.w0, r.w1]) - pdf["y"]) ** 2)
    assert math.isclose(r.loss, direct, rel_tol=1e-9)


def test_svd_example_and_laws(spark):
    # a made-up 2 x 2 image, with its second row repeated
    df = spark.createDataFrame([(7, 0, [1.0, 2.0]), (7, 1, [3.0, 4.0]), (7, 1, [3.0, 4.0])],
                               "image_id long, row_idx int, pixels array<double>")
    vals = [r.singular_value for r in la.singular_values(df).orderBy("i").collect()]
    assert np.allclose(vals, [5.4649857, 0.36596619])
    comp = la.low_rank_compression(df, k=1).first()
    assert math.isclose(comp.sse, 0.133931, rel_tol=1e-5) and comp.ratio == 1.25


def test_image_reconstruction_matches_numpy(spark, small_dir):
    recon = {(r.image_id, r.row_idx): r.pixels for r in A.image_rank_k_reconstruction(spark, small_dir, k=3).collect()}
    comp = {r.image_id: r for r in A.image_low_rank_compression(spark, small_dir, k=3).collect()}
    rows = duck(small_dir).execute(
        "SELECT DISTINCT ON (image_id, row_idx) image_id, row_idx, pixels FROM image_rows").fetchall()
    by_image = {}
    for i, r, p in rows:
        by_image.setdefault(i, {})[r] = p
    for image, rws in by_image.items():
        X = np.array([rws[k] for k in sorted(rws)], dtype=float)
        u, s, vt = np.linalg.svd(X, full_matrices=False)
        Xk = (u[:, :3] * s[:3]) @ vt[:3]
        got = np.array([recon[(image, k)] for k in sorted(rws)])
        assert np.allclose(got, Xk, atol=1e-6)
        assert math.isclose(comp[image].sse, float(np.sum((X - Xk) ** 2)), rel_tol=1e-6)


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def brute_text(html):
    p = _Text()
    p.feed(html)
    p.close()
    return " ".join("".join(p.parts).split())


def test_tall_matrix_compression_matches_numpy(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding is not None and all(v is not None and math.isfinite(v) for v in r.embedding)]
    matrix = np.array([r.embedding for r in rows], dtype=float)
    u, s, vt = np.linalg.svd(matrix, full_matrices=False)
    best = (u[:, :10] * s[:10]) @ vt[:10]
    found = A.embedding_svd_compression(spark, odd_dir, out_dir=str(tmp_path)).collect()
    order = sorted(range(len(rows)), key=lambda i: rows[i].vec_id)
    found = sorted(found, key=lambda r: r.vec_id)
    assert np.allclose([r.reconstructed for r in found], best[order], atol=1e-8)
    assert np.allclose(np.abs([r.factor for r in found]), np.abs(u[order, :10]), atol=1e-6)
    summary = spark.read.parquet(str(tmp_path / "summary")).first()
    assert np.isclose(summary.sse, (s[10:] ** 2).sum()) and np.isclose(sum(r.squared_error for r in found), summary.sse)
    with pytest.raises(ValueError):
        la.tall_matrix_svd(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "x array<double>"), "x")


def test_tall_svd_keeps_small_singular_values(spark):
    rng = np.random.default_rng(2)
    u, v = np.linalg.qr(rng.normal(size=(700, 5)))[0], np.linalg.qr(rng.normal(size=(5, 5)))[0]
    exact = np.array([1e3, 1.0, 1e-3, 1e-6, 1e-9])
    table = spark.createDataFrame([(row.tolist(),) for row in (u * exact) @ v.T], "x array<double>").repartition(40)
    rows, singular, vectors = la.tall_matrix_svd(table, "x")
    assert rows == 700 and np.allclose(singular[:4], exact[:4], rtol=1e-5) and singular[4] < 1e-8
    assert np.allclose(np.abs(vectors[:, :3].T @ v[:, :3]), np.eye(3), atol=1e-6)
    assert la.tall_matrix_svd(table.limit(0), "x")[1].size == 0
    wide = la.tall_matrix_svd(table.limit(2), "x")
    assert wide[1].shape == (2,) and wide[2].shape == (5, 2)
