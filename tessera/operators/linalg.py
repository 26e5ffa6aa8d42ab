"""Linear algebra on tables: cost roll-ups, least squares, gradient descent and the singular
value decomposition of many small matrices.

Tall data is reduced with Spark aggregates to sufficient statistics whose size depends only
on the number of columns (d × d); only those small results are solved locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def cost_rollup(items: DataFrame, costs: DataFrame, group: str, item: str, quantity: str,
                cost_key: str, unit_cost: str, scale: int = 2) -> DataFrame:
    """Σ unit_cost × quantity per group, rounded half-even to ``scale`` decimals.

    An item with no cost row, or a null cost or quantity, fails the job with an error that
    names the item. Products are summed as decimals, so the rounding is exact.
    """
    joined = items.select(group, item, quantity).join(
        costs.select(F.col(cost_key).alias("_ck"), F.col(unit_cost).alias("_uc")),
        F.col(item) == F.col("_ck"), "left")
    missing = F.col("_ck").isNull() | F.col("_uc").isNull() | F.col(quantity).isNull()
    product = (F.col("_uc").cast("decimal(20,6)") * F.col(quantity).cast("decimal(20,6)"))
    checked = F.when(missing, F.raise_error(F.concat(
        F.lit("no unit cost or quantity for item "), F.col(item).cast("string")))).otherwise(product)
    return (joined.groupBy(group).agg(F.sum(checked).alias("_s"))
            .select(group, F.bround(F.col("_s"), scale).cast("double").alias("cost")))


def _moment_aggs(y: str, xs: Sequence[str]) -> list[Column]:
    cols = list(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("my")]
    for i, a in enumerate(cols):
        aggs.append(F.avg(F.col(a).cast("double")).alias(f"m{i}"))
        aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(y).cast("double")).alias(f"cy{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    return aggs


def least_squares(df: DataFrame, y: str, xs: Sequence[str]) -> tuple[list[float], int]:
    """Weights ``(XᵀX)⁻¹Xᵀy`` with a leading intercept, over rows complete in ``y`` and ``xs``.

    Computed from centred moments (one aggregate, numerically stable); raises when the
    design is singular. Returns ``(weights, rows_used)``.
    """
    cols = list(xs)
    rows = df.na.drop(how="any", subset=[y, *cols])
    m = rows.agg(*_moment_aggs(y, cols)).first()
    n = int(m["n"])
    if n == 0:
        raise ValueError("least squares needs at least one complete row")
    d = len(cols)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = m[f"c{i}_{j}"]
    cy = np.array([m[f"cy{i}"] for i in range(d)], dtype=float)
    means = np.array([m[f"m{i}"] for i in range(d)], dtype=float)
    if d and (n <= d or np.linalg.matrix_rank(cov) < d):
        raise ValueError("XᵀX is singular: the predictors are collinear or constant")
    w = np.linalg.solve(cov, cy) if d else np.zeros(0)
    intercept = float(m["my"] - means @ w)
    return [intercept, *[float(v) for v in w]], n


def weights_frame(spark, terms: Sequence[str], weights: Sequence[float], n: int | None = None) -> DataFrame:
    rows = [(t, float(w)) + ((n,) if n is not None else ()) for t, w in zip(terms, weights)]
    schema = "term string, weight double" + (", n bigint" if n is not None else "")
    return spark.createDataFrame(rows, schema)


def fitted_line(df: DataFrame, y: str, x: str, points: int = 1000, pad: float = 500.0) -> DataFrame:
    """Evaluate the least-squares line of ``y`` on ``x`` at ``points`` evenly spaced values
    from ``min(x) - pad`` to ``max(x) + pad`` (all in Spark: one aggregate, then a sequence)."""
    rows = df.na.drop(how="any", subset=[y, x])
    fit = rows.agg(F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("b1"),
                   F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("b0"),
                   (F.min(x) - pad).cast("double").alias("lo"), (F.max(x) + pad).cast("double").alias("hi"))
    grid = fit.select("b0", "b1", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    xv = F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(max(points - 1, 1))
    return grid.select(F.col("point").cast("int"), xv.alias("x"),
                       (F.col("b0") + F.col("b1") * xv).alias("y_hat"))


def gradient_descent(df: DataFrame, y: str, x: str, iterations: int = 2000,
                     eta: float | None = None, w0: Sequence[float] = (0.0, 0.0)) -> DataFrame:
    """Full-batch gradient descent for ``y ≈ w0 + w1·z`` with ``z`` the standardised ``x``.

    Step ``w ← w − η·Xᵀ(Xw − y)`` (not divided by n); loss ``‖Xw − y‖²/2`` is recorded before
    each step. One Spark aggregate gives XᵀX, Xᵀy and the centred yᵀy; every step follows
    from those 2 × 2 statistics, so no step rescans the data. ``eta`` defaults to
    ``1/trace(XᵀX)``, which always converges.
    """
    rows = df.na.drop(how="any", subset=[y, x])
    a, yv = F.col(x).cast("double"), F.col(y).cast("double")
    m = rows.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(a).alias("sd"),
                 F.avg(yv).alias("my"), F.var_samp(yv).alias("vy"),
                 F.covar_samp(a, yv).alias("cxy")).first()
    n = int(m["n"])
    sd = m["sd"]
    sxx = float(n - 1)
    sxy = (m["cxy"] or 0.0) * (n - 1) / sd if sd else 0.0
    syy = (m["vy"] or 0.0) * (n - 1)
    ybar = m["my"]
    eta = eta if eta is not None else 1.0 / (n + sxx)
    w = np.array(w0, dtype=float)
    out = []
    for step in range(iterations + 1):
        loss = 0.5 * (n * (w[0] - ybar) ** 2 + w[1] ** 2 * sxx - 2 * w[1] * sxy + syy)
        out.append((step, float(w[0]), float(w[1]), float(loss)))
        grad = np.array([n * (w[0] - ybar), sxx * w[1] - sxy])
        w = w - eta * grad
    return df.sparkSession.createDataFrame(out, "step int, w0 double, w1 double, loss double")


# --- many small matrices ----------------------------------------------------------

def dedupe_matrix_rows(df: DataFrame, matrix: str, row: str) -> DataFrame:
    """Keep one copy of each (matrix, row) pair; repeated records of a row are identical copies."""
    return df.dropDuplicates([matrix, row])


def _svd_per_matrix(pdf: pd.DataFrame, matrix: str, row: str, values: str, k: int | None,
                    mode: str) -> pd.DataFrame:
    pdf = pdf.sort_values(row)
    mat = np.vstack([np.asarray(v, dtype=float) for v in pdf[values]])
    u, s, vt = np.linalg.svd(mat, full_matrices=False)
    mid = pdf[matrix].iloc[0]
    if mode == "values":
        return pd.DataFrame({matrix: mid, "i": np.arange(1, len(s) + 1, dtype=np.int32),
                             "singular_value": s})
    kk = min(k, len(s))
    if mode == "reconstruct":
        approx = (u[:, :kk] * s[:kk]) @ vt[:kk, :]
        return pd.DataFrame({matrix: mid, row: pdf[row].to_numpy(dtype=np.int32),
                             values: list(approx)})
    m_rows, n_cols = mat.shape
    sse = float(np.sum(s[kk:] ** 2))
    return pd.DataFrame({matrix: [mid], "rows": [np.int32(m_rows)], "cols": [np.int32(n_cols)],
                         "k": [np.int32(kk)], "sse": [sse],
                         "ratio": [kk * (m_rows + n_cols + 1) / (m_rows * n_cols)]})


def _matrices(df: DataFrame, matrix: str, row: str, mode: str, k: int | None, values: str,
              schema: str) -> DataFrame:
    rows = dedupe_matrix_rows(df, matrix, row)
    return rows.groupBy(matrix).applyInPandas(
        lambda pdf: _svd_per_matrix(pdf, matrix, row, values, k, mode), schema)


def singular_values(df: DataFrame, matrix: str = "image_id", row: str = "row_idx",
                    values: str = "pixels") -> DataFrame:
    """Singular values (descending, uncentred) of every matrix stored one row per record.

    Each matrix is bounded in size, so one task factors it with LAPACK; matrices are spread
    over tasks by a shuffle on the matrix key.
    """
    return _matrices(df, matrix, row, "values", None, values,
                     f"{matrix} bigint, i int, singular_value double")


def rank_k_reconstruction(df: DataFrame, k: int = 10, matrix: str = "image_id",
                          row: str = "row_idx", values: str = "pixels") -> DataFrame:
    """Rows of the best rank-k approximation ``U_k S_k V_kᵀ`` of every matrix."""
    return _matrices(df, matrix, row, "reconstruct", k, values,
                     f"{matrix} bigint, {row} int, {values} array<double>")


def low_rank_compression(df: DataFrame, k: int = 10, matrix: str = "image_id",
                         row: str = "row_idx", values: str = "pixels") -> DataFrame:
    """Per matrix: shape, k, squared error of the rank-k approximation (the sum of the
    squared dropped singular values) and the storage ratio ``k(m+n+1)/(mn)``."""
    return _matrices(df, matrix, row, "compress", k, values,
                     f"{matrix} bigint, rows int, cols int, k int, sse double, ratio double")


def squared_error(a: DataFrame, b: DataFrame, key: Sequence[str], values: str) -> DataFrame:
    """Σ (a − b)² over matching rows of two matrices stored as arrays."""
    j = a.select(*key, F.col(values).alias("_a")).join(b.select(*key, F.col(values).alias("_b")), list(key))
    diff = F.aggregate(F.zip_with("_a", "_b", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, v: s + v)
    return j.agg(F.sum(diff).alias("sse"))


# --- one tall matrix ---------------------------------------------------------------

#: Triangular factors that one task stacks and reduces.
MERGED_FACTORS = 16


def triangular_factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the triangular factor R of all the rows ``x`` together; they have the same singular values."""
    factor = None
    for batch in batches:
        if len(batch):
            rows = np.vstack(batch["x"].tolist())
            factor = np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")
    if factor is not None:
        yield pd.DataFrame({"x": list(factor)})


def tall_matrix_svd(df: DataFrame, values: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, singular values (descending) and right singular vectors (columns) of the matrix with one
    array ``values`` per row, neither centred nor scaled.

    Each task reduces its rows to a triangular factor, and ``MERGED_FACTORS`` of these at a time are stacked
    and reduced again until one is left. Small singular values keep their digits, which sums of squares
    would lose. The entry largest in absolute value in each vector is positive. An empty table has
    no singular values; rows of different lengths are an error.
    """
    shape = df.agg(F.count("*").alias("rows"), F.min(F.size(values)).alias("least"), F.max(F.size(values)).alias("most")).first()
    if shape["least"] != shape["most"]:
        raise ValueError(f"rows of {shape['least']} to {shape['most']} values do not make a matrix")
    if not shape["most"]:
        return shape["rows"], np.zeros(0), np.zeros((0, 0))
    factors = cut_lineage(df.select(F.col(values).cast("array<double>").alias("x")).mapInPandas(triangular_factor, "x array<double>"))
    while (parts := factors.rdd.getNumPartitions()) > 1:
        factors = cut_lineage(factors.coalesce(-(-parts // MERGED_FACTORS)).mapInPandas(triangular_factor, "x array<double>"))
    _, singular, vectors = np.linalg.svd(np.array([row["x"] for row in factors.collect()]), full_matrices=False)
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    return shape["rows"], singular, (vectors * np.where(largest < 0, -1, 1)).T


def tall_matrix_compression(df: DataFrame, key: str, values: str, singular: np.ndarray,
                            vectors: np.ndarray) -> DataFrame:
    """Each row's factor (its row of U), its rank-k reconstruction and squared error, where k is the
    number of singular values given."""
    scale = np.divide(1, singular, out=np.zeros_like(singular), where=singular > singular.max(initial=0) * 1e-12)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.vstack(batch[values].tolist())
            inside = matrix @ vectors
            rebuilt = inside @ vectors.T
            yield pd.DataFrame({key: batch[key], "factor": list(inside * scale), "reconstructed": list(rebuilt),
                                "squared_error": ((matrix - rebuilt) ** 2).sum(axis=1)})

    return df.select(key, values).mapInPandas(
        compress, f"{key} {df.schema[key].dataType.simpleString()}, factor array<double>, "
                  "reconstructed array<double>, squared_error double")
