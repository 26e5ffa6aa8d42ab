"""House-price least squares, order cost roll-ups and image compression queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning as c
from tessera.operators import linalg as la
from tessera.session import fresh_dir, read_table

HOUSE_CUTOFFS = [("sale_price", 50000, 1e10), ("gr_liv_area", 0, 4000)]


def houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "house_sales")


def kept_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The house-price job's rows: three columns inside the value cutoffs."""
    df = c.select_columns(houses(spark, tables_dir), ["sale_price", "gr_liv_area", "year_built"])
    return c.range_cutoffs(df, HOUSE_CUTOFFS)


def house_price_least_squares(spark: SparkSession, tables_dir: str,
                              predictors: list[str] | None = None) -> DataFrame:
    preds = predictors or ["gr_liv_area", "year_built"]
    weights, _ = la.least_squares(houses(spark, tables_dir), "sale_price", preds)
    return la.weights_frame(spark, ["intercept", *preds], weights)


def house_price_cutoff_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights, n = la.least_squares(kept_houses(spark, tables_dir), "sale_price", ["gr_liv_area"])
    return la.weights_frame(spark, ["intercept", "gr_liv_area"], weights, n)


def house_price_fitted_line(spark: SparkSession, tables_dir: str, points: int = 1000,
                            pad: float = 500.0) -> DataFrame:
    return la.fitted_line(kept_houses(spark, tables_dir), "sale_price", "gr_liv_area", points, pad)


def house_price_gradient_descent(spark: SparkSession, tables_dir: str, iterations: int = 2000,
                                 eta: float | None = None) -> DataFrame:
    return la.gradient_descent(kept_houses(spark, tables_dir), "sale_price", "gr_liv_area",
                               iterations, eta)


def order_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return la.cost_rollup(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"),
                          group="l_orderkey", item="l_partkey", quantity="l_quantity",
                          cost_key="p_partkey", unit_cost="p_retailprice")


def embedding_svd_compression(spark: SparkSession, tables_dir: str, k: int = 10,
                              out_dir: str | None = None) -> DataFrame:
    """Rank-k compression of the embedding table, one row per vector.

    Vectors that are null or hold a null, NaN or infinity are left out. Writes the singular values
    with their vectors (table ``components``) and the total squared error with the storage ratio
    (table ``summary``) below ``out_dir``.
    """
    whole = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    rows = (read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>"))
            .where(F.col("embedding").isNotNull() & whole))
    m, singular, vectors = la.tall_matrix_svd(rows, "embedding")
    k, n = min(k, len(singular)), len(vectors)
    result = la.tall_matrix_compression(rows, "vec_id", "embedding", singular[:k], vectors[:, :k])
    out = out_dir or fresh_dir(spark, "svd")
    components = spark.createDataFrame([(i + 1, float(singular[i]), vectors[:, i].tolist()) for i in range(k)],
                                       "i int, singular_value double, vector array<double>")
    components.write.parquet(os.path.join(out, "components"))
    ratio = k * (m + n + 1) / (m * n) if m and n else None
    spark.createDataFrame([(m, n, k, float((singular[k:] ** 2).sum()), ratio)],
                          "rows long, cols int, k int, sse double, ratio double").write.parquet(os.path.join(out, "summary"))
    return result


def image_singular_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return la.singular_values(read_table(spark, tables_dir, "image_rows"))


def image_rank_k_reconstruction(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return la.rank_k_reconstruction(read_table(spark, tables_dir, "image_rows"), k)


def image_low_rank_compression(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return la.low_rank_compression(read_table(spark, tables_dir, "image_rows"), k)


# DuckDB statements stating what some of these queries return.
HOUSE_PRICE_FITTED_LINE_SQL = """
WITH k AS (SELECT * FROM house_sales WHERE sale_price > 50000 AND sale_price < 1e10
           AND gr_liv_area > 0 AND gr_liv_area < 4000),
f AS (SELECT regr_slope(sale_price, gr_liv_area) AS b1, regr_intercept(sale_price, gr_liv_area) AS b0,
             min(gr_liv_area) - 500.0 AS lo, max(gr_liv_area) + 500.0 AS hi FROM k)
SELECT CAST(p AS INTEGER) AS point, lo + (p - 1) * (hi - lo) / 999.0 AS x,
       b0 + b1 * (lo + (p - 1) * (hi - lo) / 999.0) AS y_hat
FROM f, range(1, 1001) t(p)
"""

HOUSE_PRICE_CUTOFF_FIT_SQL = """
WITH k AS (SELECT * FROM house_sales WHERE sale_price > 50000 AND sale_price < 1e10
           AND gr_liv_area > 0 AND gr_liv_area < 4000)
SELECT 'intercept' AS term, regr_intercept(sale_price, gr_liv_area) AS weight, count(*) AS n FROM k
UNION ALL
SELECT 'gr_liv_area', regr_slope(sale_price, gr_liv_area), count(*) FROM k
"""

ORDER_COST_ROLLUP_SQL = """
SELECT l_orderkey, CAST(round_even(sum(CAST(p_retailprice AS DECIMAL(20,6)) * CAST(l_quantity AS DECIMAL(20,6))), 2) AS DOUBLE) AS cost
FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY l_orderkey
"""
