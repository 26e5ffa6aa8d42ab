"""Price-model queries: split, model frame, learned statistics, feature vectors, tuned
models, predictions and the leaderboard.

All statistics and models are fitted on training rows only.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as fe
from tessera.operators import level_trees as lt
from tessera.operators import models as mo
from tessera.operators import trees as tr
from tessera.operators.cleaning import in_city
from tessera.operators.model_store import load_models, save_models
from tessera.plans.listings import listings
from tessera.session import cut_lineage, fresh_dir

LASSO_ALPHAS = [10 ** (-1 + 11 * i / 49) for i in range(50)]
LASSO_LOG_ALPHAS = [10 ** (-10 + 30 * i / 49) for i in range(50)]
TREE_DEPTHS = list(range(1, 20))
BOOSTING_ROUNDS = [100, 125, 250, 500, 1000, 1500, 2000]
BOOSTING_RATES = [0.1, 0.05, 0.01, 0.005]
SVR_CS = [10 ** (-2 + 4 * i / 9) for i in range(10)]
SVR_GAMMAS = [10 ** (-5 + 6 * j / 7) for j in range(8)]
FOREST_TREES = 200


def split_listings(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return fe.train_test_split(listings(spark, tables_dir), seed=seed)


def write_split(rows: DataFrame, out: str) -> None:
    """Write the listings of each side as tables ``train`` and ``test``."""
    for side in ("train", "test"):
        rows.where(F.col("split") == side).write.mode("overwrite").parquet(os.path.join(out, side))


def price_train_test_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           seed: int = 0) -> DataFrame:
    """Seeded split, written as tables ``train`` and ``test`` below ``out_dir``."""
    out = out_dir or fresh_dir(spark, "split")
    write_split(split_listings(spark, tables_dir, seed), out)
    return spark.read.parquet(*[os.path.join(out, side) for side in ("train", "test")]).select("listing_id", "split")


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned modelling rows of both sides."""
    return fe.model_frame(split_listings(spark, tables_dir))


def price_model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_frame(spark, tables_dir)


def review_score_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.review_imputation(fe.usable_rows(split_listings(spark, tables_dir)))


def property_type_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.target_encoding(fe.usable_rows(split_listings(spark, tables_dir)))


def feature_standardization(spark: SparkSession, tables_dir: str, ddof: int = 0) -> DataFrame:
    return fe.standardization(model_frame(spark, tables_dir), ddof=ddof)


def price_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.feature_vectors(model_frame(spark, tables_dir))


def price_log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.log_target(model_frame(spark, tables_dir))


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows that models can learn from, stored once: every feature is present."""
    return complete(cut_lineage(price_feature_vectors(spark, tables_dir)))


def complete(vecs: DataFrame) -> DataFrame:
    return vecs.where(F.forall("raw_features", lambda v: v.isNotNull()))


def _alpha_table(spark, results, best) -> DataFrame:
    return spark.createDataFrame([(float(a), float(m), a == best) for a, m in results],
                                 "alpha double, mean_cv_mse double, best boolean")


def _lasso_search(spark, vecs: DataFrame, label: str, alphas, folds: int = 10):
    train = vecs.where((F.col("split") == "train") & F.col(label).isNotNull())
    moments = mo.fold_moments(train, "features", label, folds)
    results = mo.lasso_cv(moments, alphas)
    return moments, results, mo.best_alpha(results)


def lasso_alpha_search(spark: SparkSession, tables_dir: str, alphas=None, folds: int = 10) -> DataFrame:
    vecs = model_rows(spark, tables_dir)
    _, results, best = _lasso_search(spark, vecs, "label", alphas or LASSO_ALPHAS, folds)
    return _alpha_table(spark, results, best)


def _log_vectors(spark, tables_dir) -> DataFrame:
    vecs = model_rows(spark, tables_dir)
    return vecs.withColumn("label", F.when(F.col("label") > 0, F.log("label")))


def lasso_log_alpha_search(spark: SparkSession, tables_dir: str, alphas=None, folds: int = 10) -> DataFrame:
    _, results, best = _lasso_search(spark, _log_vectors(spark, tables_dir), "label",
                                     alphas or LASSO_LOG_ALPHAS, folds)
    return _alpha_table(spark, results, best)


def lasso_model(spark, vecs: DataFrame, alphas, folds: int = 10):
    moments, _, best = _lasso_search(spark, vecs, "label", alphas, folds)
    total = mo._sum_moments(list(moments.values()))
    b, w = mo.lasso_fit(total, best)
    return b, w, mo.moments_mse(total, b, w), best


def lasso_coefficients(spark: SparkSession, tables_dir: str, alphas=None) -> DataFrame:
    b, w, mse, _ = lasso_model(spark, model_rows(spark, tables_dir), alphas or LASSO_ALPHAS)
    rows = [(t, float(v), mse, float(np.sqrt(mse))) for t, v in zip(["intercept", *fe.MODEL_FEATURES], [b, *w])]
    return spark.createDataFrame(rows, "term string, weight double, train_mse double, train_rmse double")


def linear_prediction(df: DataFrame, b: float, w, features: str = "features") -> DataFrame:
    expr = F.lit(float(b))
    for j, v in enumerate(w):
        expr = expr + F.lit(float(v)) * F.col(features)[j]
    return df.withColumn("prediction", expr)


def _train_test_r2(model: tr.TreeModel, data: DataFrame) -> tuple[float | None, float | None]:
    pred = tr.with_prediction(data, model)
    scores = {r["split"]: r["r2"] for r in mo.regression_scores(pred, by=["split"]).collect()}
    return scores.get("train"), scores.get("test")


def fits_task(train: DataFrame) -> bool:
    return train.limit(tr.TASK_ROWS + 1).count() <= tr.TASK_ROWS


def best_depth(scores: dict[int, float]) -> int:
    return min(scores, key=lambda d: (-scores[d], d))


def tune_depth(train: DataFrame, grow, depths, folds: int) -> tuple[tr.Sample, dict[int, float], int]:
    """Training rows, mean held-out R² per depth and the best depth, from one deep model per fold."""
    sample = tr.training_sample(train, folds)

    def score(sample, fit, held, _):
        return tr.depth_scores(sample, grow(sample, fit, max(depths)), held, depths)

    means = tr.cross_validate(train.sparkSession, sample, folds, [0], score)[0]
    scores = dict(zip(depths, means.tolist()))
    return sample, scores, best_depth(scores)


def tune_large_depth(train: DataFrame, depths, folds: int, trees: int | None = None) -> tuple[lt.Rows, dict[int, float], int]:
    """The same for training rows that stay in Spark: a tree, or a forest of ``trees``."""
    rows = lt.training_rows(train, folds)
    scores = dict(zip(depths, lt.depth_scores(rows, folds, depths, trees).tolist()))
    return rows, scores, best_depth(scores)


def tuned_tree(train: DataFrame, depths=TREE_DEPTHS, folds: int = 10) -> tuple[dict, int, tr.TreeModel, tr.TreeModel]:
    """Depth scores, best depth, the tree refitted at that depth, and one without a depth limit."""
    if not fits_task(train):
        rows, scores, best = tune_large_depth(train, depths, folds)
        return scores, best, *lt.fit_trees(rows, [-1], best), *lt.fit_trees(rows, [-1], None)
    sample, scores, best = tune_depth(train, tr.grow_one, depths, folds)
    rows = np.arange(len(sample.label))
    tuned, full = tr.fit_models(train.sparkSession, sample, [partial(tr.grow_one, rows=rows, depth=d) for d in (best, None)])
    return scores, best, tuned, full


def tuned_forest(train: DataFrame, depths=TREE_DEPTHS, folds: int = 10,
                 trees: int = FOREST_TREES) -> tuple[dict, int, tr.TreeModel]:
    """Depth scores, best depth and the forest refitted at that depth."""
    if not fits_task(train):
        rows, scores, best = tune_large_depth(train, depths, folds, trees)
        return scores, best, *lt.fit_trees(rows, [-1], best, trees)
    sample, scores, best = tune_depth(
        train, lambda sample, fit, depth: tr.grow_forest(sample, fit, trees, depth), depths, folds)
    return scores, best, tr.fit_forest(train.sparkSession, sample, trees, best)


def tuned_boosting(train: DataFrame, rounds=BOOSTING_ROUNDS, rates=BOOSTING_RATES,
                   folds: int = 5, rows: lt.Rows | None = None) -> tuple[dict, tuple[int, float], tr.TreeModel]:
    """Scores per (rounds, rate), the best setting and the model of all training rows at it; ``rows`` are the stored
    training rows, if there are any yet.

    The models of all rows grow beside those of the search, one per rate: its first rounds are the shorter model, so none
    has to grow alone once the best setting is known.
    """
    rows = rows or lt.training_rows(train, folds)
    held = list(range(folds)) * len(rates)
    models = lt.fit_boosted(rows, [-1] * len(rates) + held, [*rates, *(rate for rate in rates for _ in range(folds))], max(rounds))
    whole, models = dict(zip(rates, models)), models[len(rates):]
    found = lt.held_out_scores(rows, models, held, partial(tr.round_predictions, rounds=rounds))
    means = np.nanmean(found.reshape(len(rates), folds, len(rounds)), axis=1)
    scores = {(r, rate): float(means[i][j]) for i, rate in enumerate(rates) for j, r in enumerate(rounds)}
    best = min(scores, key=lambda k: (-scores[k], k[0], -k[1]))
    return scores, best, replace(whole[best[1]], trees=whole[best[1]].trees[:best[0]])


SEARCH_SCHEMA = "max_depth int, mean_cv_r2 double, best boolean, train_r2 double, test_r2 double"


def _search_rows(scores: dict[int, float], best: int, r2: tuple[float | None, float | None]) -> list[tuple]:
    return [(int(d), v, d == best, *(r2 if d == best else (None, None))) for d, v in scores.items()]


def decision_tree_depth_search(spark: SparkSession, tables_dir: str, depths=TREE_DEPTHS, folds: int = 10) -> DataFrame:
    """Held-out R² of a regression tree per depth, and the scores of one without a limit."""
    vecs = model_rows(spark, tables_dir)
    scores, best, tuned, full = tuned_tree(vecs.where("split = 'train'"), depths, folds)
    rows = _search_rows(scores, best, _train_test_r2(tuned, vecs))
    return spark.createDataFrame([*rows, (None, None, False, *_train_test_r2(full, vecs))], SEARCH_SCHEMA)


def random_forest_depth_search(spark: SparkSession, tables_dir: str, depths=TREE_DEPTHS, folds: int = 10,
                               trees: int = FOREST_TREES) -> DataFrame:
    """Held-out R² of a random forest per depth."""
    vecs = model_rows(spark, tables_dir)
    scores, best, model = tuned_forest(vecs.where("split = 'train'"), depths, folds, trees)
    return spark.createDataFrame(_search_rows(scores, best, _train_test_r2(model, vecs)), SEARCH_SCHEMA)


def gradient_boosting_grid(spark: SparkSession, tables_dir: str, rounds=BOOSTING_ROUNDS, rates=BOOSTING_RATES,
                           folds: int = 5) -> DataFrame:
    """Held-out R² of boosted depth-3 trees per number of rounds and learning rate."""
    vecs = model_rows(spark, tables_dir)
    scores, best, model = tuned_boosting(vecs.where("split = 'train'"), rounds, rates, folds)
    r2 = _train_test_r2(model, vecs)
    rows = [(int(r), float(rate), v, (r, rate) == best, *(r2 if (r, rate) == best else (None, None)))
            for (r, rate), v in sorted(scores.items())]
    return spark.createDataFrame(rows, "rounds int, learning_rate double, mean_cv_r2 double, best boolean, "
                                       "train_r2 double, test_r2 double")


IMPORTANCE_SCHEMA = "feature string, importance double, rank int"


def boosting_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importances of the boosting model refitted on all training rows at the tuned setting."""
    _, _, model = tuned_boosting(model_rows(spark, tables_dir).where("split = 'train'"))
    return spark.createDataFrame(model.importances(fe.MODEL_FEATURES), IMPORTANCE_SCHEMA)


KERNEL_GAMMA = 5.0
KERNEL_ALPHA = 0.01
KERNEL_CENTRES = 300


def kernel_ridge(spark, tables_dir, gamma=KERNEL_GAMMA, alpha=KERNEL_ALPHA, centres=KERNEL_CENTRES):
    vecs = model_rows(spark, tables_dir).persist()
    train = vecs.where(F.col("split") == "train")
    c = mo.nystrom_centres(train, "raw_features", centres)
    coef = mo.kernel_ridge_fit(train, "raw_features", gamma, alpha, c)
    pred = mo.kernel_predict(vecs, "raw_features", c, coef, gamma)
    return vecs, pred


def kernel_ridge_price_model(spark: SparkSession, tables_dir: str, gamma: float = KERNEL_GAMMA,
                             alpha: float = KERNEL_ALPHA, centres: int = KERNEL_CENTRES) -> DataFrame:
    vecs, pred = kernel_ridge(spark, tables_dir, gamma, alpha, centres)
    scores = {r["split"]: r["r2"] for r in mo.regression_scores(pred, by=["split"]).collect()}
    vecs.unpersist()
    return spark.createDataFrame([(gamma, alpha, scores.get("train"), scores.get("test"))],
                                 "gamma double, alpha double, train_r2 double, test_r2 double")


# --- the whole job ---------------------------------------------------------------------


def fit_together(train: DataFrame, *fits: Callable[[], Any]) -> list:
    """Results of ``fits``. While the training rows fit a task, the fits run side by side, so that one uses the cores
    which another leaves free."""
    with ThreadPoolExecutor(len(fits) if fits_task(train) else 1) as pool:
        return [found.result() for found in [pool.submit(fit) for fit in fits]]


def fitted_models(vecs: DataFrame) -> tuple[dict, dict]:
    """Tune and fit every model on the training rows of ``vecs``.

    Returns per model a function that adds ``prediction`` to feature rows (null where a feature is
    missing), and the models of ``CHOSEN``.
    """
    known = complete(vecs)
    train = known.where("split = 'train'")
    spark = vecs.sparkSession
    log_label = F.when(F.col("label") > 0, F.log("label"))

    def kernel():
        centres = mo.nystrom_centres(train, "raw_features", KERNEL_CENTRES)
        return centres, mo.kernel_ridge_fit(train, "raw_features", KERNEL_GAMMA, KERNEL_ALPHA, centres)

    # the short fits first: their many small jobs would wait for the long tasks of forests and boosting
    rows, (centres, coef), (b, w, _, _), (lb, lw, _, _), (_, _, tree, full), (*_, by_svr) = fit_together(
        train, lambda: lt.training_rows(train, 5), kernel, lambda: lasso_model(spark, known, LASSO_ALPHAS),
        lambda: lasso_model(spark, known.withColumn("label", log_label), LASSO_LOG_ALPHAS), lambda: tuned_tree(train),
        lambda: _svr(known, SVR_GAMMAS, SVR_CS, 5, SVR_FEATURES, SVR_ROUNDS))
    (_, _, boosted), (_, _, forest) = fit_together(train, lambda: tuned_boosting(train, rows=rows), lambda: tuned_forest(train))

    def where_complete(predict):
        return lambda df: predict(complete(df)).unionByName(
            df.where(~F.forall("raw_features", lambda v: v.isNotNull())), allowMissingColumns=True)

    return {
        "lasso": where_complete(lambda df: linear_prediction(df, b, w)),
        "lasso_log": where_complete(lambda df: linear_prediction(df.withColumn("label", log_label), lb, lw)),
        "tree_unpruned": lambda df: tr.with_prediction(df, full),
        "tree_tuned": lambda df: tr.with_prediction(df, tree),
        "random_forest": lambda df: tr.with_prediction(df, forest),
        "gradient_boosting": lambda df: tr.with_prediction(df, boosted),
        "kernel_ridge": where_complete(lambda df: mo.kernel_predict(df, "raw_features", centres, coef, KERNEL_GAMMA)),
        "rbf_svr": lambda df: tr.with_prediction(df, by_svr, "features"),
    }, {"tree_tuned": tree, "gradient_boosting": boosted, "rbf_svr": by_svr}


PREDICTION_MODELS = ["lasso", "tree_tuned", "random_forest", "gradient_boosting", "rbf_svr", "kernel_ridge"]
CHOSEN = ["tree_tuned", "gradient_boosting", "rbf_svr"]


def price_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted price of every test row from each fitted model; null where a feature is missing."""
    vecs = cut_lineage(price_feature_vectors(spark, tables_dir))
    models, _ = fitted_models(vecs)
    test = vecs.where("split = 'test'")
    return reduce(DataFrame.unionByName, [
        models[name](test).select("listing_id", F.lit(name).alias("model"), F.col("label").alias("price"), "prediction")
        for name in PREDICTION_MODELS])


def price_model_training_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, prepare, tune and fit every model, score them on train and test, and write the
    split tables, the leaderboard, the boosting importances and the chosen models below ``out_dir``."""
    out = out_dir or fresh_dir(spark, "price_models")
    with ThreadPoolExecutor(2) as pool:  # many small jobs that no model waits for
        written = pool.submit(write_split, split_listings(spark, tables_dir), out)
        prepared = pool.submit(preparation, spark, tables_dir)
        vecs = cut_lineage(price_feature_vectors(spark, tables_dir))
        models, chosen_models = fitted_models(vecs)
        written.result()

    def row(name: str) -> tuple:
        scores = {r["split"]: r for r in mo.regression_scores(models[name](vecs), by=["split"]).collect()}
        sides = [scores.get(side) for side in ("train", "test")]
        return name, *[side and side[score] for score in ("r2", "mse", "rmse") for side in sides]

    with ThreadPoolExecutor(len(models)) as pool:
        scored = pool.map(row, models)
        save_models(spark, os.path.join(out, "models"), chosen_models, prepared.result())
        rows = list(scored)
    chosen = [r for r in rows if r[0] in CHOSEN]
    means = [float(np.mean([r[i] for r in chosen])) if all(r[i] is not None for r in chosen) else None for i in (1, 2)]
    rows.append(("mean_of_chosen", *means, None, None, None, None))
    board = spark.createDataFrame(rows, "model string, train_r2 double, test_r2 double, train_mse double, "
                                        "test_mse double, train_rmse double, test_rmse double")
    board.write.mode("overwrite").parquet(os.path.join(out, "leaderboard"))
    spark.createDataFrame(chosen_models["gradient_boosting"].importances(fe.MODEL_FEATURES), IMPORTANCE_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(out, "boosting_importance"))
    return spark.read.parquet(os.path.join(out, "leaderboard"))


def preparation(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """What the features of the price models were prepared with, as small tables."""
    rows = fe.usable_rows(split_listings(spark, tables_dir))
    imputation, encoding = fe.review_imputation(rows), cut_lineage(fe.target_encoding(rows))
    return {"imputation": imputation, "encoding": encoding,
            "scaling": fe.standardization(fe.encoded(rows, imputation, encoding).where(in_city()))}


def save_chosen_models(spark: SparkSession, tables_dir: str, models_dir: str) -> None:
    """Tune the models of ``CHOSEN`` on the priced training listings and save them below ``models_dir``."""
    known = model_rows(spark, tables_dir)
    train = known.where("split = 'train'")
    boosted, by_svr, tree = fit_together(
        train, lambda: tuned_boosting(train)[2], lambda: _svr(known, SVR_GAMMAS, SVR_CS, 5, SVR_FEATURES, SVR_ROUNDS)[-1],
        lambda: tuned_tree(train)[2])
    save_models(spark, models_dir, {"tree_tuned": tree, "gradient_boosting": boosted, "rbf_svr": by_svr}, preparation(spark, tables_dir))


def unpriced_listing_estimates(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Price estimates for every listing without a price: one per chosen model, and their mean.

    The models come from ``models_dir``, where ``price_model_training_job`` keeps them (its folder
    ``models``); without a folder they are trained and saved first. A listing outside the city or without
    bedrooms, beds or included guests gets no estimate.
    """
    if models_dir is None:
        models_dir = fresh_dir(spark, "models")
        save_chosen_models(spark, tables_dir, models_dir)
    models, prepared = load_models(spark, models_dir)
    rows = fe.encoded(split_listings(spark, tables_dir).where("price IS NULL"), prepared["imputation"], prepared["encoding"])
    # without coordinates in the city there is no complete feature vector, so no prediction
    rows = rows.withColumn("latitude", F.when(in_city(), F.col("latitude")))
    found = fe.feature_vectors(rows, scaling=prepared["scaling"])
    for name in CHOSEN:
        column = "features" if name == "rbf_svr" else "raw_features"
        found = tr.with_prediction(found, models[name], column).withColumnRenamed("prediction", name)
    return found.select("listing_id", *CHOSEN, (sum(map(F.col, CHOSEN[1:]), F.col(CHOSEN[0])) / len(CHOSEN)).alias("estimate"))


# DuckDB statements stating what the preparation queries return.
_SPLIT = """(SELECT *, CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS BIGINT)
                          / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split FROM listings)"""
_USABLE = f"(SELECT * FROM {_SPLIT} WHERE price IS NOT NULL AND bedrooms IS NOT NULL AND beds IS NOT NULL)"

PRICE_TRAIN_TEST_SPLIT_SQL = f"SELECT listing_id, split FROM {_SPLIT}"

REVIEW_SCORE_IMPUTATION_SQL = f"""
SELECT 'review_scores_rating' AS column_name, count(review_scores_rating) AS rows_used,
       avg(review_scores_rating) AS fill_value FROM {_USABLE} WHERE split = 'train'
"""

PROPERTY_TYPE_TARGET_ENCODING_SQL = f"""
SELECT property_type, count(*) AS n, avg(price) AS mean_price, median(price) AS median_price,
       (median(price) + avg(price)) / 2 AS code, false AS is_default
FROM {_USABLE} WHERE split = 'train' AND property_type IS NOT NULL GROUP BY property_type
UNION ALL
SELECT NULL, count(*), avg(price), median(price), (median(price) + avg(price)) / 2, true
FROM {_USABLE} WHERE split = 'train'
"""

PRICE_MODEL_FRAME_SQL = f"""
WITH u AS {_USABLE},
f AS (SELECT avg(review_scores_rating) AS fill FROM u WHERE split = 'train'),
e AS (SELECT property_type, (median(price) + avg(price)) / 2 AS code FROM u WHERE split = 'train'
      AND property_type IS NOT NULL GROUP BY property_type),
d AS (SELECT (median(price) + avg(price)) / 2 AS code FROM u WHERE split = 'train')
SELECT u.listing_id, u.split, u.price, u.latitude, u.longitude, coalesce(e.code, d.code) AS property_code,
       u.bedrooms, u.beds, u.guests_included, coalesce(u.review_scores_rating, f.fill) AS reviews
FROM u CROSS JOIN f CROSS JOIN d LEFT JOIN e ON u.property_type = e.property_type
WHERE u.latitude > 39 AND u.latitude < 41 AND u.longitude > -4 AND u.longitude < -2
"""

FEATURE_STANDARDIZATION_SQL = f"""
WITH m AS ({PRICE_MODEL_FRAME_SQL}) SELECT * FROM (
""" + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std FROM m WHERE split = 'train'"
    for i, f in enumerate(fe.MODEL_FEATURES)) + ")"

PRICE_LOG_TARGET_SQL = f"""
SELECT listing_id, split, price, CASE WHEN price > 0 THEN ln(price) END AS log_price
FROM ({PRICE_MODEL_FRAME_SQL})
"""


# --- RBF support-vector regression (random Fourier features) -------------------------

SVR_FEATURES = 100
SVR_ROUNDS = 15


def _svr(vecs, gammas, cs, folds, width, rounds):
    from tessera.operators import svr
    vecs = vecs.withColumn("_fold", fe.fold_of(F.col("listing_id"), folds))
    train = vecs.where(F.col("split") == "train")
    grid = svr.SvrGrid(gammas, cs, folds, width=width)
    weights, medians, maps = svr.train_svr_grid(train, grid, rounds=rounds)
    scores = svr.heldout_r2(train, weights, medians, maps, grid)
    best = max(scores, key=lambda key: (scores[key], -key[1], -key[0]))
    refit = grid.models.index((best[0], best[1], folds))
    return scores, best, svr.SvrModel(weights[refit], float(medians[folds]), *maps[best[0]])


def rbf_svr_grid(spark: SparkSession, tables_dir: str, gammas=None, cs=None, folds: int = 5,
                 width: int = SVR_FEATURES, rounds: int = SVR_ROUNDS) -> DataFrame:
    """Cross-validated (C, γ) grid of ε-insensitive RBF regression on scaled features, with
    the kernel approximated by ``width`` random Fourier features."""
    gammas, cs = gammas or SVR_GAMMAS, cs or SVR_CS
    vecs = model_rows(spark, tables_dir)
    scores, best, model = _svr(vecs, gammas, cs, folds, width, rounds)
    pred = tr.with_prediction(vecs, model, "features")
    split_scores = {r["split"]: r["r2"] for r in mo.regression_scores(pred, by=["split"]).collect()}
    rows = []
    for (g, c), v in sorted(scores.items()):
        is_best = (g, c) == best
        rows.append((float(cs[c]), float(gammas[g]), v, is_best,
                     split_scores.get("train") if is_best else None,
                     split_scores.get("test") if is_best else None))
    return spark.createDataFrame(rows, "c double, gamma double, mean_cv_r2 double, best boolean, "
                                       "train_r2 double, test_r2 double")
