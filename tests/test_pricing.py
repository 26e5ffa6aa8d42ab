import threading

import numpy as np
import pytest

from pyspark.sql import functions as F
from tessera.plans import pricing as P

from oracle import assert_same

CASES = ["price_train_test_split", "review_score_imputation", "property_type_target_encoding",
         "price_model_frame", "feature_standardization", "price_log_target"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_preparation_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, tables), tables, getattr(P, name.upper() + "_SQL"))


def test_split_is_stable_under_repartitioning(spark, small_dir):
    a = {(r.listing_id, r.split) for r in P.split_listings(spark, small_dir).collect()}
    b = {(r.listing_id, r.split) for r in P.split_listings(spark, small_dir).repartition(7).collect()}
    assert a == b


def test_scaled_features_use_train_statistics(spark, small_dir):
    rows = P.price_feature_vectors(spark, small_dir).collect()
    train = np.array([r.features for r in rows if r.split == "train"])
    assert np.allclose(train.mean(0), 0, atol=1e-9)
    stds = train.std(0)
    assert np.all((np.abs(stds - 1) < 1e-9) | (stds == 0))


def _moments(x, y):
    return {"n": float(len(y)), "sy": y.sum(), "yy": y @ y, "sx": x.sum(0), "xy": x.T @ y, "xx": x.T @ x}


def test_lasso_search_is_flat_once_all_weights_vanish(spark, small_dir):
    rows = P.lasso_alpha_search(spark, small_dir).orderBy("alpha").collect()
    assert len(rows) == 50 and sum(r.best for r in rows) == 1
    tail = [r.mean_cv_mse for r in rows[-10:]]
    assert max(tail) - min(tail) < 1e-6 * max(tail)


def jobs_of(spark, run):
    """Number of Spark jobs that ``run`` starts."""
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = len(jobs())
    run()
    return len(jobs()) - before


def test_models_of_few_rows_are_fitted_side_by_side(spark):
    meet = threading.Barrier(2, timeout=30)
    assert sorted(P.fit_together(spark.range(3), meet.wait, meet.wait)) == [0, 1]


def test_lasso_coefficients_are_optimal(spark, small_dir):
    train = P.model_rows(spark, small_dir).where("split = 'train'").toPandas()
    x, y = np.array(train["features"].tolist(), dtype=float), train["label"].to_numpy(dtype=float)
    found = {r["term"]: r for r in P.lasso_coefficients(spark, small_dir, [2.0]).collect()}
    w = np.array([found[name]["weight"] for name in P.fe.MODEL_FEATURES])
    left = y - found["intercept"]["weight"] - x @ w
    pull = x.T @ left / len(y)  # at the optimum: the penalty for features in use, at most that for others
    assert abs(left.mean()) < 1e-6 and np.isclose(found["intercept"]["train_mse"], (left ** 2).mean())
    assert np.allclose(pull[w != 0], 2.0 * np.sign(w[w != 0]), atol=1e-5) and (np.abs(pull) <= 2.0 + 1e-5).all()


def test_log_search_scores_an_unpenalised_model_like_least_squares(spark, small_dir):
    rows = {r["alpha"]: r["mean_cv_mse"] for r in P.lasso_log_alpha_search(spark, small_dir, [1e-9, 1e9], folds=3).collect()}
    train = (P.model_rows(spark, small_dir).where("split = 'train' AND label > 0")
             .withColumn("fold", P.fe.fold_of(F.col("listing_id"), 3)).toPandas())
    x, y = np.array(train["features"].tolist(), dtype=float), np.log(train["label"].to_numpy(dtype=float))
    flat, free = [], []
    for fold in range(3):
        own = (train["fold"] == fold).to_numpy()
        design = np.column_stack([np.ones(len(x)), x])
        free.append(((y[own] - design[own] @ np.linalg.lstsq(design[~own], y[~own], rcond=None)[0]) ** 2).mean())
        flat.append(((y[own] - y[~own].mean()) ** 2).mean())
    assert np.isclose(rows[1e9], np.mean(flat)) and np.isclose(rows[1e-9], np.mean(free), rtol=1e-4)
