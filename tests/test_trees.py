import pickle
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import pricing


def test_searches_mark_one_best_row(spark, small_dir):
    tree = pricing.decision_tree_depth_search(spark, small_dir, range(1, 4), 3).collect()
    forest = pricing.random_forest_depth_search(spark, small_dir, range(1, 4), 3, trees=5).collect()
    boosted = pricing.gradient_boosting_grid(spark, small_dir, [5, 10], [0.1, 0.05], 3).collect()
    assert (len(tree), len(forest), len(boosted)) == (4, 3, 4)
    for rows in (tree, forest, boosted):
        best, = [r for r in rows if r["best"]]
        assert best["mean_cv_r2"] == max(r["mean_cv_r2"] for r in rows if r["mean_cv_r2"] is not None)
        assert best["train_r2"] is not None


def test_written_split_has_a_table_for_each_side(spark, small_dir, tmp_path):
    found = pricing.price_train_test_split(spark, small_dir, str(tmp_path))
    sides = {side: spark.read.parquet(str(tmp_path / side)).count() for side in ("train", "test")}
    assert {r["split"]: r["n"] for r in found.groupBy("split").agg(F.count("*").alias("n")).collect()} == sides


def test_tables_of_the_training_job_are_prepared_while_models_train(spark, small_dir, tmp_path, monkeypatch):
    class Trained(Exception):
        pass

    begun = {name: threading.Event() for name in ("write_split", "preparation")}
    for name, event in begun.items():
        monkeypatch.setattr(pricing, name, lambda *args, event=event: event.set())

    def train(vecs):
        assert all(event.wait(60) for event in begun.values())
        raise Trained

    monkeypatch.setattr(pricing, "fitted_models", train)
    with pytest.raises(Trained):
        pricing.price_model_training_job(spark, small_dir, str(tmp_path))
