"""Exact quantiles against NumPy, on groups of very different values."""

import numpy as np

from tessera.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_of_all_kinds_of_groups(spark):
    rng = np.random.default_rng(5)
    groups = {"one": [7.0], "equal": [2.5] * 400, "wide": [-1.7e308, 1.7e308, 0.0, 5e-324, 1e-323, 1e300],
              "skewed": np.exp(rng.normal(size=3000) * 20), "normal": rng.normal(size=3001), "whole": rng.integers(9, 9000, 2000)}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("one", None), ("empty", None), (None, 1.0)]
    found = {r["g"]: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(5), ["g"], "v", PROBS).collect()}
    assert found.keys() == groups.keys()
    for name, values in groups.items():
        ordered = np.sort(np.asarray(values, dtype=float))
        at = (len(ordered) - 1) * np.array(PROBS)
        low, high = ordered[np.floor(at).astype(int)], ordered[np.ceil(at).astype(int)]
        assert found[name]["n"] == len(ordered)
        with np.errstate(over="ignore"):
            assert np.array_equal(found[name]["q"], low + (high - low) * (at - np.floor(at))), name


def test_quantiles_of_a_whole_table_with_infinities(spark):
    rows = [(v,) for v in (float("-inf"), 1.0, 2.0, 3.0, float("inf"), float("nan"))]
    table = spark.createDataFrame(rows, "v double")
    assert exact_quantiles(table, [], "v", [0.2, 0.4, 0.6]).first()["q"] == [1.0, 2.0, 3.0]
    assert exact_quantiles(table.limit(0), [], "v", [0.5]).count() == 0
