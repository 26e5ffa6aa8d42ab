import numpy as np
import pytest

from tessera.plans import listings as L
from tessera.plans import listings_sql as Q

from oracle import assert_same, duck

CASES = {
    "postal_code_cleaning": Q.POSTAL_CODE_CLEANING,
    "city_bounding_box": Q.CITY_BOUNDING_BOX,
    "house_range_cutoffs": Q.HOUSE_RANGE_CUTOFFS,
    "plausible_listing_rows": Q.PLAUSIBLE_LISTING_ROWS,
    "listings_stats_load": Q.LISTINGS_STATS_LOAD,
    "listings_csv_export": Q.LISTINGS_CSV_EXPORT,
    "listing_distinct_counts": Q.LISTING_DISTINCT_COUNTS,
    "listing_category_levels": Q.LISTING_CATEGORY_LEVELS,
    "listing_column_profile": Q.LISTING_COLUMN_PROFILE,
    "listing_numeric_summary": Q.LISTING_NUMERIC_SUMMARY,
    "property_type_frequency": Q.PROPERTY_TYPE_FREQUENCY,
    "top_neighbourhoods_by_entire_apartments": Q.TOP_NEIGHBOURHOODS_BY_ENTIRE_APARTMENTS,
    "least_listed_neighbourhoods": Q.LEAST_LISTED_NEIGHBOURHOODS,
    "mean_price_by_room_type_strict": Q.MEAN_PRICE_BY_ROOM_TYPE_STRICT,
    "first_n_mean_price_by_room_type": Q.FIRST_N_MEAN_PRICE_BY_ROOM_TYPE,
    "mean_price_by_neighbourhood": Q.MEAN_PRICE_BY_NEIGHBOURHOOD,
    "median_price_by_property_type": Q.MEDIAN_PRICE_BY_PROPERTY_TYPE,
    "room_type_price_vs_city": Q.ROOM_TYPE_PRICE_VS_CITY,
    "top_neighbourhoods_by_mean_price": Q.TOP_NEIGHBOURHOODS_BY_MEAN_PRICE,
    "top_supported_neighbourhoods_with_area": Q.TOP_SUPPORTED_NEIGHBOURHOODS_WITH_AREA,
    "area_bedroom_bar_totals": Q.AREA_BEDROOM_BAR_TOTALS,
    "bedroom_distribution_by_neighbourhood": Q.BEDROOM_DISTRIBUTION_BY_NEIGHBOURHOOD,
    "three_bedroom_share": Q.THREE_BEDROOM_SHARE,
    "price_histogram": Q.PRICE_HISTOGRAM,
    "price_capacity_scatter_bins": Q.PRICE_CAPACITY_SCATTER_BINS,
    "price_box_summary_by_room_type": Q.PRICE_BOX_SUMMARY_BY_ROOM_TYPE,
    "size_covariance_by_neighbourhood": Q.SIZE_COVARIANCE_BY_NEIGHBOURHOOD,
    "size_correlation_by_neighbourhood": Q.SIZE_CORRELATION_BY_NEIGHBOURHOOD,
    "collinear_features": Q.COLLINEAR_FEATURES,
    "area_feature_scan": Q.AREA_FEATURE_SCAN,
    "area_feature_bounds": Q.AREA_FEATURE_BOUNDS,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_listing_query_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same(getattr(L, name)(spark, tables), tables, CASES[name])


def test_first_n_mean_with_short_prefix(spark, small_dir):
    got = {r.room_type: r.mean_price for r in L.first_n_mean_price_by_room_type(spark, small_dir, n=3).collect()}
    sql = Q.FIRST_N_MEAN_PRICE_BY_ROOM_TYPE.replace("1000", "3")
    want = dict(duck(small_dir).execute(f"SELECT room_type, mean_price FROM ({sql})").fetchall())
    assert got.keys() == want.keys()
    for k in got:
        assert (got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-9


def test_approx_quantiles_rank_error(spark, small_dir):
    rows = L.approx_price_quantiles_by_neighbourhood(spark, small_dir).collect()
    con = duck(small_dir)
    for r in rows:
        prices = sorted(p for (p,) in con.execute(
            "SELECT price FROM listings WHERE price IS NOT NULL AND neighbourhood = ?",
            [r.neighbourhood]).fetchall())
        assert r.n == len(prices)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(prices) if v == q]
            assert ranks
            import math
            target = max(1, math.ceil(p * r.n))
            assert min(abs(k - target) for k in ranks) <= 0.01 * r.n + 1


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from tessera.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(0)
    rows = [("a" if i % 3 else "b", float(rng.integers(0, 50))) for i in range(3000)]
    rows += [("c", 1.0), ("c", 2.0), ("c", 4.0), ("c", 10.0), ("d", 7.0), ("c", None), ("e", 5.0), ("e", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g in "abcde":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1], np.quantile(vals, [0.25, 0.5, 0.75]))
    assert got["c"][1] == [1.75, 3.0, 5.5]
    whole = exact_quantiles(df, [], "v", [0.5]).first()
    assert whole.q[0] == float(np.median([v for _, v in rows if v is not None]))


def test_map_file_holds_every_area_with_current_counts(spark, odd_dir, tmp_path):
    import json

    found = {r.feature_id: r for r in L.area_map_export(spark, odd_dir, str(tmp_path / "map")).collect()}
    text = "".join(p.read_text() for p in (tmp_path / "map").glob("part-*"))
    features = {f["id"]: f for f in json.loads(text)["features"]}
    areas = spark.read.parquet(f"{odd_dir}/area_features.parquet").collect()
    listings = spark.read.parquet(f"{odd_dir}/listings.parquet").collect()
    assert set(features) == set(found) == {r.feature_id for r in areas}
    for area in areas:
        counts = {}
        for r in listings:
            if r.bedrooms is not None and (r.neighbourhood or "").strip().lower() == area.name.strip().lower():
                counts[r.bedrooms] = counts.get(r.bedrooms, 0) + 1
        assert [(b.bedrooms, b.total) for b in found[area.feature_id].avgbedrooms] == sorted(counts.items())
        assert features[area.feature_id]["geometry"]["coordinates"] == json.loads(area.coordinates)


def test_density_equals_the_full_sum_over_all_prices(spark):
    from tessera.operators.summaries import group_density

    rng = np.random.default_rng(9)
    groups = {"near": rng.normal(100, 20, 300).round(), "far": np.append(rng.normal(50, 2, 400).round(1), 9000.0),
              "equal": np.full(3, 40.0), "zero": np.zeros(2), "one": np.array([5.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("near", None)]
    found = group_density(spark.createDataFrame(rows, "g string, price double"), "g", "price").toPandas()
    assert set(found["g"]) == set(groups) - {"one"}
    for g, rows in found.sort_values("point").groupby("g"):
        p = groups[g]
        spread = min(p.std(ddof=1), np.subtract(*np.quantile(p, [0.75, 0.25])) / 1.34) or p.std(ddof=1) or abs(p[0]) or 1
        h = 3 * 0.9 * spread * len(p) ** -0.2
        x = np.linspace(p.min() - 3 * h, p.max() + 3 * h, 512)
        density = np.exp(-((x[:, None] - p) / h) ** 2 / 2).sum(axis=1) / (len(p) * h * np.sqrt(2 * np.pi))
        assert rows["point"].tolist() == list(range(1, 513)) and np.allclose(rows["x"], x)
        assert np.allclose(rows["density"], density, rtol=1e-9, atol=1e-12)
