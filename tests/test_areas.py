"""Points in map areas against a plain test of every point with every polygon."""

import json
import random
from collections import Counter

import pytest

from tessera.operators.areas import areas_of_points
from tessera.plans import listings


def inside(polygon, x, y):
    edges = [(*a, *b) for ring in polygon for a, b in zip(ring, ring[1:] + ring[:1])]
    odd = False
    for x1, y1, x2, y2 in edges:
        if min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2) and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return True
        odd ^= (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
    return odd


def polygons(kind, coordinates):
    found = json.loads(coordinates)
    return found if kind == "MultiPolygon" else [found]


@pytest.mark.parametrize("cell", [0.3, 1.0, 7.0])
def test_points_on_edges_in_holes_and_in_overlapping_areas(spark, cell):
    square, hole = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]
    shapes = [(1, "Polygon", json.dumps([square, hole])), (2, "Polygon", "[[[2, -1], [5, 2], [2, 5], [-1, 2], [2, -1]]]"),
              (3, "MultiPolygon", json.dumps([[square], [[[3, 3], [6, 3], [6, 6], [3, 3]]]]))]
    rng = random.Random(3)
    points = [(i, rng.randrange(-4, 14) / 2, rng.randrange(-4, 14) / 2) for i in range(300)] + [(300, None, 1.0)]
    found = areas_of_points(spark.createDataFrame(points, "i long, x double, y double"),
                            spark.createDataFrame(shapes, "feature_id long, geometry_type string, coordinates string"), "x", "y", cell)
    want = [(i, area) for i, x, y in points[:-1] for area, kind, c in shapes if any(inside(p, x, y) for p in polygons(kind, c))]
    assert sorted((r["i"], r["feature_id"]) for r in found.collect()) == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bedrooms_by_location(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = [r for r in spark.read.parquet(f"{tables}/listings.parquet").select("longitude", "latitude", "bedrooms").collect()
            if None not in (r[0], r[1])]
    found = {r["feature_id"]: r for r in listings.area_bedrooms_by_location(spark, tables).collect()}
    areas = spark.read.parquet(f"{tables}/area_features.parquet").collect()
    assert len(found) == len(areas) and sum(r["listings"] for r in found.values())
    for area in areas:
        shapes = polygons(area["geometry_type"], area["coordinates"])
        held = [b for x, y, b in rows if any(inside(p, x, y) for p in shapes)]
        r = found[area["feature_id"]]
        assert (r["name"], r["listings"]) == (area["name"], len(held))
        assert [tuple(pair) for pair in r["avgbedrooms"]] == sorted(Counter(b for b in held if b is not None).items())
