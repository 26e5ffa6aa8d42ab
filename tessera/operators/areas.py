"""Which map areas hold which points, by an equi-join on grid cells.

Each polygon is covered with the cells of a grid. A cell that no edge touches lies inside as a whole or is
left out; one that an edge touches carries the edges that matter there, and only points in such
cells are compared with them. Degrees count as plane coordinates and edges as straight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.geo import MULTI_POLYGON, POLYGON

#: Side of a grid cell in degrees.
CELL = 0.005


def polygon_edges(areas: DataFrame) -> DataFrame:
    """One row per edge (struct of x1, y1, x2, y2) of each polygon of the areas (feature_id, geometry_type,
    coordinates)."""
    polygons = F.when(F.col("geometry_type") == "MultiPolygon", F.from_json("coordinates", MULTI_POLYGON)).otherwise(
        F.array(F.from_json("coordinates", POLYGON)))
    rings = areas.select("feature_id", F.posexplode(polygons).alias("polygon", "rings")).select(
        "feature_id", "polygon", F.explode("rings").alias("ring"))
    ends = F.arrays_zip(F.col("ring").alias("a"), F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1)).alias("b"))
    return rings.select("feature_id", "polygon", F.explode(ends).alias("e")).select("feature_id", "polygon", F.struct(
        *[F.col(f"e.{end}")[axis].alias(f"{name}{number}") for end, number in (("a", 1), ("b", 2)) for axis, name in ((0, "x"), (1, "y"))]
    ).alias("edge"))


def low(edge: Column, axis: str) -> Column:
    return F.least(edge[f"{axis}1"], edge[f"{axis}2"])


def high(edge: Column, axis: str) -> Column:
    return F.greatest(edge[f"{axis}1"], edge[f"{axis}2"])


def holds(edges: Column, x: Column, y: Column) -> Column:
    """Whether a polygon with these edges holds a point: it lies on an edge, or a ray to the right
    crosses an odd number of them."""
    def on(e: Column) -> Column:
        return (x.between(low(e, "x"), high(e, "x")) & y.between(low(e, "y"), high(e, "y"))
                & ((e["x2"] - e["x1"]) * (y - e["y1"]) == (e["y2"] - e["y1"]) * (x - e["x1"])))

    def crossed(e: Column) -> Column:
        return ((e["y1"] > y) != (e["y2"] > y)) & (
            x < F.try_divide((e["x2"] - e["x1"]) * (y - e["y1"]), e["y2"] - e["y1"]) + e["x1"])

    return F.exists(edges, on) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def covering_cells(areas: DataFrame, cell: float = CELL) -> DataFrame:
    """Cells (row, column) of each area, with ``whole`` if it holds the cell, and else its polygons' edges there."""
    def place(value: Column) -> Column:
        return F.floor(value / cell)

    edges = polygon_edges(areas)
    edge = F.col("edge")
    strips = (edges.withColumn("row", F.explode(F.sequence(place(low(edge, "y")), place(high(edge, "y")))))
              .groupBy("feature_id", "polygon", "row")
              .agg(F.collect_list("edge").alias("edges"), F.min(place(low(edge, "x"))).alias("first"),
                   F.max(place(high(edge, "x"))).alias("last")))
    column = F.col("column")
    cells = strips.select("feature_id", "row", "edges", F.explode(F.sequence("first", "last")).alias("column"))
    touched = F.exists("edges", lambda e: (place(low(e, "x")) <= column) & (place(high(e, "x")) >= column))
    inside = holds(F.col("edges"), (column + 0.5) * cell, (F.col("row") + 0.5) * cell)
    near = F.filter("edges", lambda e: place(high(e, "x")) >= column)  # a ray to the right meets no others
    return (cells.select("feature_id", "row", "column", touched.alias("touched"), inside.alias("inside"), near.alias("edges"))
            .where("touched OR inside").groupBy("feature_id", "row", "column")
            .agg(F.bool_or(~F.col("touched")).alias("whole"), F.collect_list(F.when(F.col("touched"), F.col("edges"))).alias("polygons")))


def areas_of_points(points: DataFrame, areas: DataFrame, x: str = "longitude", y: str = "latitude", cell: float = CELL) -> DataFrame:
    """One row per point and area that holds it: the columns of ``points`` and ``feature_id``.

    A point lies in every overlapping area and at most once in each; one outside all areas, or without
    coordinates, has no row.
    """
    placed = points.withColumns({"row": F.floor(F.col(y) / cell), "column": F.floor(F.col(x) / cell)})
    return (placed.join(covering_cells(areas, cell), ["row", "column"])
            .where(F.col("whole") | F.exists("polygons", lambda edges: holds(edges, F.col(x), F.col(y))))
            .select(*points.columns, "feature_id"))
