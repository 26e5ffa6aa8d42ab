"""Listing statistics queries: load, clean, profile, rank, test and regress rental listings.

Functions taking ``(spark, tables_dir)`` read ``listings.parquet`` (and ``house_sales`` /
``area_features`` where named) from a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tessera.operators import cleaning as c
from tessera.operators import stats as st
from tessera.operators import summaries as s
from tessera.operators.areas import areas_of_points
from tessera.session import fresh_dir, read_table, table_path
from tessera.sources.geo import (bedroom_counts, feature_bounds, feature_summary, geojson_scan, geojson_sink,
                                 positions)
from tessera.sources.tables import csv_scan, csv_sink

ENTIRE_HOME = "Entire home/apt"
APARTMENT = "Apartment"
SIZE_COLUMNS = ["bathrooms", "bedrooms", "accommodates", "square_metres"]
CATEGORICAL_COLUMNS = ["zipcode", "neighbourhood", "property_type", "room_type", "bed_type"]
LEVEL_COLUMNS = ["property_type", "room_type", "neighbourhood"]
COLLINEARITY_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included",
                        "review_scores_rating", "price"]

LISTINGS_SCHEMA = StructType([
    StructField("listing_id", LongType()), StructField("name", StringType()),
    StructField("zipcode", StringType()), StructField("neighbourhood", StringType()),
    StructField("property_type", StringType()), StructField("room_type", StringType()),
    StructField("accommodates", LongType()), StructField("bathrooms", DoubleType()),
    StructField("bedrooms", LongType()), StructField("beds", LongType()),
    StructField("bed_type", StringType()), StructField("amenities", StringType()),
    StructField("square_feet", DoubleType()), StructField("price", DoubleType()),
    StructField("guests_included", LongType()),
    StructField("review_scores_rating", DoubleType()),
    StructField("review_scores_accuracy", DoubleType()),
    StructField("review_scores_cleanliness", DoubleType()),
    StructField("review_scores_checkin", DoubleType()),
    StructField("review_scores_communication", DoubleType()),
    StructField("review_scores_location", DoubleType()),
    StructField("review_scores_value", DoubleType()),
    StructField("reviews_per_month", DoubleType()),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("scraped_at", TimestampType()),
])


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings table read with its declared schema (no inference)."""
    return spark.read.schema(LISTINGS_SCHEMA).parquet(table_path(tables_dir, "listings"))


def entire_apartments(df: DataFrame) -> DataFrame:
    return c.filter_equals(df, room_type=ENTIRE_HOME, property_type=APARTMENT)


def analysis_rows(df: DataFrame) -> DataFrame:
    """Entire homes with a plausible area (> 10 m²) and at least one bedroom."""
    return c.plausible_rows(c.filter_equals(c.convert_units(df), room_type=ENTIRE_HOME))


# --- load, export and cleaning ------------------------------------------------------

def stats_frame(df: DataFrame) -> DataFrame:
    """Statistics columns under their working names, plus square metres."""
    return c.convert_units(c.select_renamed(df, c.STATS_COLUMNS))


def listings_stats_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select and rename the statistics columns, add square metres, write the cleaned table
    and return it as read back."""
    out = out_dir or fresh_dir(spark, "listings_stats")
    stats_frame(listings(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def listings_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the listings as ';'-separated CSV with a header and read them back."""
    out = out_dir or fresh_dir(spark, "listings_csv")
    csv_sink(listings(spark, tables_dir), out, sep=";")
    return csv_scan(spark, out, sep=";", schema=LISTINGS_SCHEMA)


def postal_code_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = c.clean_postal_codes(listings(spark, tables_dir))
    return df.select("listing_id", "neighbourhood", "zipcode")


def city_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = c.bounding_box(listings(spark, tables_dir))
    return df.select("listing_id", "neighbourhood", "latitude", "longitude", "price")


HOUSE_CUTOFFS = [("sale_price", 50000, 1e10), ("gr_liv_area", 0, 4000)]


def house_range_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.range_cutoffs(read_table(spark, tables_dir, "house_sales"), HOUSE_CUTOFFS)


def plausible_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = c.plausible_rows(c.convert_units(listings(spark, tables_dir)))
    return df.select("listing_id", "neighbourhood", "bedrooms", "square_metres", "price")


# --- profiles --------------------------------------------------------------------------

def listing_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.column_profile(listings(spark, tables_dir))


def listing_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = listings(spark, tables_dir)
    return s.describe_numeric(df, s.numeric_columns(df, exclude=["listing_id"]))


def listing_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.distinct_counts(listings(spark, tables_dir), CATEGORICAL_COLUMNS)


def listing_category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.category_levels(listings(spark, tables_dir), LEVEL_COLUMNS)


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    return s.histogram(listings(spark, tables_dir), "price", bins)


def price_box_summary_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.box_summary(listings(spark, tables_dir), "room_type", "price")


def price_density_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.group_density(entire_apartments(listings(spark, tables_dir)), "neighbourhood", "price")


def area_bedroom_bar_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = analysis_rows(listings(spark, tables_dir))
    return s.bar_totals(rows, ["neighbourhood", "square_metres"], "bedrooms", "total_bedrooms")


def price_capacity_scatter_bins(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    rows = listings(spark, tables_dir).where(F.col("price").isNotNull())
    return s.scatter_bins(rows, "accommodates", "price", bins)


def bedroom_distribution_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.nested_distribution(listings(spark, tables_dir), "neighbourhood", "bedrooms")


def approx_price_quantiles_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.approx_quantiles(listings(spark, tables_dir), "neighbourhood", "price")


# --- rankings and group means ----------------------------------------------------------

def property_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.frequency_with_total(listings(spark, tables_dir), "property_type")


def top_neighbourhoods_by_entire_apartments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return s.ranked_counts(entire_apartments(listings(spark, tables_dir)), "neighbourhood", k)


def least_listed_neighbourhoods(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return s.ranked_counts(listings(spark, tables_dir), "neighbourhood", k, ascending=True)


def mean_price_by_room_type_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.group_mean_strict(listings(spark, tables_dir), "room_type", "price")


def first_n_mean_price_by_room_type(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return s.prefix_mean(listings(spark, tables_dir), "room_type", "price", "listing_id", n)


def mean_price_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.group_mean(listings(spark, tables_dir), "neighbourhood", "price")


def median_price_by_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.group_median(listings(spark, tables_dir), "property_type", "price")


def room_type_price_vs_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.mean_vs_overall(listings(spark, tables_dir), "room_type", "price")


def top_neighbourhoods_by_mean_price(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return s.top_by_mean(entire_apartments(listings(spark, tables_dir)), "neighbourhood", "price", k)


def top_supported_neighbourhoods_with_area(spark: SparkSession, tables_dir: str, k: int = 5,
                                           over: int = 100) -> DataFrame:
    seg = c.convert_units(entire_apartments(listings(spark, tables_dir)))
    return s.top_by_mean_supported(seg, "neighbourhood", "price", k, over)


# --- correlation, tests and regression -------------------------------------------------

def size_correlation_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.correlation_matrix(analysis_rows(listings(spark, tables_dir)), SIZE_COLUMNS,
                                 ["neighbourhood"])


def size_covariance_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.covariance_matrix(analysis_rows(listings(spark, tables_dir)), SIZE_COLUMNS,
                                ["neighbourhood"])


def collinear_features(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    return st.collinear_features(listings(spark, tables_dir), COLLINEARITY_COLUMNS, threshold)


def price_normality_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.shapiro_wilk(listings(spark, tables_dir), "room_type", "price")


def price_anova_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.one_way_anova(listings(spark, tables_dir), "room_type", "price")


def price_tukey_hsd(spark: SparkSession, tables_dir: str, level: float = 0.95) -> DataFrame:
    return st.tukey_hsd(listings(spark, tables_dir), "room_type", "price", level)


def _price_fits(spark, tables_dir, predictors):
    rows = analysis_rows(listings(spark, tables_dir)).where(F.col("price").isNotNull())
    return st.regression_summary(rows, "price", predictors, "neighbourhood")


def price_regression_summary(spark: SparkSession, tables_dir: str,
                             predictors: list[str] | None = None) -> DataFrame:
    fits = _price_fits(spark, tables_dir, predictors or ["square_metres"])
    return fits.drop("df_resid")


def price_coefficient_intervals(spark: SparkSession, tables_dir: str, level: float = 0.95,
                                predictors: list[str] | None = None) -> DataFrame:
    fits = _price_fits(spark, tables_dir, predictors or ["square_metres"])
    return st.coefficient_intervals(fits, "neighbourhood", level)


def price_prediction_confidence(spark: SparkSession, tables_dir: str, level: float = 0.95) -> DataFrame:
    rows = analysis_rows(listings(spark, tables_dir)).where(F.col("price").isNotNull())
    return st.predict_with_confidence(rows, "price", "square_metres", "neighbourhood", level)


def three_bedroom_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = analysis_rows(listings(spark, tables_dir))
    return st.proportion_interval(rows, F.col("bedrooms") == 3, "neighbourhood")


# --- the whole statistics job -------------------------------------------------------

REPORT_STEPS = {
    "postal_codes": postal_code_cleaning,
    "property_type_frequency": property_type_frequency,
    "top_neighbourhoods_by_entire_apartments": top_neighbourhoods_by_entire_apartments,
    "least_listed_neighbourhoods": least_listed_neighbourhoods,
    "mean_price_by_room_type_strict": mean_price_by_room_type_strict,
    "first_n_mean_price_by_room_type": first_n_mean_price_by_room_type,
    "top_neighbourhoods_by_mean_price": top_neighbourhoods_by_mean_price,
    "top_supported_neighbourhoods_with_area": top_supported_neighbourhoods_with_area,
    "price_normality_by_room_type": price_normality_by_room_type,
    "price_anova_by_room_type": price_anova_by_room_type,
    "price_tukey_hsd": price_tukey_hsd,
    "size_correlation_by_neighbourhood": size_correlation_by_neighbourhood,
    "price_regression_summary": price_regression_summary,
    "price_coefficient_intervals": price_coefficient_intervals,
    "three_bedroom_share": three_bedroom_share,
}


def listings_statistics_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole statistics job, writing each result as a Parquet table below
    ``out_dir``; returns an index of the written tables with their row counts."""
    out = out_dir or fresh_dir(spark, "listings_report")
    stats_path = os.path.join(out, "listings_stats")
    stats_frame(listings(spark, tables_dir)).write.mode("overwrite").parquet(stats_path)
    written = [("listings_stats", stats_path, spark.read.parquet(stats_path).count())]
    for name, step in REPORT_STEPS.items():
        path = os.path.join(out, name)
        step(spark, tables_dir).write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "result string, path string, rows bigint")


# --- neighbourhood features ---------------------------------------------------------

def area_feature_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_summary(read_table(spark, tables_dir, "area_features"))


def area_feature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_bounds(read_table(spark, tables_dir, "area_features"))


def area_map_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the neighbourhood map as GeoJSON, with bedroom counts from the current listings, and
    return its features as read back from the file."""
    out = out_dir or fresh_dir(spark, "map")
    areas = bedroom_counts(read_table(spark, tables_dir, "area_features"), listings(spark, tables_dir))
    geojson_sink(areas, out)
    return geojson_scan(spark, out).select(
        "feature_id", "name", "geometry_type", positions(F.col("geometry_type"), F.col("coordinates")).alias("positions"),
        "avgbedrooms")


def area_bedrooms_by_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bedroom counts per map area from where listings lie, whatever neighbourhood they state.

    Writes one row per listing row and area that holds it to ``out_dir``; the counts come from there.
    """
    out = out_dir or fresh_dir(spark, "listing_areas")
    areas = read_table(spark, tables_dir, "area_features")
    areas_of_points(listings(spark, tables_dir).select("listing_id", "bedrooms", "longitude", "latitude"), areas).write.parquet(out)
    counts = spark.read.parquet(out).groupBy("feature_id", F.col("bedrooms").cast("long").alias("bedrooms")).agg(F.count("*").alias("total"))
    per_area = counts.groupBy("feature_id").agg(
        F.sum("total").alias("listings"),
        F.sort_array(F.collect_list(F.when(F.col("bedrooms").isNotNull(), F.struct("bedrooms", "total")))).alias("avgbedrooms"))
    return areas.select("feature_id", "name").join(per_area, "feature_id", "left").select(
        "feature_id", "name", F.coalesce("listings", F.lit(0)).alias("listings"),
        F.coalesce("avgbedrooms", F.array().cast("array<struct<bedrooms:long,total:long>>")).alias("avgbedrooms"))


def price_predictor_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which size measures explain the price best in each neighbourhood, over plausible entire homes."""
    order = ["bathrooms", "bedrooms", "accommodates", "square_metres"]
    return st.predictor_selection(analysis_rows(listings(spark, tables_dir)), "price", order, "neighbourhood")
