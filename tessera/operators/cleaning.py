"""Row and column cleaning for listing and sales tables: projections, renames, strict range
filters, segment filters and the postal-code, unit and log transforms.

All of these are narrow transformations (no shuffle); filters on stored columns reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SQUARE_FEET_TO_METRES = 0.092903

# Listing columns kept for the statistics job, with their new names, in order.
STATS_COLUMNS = {
    "listing_id": "listing_id", "zipcode": "zipcode", "neighbourhood": "neighbourhood",
    "property_type": "property_type", "room_type": "room_type", "accommodates": "accommodates",
    "bathrooms": "bathrooms", "bedrooms": "bedrooms", "beds": "beds", "bed_type": "bed_type",
    "amenities": "amenities", "square_feet": "square_feet", "price": "price",
    "review_scores_rating": "review_score",
}

# The city's bounding box (latitude and longitude), both ends excluded.
CITY_BOX = {"latitude": (39.0, 41.0), "longitude": (-4.0, -2.0)}

# Postal-code rules: values that mean "unknown", the city prefix, and codes missing a zero.
POSTAL_UNKNOWN = ["", "-", "28"]
POSTAL_PREFIX = "28"
POSTAL_FIXES = {"2804": "28004", "2805": "28005", "2815": "28015"}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order (names with dots are quoted)."""
    return df.select(*[_q(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.drop(*names)


def rename_columns(df: DataFrame, names: Mapping[str, str] | list[str]) -> DataFrame:
    """Rename by a mapping ``old -> new``, or every column by position from a list."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapping's columns in its order, under their new names."""
    return df.select(*[_q(old).alias(new) for old, new in mapping.items()])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values exactly; a null never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (_q(name) == F.lit(value))
    return df.where(cond)


def range_condition(cutoffs: Iterable[tuple[str, float | None, float | None]]) -> Column:
    """``lo < col < hi`` for every triple (``None`` leaves that side open); null fails."""
    cond = F.lit(True)
    for name, lo, hi in cutoffs:
        c = _q(name)
        cond = cond & c.isNotNull()
        if lo is not None:
            cond = cond & (c > F.lit(lo))
        if hi is not None:
            cond = cond & (c < F.lit(hi))
    return cond


def range_cutoffs(df: DataFrame, cutoffs: Iterable[tuple[str, float | None, float | None]]) -> DataFrame:
    """Keep rows inside every open range; columns without a cutoff are kept unchanged."""
    return df.where(range_condition(cutoffs))


def in_city(box: Mapping[str, tuple[float, float]] = CITY_BOX) -> Column:
    """Whether a row lies strictly inside a latitude/longitude box."""
    return range_condition([(c, lo, hi) for c, (lo, hi) in box.items()])


def bounding_box(df: DataFrame, box: Mapping[str, tuple[float, float]] = CITY_BOX) -> DataFrame:
    """Keep rows strictly inside a latitude/longitude box."""
    return df.where(in_city(box))


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols))


def square_metres(col: str = "square_feet") -> Column:
    return _q(col) * F.lit(SQUARE_FEET_TO_METRES)


def convert_units(df: DataFrame, src: str = "square_feet", dst: str = "square_metres",
                  factor: float = SQUARE_FEET_TO_METRES) -> DataFrame:
    return df.withColumn(dst, _q(src) * F.lit(factor))


def plausible_condition(area: str = "square_metres", min_area: float = 10.0,
                        bedrooms: str = "bedrooms") -> Column:
    """Area present and above ``min_area`` and at least one bedroom (null fails)."""
    return range_condition([(area, min_area, None), (bedrooms, 0, None)])


def plausible_rows(df: DataFrame, min_area: float = 10.0) -> DataFrame:
    if "square_metres" not in df.columns:
        df = convert_units(df)
    return df.where(plausible_condition(min_area=min_area))


def clean_postal_code(col: Column) -> Column:
    """Unknown and foreign codes become null, known short codes are fixed, the rest are cut
    to five characters. No trimming or case change."""
    fixed = F.lit(None).cast("string")
    for short, full in POSTAL_FIXES.items():
        fixed = F.when(col == F.lit(short), F.lit(full)).otherwise(fixed)
    return (F.when(col.isNull() | col.isin(*POSTAL_UNKNOWN), F.lit(None).cast("string"))
            .when(~col.startswith(POSTAL_PREFIX), F.lit(None).cast("string"))
            .when(col.isin(*POSTAL_FIXES), fixed)
            .otherwise(F.substring(col, 1, 5)))


def clean_postal_codes(df: DataFrame, col: str = "zipcode") -> DataFrame:
    """Apply ``clean_postal_code`` and drop rows left without a code."""
    return df.withColumn(col, clean_postal_code(_q(col))).where(_q(col).isNotNull())


def log_target(df: DataFrame, col: str = "price", out: str = "log_price") -> DataFrame:
    """Natural log of ``col``; null where the value is not positive."""
    return df.withColumn(out, F.when(_q(col) > 0, F.log(_q(col))))
