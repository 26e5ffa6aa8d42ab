"""DuckDB statements that state what the listing queries return, over the raw tables.

Used by the tests to check the Spark plans on small tables.
"""

SQFT = "0.092903"
SEGMENT = "room_type = 'Entire home/apt' AND property_type = 'Apartment'"
ANALYSIS = (f"room_type = 'Entire home/apt' AND square_feet * {SQFT} > 10 AND bedrooms > 0")

POSTAL_CODE_CLEANING = """
SELECT listing_id, neighbourhood, z AS zipcode FROM (
  SELECT listing_id, neighbourhood,
    CASE WHEN zipcode IS NULL OR zipcode IN ('', '-', '28') THEN NULL
         WHEN NOT starts_with(zipcode, '28') THEN NULL
         WHEN zipcode = '2804' THEN '28004' WHEN zipcode = '2805' THEN '28005'
         WHEN zipcode = '2815' THEN '28015'
         ELSE substr(zipcode, 1, 5) END AS z
  FROM listings) WHERE z IS NOT NULL
"""

CITY_BOUNDING_BOX = """
SELECT listing_id, neighbourhood, latitude, longitude, price FROM listings
WHERE latitude > 39 AND latitude < 41 AND longitude > -4 AND longitude < -2
"""

HOUSE_RANGE_CUTOFFS = """
SELECT * FROM house_sales
WHERE sale_price > 50000 AND sale_price < 1e10 AND gr_liv_area > 0 AND gr_liv_area < 4000
"""

PLAUSIBLE_LISTING_ROWS = f"""
SELECT listing_id, neighbourhood, bedrooms, square_feet * {SQFT} AS square_metres, price
FROM listings WHERE square_feet * {SQFT} > 10 AND bedrooms > 0
"""

LISTINGS_STATS_LOAD = f"""
SELECT listing_id, zipcode, neighbourhood, property_type, room_type, accommodates, bathrooms,
       bedrooms, beds, bed_type, amenities, square_feet, price,
       review_scores_rating AS review_score, square_feet * {SQFT} AS square_metres
FROM listings
"""

LISTINGS_CSV_EXPORT = "SELECT * FROM listings"

LISTING_DISTINCT_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM listings"
    for c in ["zipcode", "neighbourhood", "property_type", "room_type", "bed_type"])

LISTING_CATEGORY_LEVELS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS listings FROM listings GROUP BY {c}"
    for c in ["property_type", "room_type", "neighbourhood"])

PROPERTY_TYPE_FREQUENCY = """
SELECT property_type, count(*) AS listings, false AS is_total FROM listings
WHERE property_type IS NOT NULL GROUP BY property_type
UNION ALL
SELECT NULL, count(*), true FROM listings WHERE property_type IS NOT NULL
"""

TOP_NEIGHBOURHOODS_BY_ENTIRE_APARTMENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY listings DESC, neighbourhood) AS INTEGER) AS rank,
       neighbourhood, listings
FROM (SELECT neighbourhood, count(*) AS listings FROM listings WHERE {SEGMENT} GROUP BY neighbourhood)
QUALIFY rank <= 5
"""

LEAST_LISTED_NEIGHBOURHOODS = """
SELECT CAST(row_number() OVER (ORDER BY listings ASC, neighbourhood) AS INTEGER) AS rank,
       neighbourhood, listings
FROM (SELECT neighbourhood, count(*) AS listings FROM listings GROUP BY neighbourhood)
QUALIFY rank <= 5
"""

MEAN_PRICE_BY_ROOM_TYPE_STRICT = """
SELECT room_type, count(*) AS listings, count(*) - count(price) AS missing_prices,
       CASE WHEN count(price) = count(*) THEN avg(price) END AS mean_price
FROM listings GROUP BY room_type
"""

FIRST_N_MEAN_PRICE_BY_ROOM_TYPE = """
SELECT room_type, 1000 AS n,
       CASE WHEN count(*) = 1000 AND count(price) = 1000 THEN avg(price) END AS mean_price
FROM (SELECT room_type, price,
             row_number() OVER (PARTITION BY room_type ORDER BY listing_id) AS rn FROM listings)
WHERE rn <= 1000 GROUP BY room_type
"""

MEAN_PRICE_BY_NEIGHBOURHOOD = """
SELECT neighbourhood, count(*) AS priced, avg(price) AS mean_price FROM listings
WHERE price IS NOT NULL GROUP BY neighbourhood
"""

MEDIAN_PRICE_BY_PROPERTY_TYPE = """
SELECT property_type, median(price) AS median_price FROM listings
WHERE price IS NOT NULL AND property_type IS NOT NULL GROUP BY property_type
"""

ROOM_TYPE_PRICE_VS_CITY = """
WITH g AS (SELECT room_type, avg(price) AS mean_price FROM listings WHERE price IS NOT NULL GROUP BY room_type),
c AS (SELECT avg(price) AS city_mean FROM listings WHERE price IS NOT NULL)
SELECT room_type, mean_price, city_mean, mean_price - city_mean AS difference,
       CASE WHEN city_mean <> 0 THEN mean_price / city_mean END AS ratio FROM g, c
"""

TOP_NEIGHBOURHOODS_BY_MEAN_PRICE = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_price DESC, neighbourhood) AS INTEGER) AS rank,
       neighbourhood, mean_price
FROM (SELECT neighbourhood, avg(price) AS mean_price FROM listings
      WHERE {SEGMENT} AND price IS NOT NULL GROUP BY neighbourhood)
QUALIFY rank <= 5
"""

TOP_SUPPORTED_NEIGHBOURHOODS_WITH_AREA = f"""
SELECT neighbourhood, listings, mean_price, mean_square_metres FROM (
  SELECT neighbourhood, count(*) AS listings, avg(price) AS mean_price,
         avg(square_feet * {SQFT}) AS mean_square_metres
  FROM listings WHERE {SEGMENT} GROUP BY neighbourhood HAVING count(*) > 100
  ORDER BY mean_price DESC NULLS LAST, neighbourhood LIMIT 5)
WHERE mean_square_metres IS NOT NULL
"""

AREA_BEDROOM_BAR_TOTALS = f"""
SELECT neighbourhood, square_feet * {SQFT} AS square_metres, CAST(sum(bedrooms) AS BIGINT) AS total_bedrooms
FROM listings WHERE {ANALYSIS} GROUP BY neighbourhood, square_feet * {SQFT}
"""

BEDROOM_DISTRIBUTION_BY_NEIGHBOURHOOD = """
SELECT neighbourhood, list({'bedrooms': bedrooms, 'total': total} ORDER BY bedrooms) AS distribution,
       max(total) AS max_total
FROM (SELECT neighbourhood, bedrooms, count(*) AS total FROM listings
      WHERE bedrooms IS NOT NULL GROUP BY neighbourhood, bedrooms)
GROUP BY neighbourhood
"""

THREE_BEDROOM_SHARE = f"""
SELECT neighbourhood, n, matches, share, 1.959964 * sqrt(share * (1 - share) / n) AS margin,
       share - 1.959964 * sqrt(share * (1 - share) / n) AS lower,
       share + 1.959964 * sqrt(share * (1 - share) / n) AS upper
FROM (SELECT neighbourhood, count(*) AS n, count(*) FILTER (WHERE bedrooms = 3) AS matches,
             (count(*) FILTER (WHERE bedrooms = 3)) / count(*) AS share
      FROM listings WHERE {ANALYSIS} GROUP BY neighbourhood)
"""

PRICE_HISTOGRAM = """
WITH r AS (SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
                  CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
           FROM listings WHERE price IS NOT NULL),
w AS (SELECT lo, (hi - lo) / 10 AS width FROM r),
b AS (SELECT least(greatest(CAST(floor((price - lo) / width) AS INTEGER) + 1, 1), 10) AS bin
      FROM listings, w WHERE price IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper,
       coalesce(c.n, 0) AS listings
FROM range(1, 11) g(bin) CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""

PRICE_CAPACITY_SCATTER_BINS = """
WITH r AS (SELECT min(accommodates)::DOUBLE AS xlo, max(accommodates)::DOUBLE AS xhi,
                  min(price) AS ylo, max(price) AS yhi FROM listings WHERE price IS NOT NULL),
w AS (SELECT xlo, ylo, CASE WHEN xhi > xlo THEN (xhi - xlo) / 20 ELSE 1.0 END AS xw,
             CASE WHEN yhi > ylo THEN (yhi - ylo) / 20 ELSE 1.0 END AS yw FROM r),
b AS (SELECT least(greatest(CAST(floor((accommodates - xlo) / xw) AS INTEGER) + 1, 1), 20) AS x_bin,
             least(greatest(CAST(floor((price - ylo) / yw) AS INTEGER) + 1, 1), 20) AS y_bin
      FROM listings, w WHERE price IS NOT NULL AND accommodates IS NOT NULL)
SELECT x_bin, y_bin, xlo + (x_bin - 1) * xw AS x_lower, ylo + (y_bin - 1) * yw AS y_lower,
       count(*) AS listings FROM b, w GROUP BY x_bin, y_bin, xlo, xw, ylo, yw
"""

PRICE_BOX_SUMMARY_BY_ROOM_TYPE = """
WITH q AS (SELECT room_type, count(*) AS n, quantile_cont(price, 0.25) AS q1,
                  quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
           FROM listings WHERE price IS NOT NULL GROUP BY room_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.room_type, f.n, f.q1, f.median, f.q3,
       min(price) FILTER (WHERE price >= lo AND price <= hi) AS whisker_low,
       max(price) FILTER (WHERE price >= lo AND price <= hi) AS whisker_high,
       count(*) FILTER (WHERE price < lo OR price > hi) AS outliers
FROM f JOIN listings l ON l.room_type = f.room_type AND l.price IS NOT NULL
GROUP BY f.room_type, f.n, f.q1, f.median, f.q3
"""

NUMERIC_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "square_feet", "price",
                   "guests_included", "review_scores_rating", "review_scores_accuracy",
                   "review_scores_cleanliness", "review_scores_checkin",
                   "review_scores_communication", "review_scores_location",
                   "review_scores_value", "reviews_per_month", "latitude", "longitude"]

LISTING_NUMERIC_SUMMARY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, "
    f"quantile_cont({c}, 0.5)::DOUBLE AS q50, quantile_cont({c}, 0.75)::DOUBLE AS q75, "
    f"max({c})::DOUBLE AS max FROM listings" for c in NUMERIC_COLUMNS)

ALL_COLUMNS = [
    ("listing_id", "bigint"), ("name", "string"), ("zipcode", "string"),
    ("neighbourhood", "string"), ("property_type", "string"), ("room_type", "string"),
    ("accommodates", "bigint"), ("bathrooms", "double"), ("bedrooms", "bigint"),
    ("beds", "bigint"), ("bed_type", "string"), ("amenities", "string"),
    ("square_feet", "double"), ("price", "double"), ("guests_included", "bigint"),
    ("review_scores_rating", "double"), ("review_scores_accuracy", "double"),
    ("review_scores_cleanliness", "double"), ("review_scores_checkin", "double"),
    ("review_scores_communication", "double"), ("review_scores_location", "double"),
    ("review_scores_value", "double"), ("reviews_per_month", "double"),
    ("latitude", "double"), ("longitude", "double"), ("scraped_at", "timestamp")]

LISTING_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) - count({c}) AS nulls FROM listings" for c, t in ALL_COLUMNS)

SIZE = ["bathrooms", "bedrooms", "accommodates", "square_metres"]
_ANALYSIS_ROWS = (f"(SELECT neighbourhood, bathrooms, bedrooms, accommodates, "
                  f"square_feet * {SQFT} AS square_metres FROM listings WHERE {ANALYSIS} "
                  f"AND bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND accommodates IS NOT NULL)")

SIZE_COVARIANCE_BY_NEIGHBOURHOOD = " UNION ALL ".join(
    f"SELECT neighbourhood, '{a}' AS x, '{b}' AS y, count(*) AS n, covar_samp({a}, {b}) AS covariance "
    f"FROM {_ANALYSIS_ROWS} GROUP BY neighbourhood" for a in SIZE for b in SIZE)

SIZE_CORRELATION_BY_NEIGHBOURHOOD = " UNION ALL ".join(
    f"SELECT neighbourhood, '{a}' AS x, '{b}' AS y, count(*) AS n, "
    f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b})) END AS correlation "
    f"FROM {_ANALYSIS_ROWS} GROUP BY neighbourhood" for a in SIZE for b in SIZE)

_COLL = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included",
         "review_scores_rating", "price"]

COLLINEAR_FEATURES = "SELECT *, coalesce(abs_correlation > 0.8, false) AS collinear, " \
    "CASE WHEN coalesce(abs_correlation > 0.8, false) THEN first_column END AS drop_candidate FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{a}' AS first_column, '{b}' AS second_column, count(*) AS n, "
        f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN abs(covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b}))) END AS abs_correlation "
        f"FROM listings WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for i, a in enumerate(_COLL) for j, b in enumerate(_COLL) if j > i) + ")"

_POSITION = r"\[\s*(-?[0-9.eE+\-]+)\s*,\s*(-?[0-9.eE+\-]+)\s*\]"

AREA_FEATURE_SCAN = f"""
SELECT feature_id, name, geometry_type, CAST(len(regexp_extract_all(coordinates, '{_POSITION}')) AS BIGINT) AS points,
       list_sort(avgbedrooms) AS distribution, list_max(list_transform(avgbedrooms, lambda s: s.total)) AS max_total
FROM area_features
"""

AREA_FEATURE_BOUNDS = f"""
WITH p AS (SELECT unnest(regexp_extract_all(coordinates, '{_POSITION}', 1))::DOUBLE AS lon,
                  unnest(regexp_extract_all(coordinates, '{_POSITION}', 2))::DOUBLE AS lat FROM area_features)
SELECT min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat FROM p
"""
