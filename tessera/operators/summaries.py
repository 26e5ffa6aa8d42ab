"""Profiles, distributions, rankings and group means of table columns.

Every summary is one ``groupBy``/``agg`` (partial aggregation before the shuffle, so a hot
group costs one row per map task) followed by work on the reduced result. Results that
need global scalars (a histogram's range) compute them in a one-row aggregate first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def unpivot_rows(columns: Sequence[str], build) -> Column:
    """``inline`` argument producing one struct per column from ``build(name)``."""
    return F.inline(F.array(*[build(c) for c in columns]))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count and null count, from one pass."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return stats.select(unpivot_rows(
        list(range(len(fields))),
        lambda i: F.struct(F.lit(fields[i].name).alias("column_name"),
                           F.lit(fields[i].dataType.simpleString()).alias("data_type"),
                           F.col(f"c{i}").alias("non_null"),
                           (F.col("_rows") - F.col(f"c{i}")).alias("nulls"))))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skip]


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column.

    Moments come from one aggregate; the exact quartiles from ``exact_quantiles`` over the
    unpivoted (column, value) pairs, so no column's distinct values are held in one buffer.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    stats = df.agg(*aggs).select(unpivot_rows(list(range(len(cols))), lambda i: F.struct(
        F.lit(cols[i]).alias("column_name"), F.col(f"n{i}").alias("count"),
        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))))
    pairs = df.select(unpivot_rows(cols, lambda c: F.struct(
        F.lit(c).alias("column_name"), _q(c).cast("double").alias("_x"))))
    quart = exact_quantiles(pairs, ["column_name"], "_x", QUARTILES).select(
        "column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    return stats.join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per column, a null counting as one more value when present."""
    aggs = []
    for i, c in enumerate(cols):
        aggs.append((F.count_distinct(_q(c))
                     + F.max(_q(c).isNull().cast("int"))).cast("bigint").alias(f"d{i}"))
    stats = df.agg(*aggs)
    return stats.select(unpivot_rows(list(range(len(cols))), lambda i: F.struct(
        F.lit(cols[i]).alias("column_name"), F.col(f"d{i}").alias("distinct_values"))))


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every (column, value) pair with its row count; null is a level of its own."""
    pairs = df.select(unpivot_rows(cols, lambda c: F.struct(
        F.lit(c).alias("column_name"), _q(c).cast("string").alias("level"))))
    return pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("listings"))


def frequency_with_total(df: DataFrame, col: str, count_name: str = "listings") -> DataFrame:
    """Rows per non-null value and one total row (value null, ``is_total`` true)."""
    counted = (df.where(_q(col).isNotNull()).rollup(col)
               .agg(F.count(F.lit(1)).alias(count_name), F.grouping(col).alias("_g")))
    return counted.select(col, count_name, (F.col("_g") == 1).alias("is_total"))


def ranked_counts(df: DataFrame, key: str, k: int = 5, ascending: bool = False,
                  count_name: str = "listings") -> DataFrame:
    """The ``k`` keys with most (or fewest) rows, ties by key in binary order, with a rank."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).asc() if ascending else F.col(count_name).desc(),
             F.col(key).asc_nulls_last()]
    return rank_top(counts, order, k, [key, count_name])


def rank_top(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``; Spark plans a take-ordered."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def group_mean(df: DataFrame, key: str, col: str, count_name: str = "priced",
               mean_name: str = "mean_price") -> DataFrame:
    """Mean per group skipping nulls; groups with no value do not appear."""
    return (df.where(_q(col).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name), F.avg(col).alias(mean_name)))


def group_mean_strict(df: DataFrame, key: str, col: str) -> DataFrame:
    """Mean per group that is null when any value in the group is null."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(_q(col).isNull()).alias("missing_prices"),
        F.when(F.count(_q(col)) == F.count(F.lit(1)), F.avg(col)).alias("mean_price"))


def prefix_mean(df: DataFrame, key: str, col: str, order: str, n: int) -> DataFrame:
    """Mean of the first ``n`` values of each group in ``order``; null when the group is
    shorter or one of those values is null.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before the shuffle,
    so each map task sends at most ``n`` rows per group, however large the group.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    first = df.select(key, col, F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= n)
    return first.groupBy(key).agg(
        F.lit(n).cast("int").alias("n"),
        F.when((F.count(F.lit(1)) == n) & (F.count(_q(col)) == n), F.avg(col)).alias("mean_price"))


def group_median(df: DataFrame, key: str, col: str, out: str = "median_price") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    rows = df.where(_q(key).isNotNull())
    return exact_quantiles(rows, [key], col, [0.5]).select(key, F.col("q")[0].alias(out))


def mean_vs_overall(df: DataFrame, key: str, col: str) -> DataFrame:
    """Mean per group against the overall mean, from one aggregation: the overall mean is
    derived from the per-group sums and counts (a window over the small grouped result)."""
    groups = (df.where(_q(col).isNotNull()).groupBy(key)
              .agg(F.sum(col).alias("_s"), F.count(F.lit(1)).alias("_n")))
    whole = Window.partitionBy()
    city = F.sum("_s").over(whole) / F.sum("_n").over(whole)
    out = groups.select(key, (F.col("_s") / F.col("_n")).alias("mean_price"), city.alias("city_mean"))
    return out.select(key, "mean_price", "city_mean",
                      (F.col("mean_price") - F.col("city_mean")).alias("difference"),
                      F.try_divide(F.col("mean_price"), F.col("city_mean")).alias("ratio"))


def top_by_mean(df: DataFrame, key: str, col: str, k: int = 5) -> DataFrame:
    means = group_mean(df, key, col)
    return rank_top(means, [F.col("mean_price").desc(), F.col(key).asc()], k, [key, "mean_price"])


def top_by_mean_supported(df: DataFrame, key: str, col: str, k: int = 5, over: int = 100,
                          area: str = "square_metres") -> DataFrame:
    """Among groups with more than ``over`` rows (rows without ``col`` included), the ``k``
    with the highest mean of ``col``, with their mean area; groups with no area drop out
    after the top ``k`` is taken."""
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("listings"),
                                F.avg(col).alias("mean_price"),
                                F.avg(area).alias("mean_square_metres"))
    top = (stats.where(F.col("listings") > over)
           .orderBy(F.col("mean_price").desc(), F.col(key).asc()).limit(k))
    return top.where(F.col("mean_square_metres").isNotNull()).select(
        key, "listings", "mean_price", "mean_square_metres")


def _range_scalars(df: DataFrame, cols: Sequence[str]) -> dict:
    row = df.agg(*[F.min(_q(c)).cast("double").alias(f"lo_{i}") for i, c in enumerate(cols)],
                 *[F.max(_q(c)).cast("double").alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def _bin_of(x: Column, lo: float, width: float, bins: int) -> Column:
    raw = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram from min to max; the last bin includes the max; empty bins
    are listed with zero. A constant column is widened by half a unit on each side."""
    values = df.where(_q(col).isNotNull())
    lo, hi = _range_scalars(values, [col])[col]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, listings bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = (values.select(_bin_of(_q(col).cast("double"), lo, width, bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("listings")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings")))


def group_quartiles(df: DataFrame, key: str, col: str) -> DataFrame:
    """Exact interpolated quartiles and count per group (nulls skipped)."""
    return (exact_quantiles(df, [key], col, QUARTILES)
            .select(key, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def box_summary(df: DataFrame, key: str, col: str) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR of the box) and outlier count.

    Two aggregations: quartiles per group, then a pass that joins the per-group fences
    (one row per group) back to the values.
    """
    values = df.where(_q(col).isNotNull()).select(key, F.col(col).cast("double").alias("_v"))
    quart = group_quartiles(df, key, col)
    fences = quart.select(key, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    whiskers = (values.join(fences, key).groupBy(key)
                .agg(F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
                     F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
                     F.count_if(~inside).alias("outliers")))
    return quart.join(whiskers, key).select(key, "n", "q1", "median", "q3", "whisker_low",
                                            "whisker_high", "outliers")


#: Bandwidths beyond which a Gaussian kernel is zero in double precision.
ZERO_BANDWIDTHS = 39.0


def group_density(df: DataFrame, key: str, col: str, adjust: float = 3.0,
                  points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid of ``points`` values.

    Bandwidth ``adjust * 0.9 * min(sd, IQR/1.34) * n^(-1/5)`` (falling back to sd, then to
    |value|, then 1); the grid runs from min - 3h to max + 3h. Values are first counted per
    group and value, then each distinct value meets the grid points where its term is not zero in
    double precision; the sums are aggregated partially per task, so no group is gathered in one place.
    """
    values = df.where(_q(col).isNotNull()).select(key, F.col(col).cast("double").alias("_v"))
    quart = group_quartiles(values, key, "_v").select(key, (F.col("q3") - F.col("q1")).alias("_iqr"))
    stats = (values.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"))
        .where(F.col("_n") >= 2).join(quart, key))
    iqr = F.col("_iqr")
    lo = F.least(F.col("_sd"), iqr / 1.34)
    lo = F.when(lo == 0, F.col("_sd")).otherwise(lo)
    lo = F.when(lo == 0, F.abs(F.col("_min"))).otherwise(lo)
    lo = F.when(lo == 0, F.lit(1.0)).otherwise(lo)
    h = F.lit(adjust * 0.9) * lo * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    params = stats.select(key, "_n", h.alias("_h"), "_min", "_max").select(
        key, "_n", "_h", (F.col("_min") - 3 * F.col("_h")).alias("_g0"),
        ((F.col("_max") - F.col("_min") + 6 * F.col("_h")) / F.lit(points - 1)).alias("_step"))
    weighted = values.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_w"))
    def place(distance: float) -> Column:
        """Grid point so many bandwidths away from the value."""
        return F.round((F.col("_v") + distance * F.col("_h") - F.col("_g0")) / F.col("_step")) + 1

    met = F.sequence(F.greatest(F.lit(1), place(-ZERO_BANDWIDTHS)).cast("int"), F.least(F.lit(points), place(ZERO_BANDWIDTHS)).cast("int"))
    grid = (weighted.join(params, key).withColumn("point", F.explode(met))
            .unionByName(params.withColumns({"_v": F.col("_g0"), "_w": F.lit(0).cast("long"),
                                             "point": F.explode(F.sequence(F.lit(1), F.lit(points)))})))
    x = F.col("_g0") + (F.col("point") - 1) * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    contrib = F.col("_w") * F.exp(-0.5 * z * z)
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    dens = (grid.select(key, "point", x.alias("x"), (contrib / norm).alias("_c"))
            .groupBy(key, "point", "x").agg(F.sum("_c").alias("density")))
    return dens.select(key, F.col("point").cast("int").alias("point"), "x", "density")


def bar_totals(df: DataFrame, keys: Sequence[str], y: str, out: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(y).alias(out))


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts of rows per cell of an equal-width ``bins`` × ``bins`` grid over (x, y)."""
    rows = df.where(_q(x).isNotNull() & _q(y).isNotNull())
    ranges = _range_scalars(rows, [x, y])
    spark = df.sparkSession
    if ranges[x][0] is None:
        return spark.createDataFrame(
            [], "x_bin int, y_bin int, x_lower double, y_lower double, listings bigint")
    cols, lowers = [], []
    for name, tag in ((x, "x"), (y, "y")):
        lo, hi = ranges[name]
        width = (hi - lo) / bins if hi > lo else 1.0
        b = _bin_of(_q(name).cast("double"), lo, width, bins) if hi > lo else F.lit(1)
        cols.append(b.alias(f"{tag}_bin"))
        lowers.append((F.lit(lo) + (F.col(f"{tag}_bin") - 1) * F.lit(width)).alias(f"{tag}_lower"))
    counts = rows.select(*cols).groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select(F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), *lowers, "listings")


def nested_distribution(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per group: sorted list of (value, rows) and the largest row count. The list has one
    entry per distinct value of ``col`` in the group."""
    counts = (df.where(_q(col).isNotNull()).groupBy(key, col)
              .agg(F.count(F.lit(1)).alias("total")))
    return counts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(col).alias(col), F.col("total")))).alias("distribution"),
        F.max("total").alias("max_total"))


def approx_quantiles(df: DataFrame, key: str, col: str, probs: Sequence[float] = QUARTILES,
                     relative_error: float = 0.01) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (bounded memory per group):
    each returned value is one of the group's values with rank error at most
    ``relative_error * n``."""
    accuracy = int(math.ceil(1.0 / relative_error))
    qs = F.percentile_approx(F.col(col).cast("double"), [float(p) for p in probs], accuracy)
    out = (df.where(_q(col).isNotNull()).groupBy(key)
           .agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs")))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select(key, "n", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
