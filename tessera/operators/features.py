"""Feature preparation for price models: a seeded, repartition-stable split, then
imputation, target encoding and scaling whose statistics are learned on training rows only.

Every statistic is a Spark aggregate over the training rows. Per-category statistics are
applied by a join on the category; single numbers (a fill value, a feature's mean and
deviation) come back as one-row results and enter the plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import cleaning as c
from tessera.operators.quantiles import exact_quantiles
from tessera.session import cut_lineage

MODEL_FEATURES = ["latitude", "longitude", "property_code", "bedrooms", "beds",
                  "guests_included", "reviews"]


def unit_hash(text: Column) -> Column:
    """First 8 hex digits of MD5 of ``text`` as an unsigned number divided by 2³²."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_label(key: Column, seed: int = 0, test_share: float = 0.2) -> Column:
    """'test' when the hash of ``'<seed>:<key>'`` falls below ``test_share``, else 'train'.
    Depends only on the key, so repeated rows fall on the same side under any partitioning."""
    u = unit_hash(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = "listing_id", seed: int = 0,
                     test_share: float = 0.2) -> DataFrame:
    return df.withColumn("split", split_label(F.col(key), seed, test_share))


def fold_of(key: Column, folds: int, salt: str = "fold") -> Column:
    """Cross-validation fold in [0, folds) from a hash of the key (repeats share a fold)."""
    return F.pmod(F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string"))), 1, 8),
                         16, 10).cast("long"), F.lit(folds)).cast("int")


def usable_rows(df: DataFrame) -> DataFrame:
    """Step 1: rows with price, bedrooms and beds present."""
    return c.drop_missing(df, ["price", "bedrooms", "beds"])


def review_imputation(rows: DataFrame, col: str = "review_scores_rating") -> DataFrame:
    """Fill value for missing review scores: mean over training rows (one-row table)."""
    train = rows.where(F.col("split") == "train")
    return train.agg(F.lit(col).alias("column_name"), F.count(col).alias("rows_used"),
                     F.avg(col).alias("fill_value"))


def target_encoding(rows: DataFrame, cat: str = "property_type", y: str = "price") -> DataFrame:
    """Per category: n, mean and median of ``y`` over training rows and the code
    ``(median + mean) / 2``; one default row (category null, ``is_default``) over all
    training rows encodes unseen and null categories."""
    train = rows.where(F.col("split") == "train").select(cat, F.col(y).cast("double").alias("_y"))
    typed = train.where(F.col(cat).isNotNull())
    per = (typed.groupBy(cat).agg(F.avg("_y").alias("mean_price"))
           .join(exact_quantiles(typed, [cat], "_y", [0.5]), cat)
           .select(cat, "n", "mean_price", F.col("q")[0].alias("median_price"), F.lit(False).alias("is_default")))
    every = train.withColumn("_all", F.lit(0))
    overall = exact_quantiles(every, ["_all"], "_y", [0.5]).select("_all", "n", F.col("q")[0].alias("median_price"))
    default = (every.groupBy("_all").agg(F.avg("_y").alias("mean_price")).join(overall, "_all")
               .select(F.lit(None).cast("string").alias(cat), "n", "mean_price", "median_price",
                       F.lit(True).alias("is_default")))
    out = per.unionByName(default)
    return out.select(cat, "n", "mean_price", "median_price",
                      ((F.col("median_price") + F.col("mean_price")) / 2).alias("code"), "is_default")


def model_frame(listings_split: DataFrame) -> DataFrame:
    """Cleaned modelling rows: usable rows, imputed reviews, encoded property type, city box.

    The imputation and encoding are fitted before the box filter, on training rows only.
    """
    rows = usable_rows(listings_split)
    return c.bounding_box(encoded(rows, review_imputation(rows), cut_lineage(target_encoding(rows))))


def encoded(rows: DataFrame, imputation: DataFrame, enc: DataFrame) -> DataFrame:
    """The columns of the model frame, with the fill value of ``review_imputation`` and the codes of
    ``target_encoding`` put in."""
    fill = imputation.first()["fill_value"]
    default = enc.where(F.col("is_default")).first()["code"]
    codes = enc.where(~F.col("is_default")).select("property_type", F.col("code").alias("_code"))
    out = rows.join(codes, "property_type", "left")
    return out.select("listing_id", "split", F.col("price").cast("double").alias("price"), "latitude",
                      "longitude", F.coalesce(F.col("_code"), F.lit(default).cast("double")).alias("property_code"),
                      "bedrooms", "beds", "guests_included",
                      F.coalesce(F.col("review_scores_rating"), F.lit(fill).cast("double")).alias("reviews"))


def standardization(frame: DataFrame, features: Sequence[str] = MODEL_FEATURES, ddof: int = 0) -> DataFrame:
    """Mean and standard deviation (divisor n − ddof) of each feature over training rows."""
    train = frame.where(F.col("split") == "train")
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = train.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                      *[sd(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)])
    return stats.select(F.inline(F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"),
        F.col(f"s{i}").alias("std")) for i, f in enumerate(features)])))


def feature_vectors(frame: DataFrame, features: Sequence[str] = MODEL_FEATURES, scaling: DataFrame | None = None) -> DataFrame:
    """Label, raw feature array and the array scaled with training means and population
    standard deviations (``x − mean`` when the deviation is 0), those of ``frame`` or of ``scaling``."""
    scaling = standardization(frame, features) if scaling is None else scaling
    stats = {r.feature: (r["mean"], r["std"]) for r in scaling.collect()}
    raw = [F.col(f).cast("double") for f in features]
    scaled = []
    for f, x in zip(features, raw):
        mean, std = stats[f]
        mean = F.lit(mean).cast("double")
        scaled.append(x - mean if not std else (x - mean) / F.lit(std))
    return frame.select("listing_id", "split", F.col("price").alias("label"),
                    F.array(*raw).alias("raw_features"), F.array(*scaled).alias("features"))


def log_target(frame: DataFrame) -> DataFrame:
    return c.log_target(frame.select("listing_id", "split", "price"), "price", "log_price")
