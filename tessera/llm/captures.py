"""Give "not modified" captures of a web archive the content that they refer to.

A revisit record holds only the headers of a 304 answer. Its content is that of the latest earlier
full response for the same canonical URL, provided that the validators agree; the headers that a
304 answer may update are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that do not identify a page.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|sessionid|sid|phpsessid|jsessionid)(=|$)"
#: Headers of a 304 answer that describe its own transfer or body and never replace stored ones.
NOT_MERGED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
              "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
#: Seconds of captures of one URL that one window handles.
PERIOD_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www``, user, default port, fragment and tracking parameters; host in
    lower case, parameters sorted, no closing slash. Spellings that fetch one page become equal."""
    rest = F.regexp_replace(F.trim(url), r"(^[A-Za-z][A-Za-z0-9+.-]*://)|(#.*$)", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@|:(80|443)$", ""), r"^www[0-9]*\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(/[^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(""))


def plain_headers(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ only in case the last one counts."""
    names = F.transform(F.map_keys(headers), lambda name: F.lower(name))
    pairs = F.arrays_zip(names.alias("name"), F.map_values(headers).alias("value"))
    last = F.filter(pairs, lambda pair, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), pair["name"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def merged_headers(stored: Column, newer: Column) -> Column:
    """Stored headers updated with those that a 304 answer may change."""
    update = F.map_filter(newer, lambda name, _: ~name.isin(*NOT_MERGED))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name)), update)


def resolve_revisits(records: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Resolve every revisit among archive ``records``.

    ``records`` has record_id, kind (``response`` or ``revisit``), url, captured_at, status and
    headers (name to value). Returns one row per revisit: record_id, canonical ``url``,
    captured_at, ``outcome``, ``response_id``, ``response_at`` and merged ``headers``. Outcomes:
    ``resolved``; ``changed`` when an entity tag, or else a modification date, that both have
    differs; ``missing`` when no 2xx response (partial ones aside) is strictly earlier. The last
    two keep the revisit's own headers. Responses of the same instant rank by record_id. A revisit
    with null url or time is ``missing``.

    Captures of one URL are split by period: a window looks back within the period, and the
    latest response of each period is carried into later ones, so a URL that is fetched all the
    time spreads over many tasks.
    """
    full = (F.col("kind") == "response") & F.col("status").between(200, 299) & (F.col("status") != 206)
    rows = (records.where(full | (F.col("kind") == "revisit"))
            .select("record_id", "captured_at", (F.col("kind") == "revisit").alias("is_revisit"),
                    canonical_url(F.col("url")).alias("url"), plain_headers(F.col("headers")).alias("headers"),
                    F.unix_micros("captured_at").alias("instant"))
            .withColumn("period", F.floor(F.col("instant") / (period_seconds * 1_000_000))))
    response = F.struct("record_id", "captured_at", "headers")
    rank = F.when(~F.col("is_revisit") & F.col("instant").isNotNull(), F.struct("instant", "record_id"))
    latest = (rows.where(~F.col("is_revisit") & F.col("url").isNotNull() & F.col("period").isNotNull())
              .groupBy("url", "period").agg(F.max_by(response, rank).alias("latest")))
    periods = rows.where("is_revisit").select("url", "period").distinct().join(latest, ["url", "period"], "full")
    before = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("url", "period", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    within = (Window.partitionBy("url", "period").orderBy("instant")
              .rangeBetween(Window.unboundedPreceding, -1))
    found = (rows.withColumn("near", F.max_by(response, rank).over(within)).where("is_revisit")
             .join(carried, ["url", "period"], "left")
             .withColumn("response", F.when(F.col("url").isNotNull() & F.col("instant").isNotNull(),
                                            F.coalesce("near", "carried"))))

    def validator(name: str) -> tuple[Column, Column]:
        return tuple(F.regexp_replace(F.trim(h[name]), "^W/", "") for h in (F.col("response.headers"), F.col("headers")))

    tag, date = validator("etag"), validator("last-modified")
    agree = F.coalesce(tag[0] == tag[1], date[0] == date[1], F.lit(True))
    outcome = F.when(F.col("response").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(resolved, F.col("response.record_id")).alias("response_id"),
        F.when(resolved, F.col("response.captured_at")).alias("response_at"),
        F.when(resolved, merged_headers(F.col("response.headers"), F.col("headers")))
        .otherwise(F.col("headers")).alias("headers"))
