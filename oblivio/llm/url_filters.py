"""Hold captured pages against URL lists as the lists stood when each page was fetched.

A list is kept as dated entries: a domain joins it on one day and may leave it on another. The
entries become intervals of validity, and every capture meets the intervals of its host and of the
domains above it that hold on its own day. Captures are first reduced to distinct hosts and days,
so a host with most of the captures costs no more than a calendar of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oblivio.operators.joins import broadcast_if_small


def url_host(url: Column | str) -> Column:
    """The host of an absolute URL in lower case, without user, port and final dot; else NULL. An IPv6
    address keeps its brackets."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def domains_above(host: Column) -> Column:
    """The host itself and every domain above it: ``a.b.c`` gives ``a.b.c, b.c, c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def list_intervals(entries: DataFrame) -> DataFrame:
    """``(list, domain, since, until)`` from entries ``(list, domain, on, listed)``.

    An entry holds from its day up to the next entry of its list and domain; ``until`` is then
    NULL for the last. Of several entries of one day, one that lists the domain wins. Entries
    without domain or day say nothing and are left out.
    """
    days = entries.where("domain IS NOT NULL AND on IS NOT NULL").groupBy(
        "list", F.lower("domain").alias("domain"), "on").agg(F.max("listed").alias("listed"))
    in_time = Window.partitionBy("list", "domain").orderBy("on")
    changes = days.withColumn("_was", F.lag("listed", 1, False).over(in_time)).where(
        "listed IS DISTINCT FROM _was")
    return changes.select("list", "domain", F.col("on").alias("since"),
                          F.lead("on").over(in_time).alias("until"), "listed").where("listed").drop("listed")


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                    fetched_on: str = "fetched_on") -> DataFrame:
    """``captures`` with ``host``, ``blocked``, the ``lists`` that named the host or a domain above
    it on the day of the capture, and the closest such domain, ``blocked_by``.

    Every capture is returned once. A capture without a readable host or without a day meets no
    entry and isn't blocked.
    """
    packed = captures.select(F.struct("*").alias("row"), url_host(url).alias("_host"),
                             F.col(fetched_on).cast("date").alias("_day"))
    asked = packed.where("_host IS NOT NULL AND _day IS NOT NULL").select("_host", "_day").distinct()
    named = asked.select("_host", "_day", F.explode(domains_above(F.col("_host"))).alias("_domain"))
    valid = list_intervals(entries)
    # Most hosts share a top domain; only domains that stand in a list are compared by day.
    listed, _ = broadcast_if_small(valid.select(F.col("domain").alias("_domain")).distinct())
    named = named.join(listed, "_domain", "left_semi")
    hits = named.join(valid, (F.col("_domain") == F.col("domain")) & (F.col("_day") >= F.col("since"))
                      & (F.col("until").isNull() | (F.col("_day") < F.col("until"))))
    verdicts = hits.groupBy(F.col("_host").alias("_h"), F.col("_day").alias("_d")).agg(
        F.sort_array(F.collect_set("list")).alias("lists"),
        F.max_by("domain", F.length("domain")).alias("blocked_by")).checkpoint()
    side, _ = broadcast_if_small(verdicts)
    out = packed.join(side, (F.col("_host") == F.col("_h")) & (F.col("_day") == F.col("_d")), "left")
    added = {"host": F.col("_host"), "blocked": F.col("_h").isNotNull(),
             "lists": F.coalesce("lists", F.array().cast("array<string>")), "blocked_by": F.col("blocked_by")}
    return out.select(*[F.col(f"row.`{c}`").alias(c) for c in captures.columns if c not in added],
                      *[v.alias(k) for k, v in added.items()])
