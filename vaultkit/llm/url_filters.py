"""Judge page captures by the URL list as it was when they were fetched.

A list changes: domains are put on it and taken off again. Its dated entries
become intervals of validity, each ended by the next entry for the same domain,
and a temporal join finds for every capture the interval that held at its fetch time.
A capture made before a domain was listed, or after it was cleared, is not blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host name; empty if the URL has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def intervals(entries: DataFrame) -> DataFrame:
    """(domain, since, until) of each time that a domain was listed; until is null while it still is.

    Entries are (domain, dated, listed). Of several at one time, one that lists the domain wins. Entries
    without domain or date say nothing.
    """
    dated = (entries.filter("domain is not null and dated is not null and listed is not null")
             .groupBy(F.lower("domain").alias("domain"), "dated").agg(F.max("listed").alias("listed")))
    following = F.lead("dated").over(Window.partitionBy("domain").orderBy("dated"))
    return dated.withColumn("until", following).filter("listed").select("domain", F.col("dated").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures (with url and fetched_at) and blocked_by: the longest listed domain that covered the host at that time, or null.

    A domain covers its subdomains. Each capture meets only the intervals of the month it was fetched in. Existing
    columns named blocked_by are replaced; captures without URL or time are not blocked.
    """
    month = lambda c: F.trunc(c, "month")
    listed = intervals(entries)
    last = captures.agg(F.max("fetched_at")).first()[0]
    captures = captures.drop("blocked_by")
    if last is None:
        return captures.withColumn("blocked_by", F.lit(None).cast("string"))
    end = F.least(F.coalesce("until", F.lit(last)), F.lit(last))
    listed = listed.filter(F.col("since") <= F.lit(last)).withColumn(
        "month", F.explode(F.sequence(month("since"), month(end), F.expr("interval 1 month"))))
    # Fetches of one host at one time are judged once, so a busy host spreads over its fetch times.
    fetches = captures.select(host(F.col("url")).alias("host"), F.col("fetched_at").alias("at")).filter("at is not null and host != ''").distinct()
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hits = (fetches.withColumn("domain", F.explode(domains)).withColumn("month", month("at")).join(listed, ["domain", "month"])
            .filter((F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
            .groupBy("host", "at").agg(F.max_by("domain", F.length("domain")).alias("blocked_by")))
    same = (host(captures["url"]) == hits["host"]) & (captures["fetched_at"] == hits["at"])
    return captures.join(hits, same, "left").drop(hits["host"], hits["at"])
