"""URL filters with dated lists.

A domain list changes: domains are added, dropped and added again. Its dated
entries become validity periods, and every capture is judged by the entries
that were in force on the day it was fetched, not by today's list. An entry
also covers all subdomains.

A host may have a large share of all captures, so the list is first joined to
the distinct hosts; the periods found for a host (at most a few per list day)
then go to its captures in one join on the host, which Spark can split.

A capture without a readable URL or date is never blocked (``blocked`` false,
``domain`` null). Several entries for one domain and day count as one, and
``block`` wins. Domains and hosts are compared in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def block_periods(entries: DataFrame) -> DataFrame:
    """From ``domain, listed_on, action`` (``block`` or anything that lifts it)
    the periods ``[blocked_from, blocked_to)`` in which a domain is blocked;
    the last one is open (null)."""
    daily = (
        entries.where("domain IS NOT NULL AND listed_on IS NOT NULL")
        .groupBy(F.lower("domain").alias("domain"), F.col("listed_on").cast("date").alias("blocked_from"))
        .agg(F.max(F.coalesce(F.col("action") == "block", F.lit(False))).alias("block"))
    )
    following = F.lead("blocked_from").over(Window.partitionBy("domain").orderBy("blocked_from"))
    return daily.withColumn("blocked_to", following).where("block").drop("block")


def host_of(url: Column) -> Column:
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _with_parents(host: Column) -> Column:
    """``a.b.c`` -> ``[a.b.c, b.c, c]``"""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_on) with ``host``, ``blocked`` and the
    most specific ``domain`` on the list that day, blocked since ``blocked_from``."""
    captures = captures.select("page_id", "url", F.col("fetched_on").cast("date").alias("fetched_on"), host_of(F.col("url")).alias("host"))
    hosts = captures.select("host").where("host IS NOT NULL").distinct()
    period = F.struct(F.length("domain").alias("detail"), "domain", "blocked_from", "blocked_to")
    listed = (
        hosts.withColumn("domain", F.explode(_with_parents(F.col("host"))))
        .join(block_periods(entries), "domain")
        .groupBy("host").agg(F.collect_list(period).alias("periods"))
    )
    in_force = F.filter("periods", lambda p: (p.blocked_from <= F.col("fetched_on")) & (
        p.blocked_to.isNull() | (F.col("fetched_on") < p.blocked_to)))
    return (
        captures.join(listed, "host", "left")
        .withColumn("entry", F.array_max(in_force))
        .select("page_id", "url", "host", "fetched_on", F.col("entry").isNotNull().alias("blocked"), "entry.domain", "entry.blocked_from")
    )
