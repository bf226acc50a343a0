"""When to download pages: a fair start time for each queued URL, and the next visit of known ones.

``schedule_fetches`` gives every host a queue of its own, in which no two calls start closer
than a set gap. ``plan_visits`` estimates how often each page changes from downloads at
irregular times, and spreads the crawl's daily downloads so that few changes go unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.times import utc_date
from newsloom.operators.pages import dead_links

MICROS_PER_DAY = 86_400_000_000
HALVINGS = 60


def schedule_fetches(queue: DataFrame, gap: int = 1) -> DataFrame:
    """``url``, ``host`` and ``start_second`` of every row of ``queue`` (``url``, ``host``, ``first_seen``).

    A host's URLs start ``gap`` seconds after each other from second 0 on, in
    order of first sighting. Places are counted in sorted ranges that together make up a
    host's queue, so that one host's many URLs are shared by all tasks.
    """
    ranges = (queue.select("url", "host", "first_seen")
              .repartitionByRange("host", "first_seen", "url")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    ahead = Window.partitionBy("host").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("host", "range").agg(F.count("*").alias("n"))
              .select("host", "range", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("host", "range").orderBy("first_seen", "url")) - 1
    return (ranges.withColumn("place", place).join(before, ["host", "range"])
            .select("url", "host", (gap * (F.col("before") + F.col("place"))).alias("start_second")))


def change_rate(changed: Column | str, unchanged: Column | str) -> Column:
    """Changes per day of a page, given its ``changed`` intervals and the days in ``unchanged`` ones.

    A page that changes at random at rate r has changed within t days with probability
    1 - exp(-r t). The most likely r makes the sum of t / (exp(r t) - 1) over the changed
    intervals (an array of days, not empty) equal the unchanged days; it is found by halving a bracket
    that always holds it.
    """
    changed, unchanged = (F.col(c) if isinstance(c, str) else c for c in (changed, unchanged))
    days = F.aggregate(changed, F.lit(0.0), lambda total, t: total + t)
    n = F.size(changed)

    def halve(bracket: Column, _: Column) -> Column:
        middle = (bracket["low"] + bracket["high"]) / 2
        expected = F.aggregate(changed, F.lit(0.0), lambda s, t: s + t / F.expm1(middle * t))
        return F.when(expected > unchanged, F.struct(middle.alias("low"), bracket["high"].alias("high"))
                      ).otherwise(F.struct(bracket["low"].alias("low"), middle.alias("high")))

    start = F.struct((n / (unchanged + days / 2)).alias("low"), (n / unchanged).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve,
                       lambda bracket: (bracket["low"] + bracket["high"]) / 2)


def plan_visits(pages: DataFrame, downloads: DataFrame, revisions: DataFrame) -> DataFrame:
    """The next visit of every downloaded URL that isn't gone.

    ``downloads`` comes from ``successive_downloads``; ``revisions`` has the ``fetch_id`` of those whose
    text differs from the one before. Each page counts one changed and one unchanged day
    more than was seen, so that pages with a short history get moderate rates. The average number of
    downloads a day is shared out in proportion to the square root of the rates: pages that change
    often get more visits, but fewer for each change. Returns ``url``, ``changes`` seen,
    ``changes_per_day``, ``visits_per_day`` and ``next_visit``.
    """
    span = F.unix_micros("fetched_at") - F.unix_micros("previous_fetched_at")
    changed = F.col("changed").isNotNull()
    history = (downloads.select("url", "fetch_id", (span / MICROS_PER_DAY).alias("days"))
               .where("days > 0")
               .join(revisions.select("fetch_id", F.lit(True).alias("changed")), "fetch_id", "left")
               .groupBy("url").agg(F.collect_list(F.when(changed, F.col("days"))).alias("changed"),
                                   F.sum(F.when(~changed, F.col("days"))).alias("unchanged")))
    known = (pages.where("url IS NOT NULL").groupBy("url").agg(F.max("fetched_at").alias("last"))
             .join(dead_links(pages).select("url"), "url", "left_anti"))
    one_day = F.array(F.lit(1.0))
    rates = (known.join(history, "url", "left")
             .select("url", "last", F.coalesce(F.size("changed"), F.lit(0)).cast("long").alias("changes"),
                     F.concat(one_day, F.coalesce("changed", F.array().cast("array<double>")))
                     .alias("changed"),
                     (1 + F.coalesce("unchanged", F.lit(0.0))).alias("unchanged"))
             .select("url", "last", "changes", change_rate("changed", "unchanged")
                     .alias("changes_per_day")).checkpoint())
    fetches, days = pages.agg(F.count_distinct("fetch_id"),
                              F.count_distinct(utc_date("fetched_at"))).first()
    roots = rates.agg(F.sum(F.sqrt("changes_per_day"))).first()[0] or 1.0
    visits = F.sqrt("changes_per_day") * F.lit(fetches / max(days, 1) / roots)
    wait = F.round(MICROS_PER_DAY / F.col("visits_per_day")).cast("long")
    return (rates.withColumn("visits_per_day", visits)
            .select("url", "changes", "changes_per_day", "visits_per_day",
                    F.timestamp_micros(F.unix_micros("last") + wait).alias("next_visit")))
