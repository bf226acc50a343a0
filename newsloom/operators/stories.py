"""News events: reports of all publishers on one event grow into one story, batch after batch.

A report joins the story of the earlier report whose passages it shares most, if one of the
last three days shares enough. Each report thus follows one earlier report at most, so that later ones
never change a story already told, and it makes no difference how reports are cut into batches.

Candidates come from MinHash values: of all reports of a day with the same value, only the first
is looked at. Reports of an event that everyone writes about are never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.times import utc_date
from newsloom.operators.duplicates import band_keys, shingle_digests
from newsloom.session import checkpoint_dir, staging_path
from newsloom.sources.tables import read_if_exists, write_snapshot

OPEN_DAYS = 3
GROUP_DAYS = 7
HASHES = 32
LEAST_SHARED = 0.15


def _candidates(everything: DataFrame) -> DataFrame:
    """Pairs ``code``, ``first``, ``at``: a new report and an earlier one that shares a MinHash value.

    A report's values move once, with nothing but its time and code. They are compared in groups
    of a week and the days before it that can still be open, so no group spans a whole long batch.
    Of reports of the same instant, the one with the smaller code counts as earlier.
    """
    group = lambda day: F.floor(day / GROUP_DAYS)
    day, own = F.unix_date(utc_date("published")), F.struct(F.col("published").alias("at"), "code")
    values = (everything.where(F.size("shingles") > 0)
              .select("new", "published", "code",
                      F.explode(band_keys(F.col("shingles"), HASHES, 1)).alias("value"))
              .withColumn("group", F.explode(F.sequence(group(day), group(day + OPEN_DAYS)))))
    order = Window.partitionBy("value", "group").orderBy("published", "code")
    first_of_day = ~F.lag(day).over(order).eqNullSafe(day)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_until = lambda first: first["at"] + F.make_dt_interval(F.lit(OPEN_DAYS))
    return (values.withColumn("first_of_day", first_of_day)
            .withColumn("firsts", F.collect_list(F.when(F.col("first_of_day"), own)).over(so_far))
            .where(F.col("new") & (F.col("group") == group(day)))
            .select("code", F.explode(F.filter("firsts", lambda first: (first < own) & (
                F.col("published") <= open_until(first)))).alias("first"))
            .select("code", F.col("first.code").alias("first"), "first.at").distinct())


def _followed(reports: DataFrame, earlier: DataFrame) -> DataFrame:
    """``report_id`` and ``follows``: the earlier report of either table that it shares most with."""
    columns = ["report_id", "published", "shingles", F.xxhash64("report_id").alias("code")]
    everything = (reports.select(*columns, F.lit(True).alias("new"))
                  .unionByName(earlier.select(*columns, F.lit(False).alias("new"))))
    # Both sides read the same columns and rows, so that Spark moves the shingles by code only once.
    texts = everything.where("report_id IS NOT NULL").select("code", "report_id", "shingles")
    own, other = texts.alias("own"), texts.alias("other")
    shared = (F.size(F.array_intersect("own.shingles", "other.shingles"))
              / F.least(F.size("own.shingles"), F.size("other.shingles")))
    return (_candidates(everything).alias("pair").join(own, F.col("pair.code") == F.col("own.code"))
            .join(other, F.col("pair.first") == F.col("other.code"))
            .select("own.report_id", F.col("other.report_id").alias("follows"), "at",
                    shared.alias("shared"))
            .where(F.col("shared") >= LEAST_SHARED).groupBy("report_id")
            .agg(F.max_by("follows", F.struct("shared", "at", "follows")).alias("follows")))


def assign_stories(reports: DataFrame, earlier: DataFrame) -> DataFrame:
    """``reports`` (``report_id``, ``published``, ``shingles``) with the ``story_id`` of each.

    ``earlier`` holds the reports of open stories with theirs. A story is named
    after its first report. Chains of new reports are followed in rounds that double their reach.
    """
    told = earlier.select(F.col("report_id").alias("follows"), "story_id")
    chain = (reports.select("report_id").join(_followed(reports, earlier), "report_id", "left")
             .join(told, "follows", "left")
             .withColumn("story_id", F.when(F.col("follows").isNull(), F.col("report_id"))
                         .otherwise(F.col("story_id"))).checkpoint())
    while not chain.where("story_id IS NULL").isEmpty():
        ahead = chain.select(F.col("report_id").alias("follows"), F.col("follows").alias("beyond"),
                             F.col("story_id").alias("told"))
        chain = (chain.join(ahead, "follows", "left")
                 .select("report_id", F.coalesce("story_id", "told").alias("story_id"),
                         F.coalesce("beyond", "follows").alias("follows")).checkpoint())
    return reports.join(chain.select("report_id", "story_id"), "report_id")


def _written(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a table of known size: Spark sends a small one to all tasks of a join."""
    path = staging_path(df.sparkSession, name)
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unknown(reports: DataFrame, told: DataFrame | None) -> DataFrame:
    """``reports`` without repeated ids and without those of ``told``.

    Only ids are compared. The rows to leave out are usually few, so the shingles stay where they are.
    """
    rows = _written(reports.withColumn("row", F.monotonically_increasing_id()), "reports")
    kept = rows.groupBy("report_id").agg(F.min("row").alias("row"))
    if told is not None:
        kept = kept.join(told.select("report_id"), "report_id", "left_anti")
    left_out = _written(rows.select("row").join(kept.select("row"), "row", "left_anti"), "left-out")
    return rows if left_out.isEmpty() else _written(rows.join(left_out, "row", "left_anti"), "reports")


def follow_stories(reports: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Adds a batch of ``reports`` to the stories kept at ``path``; returns all reports with their story.

    ``reports`` has ``report_id``, ``published`` and ``text``; batches come in order of time and are
    numbered from 0. A batch that was stored before, and reports known from earlier
    batches, change nothing. Between batches only the reports of the last days are
    kept open; a story without a new one for three days is closed. Reports without a time or an id are
    left out; a null text starts a story of its own.
    """
    spark = reports.sparkSession
    checkpoint_dir(spark)
    open_at = lambda batch: f"{path}/open/batch_id={batch}"
    if read_if_exists(spark, open_at(batch_id)) is None:
        new = (reports.where("report_id IS NOT NULL AND published IS NOT NULL")
               .select("report_id", "published", F.coalesce(
                   shingle_digests(F.col("text")), F.array().cast("array<bigint>")).alias("shingles")))
        schema = new.select("*", F.col("report_id").alias("story_id")).schema
        earlier, told = spark.createDataFrame([], schema), None
        if batch_id:
            earlier = spark.read.schema(schema).parquet(open_at(batch_id - 1))
            told = spark.read.parquet(f"{path}/stories").where(F.col("batch_id") < batch_id)
        found = assign_stories(_unknown(new, told), earlier)
        (found.select("report_id", "published", "story_id").write.mode("overwrite")
         .parquet(f"{path}/stories/batch_id={batch_id}"))
        both = earlier.unionByName(found.select(*earlier.columns))
        # Whole days are kept, as the first report of a day stands for those like it.
        last = both.agg(F.max(utc_date("published"))).first()[0]
        (both.where(utc_date("published") >= F.date_sub(F.lit(last), OPEN_DAYS))
         .write.mode("overwrite").parquet(open_at(batch_id)))
    return spark.read.parquet(f"{path}/stories").drop("batch_id")
