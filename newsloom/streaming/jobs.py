"""Structured Streaming jobs over arriving API responses and page downloads.

Each job reads its source as a file stream, keeps its progress in a
checkpoint folder (so a restarted run continues where it stopped, without
losing or repeating rows), and writes to a table through ``foreachBatch``.
Batch writes are keyed by the micro-batch id and overwrite that batch's own
folder, so a micro-batch that is replayed after a failure replaces its
earlier output instead of adding to it.

``run_available`` processes everything available now and stops, which is
how a scheduled run or a test drives these jobs; a long-running deployment
starts the same query with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.times import utc_date
from newsloom.operators.responses import body_articles, flatten_articles
from newsloom.operators.topics import topic_mentions
from newsloom.plans.ingest import OUTPUT_COLUMNS, enrich_articles, one_row_per_url


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream; the schema is fixed up front, as streams require."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_available(query_start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait for it to finish."""
    q = query_start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_writer(out_path: str, transform: Callable[[DataFrame, int], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (transform(batch, batch_id).write.mode("overwrite")
         .parquet(f"{out_path}/batch_id={batch_id}"))
    return write


def stream_dedupe_fetches(spark: SparkSession, fetch_stream: DataFrame, store_path: str,
                          checkpoint: str) -> DataFrame:
    """Drop re-delivered download records before they reach the page store.

    The page store itself is the de-duplication index: each micro-batch
    keeps one row per fetch_id and only the ids that no earlier batch
    stored. The store is partitioned by the day of download, which a re-delivered
    record shares, so a batch looks up ids only in the days it holds itself. No
    unbounded streaming state is kept.
    """
    day = F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("unknown"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["fetch_id"]).withColumn("fetched_on", day)
        days = [r[0] for r in batch.select(day).distinct().collect()]
        try:
            seen = (spark.read.parquet(store_path)
                    .where((F.col("batch_id") < batch_id)
                           & F.col("fetched_on").cast("string").isin(days))
                    .select("fetch_id"))
            rows = rows.join(seen, "fetch_id", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        rows = rows.select(*batch.columns, "fetched_on")
        (rows.write.mode("overwrite").partitionBy("fetched_on")
         .parquet(f"{store_path}/batch_id={batch_id}"))

    run_available(lambda: fetch_stream.writeStream.foreachBatch(write)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.parquet(store_path).drop("batch_id", "fetched_on")


def _growing_counts(spark: SparkSession, counts: DataFrame, out_path: str, checkpoint: str,
                    keys: tuple[str, ...]) -> DataFrame:
    """Counts that a stream keeps per key. Each micro-batch writes the keys it changed;
    since counts only grow, a key's greatest values are its current ones."""
    run_available(lambda: counts.writeStream.outputMode("update")
                  .foreachBatch(_batch_writer(out_path, lambda batch, _: batch))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return (spark.read.parquet(out_path).groupBy(*keys)
            .agg(*[F.max(c).alias(c) for c in counts.columns if c not in keys]))


def stream_fetch_failures(spark: SparkSession, fetch_stream: DataFrame, out_path: str,
                          checkpoint: str) -> DataFrame:
    """Daily download attempts, failures and timeouts per host.

    A streaming de-duplication on fetch_id, of rows without their html, feeds
    an aggregation by UTC day and host. Late records simply update their day.
    """
    failed = F.col("html").isNull()
    counts = (fetch_stream.select("fetch_id", "fetched_at", "host", failed.alias("failed"),
                                  (failed & (F.col("error") == "read timed out")).alias("late"))
              .dropDuplicates(["fetch_id"])
              .groupBy(F.window("fetched_at", "1 day").alias("w"), "host")
              .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"),
                   F.count_if("late").alias("timeouts")))
    return (_growing_counts(spark, counts, out_path, checkpoint, ("w", "host"))
            .select(utc_date(F.col("w.start")).alias("day"), "host", "attempts", "failures",
                    "timeouts"))


def stream_article_counts(spark: SparkSession, response_stream: DataFrame, out_path: str,
                          checkpoint: str) -> DataFrame:
    """Hourly elements and distinct URLs per source, corrected by late responses.

    Responses are reduced to the source and URL of their articles before
    repeats are dropped by response_id. Streaming then keeps counts per (hour,
    source, url); no watermark, so responses days late still count. The result
    per (hour, source) is a sum and a count over them.
    """
    articles = F.transform(body_articles("body"), lambda a: F.struct(
        a["source"]["name"].alias("source_name"), a["url"].alias("url")))
    counts = (response_stream.select("response_id", "requested_at", articles.alias("articles"))
              .dropDuplicates(["response_id"])
              .select("requested_at", F.explode("articles").alias("a"))
              .groupBy(F.window("requested_at", "1 hour").alias("w"),
                       F.col("a.source_name").alias("source_name"), F.col("a.url").alias("url"))
              .agg(F.count("*").alias("n")))
    return (_growing_counts(spark, counts, out_path, checkpoint, ("w", "source_name", "url"))
            .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "source_name")
            .agg(F.sum("n").alias("elements"), F.count("url").alias("urls")))


def stream_ingest_articles(spark: SparkSession, response_stream: DataFrame,
                           read_pages: Callable[[], DataFrame], out_path: str,
                           checkpoint: str) -> DataFrame:
    """Continuous ingestion: one stored row per article URL.

    Each micro-batch is flattened, enriched with page main text and reduced
    to one row per URL, then upserted: written as that batch's delta and
    merged on read, where a URL's row from the latest batch wins. A batch
    extracts only the pages of its own article URLs. ``read_pages`` opens the
    page table anew for each batch, so pages downloaded meanwhile are found.
    """
    def upsert_delta(batch: DataFrame, batch_id: int) -> DataFrame:
        flat = flatten_articles(batch)
        rows = enrich_articles(flat, read_pages()).select(*OUTPUT_COLUMNS)
        return one_row_per_url(rows)

    run_available(lambda: response_stream.writeStream
                  .foreachBatch(_batch_writer(out_path, upsert_delta))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_upserted(spark, out_path)


def stream_topic_alerts(spark: SparkSession, response_stream: DataFrame, params: DataFrame,
                        out_path: str, checkpoint: str) -> DataFrame:
    """Which followed search phrases the arriving articles mention, and since when.

    Each micro-batch writes its own alerts. An alert's time is the earliest one of all batches,
    so neither repeats nor the order of arrival matter, and no stream state is kept.
    """
    def alerts(batch: DataFrame, _: int) -> DataFrame:
        return topic_mentions(params, flatten_articles(batch, keep=("requested_at",)))

    run_available(lambda: response_stream.writeStream.foreachBatch(_batch_writer(out_path, alerts))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return (spark.read.parquet(out_path).groupBy("phrase", "url")
            .agg(F.min("first_seen").alias("first_seen")))


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The current table of a merge-on-read store: per URL, the latest batch's row."""
    deltas = spark.read.parquet(path)
    latest = F.max_by(F.struct(*OUTPUT_COLUMNS), F.col("batch_id"))
    return (deltas.groupBy("url").agg(latest.alias("r")).select(*[
        F.col(f"r.{c}").alias(c) for c in OUTPUT_COLUMNS]))

