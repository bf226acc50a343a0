"""The ingestion job and its table maintenance steps.

``ingest_articles`` is the whole job: each parameter row is one API request,
its latest response is unnested into articles, every distinct article URL is
resolved to its stored page once, the page's main text and the description
are cleaned, and the nine output columns are appended (or upserted) into the
article table. The other functions keep that table healthy: compaction to one
row per URL, repair of 'Error' rows, export by publication date, and
incremental runs from a recorded checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import clean_text
from newsloom.functions.times import utc_date_of_text
from newsloom.operators.pages import (
    ERROR_CONTENT,
    article_urls,
    latest_success,
    only_fetches,
    page_contents,
    page_texts,
)
from newsloom.operators.responses import (
    body_articles, elements_with_position, flat_columns, flatten_articles,
    has_articles_array, latest_response_per_request)
from newsloom.session import checkpoint_dir
from newsloom.sources.tables import append_table, upsert_rows, write_snapshot

OUTPUT_COLUMNS = ("author", "publishedat", "source_id", "source_name", "title", "url",
                  "urltoimage", "content", "description")


def enrich_articles(flat: DataFrame, pages: DataFrame, keep: tuple[str, ...] = (),
                    latest: DataFrame | None = None) -> DataFrame:
    """Add cleaned page main text and a cleaned description to flat articles.

    Rows and repeats are kept; ``content`` is 'Error' when the URL is null or
    has no successful download. Columns come in the output table's order,
    after any ``keep`` columns. Only the latest page of each of these articles
    is extracted, however many others the page store holds. The articles are
    needed twice for that, so they are kept in the checkpoint folder rather than
    unnested again. ``latest`` may give ``latest_success(pages)`` if it is known already.
    """
    checkpoint_dir(flat.sparkSession)
    flat = flat.checkpoint()
    contents = page_contents(pages, article_urls(flat), latest)
    return (flat.join(contents, "url", "left")
            .select(*keep, "author", "publishedat", "source_id", "source_name", "title", "url",
                    "urltoimage",
                    F.coalesce(F.col("content"), F.lit(ERROR_CONTENT)).alias("content"),
                    clean_text(F.col("description")).alias("description")))


def requested_articles(params: DataFrame, responses: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat articles of each parameter row's latest response, in array order.

    Responses whose request_id is not a parameter row are ignored; repeated
    parameter rows are separate requests. ``keep`` names parameter columns
    to carry through.
    """
    latest = latest_response_per_request(
        responses.select("request_id", "response_id", "requested_at", "body"))
    joined = params.select("request_id", *keep).join(latest, "request_id")
    return (elements_with_position(joined, body_articles("body"),
                                   ("request_id", "response_id", *keep))
            .select("request_id", "response_id", *keep, "pos", *flat_columns("col")))


def ingest_articles(params: DataFrame, responses: DataFrame, pages: DataFrame,
                    output_path: str | None = None, fmt: str = "parquet",
                    options: dict[str, str] | None = None,
                    latest: DataFrame | None = None) -> DataFrame:
    """The whole job: parameters and responses to enriched article rows.

    With ``output_path``, or ``options`` that address a table of the format
    ``fmt``, the rows are appended to that table. Returns the
    rows (a lazy plan; when written, read the table back instead of
    recomputing). ``latest`` is that of ``enrich_articles``.
    """
    rows = enrich_articles(requested_articles(params, responses), pages, latest=latest)
    if output_path is not None or options:
        append_table(rows, output_path, fmt, **(options or {}))
    return rows


def _prefer_order(df: DataFrame, first: list[Column]) -> Column:
    """Ordering key: ``first``, then every column in table order (nulls first)."""
    return F.struct(*first, *[F.col(c) for c in df.columns])


def one_row_per_url(rows: DataFrame, longest_content: bool = False) -> DataFrame:
    """Keep one row per non-null url: content other than 'Error' first
    (optionally the longest content next), then the smallest row by the
    columns in table order. A partial min_by aggregate, so a URL with a
    huge number of rows is reduced in every map task before the shuffle.
    The url returned is the grouping key, so that Spark knows how the rows are
    spread and later steps by url need no further shuffle.
    """
    prefs = [(F.col("content") == ERROR_CONTENT)]
    if longest_content:
        prefs.append(-F.length("content"))
    order = _prefer_order(rows, prefs)
    cols = rows.columns
    return (rows.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.min_by(F.struct(*cols), order).alias("r"))
            .select(*[F.col("url" if c == "url" else f"r.{c}").alias(c) for c in cols]))


def upsert_articles(stored: DataFrame, new_rows: DataFrame,
                    snapshot_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Keyed overwrite by url: new rows replace stored rows of the same url.

    One new row per url is kept (deterministically, so a repeated run gives
    the same table); stored rows with other or null urls stay, repeats
    included. With ``snapshot_path`` the result is written there as a new
    table version, never over the table being read.
    """
    kept = one_row_per_url(new_rows.select(*stored.columns))
    # The replaced keys are just the new urls: a plan that needs no content.
    keys = new_rows.select("url").where(F.col("url").isNotNull()).distinct()
    result = upsert_rows(stored, kept, "url", keys=keys)
    if snapshot_path is not None:
        write_snapshot(result, snapshot_path, fmt)
    return result


def merge_articles(new_rows: DataFrame, table: str, snapshot_path: str) -> DataFrame:
    """Keyed overwrite by url of a catalogue table; returns the table as it is afterwards.

    A table that merges rows itself rewrites only the files that hold replaced rows. Of any
    other table a new version is written to ``snapshot_path``, as ``upsert_articles`` does.
    """
    spark = new_rows.sparkSession
    rows = one_row_per_url(new_rows).alias("new")
    try:
        (rows.mergeInto(table, F.expr(f"{table}.url = new.url"))
         .whenMatched().updateAll().whenNotMatched().insertAll().merge())
    except UnsupportedOperationException as exc:
        if exc.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION":
            raise
        upsert_articles(spark.table(table), new_rows, snapshot_path)
        return spark.read.parquet(snapshot_path)
    return spark.table(table)


def compact_article_store(stored: DataFrame, snapshot_path: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """One row per url: a non-'Error' row first, then the longest content."""
    result = one_row_per_url(stored, longest_content=True)
    if snapshot_path is not None:
        write_snapshot(result, snapshot_path, fmt)
    return result


def repair_error_content(stored: DataFrame, pages: DataFrame,
                         snapshot_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stored 'Error' rows that a successful download can now fill.

    Returns one row per repairable url with the latest successful fetch,
    its cleaned main text and the number of stored rows it fixes. With
    ``snapshot_path`` the whole table is written there with those rows'
    content replaced.
    """
    errors = (stored.where(F.col("content") == ERROR_CONTENT).groupBy("url")
              .agg(F.count("*").alias("rows")))
    wanted = errors.join(latest_success(pages), "url")
    fixes = (wanted.join(page_texts(only_fetches(pages, wanted)), "fetch_id")
             .select("url", "fetch_id", "content", "rows"))
    if snapshot_path is not None:
        patch = fixes.select("url", F.col("content").alias("_new"))
        repaired = (stored.join(patch, "url", "left")
                    .withColumn("content", F.when((F.col("content") == ERROR_CONTENT)
                                                  & F.col("_new").isNotNull(), F.col("_new"))
                                .otherwise(F.col("content")))
                    .select(*stored.columns))
        write_snapshot(repaired, snapshot_path, fmt)
    return fixes


def stale_articles(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored article texts that a newer download of their URL would change.

    For every stored (url, content) other than 'Error', the URL's latest
    successful download is extracted and cleaned; the stored text is stale
    when that text differs, so re-extracting the row would update it. Texts
    are compared by SHA-256 digest, so only digests cross the shuffles.
    ``produced_by`` is the latest download whose text equals the stored one
    (null when no stored download produced it); the latest download is then
    necessarily newer. ``stored_rows`` counts the stored rows holding it.
    """
    held = (stored.where(F.col("url").isNotNull() & (F.col("content") != ERROR_CONTENT))
            .groupBy("url", F.sha2("content", 256).alias("content_digest"))
            .agg(F.count("*").alias("stored_rows")))
    pages = pages.join(held.select("url"), "url", "left_semi")
    downloads = (pages.where(F.col("html").isNotNull())
                 .select("fetch_id", "url", "fetched_at").dropDuplicates(["fetch_id"])
                 .join(page_texts(pages).select("fetch_id",
                                                F.sha2("content", 256).alias("text_digest")),
                       "fetch_id"))
    # One row per (url, distinct text) with its latest download; both the
    # latest text per url and the producing download come from it, so it is
    # checkpointed rather than extracted twice.
    checkpoint_dir(stored.sparkSession)
    versions = (downloads.groupBy("url", "text_digest")
                .agg(F.max_by(F.struct("fetch_id", "fetched_at"),
                              F.struct("fetched_at", "fetch_id")).alias("v"))
                .checkpoint(eager=True))
    latest = (versions.groupBy("url")
              .agg(F.max_by(F.struct(F.col("v.fetch_id").alias("fetch_id"),
                                     F.col("v.fetched_at").alias("fetched_at"), "text_digest"),
                            F.struct("v.fetched_at", "v.fetch_id")).alias("l")))
    produced = versions.select("url", F.col("text_digest").alias("content_digest"),
                               F.col("v.fetch_id").alias("produced_by"))
    return (held.join(latest, "url")
            .where(F.col("l.text_digest") != F.col("content_digest"))
            .join(produced, ["url", "content_digest"], "left")
            .select("url", "content_digest", "stored_rows", "produced_by",
                    F.col("l.fetch_id").alias("latest_fetch_id"),
                    F.col("l.fetched_at").alias("latest_fetched_at")))


def with_published_date(stored: DataFrame) -> DataFrame:
    """Stored rows plus the UTC date of their publication time (null if unreadable)."""
    return stored.withColumn("published_date", utc_date_of_text("publishedat"))


def resume_ingestion(params: DataFrame, responses: DataFrame) -> DataFrame:
    """Parameter rows still lacking a usable response, to resend after a stop.

    Usable: status 200 and a JSON object body with an 'articles' array.
    ``attempts`` counts distinct responses; ``last_status`` is the latest's.
    """
    state = (responses
             .select("request_id", "response_id", "requested_at", "status",
                     ((F.col("status") == 200) & has_articles_array("body")).alias("ok"))
             .groupBy("request_id")
             .agg(F.count_distinct("response_id").alias("attempts"),
                  F.max(F.coalesce("ok", F.lit(False))).alias("any_ok"),
                  F.max_by("status", F.struct("requested_at", "response_id"))
                  .alias("last_status")))
    cols = [c for c in params.columns if c != "created_at"]
    return (params.join(state, "request_id", "left")
            .where(~F.coalesce("any_ok", F.lit(False)))
            .select(*cols, F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status"))


DEFAULT_CHECKPOINT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def responses_between(responses: DataFrame, since: dt.datetime,
                      until: dt.datetime | None = None) -> DataFrame:
    """Responses received after ``since`` (and at or before ``until``)."""
    cond = F.col("requested_at") > F.lit(since)
    if until is not None:
        cond = cond & (F.col("requested_at") <= F.lit(until))
    return responses.where(cond)


def incremental_articles(responses: DataFrame, pages: DataFrame, since: dt.datetime,
                         until: dt.datetime | None = None) -> DataFrame:
    """Enriched articles of the responses received in (since, until].

    Exact repeats of a response count once. Consecutive windows together
    give exactly what one run over the whole span gives.
    """
    window = responses_between(responses, since, until)
    flat = (flatten_articles(window, keep=("request_id",))
            .dropDuplicates(["response_id", "pos"]))
    return enrich_articles(flat, pages, keep=("response_id", "request_id"))


def incremental_ingest(spark: SparkSession, responses: DataFrame, pages: DataFrame,
                       output_path: str, state_path: str,
                       default_since: dt.datetime = DEFAULT_CHECKPOINT,
                       fmt: str = "parquet") -> DataFrame:
    """One scheduled run: ingest responses newer than the recorded checkpoint.

    The checkpoint is the greatest ``requested_at`` already ingested, kept
    in a small table at ``state_path``. A run first fixes its upper bound, so
    responses that arrive meanwhile wait for the next run; with none newer it
    writes nothing. Each batch has a folder of its own, which is recorded with
    the checkpoint once it is complete; a run that fails is simply repeated, and
    ``ingested_articles`` never reads what it left. Returns the rows of this run.
    """
    since = default_since
    try:
        recorded = spark.read.parquet(state_path).agg(F.max("checkpoint")).first()[0]
        if recorded is not None:
            since = recorded
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    upper = responses_between(responses, since).agg(F.max("requested_at")).first()[0]
    rows = incremental_articles(responses, pages, since, upper)
    if upper is None:
        return rows.limit(0)
    batch_path = f"{output_path}/{upper:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    write_snapshot(rows, batch_path, fmt)
    (spark.createDataFrame([(upper, batch_path)], "checkpoint timestamp, batch string")
     .write.mode("append").parquet(state_path))
    return spark.read.format(fmt).load(batch_path)


def ingested_articles(spark: SparkSession, state_path: str, fmt: str = "parquet") -> DataFrame:
    """All rows of the batches that incremental runs have completed."""
    batches = spark.read.parquet(state_path).select("batch").distinct().collect()
    return spark.read.format(fmt).load([row["batch"] for row in batches])
