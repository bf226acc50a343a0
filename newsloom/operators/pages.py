"""Page downloads: resolving article URLs to stored pages and fetch state.

A crawler stores one row per download attempt. These operators resolve each
article URL to its latest successful download, turn that page into cleaned
main text (or 'Error'), explain failures, and keep the fetch queue and dead
links current. URLs are compared exactly as stored.

Aggregations per URL or host carry only small columns (ids, times, status);
raw html flows only where a query returns it or extraction reads it, and
extraction itself is narrow (see ``newsloom.operators.extract``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.text import clean_text
from newsloom.functions.times import utc_date
from newsloom.functions.encoding import decoded
from newsloom.functions.urls import unsafe_reason, url_host
from newsloom.operators.extract import extract_main_text

ERROR_CONTENT = "Error"


def _latest_order():
    return F.struct("fetched_at", "fetch_id")


def _ok():
    return F.col("html").isNotNull()


def article_urls(flat: DataFrame) -> DataFrame:
    """Distinct non-null article URLs of flattened articles."""
    return flat.select("url").where(F.col("url").isNotNull()).distinct()


def element_counts(flat: DataFrame) -> DataFrame:
    """Article elements per URL (null URL included), repeats of a response once."""
    return (flat.select("url", "response_id", "pos").dropDuplicates(["response_id", "pos"])
            .groupBy("url").agg(F.count("*").alias("articles")))


def latest_success(pages: DataFrame) -> DataFrame:
    """Per URL, the successful download with the greatest (fetched_at, fetch_id)."""
    return (pages.where(_ok()).groupBy("url")
            .agg(F.max_by("fetch_id", _latest_order()).alias("fetch_id")))


def fetch_pages(flat: DataFrame, pages: DataFrame) -> DataFrame:
    """Each distinct article URL resolved to its stored page download.

    The page is the latest successful download of exactly that URL; all page
    columns are null when there is none. ``attempts`` counts every download
    of the URL, successful or not. Pages are chosen by their small columns
    first; only the html of chosen ones is shuffled.
    """
    stats = (pages.groupBy("url")
             .agg(F.count_distinct("fetch_id").alias("attempts"),
                  F.max_by(F.when(_ok(), F.col("fetch_id")), F.when(_ok(), _latest_order()))
                  .alias("fetch_id")))
    wanted = article_urls(flat).join(stats, "url", "left")
    # Joined on both columns, so that URLs without a page spread over the tasks.
    key = ["url", "fetch_id"]
    found = (pages.select(*key, "fetched_at", "status", "html")
             .join(wanted.select(*key), key, "left_semi").dropDuplicates(key))
    return (wanted.join(found, key, "left")
            .select("url", "fetch_id", "fetched_at", "status", "html",
                    F.coalesce("attempts", F.lit(0)).alias("attempts")))


def page_texts(pages: DataFrame) -> DataFrame:
    """Cleaned main text of every successful download, by fetch_id."""
    return (extract_main_text(pages)
            .select("fetch_id", clean_text(F.col("text")).alias("content")))


def decoded_texts(downloads: DataFrame) -> DataFrame:
    """``encoding`` and main ``text`` of every download, by fetch_id, from its bytes alone.

    ``downloads`` has ``fetch_id``, ``body`` (the bytes received) and ``content_type``.
    """
    pages = downloads.select("fetch_id", decoded("body", "content_type").alias("page"))
    pages = pages.select("fetch_id", "page.encoding", "page.html")
    names = pages.select("fetch_id", "encoding").dropDuplicates(["fetch_id"])
    return extract_main_text(pages).join(names, "fetch_id").select("fetch_id", "encoding", "text")


def only_fetches(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """The page rows whose fetch_id is in ``wanted``: extraction costs far more than this join."""
    return pages.join(wanted.select("fetch_id"), "fetch_id", "left_semi")


def page_contents(pages: DataFrame, urls: DataFrame,
                  latest: DataFrame | None = None) -> DataFrame:
    """Cleaned main text of the latest successful download of each of ``urls``.

    Only these downloads are extracted, so a small batch never re-extracts the
    whole page store. ``latest`` may give ``latest_success(pages)`` if it is known already.
    """
    latest = latest_success(pages) if latest is None else latest
    latest = latest.join(urls.select("url"), "url", "left_semi")
    return (latest.join(page_texts(only_fetches(pages, latest)), "fetch_id", "left")
            .select("url", F.coalesce("content", F.lit("")).alias("content")))


def url_to_content(flat: DataFrame, pages: DataFrame) -> DataFrame:
    """Cleaned main text of each distinct article URL, or 'Error'.

    'Error' when no successful download of that exact URL exists; a page
    without kept text gives ''. A failing URL never fails the job.
    """
    resolved = article_urls(flat).join(latest_success(pages), "url", "left")
    return (resolved.join(page_texts(only_fetches(pages, resolved)), "fetch_id", "left")
            .select("url", F.when(F.col("fetch_id").isNull(), F.lit(ERROR_CONTENT))
                    .otherwise(F.coalesce("content", F.lit(""))).alias("content")))


def content_errors(flat: DataFrame, pages: DataFrame) -> DataFrame:
    """Why each article URL has content 'Error', keeping the fetch's cause.

    Reasons: 'null_url', 'not_fetched' (no download of that URL at all),
    'fetch_failed' (downloads exist, none successful). The last attempt's
    error and status are kept for 'fetch_failed'.
    """
    state = (pages.groupBy("url")
             .agg(F.max(_ok().cast("int")).alias("_any_ok"),
                  F.max_by(F.struct("error", "status"), _latest_order()).alias("last")))
    counts = element_counts(flat)
    failing = (counts.where(F.col("url").isNotNull())
               .join(state, "url", "left")
               .where(F.coalesce(F.col("_any_ok"), F.lit(0)) == 0)
               .select("url",
                       F.when(F.col("_any_ok").isNull(), "not_fetched")
                       .otherwise("fetch_failed").alias("reason"),
                       F.col("last.error").alias("last_error"),
                       F.col("last.status").alias("last_status"), "articles"))
    nulls = (counts.where(F.col("url").isNull())
             .select("url", F.lit("null_url").alias("reason"),
                     F.lit(None).cast("string").alias("last_error"),
                     F.lit(None).cast("int").alias("last_status"), "articles"))
    return failing.unionByName(nulls)


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Current download state of every fetched URL: last attempt, last success."""
    last = F.struct("fetch_id", "status", "error", "host")
    return (pages.groupBy("url")
            .agg(F.count_distinct("fetch_id").alias("attempts"),
                 F.max_by(last, _latest_order()).alias("l"),
                 F.max_by(F.when(_ok(), F.struct("fetch_id", "fetched_at")),
                          F.when(_ok(), _latest_order())).alias("s"))
            .select("url", F.col("l.host").alias("host"), "attempts",
                    F.col("l.fetch_id").alias("last_fetch_id"),
                    F.col("l.status").alias("last_status"),
                    F.col("l.error").alias("last_error"),
                    F.col("s.fetch_id").alias("last_success_id"),
                    F.col("s.fetched_at").alias("last_success_at")))


def dead_links(pages: DataFrame, gone: tuple[int, ...] = (404, 410)) -> DataFrame:
    """URLs whose latest download says the page is gone."""
    last = F.struct("host", "status", "fetched_at")
    return (pages.groupBy("url")
            .agg(F.max_by(last, _latest_order()).alias("l"),
                 F.max(_ok()).alias("ever_ok"))
            .where(F.col("l.status").isin(*gone))
            .select("url", F.col("l.host").alias("host"), F.col("l.status").alias("status"),
                    F.col("l.fetched_at").alias("fetched_at"), "ever_ok"))


def unsafe_urls(flat: DataFrame) -> DataFrame:
    """Article URLs that must never be fetched, with the first reason."""
    return (article_urls(flat).select("url", unsafe_reason("url").alias("reason"))
            .where(F.col("reason").isNotNull()))


def pending_page_fetches(flat: DataFrame, pages: DataFrame) -> DataFrame:
    """The fetch queue: safe article URLs without a successful download."""
    state = pages.groupBy("url").agg(F.max(_ok()).alias("_any_ok"))
    return (element_counts(flat).where(F.col("url").isNotNull())
            .where(unsafe_reason("url").isNull())
            .join(state, "url", "left")
            .where(~F.coalesce("_any_ok", F.lit(False)))
            .select("url", url_host("url").alias("host"), "articles",
                    F.col("_any_ok").isNotNull().alias("tried")))


def page_changes(pages: DataFrame) -> DataFrame:
    """URLs whose main text changed between first and latest successful download."""
    ok = pages.where(_ok())
    spans = (ok.groupBy("url")
             .agg(F.count_distinct("fetch_id").alias("downloads"),
                  F.min_by("fetch_id", _latest_order()).alias("first_fetch_id"),
                  F.max_by("fetch_id", _latest_order()).alias("last_fetch_id"))
             .where(F.col("downloads") >= 2))
    ends = spans.withColumn("fetch_id", F.explode(F.array("first_fetch_id", "last_fetch_id")))
    texts = extract_main_text(only_fetches(pages, ends)).select("fetch_id", "text")
    return (ends.join(texts, "fetch_id")
            .groupBy("url", "first_fetch_id", "last_fetch_id", "downloads")
            .agg((F.min("text") != F.max("text")).alias("changed")))


def fetch_status_by_host(pages: DataFrame) -> DataFrame:
    """Download successes and failures per host, with the most common error."""
    attempts = (pages.select("fetch_id", "host", "url", "error", _ok().alias("ok"))
                .dropDuplicates(["fetch_id"]))
    per_host = (attempts.groupBy("host")
                .agg(F.count("*").alias("attempts"), F.sum(F.col("ok").cast("long")).alias("ok")))
    per_url = (attempts.groupBy("host", "url").agg(F.max("ok").alias("any_ok"))
               .groupBy("host")
               .agg(F.count("*").alias("urls"),
                    F.sum((~F.col("any_ok")).cast("long")).alias("dead_urls")))
    top_error = (attempts.where(F.col("error").isNotNull())
                 .groupBy("host", "error").agg(F.count("*").alias("n"))
                 .groupBy("host")
                 .agg(F.min_by("error", F.struct(-F.col("n"), F.col("error"))).alias("top_error")))
    return (per_host.join(per_url, "host").join(top_error, "host", "left")
            .select("host", "attempts", "ok", (F.col("attempts") - F.col("ok")).alias("failed"),
                    "urls", "dead_urls", (F.col("ok") / F.col("attempts")).alias("ok_share"),
                    "top_error"))


def fetch_latency_by_host(elements: DataFrame, pages: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """How long article URLs wait between first sighting and first download.

    ``elements`` holds article elements with ``url`` and ``requested_at``.
    Per URL, ``first_seen`` is its earliest sighting in a response and the
    latency runs to its earliest successful download at or after that time.
    Per host of the URL: ``urls`` seen, ``fetched`` (a download followed the
    sighting), ``prefetched`` (only downloads from before the sighting) and
    ``pending`` (never downloaded), then the mean, approximate median and
    90th percentile and the maximum latency in seconds over fetched URLs.

    Every step is a partial aggregate by URL or host, and the per-URL join
    pairs each download with exactly one sighting row.
    """
    seen = (elements.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.min("requested_at").alias("first_seen")))
    ok = pages.where(_ok()).select("url", "fetched_at")
    state = (seen.join(ok, "url", "left")
             .groupBy("url", "first_seen")
             .agg(F.min(F.when(F.col("fetched_at") >= F.col("first_seen"),
                               F.col("fetched_at"))).alias("first_ok"),
                  F.max(F.col("fetched_at").isNotNull()).alias("any_ok")))
    latency = F.col("first_ok").cast("double") - F.col("first_seen").cast("double")
    per_url = state.select(url_host("url").alias("host"), latency.alias("latency"),
                           F.col("first_ok").isNotNull().alias("fetched"),
                           (F.col("first_ok").isNull() & F.col("any_ok")).alias("prefetched"))
    return (per_url.groupBy("host")
            .agg(F.count("*").alias("urls"),
                 F.sum(F.col("fetched").cast("long")).alias("fetched"),
                 F.sum(F.col("prefetched").cast("long")).alias("prefetched"),
                 F.sum((~F.col("fetched") & ~F.col("prefetched")).cast("long")).alias("pending"),
                 F.avg("latency").alias("mean_latency_s"),
                 F.percentile_approx("latency", [0.5, 0.9], accuracy).alias("q"),
                 F.max("latency").alias("max_latency_s"))
            .select("host", "urls", "fetched", "prefetched", "pending", "mean_latency_s",
                    F.col("q")[0].alias("p50_latency_s"), F.col("q")[1].alias("p90_latency_s"),
                    "max_latency_s"))


def host_fetch_budget(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Downloads attempted and articles first seen, per host and UTC day.

    ``elements`` holds article elements with ``url`` and ``requested_at``. An
    article belongs to the day of its first sighting. A host whose new
    articles outnumber its attempts day after day needs a higher limit.
    """
    attempts = (pages.select("fetch_id", F.lower("host").alias("host"),
                             utc_date("fetched_at").alias("day"))
                .dropDuplicates(["fetch_id"])
                .select("host", "day", F.lit(1).alias("attempt"), F.lit(0).alias("article")))
    host = F.lower(F.regexp_extract("url", r"(?i)^https?://(?:[^/?#]*@)?([^/?#:]*)", 1))
    articles = (elements.where(F.col("url").isNotNull()).groupBy("url")
                .agg(F.min("requested_at").alias("first_seen"))
                .select(host.alias("host"), utc_date("first_seen").alias("day"),
                        F.lit(0).alias("attempt"), F.lit(1).alias("article"))
                .where(F.col("host") != ""))
    return (attempts.unionByName(articles).groupBy("host", "day")
            .agg(F.sum("attempt").alias("attempts"), F.sum("article").alias("new_articles")))


def successive_downloads(pages: DataFrame) -> DataFrame:
    """Every successful download that follows another one of the same URL, with that one's id and time."""
    order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    return (pages.where(_ok()).select("fetch_id", "url", "fetched_at")
            .dropDuplicates(["fetch_id"])
            .withColumns({f"previous_{c}": F.lag(c).over(order) for c in ("fetch_id", "fetched_at")})
            .where(F.col("previous_fetch_id").isNotNull()))


def article_revisions(downloads: DataFrame, texts: DataFrame) -> DataFrame:
    """Downloads whose main text differs from the one before, with the paragraphs that changed.

    ``downloads`` comes from ``successive_downloads``; ``texts`` holds the main text of
    each of them and of their predecessors, and is read twice. ``added`` and ``removed`` are
    sorted and distinct; both are empty when paragraphs only moved or repeated.
    """
    def paragraphs(c: str):
        return F.filter(F.split(c, "\n"), lambda p: p != "")

    new = texts.select("fetch_id", F.col("text").alias("new"))
    old = texts.select(F.col("fetch_id").alias("previous_fetch_id"), F.col("text").alias("old"))
    return (downloads.join(new, "fetch_id").join(old, "previous_fetch_id")
            .where(F.col("new") != F.col("old"))
            .select("fetch_id", "url", "previous_fetch_id", "fetched_at",
                    F.array_sort(F.array_except(paragraphs("new"), paragraphs("old")))
                    .alias("added"),
                    F.array_sort(F.array_except(paragraphs("old"), paragraphs("new")))
                    .alias("removed")))
