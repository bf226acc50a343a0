"""The ingestion job against live services: call the API, download the pages.

``run_ingestion`` is the whole job as a scheduled run performs it:

1. parameter rows that the API would refuse are set aside; every other one becomes one request
   URL and is sent through the REST fan-out;
2. the distinct, safe article URLs of the responses are downloaded through the same fan-out;
3. ``ingest_articles`` turns responses and pages into enriched rows, which a ledger appends to the
   output table exactly once.

Sending is a side effect that must not be repeated by a second read of a lazy plan, so every answer
is written to a staging table at once. What failed for a passing reason is sent again after a
pause. A run that is started again with the same staging folder sends only what is missing there.

Transports are pluggable (``HttpTransport`` for real calls); everything else
is the same code that runs over stored responses and downloads.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.urls import unsafe_reason, url_host
from newsloom.operators.pages import latest_success
from newsloom.operators.responses import (
    flatten_articles, has_articles_array, quarantine_bad_responses, usable_responses)
from newsloom.operators.visits import schedule_fetches
from newsloom.plans.ingest import ingest_articles
from newsloom.plans.ledger import Ledger
from newsloom.session import checkpoint_dir
from newsloom.sources.requests import (
    DEFAULT_BASE, accepted_parameters, build_requests, validate_parameters)
from newsloom.sources.rest import paced_fanout, rest_fanout
from newsloom.sources.tables import read_if_exists, read_table

Transport = Callable[[pd.DataFrame], pd.DataFrame]
Send = Callable[[DataFrame, DataFrame | None], DataFrame]


def call_api(params: DataFrame, transport: Transport, base: str = DEFAULT_BASE,
             partitions: int | None = None, first_id: int = 0) -> DataFrame:
    """One API call per parameter row, as response rows with the call time."""
    sent = rest_fanout(build_requests(params, base), transport, partitions)
    return sent.select((F.monotonically_increasing_id() + first_id).alias("response_id"),
                       "request_id", F.current_timestamp().alias("requested_at"), "status",
                       "body", "error")


def download_pages(urls: DataFrame, transport: Transport, partitions: int, gap: int = 1,
                   first_id: int = 0) -> DataFrame:
    """One download for each row of ``urls`` (``url``, ``first_seen``), as page-store rows.

    Calls to one host are at least ``gap`` seconds apart, whichever task sends them.
    A page is kept whole as html for a 2xx answer; otherwise html is null and
    error says why.
    """
    queue = schedule_fetches(urls.withColumn("host", url_host("url")), gap)
    got = paced_fanout(queue, transport, gap, partitions, url_col="url")
    ok = F.col("status").between(200, 299) & F.col("body").isNotNull()
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(~F.col("status").between(200, 299), F.concat(F.lit("HTTP "), F.col("status"))))
    return got.select((F.monotonically_increasing_id() + first_id).alias("fetch_id"), "url",
                      url_host("url").alias("host"), F.current_timestamp().alias("fetched_at"),
                      "status", F.when(ok, F.col("body")).alias("html"),
                      F.when(~ok, error).alias("error"))


def may_pass() -> Column:
    """True for failures that a later attempt may not meet: no answer, a rate limit, a server error."""
    status = F.col("status")
    return status.isNull() | status.isin(408, 429) | (status >= 500)


def next_id(stored: DataFrame | None, row_id: str) -> int:
    """The first number that no stored answer has as its ``row_id``."""
    last = None if stored is None else stored.agg(F.max(row_id)).first()[0]
    return 0 if last is None else last + 1


def send_missing(items: DataFrame, key: str, send: Send, settled: Column, path: str,
                 attempts: int | None, backoff_seconds: float) -> DataFrame:
    """Answers to ``items``, sent until each has a ``settled`` one or attempts run out.

    ``send`` gets the items still to be sent and the answers so far (None at first). All
    answers are appended to the table at ``path``, and items that answers there
    settle already aren't sent. Sending also ends when no answer comes at all. Returns that table.

    What is left to send is kept in the checkpoint folder, so that an attempt starts from the items
    of the one before and neither looks up ``items`` nor judges the answers a second time.
    """
    spark = items.sparkSession
    checkpoint_dir(spark)
    none = send(items.limit(0), None)
    none.write.mode("ignore").parquet(path)
    stored = spark.read.schema(none.schema).parquet(path)
    todo, known = items, stored.count()
    for attempt in itertools.count() if attempts is None else range(attempts):
        todo = todo.join(stored.where(settled).select(key), key, "left_anti").checkpoint()
        if todo.isEmpty():
            break
        if attempt and backoff_seconds:
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
        send(todo, stored).write.mode("append").parquet(path)
        stored = spark.read.schema(none.schema).parquet(path)
        before, known = known, stored.count()
        if known == before:
            break
    return stored


def append_new(rows: DataFrame, key: str, path: str) -> None:
    """Append the ``rows`` whose ``key`` the table at ``path`` doesn't hold yet."""
    known = read_if_exists(rows.sparkSession, path)
    if known is not None:
        rows = rows.join(known.select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def recorded_calls(history: DataFrame) -> Send:
    """A sender that answers the n-th call of a request with its n-th recorded response."""
    order = Window.partitionBy("request_id").orderBy("requested_at", "response_id")
    columns = ["response_id", "request_id", "requested_at", "status", "body", "error"]
    turns = (history.select("response_id", "request_id", "requested_at")
             .dropDuplicates(["response_id"]).withColumn("turn", F.row_number().over(order)))

    def send(todo: DataFrame, stored: DataFrame | None) -> DataFrame:
        todo = todo.select("request_id")
        if stored is None:
            todo = todo.withColumn("calls", F.lit(0))
        else:
            todo = todo.join(stored.groupBy("request_id").agg(F.count("*").alias("calls")),
                             "request_id", "left")
        due = (turns.join(todo, "request_id")
               .where(F.col("turn") == F.coalesce("calls", F.lit(0)) + 1).select("response_id"))
        return (history.select(*columns).join(due, "response_id", "left_semi")
                .dropDuplicates(["response_id"]))

    return send


def supervise(params: DataFrame, call: Send, pages_of: Callable[[DataFrame], DataFrame],
              staging: str, settled: Column, output_path: str | None = None,
              attempts: int | None = None, backoff_seconds: float = 0.0, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> DataFrame:
    """The steps of a run, each of which a restarted run continues where it was stopped.

    ``call`` sends requests, ``pages_of`` gives the page store for article URLs (``url``,
    ``first_seen``). An answer that is ``settled`` isn't asked for again. Returns one row per request: ``outcome`` (refused, answered
    or failed), ``attempts``, the usable ``response_id``, and how many ``articles``, different ``urls``
    and ``page_errors`` (URLs without a page) it brought.
    """
    append_new(validate_parameters(params), "request_id", f"{staging}/refused_parameters")
    responses = send_missing(accepted_parameters(params), "request_id", call, settled,
                             f"{staging}/responses", attempts, backoff_seconds)
    append_new(quarantine_bad_responses(responses), "response_id", f"{staging}/bad_responses")
    usable = usable_responses(responses)
    answers = usable.select("request_id", "response_id").checkpoint()
    seen = (flatten_articles(usable, keep=("requested_at",)).where("url IS NOT NULL")
            .groupBy("url").agg(F.min("requested_at").alias("first_seen")))
    pages = pages_of(seen)
    latest = latest_success(pages).checkpoint()
    ledger = Ledger(params.sparkSession, f"{staging}/ledger", output_path, fmt, options)

    def rows_of(new: DataFrame) -> DataFrame:
        return ingest_articles(params, responses.join(new, "response_id", "left_semi"), pages,
                               latest=latest)

    ledger.append(answers, "response_id", rows_of)
    return account_for(params, responses, answers, latest)


def account_for(params: DataFrame, responses: DataFrame, answers: DataFrame,
                latest: DataFrame) -> DataFrame:
    """What became of every request; see ``supervise``.

    ``answers`` names the usable responses, ``latest`` the URLs with a successful download.
    """
    found = latest.select("url", F.lit(True).alias("found"))
    articles = (flatten_articles(usable_responses(responses), keep=("request_id",)).select("request_id", "url")
                .join(found, "url", "left").groupBy("request_id")
                .agg(F.count("*").alias("articles"), F.count_distinct("url").alias("urls"),
                     F.count_distinct(F.when(F.col("found").isNull(), F.col("url")))
                     .alias("page_errors")))
    calls = responses.groupBy("request_id").agg(F.count("*").alias("attempts"))
    answer = answers.groupBy("request_id").agg(F.max("response_id").alias("response_id"))
    refused = validate_parameters(params).select("request_id", F.lit(True).alias("refused"))
    outcome = (F.when(F.col("refused"), "refused")
               .when(F.col("response_id").isNotNull(), "answered").otherwise("failed"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return (params.select("request_id").join(refused, "request_id", "left")
            .join(calls, "request_id", "left").join(answer, "request_id", "left")
            .join(articles, "request_id", "left")
            .select("request_id", outcome.alias("outcome"), number("attempts"), "response_id",
                    number("articles"), number("urls"), number("page_errors")))


def run_ingestion(spark: SparkSession, params: DataFrame, api: Transport, web: Transport,
                  staging: str, output_path: str | None = None, base: str = DEFAULT_BASE,
                  partitions: int | None = None, attempts: int = 5, backoff_seconds: float = 1.0,
                  fmt: str = "parquet", options: dict[str, str] | None = None,
                  host_gap: int = 1) -> DataFrame:
    """Parameters to appended article rows through live calls; returns the output table.

    ``staging`` holds the run's tables: ``responses`` and ``pages`` with every
    answer, ``refused_parameters`` and ``bad_responses`` with what was set aside
    and why, and the ``ledger`` of what was appended. ``partitions`` is the number of tasks that send
    at a time, by default one for each core. Pages of one host are fetched ``host_gap`` seconds apart
    or more. The output table is named by ``output_path``, or
    by ``options`` of the format ``fmt``.
    """
    tasks = partitions or spark.sparkContext.defaultParallelism
    answered = F.when(F.col("status") == 200, has_articles_array("body")).otherwise(~may_pass())

    def call(todo: DataFrame, stored: DataFrame | None) -> DataFrame:
        return call_api(todo, api, base, tasks, next_id(stored, "response_id"))

    def download(todo: DataFrame, stored: DataFrame | None) -> DataFrame:
        return download_pages(todo, web, tasks, host_gap, next_id(stored, "fetch_id"))

    def pages_of(urls: DataFrame) -> DataFrame:
        return send_missing(urls.where(unsafe_reason("url").isNull()), "url", download, ~may_pass(),
                            f"{staging}/pages", attempts, backoff_seconds)

    supervise(params, call, pages_of, staging, answered, output_path, attempts, backoff_seconds,
              fmt, options)
    return read_table(spark, output_path, fmt, **(options or {}))
