"""The ingestion job, incremental runs, repairs, streaming and the REST fan-out."""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from newsloom.operators import pages as P
from newsloom.operators import responses as R
from newsloom.plans import ingest as I
from newsloom.plans import jobs
from newsloom.sources import rest
from newsloom.sources.tables import append_table
from newsloom.streaming import jobs as ST

# Test transports are shipped to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_ingest_rows_follow_latest_response(spark, sf001):
    params = spark.read.parquet(f"{sf001}/search_params.parquet")
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    rows = I.ingest_articles(params, responses, pages)
    latest = R.latest_response_per_request(responses).join(params.select("request_id"),
                                                          "request_id")
    expected = R.flatten_articles(latest).count()
    assert rows.count() == expected
    contents = P.url_to_content(R.flatten_articles(responses), pages)
    bad = (rows.join(contents.withColumnRenamed("content", "c"), "url", "left")
           .where(~((F.col("url").isNull() & (F.col("content") == "Error"))
                    | (F.col("content") == F.col("c")))))
    assert bad.count() == 0
    assert rows.where(~F.col("description").rlike(r"^[\x20-\x7E]*$")).count() == 0


def test_enriched_rows_carry_the_content_of_their_url(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    # The responses of one time window (as a micro-batch sees), plus made-up odd
    # elements: a null url and a url that was never downloaded.
    odd = spark.createDataFrame(
        [(10**9, 1, '{"articles": [{"url": null, "title": "a"}, '
                    '{"url": "https://nowhere.example/x", "description": " b "}]}')],
        "response_id long, request_id long, body string")
    batch = (responses.where(F.col("requested_at") >= F.lit("2026-03-01").cast("timestamp"))
             .select("response_id", "request_id", "body").unionByName(odd))
    flat = R.flatten_articles(batch)
    rows = I.enrich_articles(flat, pages)
    content = {r.url: r.content for r in P.url_to_content(flat, pages).collect()}
    expected = [(r.url, r.title, content.get(r.url, "Error")) for r in flat.collect()]
    found = [(r.url, r.title, r.content) for r in rows.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert rows.where("url is null and content = 'Error'").count() == 1


class _Table:
    """Stands in for a frame and its writer; remembers how it was written."""

    def __init__(self):
        self.write, self.calls = self, {}

    def __getattr__(self, name):
        def call(*args, **named):
            self.calls[name] = args or named
            return self
        return call


def test_append_to_a_store_that_options_address():
    table = _Table()
    append_table(table, fmt="some.store", keyspace="news", table="articles")
    assert table.calls == {"format": ("some.store",), "mode": ("append",), "save": (None,),
                           "options": {"keyspace": "news", "table": "articles"}}


def test_read_timeout_starts_once_connected():
    class Socket:
        def settimeout(self, seconds):
            self.seconds = seconds

    class Connection:
        def connect(self):
            self.sock = Socket()

    connection = rest._with_read_timeout(Connection, 7)()
    connection.connect()
    assert connection.sock.seconds == 7


def test_incremental_windows_add_up(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    whole = I.incremental_articles(responses, pages, t0)
    parts = I.incremental_articles(responses, pages, t0, t1).unionByName(
        I.incremental_articles(responses, pages, t1))
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, parts.collect()),
                                                                   key=str)


def test_incremental_runs_take_every_response_once(spark, sf001, tmp_path, monkeypatch):
    responses = jobs._responses(spark, sf001)
    pages = jobs._pages(spark, sf001)
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 12)
    early = responses.where(F.col("requested_at") <= F.lit(t1))
    out, state = str(tmp_path / "out"), str(tmp_path / "state")

    def run(df):
        return I.incremental_ingest(spark, df, pages, out, state, default_since=t0)

    first = run(early).count()
    assert first > 0 and run(early).count() == 0 and run(early).count() == 0
    with monkeypatch.context() as patch:  # the batch is written, its record is not
        patch.setattr(spark, "createDataFrame", lambda *_: 1 / 0, raising=False)
        with pytest.raises(ZeroDivisionError):
            run(responses)
    assert run(responses).count() > 0 and run(responses).count() == 0
    whole = I.incremental_articles(responses, pages, t0)
    stored = I.ingested_articles(spark, state)
    keys = ["response_id", "url"]
    assert stored.select(keys).exceptAll(whole.select(keys)).isEmpty()
    assert stored.count() == whole.count()


def test_incremental_job_records_checkpoint(spark, sf001):
    assert jobs.incremental_ingest(spark, sf001).where(F.col("response_id").isNull()).count() == 0


def test_repair_uses_latest_successful_download(spark, sf001):
    fixes = jobs.repair_error_content(spark, sf001).toPandas()
    stored = spark.read.parquet(f"{sf001}/article_store.parquet")
    errors = set(r.url for r in stored.where("content = 'Error'").collect())
    assert set(fixes.url) <= errors
    assert (fixes.rows > 0).all()


def test_stream_jobs_equal_batch(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    dedup = jobs.stream_dedupe_fetches(spark, sf001)
    assert dedup.count() == pages.select("fetch_id").distinct().count()
    assert dedup.groupBy("fetch_id").count().where("count > 1").count() == 0
    failures = jobs.stream_fetch_failures(spark, sf001).toPandas()
    assert failures.attempts.sum() == pages.select("fetch_id").distinct().count()
    counts = jobs.stream_article_counts(spark, sf001).toPandas()
    flat = R.flatten_articles(R.distinct_responses(
        spark.read.parquet(f"{sf001}/api_responses.parquet")))
    assert counts.elements.sum() == flat.count()
    stored = jobs.stream_ingest_articles(spark, sf001)
    assert stored.count() == stored.select("url").distinct().count()
    assert stored.count() == flat.select("url").where("url is not null").distinct().count()
    contents = P.url_to_content(flat, pages).withColumnRenamed("content", "expected")
    assert stored.join(contents, "url").where("content <> expected").count() == 0


def test_stream_restart_adds_nothing(spark, sf001, tmp_path):
    schema = spark.read.parquet(f"{sf001}/fetched_pages.parquet").schema
    src = f"{sf001}/fetched_pages.parquet*"
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    first = ST.stream_dedupe_fetches(spark, ST.read_stream(spark, src, schema), store, ck).count()
    again = ST.stream_dedupe_fetches(spark, ST.read_stream(spark, src, schema), store, ck).count()
    assert first == again


class _FlakyTransport:
    """Answers odd request ids with a made-up transport failure."""

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        ok = batch["request_id"] % 2 == 0
        return pd.DataFrame({"status": ok.map(lambda v: 200 if v else None),
                             "body": ok.map(lambda v: "{}" if v else None),
                             "error": ok.map(lambda v: None if v else "connection refused")})


def test_fanout_keeps_failed_rows_and_refuses_unsafe_urls(spark):
    reqs = spark.createDataFrame(
        [(i, f"https://api.news.example/v2?q={i}") for i in range(1, 9)]
        + [(10, "http://127.0.0.1/admin"), (12, "ftp://x.example/")],
        "request_id long, request_url string")
    out = {r.request_id: (r.status, r.error) for r in
           rest.rest_fanout(reqs, _FlakyTransport(), partitions=3).collect()}
    assert len(out) == 10
    assert out[2] == (200, None) and out[3] == (None, "connection refused")
    assert out[10][1] == "unsafe url: private" and out[12][1] == "unsafe url: scheme"


def test_retry_replays_recorded_attempts(spark, sf001):
    res = jobs.retry_until_success(spark, sf001).toPandas()
    api = res[res.kind == "api"]
    assert len(api) == spark.read.parquet(f"{sf001}/search_params.parquet").count()
    assert (api.attempts.between(1, 5)).all()
    assert (api[api.succeeded].status == 200).all()


def test_retry_attempts_match_recorded_history(spark, sf001):
    import json

    res = jobs.retry_until_success(spark, sf001).toPandas()
    api = res[res.kind == "api"].set_index("item")
    recorded = (spark.read.parquet(f"{sf001}/api_responses.parquet")
                .dropDuplicates(["response_id"]).toPandas()
                .sort_values(["request_id", "requested_at", "response_id"]))

    def usable(row):
        if row.status != 200 or row.body is None:
            return False
        try:
            doc = json.loads(row.body)
        except ValueError:
            return False
        return isinstance(doc, dict) and isinstance(doc.get("articles"), list)

    for rid in spark.read.parquet(f"{sf001}/search_params.parquet").toPandas().request_id:
        history = [usable(r) for r in recorded[recorded.request_id == rid].itertuples()]
        first_ok = next((i + 1 for i, ok in enumerate(history) if ok), None)
        expected = (first_ok, True) if first_ok and first_ok <= 5 else (5, False)
        got = api.loc[str(rid)]
        assert (int(got.attempts), bool(got.succeeded)) == expected, rid


def test_redirect_targets_follow_the_safety_rule():
    assert rest.safe_target("https://news.example/a?b=1")
    for url in ("http://10.1.2.3/", "ftp://news.example/", "https://user@news.example/",
                "http://LOCALHOST:8080/x", "http://192.168.0.9/", "https:///nohost"):
        assert not rest.safe_target(url), url


def test_a_task_holds_the_replies_to_few_requests(spark):
    def transport(batch):
        return pd.DataFrame({"status": [len(batch)] * len(batch), "body": "", "error": None})

    requests = (spark.range(1200, numPartitions=1)
                .selectExpr("id", "concat('https://a.example/', id) AS request_url"))
    sent = rest.rest_fanout(requests, transport).collect()
    assert sorted(r.id for r in sent) == list(range(1200))
    assert max(r.status for r in sent) <= 512
