"""Runs that are stopped at any step and started again end like one that never stopped."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from newsloom.operators.responses import (
    decode_responses, flatten_articles, infer_response_schema, quarantine_bad_responses)
from newsloom.plans.ledger import Ledger
from newsloom.plans.live import recorded_calls, send_missing, supervise

RESPONSES = ("response_id long, request_id long, requested_at timestamp, status int, body string, "
             "error string")


class Stopped(Exception):
    pass


def _stop_after(monkeypatch, writes, before):
    """The write number ``writes`` from now on fails, before or after it is done."""
    left = [writes]

    def stopping(write):
        def run(self, *args, **kwargs):
            left[0] -= 1
            if left[0] == 0 and before:
                raise Stopped
            write(self, *args, **kwargs)
            if left[0] == 0:
                raise Stopped
        return run

    for name in ("parquet", "save"):
        monkeypatch.setattr(DataFrameWriter, name, stopping(getattr(DataFrameWriter, name)))


def _tables(spark):
    """Made-up requests, recorded answers and pages."""
    article = lambda n: {"title": f"Story {n}", "url": f"https://news.example/{n}"}
    good = lambda *ns: json.dumps({"articles": [article(n) for n in ns]})
    params = spark.createDataFrame([(1, "ferry"), (2, "port"), (3, " "), (4, "tide"), (5, "none")],
                                   "request_id long, q string")
    rows = [(10, 1, 500, "oops", None), (11, 1, 200, good(1, 2), None), (12, 1, 200, good(9), None),
            (20, 2, 200, good(2, 2, 3), None), (40, 4, None, None, "read timed out"),
            (41, 4, 401, "{}", None), (11, 1, 200, good(1, 2), None)]
    history = (spark.createDataFrame(rows, "response_id long, request_id long, status int, "
                                           "body string, error string")
               .withColumn("requested_at", F.timestamp_seconds("response_id")))
    page = "<p>A whole sentence about the ferry that came back today, at last, to the harbour.</p>"
    pages = (spark.createDataFrame([(1, "https://news.example/1", page)],
                                   "fetch_id long, url string, html string")
             .withColumn("fetched_at", F.timestamp_seconds("fetch_id")))
    return params, history, pages


def test_a_run_stopped_at_each_step_stores_every_article_once(spark, tmp_path, monkeypatch):
    params, history, pages = _tables(spark)
    usable = F.coalesce((F.col("status") == 200) & F.col("body").contains("articles"), F.lit(False))
    run = lambda: supervise(params, recorded_calls(history), lambda _: pages, str(tmp_path / "run"),
                            usable, str(tmp_path / "out"))
    stops = 0
    while True:
        with monkeypatch.context() as patch:
            _stop_after(patch, 2 + stops, before=stops % 2 == 0)
            try:
                found = run()
                break
            except Stopped:
                stops += 1
    assert stops >= 4
    for report in (found, run()):
        rows = {tuple(r) for r in report.collect()}
        assert rows == {(1, "answered", 2, 11, 2, 2, 1), (2, "answered", 1, 20, 3, 2, 2),
                        (3, "refused", 0, None, 0, 0, 0), (4, "failed", 2, None, 0, 0, 0),
                        (5, "failed", 0, None, 0, 0, 0)}
        stored = spark.read.parquet(str(tmp_path / "out"))
        assert sorted(r.url[-1] for r in stored.collect()) == ["1", "2", "2", "2", "3"]
    bad = spark.read.parquet(str(tmp_path / "run" / "bad_responses"))
    assert sorted(r.response_id for r in bad.collect()) == [10, 40, 41]
    refused = spark.read.parquet(str(tmp_path / "run" / "refused_parameters"))
    assert [r.request_id for r in refused.collect()] == [3]


def test_the_rest_of_a_partly_kept_append_is_added(spark, tmp_path, monkeypatch):
    ledger = Ledger(spark, str(tmp_path / "ledger"), str(tmp_path / "out"))
    items = spark.range(10)
    with monkeypatch.context() as patch:
        _stop_after(patch, 4, before=True)
        try:
            ledger.append(items, "id", lambda new: new)
            raise AssertionError("the append should have been stopped")
        except Stopped:
            pass
    items.where("id < 4").write.parquet(str(tmp_path / "out"))
    ledger.append(spark.range(12), "id", lambda new: new)
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [*range(12)]


def test_a_repeated_field_name_costs_no_article(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    body = '{"articles":[{"url":"u","url":"v"},{"url":"w"}]}'
    rows = spark.createDataFrame([(1, 1, None, 200, body, None)], RESPONSES)
    assert [r.url for r in flatten_articles(rows).collect()] == ["v", "w"]
    assert quarantine_bad_responses(rows).count() == 0
    assert decode_responses(rows).first().n_articles == 2
    paths = {r.path: r.kinds for r in infer_response_schema(rows).collect()}
    assert paths[".articles[].url"] == ["string"]


def test_items_are_looked_up_once_for_all_attempts(spark, tmp_path):
    lookups, sent = spark.sparkContext.accumulator(0), []

    def counted(n):
        lookups.add(1)
        return n

    def send(todo, stored):
        if stored is not None:
            sent.append(todo.count())
        return todo.select("id", (F.col("id") < 2 * len(sent)).alias("ok"))

    items = spark.range(6).select(F.udf(counted, "long")("id").alias("id"))
    answers = send_missing(items, "id", send, F.col("ok"), str(tmp_path / "answers"), 3, 0)
    assert sent == [6, 4, 2]
    assert answers.count() == 12
    assert lookups.value == 6


def test_the_report_of_a_run_reads_no_pages_again(spark, tmp_path):
    params, history, pages = _tables(spark)
    pages.write.parquet(str(tmp_path / "pages"))
    pages = spark.read.parquet(str(tmp_path / "pages"))
    report = supervise(params, recorded_calls(history), lambda _: pages, str(tmp_path / "run"),
                       F.coalesce(F.col("status") == 200, F.lit(False)), str(tmp_path / "out"))
    assert not set(pages.inputFiles()) & set(report.inputFiles())
    assert {r.request_id: r.page_errors for r in report.collect()} == {1: 1, 2: 2, 3: 0, 4: 0, 5: 0}
