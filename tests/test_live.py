"""The live ingestion path with in-process fake transports (no network, no server)."""

from __future__ import annotations

import json
import sys
from pathlib import Path

import pandas as pd
from pyspark import cloudpickle

from newsloom.plans.live import run_ingestion

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made-up article pages and API answers for the test.
STORY = ("<html><head><title>Ferry back | Example</title></head><body><nav>Home</nav>"
         "<h1>Ferry back</h1><p>The ferry returned to service on Monday after a long winter "
         "of repairs, and passengers queued from dawn to board it again.</p></body></html>")


class FakeApi:
    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for url in batch["request_url"]:
            if "q=broken" in url:
                out.append((500, "<html>oops</html>", None))
                continue
            arts = [{"source": {"id": "x", "name": "X"}, "author": "A", "title": "Ferry back",
                     "description": " Ferry — back\n", "url": "https://news.example/ferry",
                     "urlToImage": None, "publishedAt": "2026-02-01T00:00:00Z"},
                    {"source": None, "title": "Gone", "url": "https://news.example/gone"},
                    {"title": "Local", "url": "http://127.0.0.1/x"}]
            out.append((200, json.dumps({"status": "ok", "totalResults": 3, "articles": arts}),
                        None))
        return pd.DataFrame(out, columns=["status", "body", "error"])


class FakeWeb:
    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for url in batch["url"]:
            if url.endswith("/ferry"):
                out.append((200, STORY, None))
            else:
                out.append((404, "not here", None))
        return pd.DataFrame(out, columns=["status", "body", "error"])


def test_live_ingestion_end_to_end(spark, tmp_path):
    params = spark.createDataFrame([(1, "ferry", 1), (2, "broken", 1), (3, "ferry", 1), (4, " ", 0)],
                                   "request_id long, q string, page int")
    rows = run_ingestion(spark, params, FakeApi(), FakeWeb(), str(tmp_path / "stage"),
                         str(tmp_path / "out"), partitions=2, attempts=2, backoff_seconds=0)
    got = sorted((r.url, r.content, r.description) for r in rows.collect())
    story = ("The ferry returned to service on Monday after a long winter of repairs, and "
             "passengers queued from dawn to board it again.")
    assert got == sorted([("https://news.example/ferry", story, "Ferry  back"),
                          ("https://news.example/gone", "Error", None),
                          ("http://127.0.0.1/x", "Error", None)] * 2)
    pages = spark.read.parquet(str(tmp_path / "stage" / "pages"))
    assert pages.count() == 2
    assert {r.error for r in pages.collect()} == {None, "HTTP 404"}
    read = lambda name: spark.read.parquet(str(tmp_path / "stage" / name)).collect()
    assert [(r.request_id, r.problems) for r in read("refused_parameters")] == [
        (4, ["bad_page", "no_query"])]
    assert [(r.request_id, r.reason) for r in read("bad_responses")] == [(2, "http_error")] * 2


class BusyApi(FakeApi):
    """Refuses the first call for every phrase and logs all calls to a folder."""

    def __init__(self, log):
        self.log = log

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = super().__call__(batch)
        for i, url in enumerate(batch["request_url"]):
            path = Path(self.log) / url.partition("q=")[2]
            first = not path.exists()
            with path.open("a") as log:
                log.write(".")
            if first:
                out.loc[i] = [429, "slow down", None]
        return out


def test_rate_limited_calls_are_repeated_and_answered_ones_are_not(spark, tmp_path):
    (tmp_path / "log").mkdir()
    api, places = BusyApi(str(tmp_path / "log")), (str(tmp_path / "stage"), str(tmp_path / "out"))
    schema = "request_id long, q string"
    run = lambda rows, attempts: run_ingestion(
        spark, spark.createDataFrame(rows, schema), api, FakeWeb(), *places, partitions=2,
        attempts=attempts, backoff_seconds=0)
    calls = lambda: {p.name: len(p.read_text()) for p in (tmp_path / "log").iterdir()}
    assert run([(1, "a")], 1).count() == 0 and calls() == {"a": 1}
    assert run([(1, "a"), (2, "b")], 3).count() == 6 and calls() == {"a": 2, "b": 2}
    responses = spark.read.parquet(f"{places[0]}/responses")
    assert responses.count() == responses.select("response_id").distinct().count() == 4
