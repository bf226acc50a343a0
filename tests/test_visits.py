"""Start times of page downloads, the gap between calls to a host, and planned visits."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import sys
import time
import uuid
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark import cloudpickle

from newsloom.operators.pages import successive_downloads
from newsloom.operators.visits import change_rate, plan_visits, schedule_fetches
from newsloom.plans import jobs
from newsloom.plans.live import download_pages, may_pass, send_missing
from newsloom.sources.rest import paced_fanout

cloudpickle.register_pickle_by_value(sys.modules[__name__])
DAY = dt.timedelta(days=1)


def test_each_host_has_its_own_evenly_spaced_queue(spark):
    start = dt.datetime(2026, 2, 1)
    rows = [(f"https://{host}/{i:04}", host, start + DAY * (i * 7 % 5))
            for host, n in (("hot.example", 3000), ("b.example", 10), ("c.example", 1))
            for i in range(n)]
    queue = spark.createDataFrame(rows, "url string, host string, first_seen timestamp")
    got = {r.url: r.start_second for r in schedule_fetches(queue.repartition(7), 2).collect()}
    places, expected = collections.Counter(), {}
    for url, host, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        expected[url] = 2 * places[host]
        places[host] += 1
    assert got == expected
    assert schedule_fetches(queue.limit(0)).count() == 0


def test_the_whole_fetch_queue_is_scheduled(spark, sf001):
    got = jobs.schedule_page_fetches(spark, sf001).toPandas()
    queue = jobs.pending_page_fetches(spark, sf001).toPandas()
    assert sorted(zip(got["url"], got["host"])) == sorted(zip(queue["url"], queue["host"]))
    for _, seconds in got.groupby("host")["start_second"]:
        assert sorted(seconds) == list(range(len(seconds)))


class Recorder:
    """A made-up web whose every page fails at first; writes down when it is called."""

    def __init__(self, log: str):
        self.log = log

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        for host in batch["host"]:
            Path(self.log, f"{host} {uuid.uuid4()}").write_text(str(time.time()))
        return pd.DataFrame({"status": 503, "body": "busy", "error": None}, index=batch.index)


def test_calls_to_a_host_keep_the_gap_over_tasks_and_attempts(spark, tmp_path):
    (tmp_path / "log").mkdir()
    urls = spark.createDataFrame(
        [(f"https://{host}.example/{i}", dt.datetime(2026, 2, 1)) for host in "abc" for i in range(4)],
        "url string, first_seen timestamp").repartition(6)
    send = lambda todo, _: download_pages(todo, Recorder(str(tmp_path / "log")), 4, gap=0.4)
    send_missing(urls, "url", send, ~may_pass(), str(tmp_path / "pages"), 2, 0)
    calls = collections.defaultdict(list)
    for path in (tmp_path / "log").iterdir():
        calls[path.name.split()[0]].append(float(path.read_text()))
    assert {host: len(times) for host, times in calls.items()} == {f"{h}.example": 8 for h in "abc"}
    for times in map(sorted, calls.values()):
        assert min(b - a for a, b in zip(times, times[1:])) >= 0.399


def test_speculative_copies_are_refused(spark):
    speculating = SimpleNamespace(sparkSession=SimpleNamespace(conf={"spark.speculation": "true"}))
    with pytest.raises(ValueError, match="speculation"):
        paced_fanout(speculating, None, 1, 2)
    urls = spark.createDataFrame([], "url string, first_seen timestamp")
    assert download_pages(urls, None, 2).count() == 0


def test_change_rates_of_generated_histories_are_recovered(spark):
    draw, rows = random.Random(5), []
    for rate in (0.05, 0.5, 3.0):
        days = [draw.expovariate(1) / rate for _ in range(4000)]
        changed = [draw.random() < 1 - math.exp(-rate * t) for t in days]
        rows.append((rate, [t for t, c in zip(days, changed) if c],
                     sum(t for t, c in zip(days, changed) if not c)))
    table = spark.createDataFrame(rows, "rate double, changed array<double>, unchanged double")
    for r in table.select("*", change_rate("changed", "unchanged").alias("found")).collect():
        assert r.found == pytest.approx(r.rate, rel=0.08)
        assert sum(t / math.expm1(r.found * t) for t in r.changed) == pytest.approx(r.unchanged)


def test_visits_follow_the_rates_and_stay_within_the_budget(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    # Made up: a page that changes daily, a quiet one, one that failed last, one that is gone.
    rows = [(i, "often", noon + DAY * i, 200, "x") for i in range(4)]
    rows += [(10 + i, "never", noon + DAY * i, 200, "x") for i in range(4)]
    rows += [(20, "once", noon, 200, "x"), (21, "once", noon + DAY, 500, None),
             (30, "gone", noon, 200, "x"), (31, "gone", noon + DAY, 404, None)]
    pages = spark.createDataFrame(rows + rows[:2], "fetch_id long, url string, fetched_at timestamp, "
                                  "status int, html string").selectExpr("*", "'h' AS host")
    revisions = spark.createDataFrame([(1,), (2,), (3,)], "fetch_id long")
    got = {r.url: r for r in plan_visits(pages, successive_downloads(pages), revisions).collect()}
    assert {url: r.changes for url, r in got.items()} == {"often": 3, "never": 0, "once": 0}
    # With equal intervals of a day, the rate is ln(1 + changed / unchanged).
    rates = {"often": math.log(5), "never": math.log(1 + 1 / 4), "once": math.log(2)}
    total = sum(map(math.sqrt, rates.values()))
    for url, rate in rates.items():
        assert got[url].changes_per_day == pytest.approx(rate)
        visits = 12 / 4 * math.sqrt(rate) / total
        assert got[url].visits_per_day == pytest.approx(visits)
        last = noon + DAY * (1 if url == "once" else 3)
        assert abs(got[url].next_visit - last - DAY / visits) < dt.timedelta(seconds=1)
    nothing = pages.limit(0)
    assert plan_visits(nothing, successive_downloads(nothing), revisions).count() == 0
