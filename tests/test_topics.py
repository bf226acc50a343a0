"""Topic alerts against brute force, and topics learned from made-up headlines."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from newsloom.operators import topics
from newsloom.operators.topics import learn_topics, tag_topics, topic_mentions
from newsloom.plans import jobs
from newsloom.streaming.jobs import read_stream, stream_topic_alerts


def _lower(text):
    return "".join(c.lower() for c in text or "")


def _expected(phrases, elements):
    """(phrase, url) to the earliest time, every phrase compared with every article."""
    found = {}
    for url, title, description, seen in elements:
        for phrase in {_lower((p or "").strip(" ")) for p in phrases} - {""}:
            if url is not None and (phrase in _lower(title) or phrase in _lower(description)):
                found[phrase, url] = min(seen, found.get((phrase, url), seen))
    return found


def test_mentions_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topics, "SLICE_LETTERS", 40)
    phrases = [" Rail Strike ", "strike", "STRIKE", None, " ", "é", "ΟΔΟΣ", "a\nb", "x" * 500]
    elements = [("u", "The rail STRIKE ends", None, 5), ("u", "Other", "Rail strike", 3),
                ("v", "rail", "strike", 1), ("w", None, None, 1), (None, "strike", None, 1),
                ("U", "CAFÉ ΟΔΟΣ a\nb", "", 2), ("z", "a", "b" + "x" * 600, 9)] * 2
    params = spark.createDataFrame([(p,) for p in phrases], "q string")
    articles = (spark.createDataFrame(elements, "url string, title string, description string, t int")
                .withColumn("requested_at", F.col("t")))
    found = {(r.phrase, r.url): r.first_seen for r in topic_mentions(params, articles).collect()}
    assert found == _expected(phrases, elements)
    assert topic_mentions(params.limit(0), articles).count() == 0


def test_alerts_survive_a_restart_and_equal_brute_force(spark, sf001, tmp_path):
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")
    params = spark.read.parquet(f"{sf001}/search_params.parquet")
    source, late = str(tmp_path / "in"), F.pmod("response_id", F.lit(2)) == 0
    run = lambda: stream_topic_alerts(spark, read_stream(spark, source, responses.schema), params,
                                      str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    responses.where(late).write.parquet(source)
    run()
    responses.write.mode("append").parquet(source)
    found = {(r.phrase, r.url): r.first_seen for r in run().collect()}
    flat = jobs.R.flatten_articles(responses, keep=("requested_at",))
    elements = [tuple(r) for r in flat.select("url", "title", "description", "requested_at").collect()]
    assert found and found == _expected([r.q for r in params.collect()], elements)


def test_topics_of_unseen_articles(spark, tmp_path):
    draw = random.Random(1)
    words = ["".join(draw.choices("aeinrst", k=6)) for _ in range(60)]
    phrases = [f"{w} news" for w in words[:12]]
    articles = [(f"https://news.example/{i}", phrases[i % 12],
                 " ".join([words[i % 12], *draw.choices(words, k=draw.randint(3, 8))]))
                for i in range(900)]
    rows = [(i, p.upper() + " ", json.dumps({"articles": [{"url": url, "title": title}]}))
            for i, (url, p, title) in enumerate(articles)]
    responses = spark.createDataFrame(rows, "response_id long, q string, body string")
    stored = spark.createDataFrame([(u, t, None, "Error") for u, _, t in articles]
                                   + [("https://news.example/new", None, None, "Error")],
                                   "url string, title string, description string, content string")
    model = learn_topics(stored, responses, str(tmp_path / "model"))
    found = {r.url: r.topic for r in tag_topics(stored, model).collect()}
    assert len(found) == 901 and set(found.values()) <= set(phrases)
    unseen = [(url, p) for url, p, title in articles if len(title) % 5 == 0]
    assert sum(found[url] == p for url, p in unseen) > 0.8 * len(unseen)
    nothing = learn_topics(stored, responses.limit(0), str(tmp_path / "none"))
    assert {r.topic for r in tag_topics(stored, nothing).collect()} == {None}
