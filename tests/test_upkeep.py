"""Upkeep of searches, downloads and the stored table, against plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re

import pytest
import reference_extract as RX
from newsloom.plans import jobs


def _rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def _parsed(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) and isinstance(doc.get("articles"), list) else None


@pytest.fixture(scope="module")
def elements(spark, sf001):
    """(response row, position, article) of every returned article element."""
    out = []
    for r in {r.response_id: r for r in _rows(spark, sf001, "api_responses")}.values():
        for pos, a in enumerate((_parsed(r.body) or {}).get("articles", [])):
            out.append((r, pos, a or {}))
    return out


def test_host_fetch_budget(spark, sf001, elements):
    expected = collections.defaultdict(lambda: [0, 0])
    for p in {p.fetch_id: p for p in _rows(spark, sf001, "fetched_pages")}.values():
        expected[p.host.lower(), p.fetched_at.date()][0] += 1
    first = {}
    for r, _, a in elements:
        if a.get("url") is not None:
            first[a["url"]] = min(first.get(a["url"], r.requested_at), r.requested_at)
    for url, seen in first.items():
        m = re.match(r"(?i)https?://(?:[^/?#]*@)?([^/?#:]+)", url)
        if m:
            expected[m.group(1).lower(), seen.date()][1] += 1
    got = {(r.host, r.day): [r.attempts, r.new_articles]
           for r in jobs.host_fetch_budget(spark, sf001).collect()}
    assert got == dict(expected)


def test_overlapping_searches(spark, sf001, elements):
    urls = collections.defaultdict(set)
    for r, _, a in elements:
        phrase = (r.q or "").strip(" ").lower()
        if phrase and a.get("url") is not None:
            urls[phrase].add(a["url"])
    expected = {}
    for a in urls:
        for b in urls:
            if a < b and urls[a] & urls[b]:
                shared = len(urls[a] & urls[b])
                sizes = len(urls[a]), len(urls[b])
                expected[a, b] = (*sizes, shared, shared / min(sizes))
    got = {(r.phrase_a, r.phrase_b): (r.urls_a, r.urls_b, r.shared, r.overlap)
           for r in jobs.overlapping_searches(spark, sf001).collect()}
    assert got == expected and got


def test_next_result_pages(spark, sf001):
    answers = collections.defaultdict(list)
    for r in _rows(spark, sf001, "api_responses"):
        doc = _parsed(r.body)
        if r.status == 200 and doc:
            answers[r.request_id].append((r.requested_at, r.response_id, doc.get("totalResults")))
    searches = collections.defaultdict(list)
    for p in _rows(spark, sf001, "search_params"):
        searches[tuple(v for c, v in p.asDict().items()
                       if c not in ("request_id", "created_at", "page"))].append(p)
    expected = set()
    for requests in searches.values():
        totals = [a for p in requests for a in answers[p.request_id] if isinstance(a[2], int)]
        size = requests[0].page_size
        if totals and size and size > 0:
            read = {p.page or 1 for p in requests if answers[p.request_id]}
            first = min(p.request_id for p in requests)
            expected |= {(first, n) for n in range(1, math.ceil(max(totals)[2] / size) + 1)
                         if n not in read}
    got = [(r.request_id, r.page) for r in jobs.next_result_pages(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and got


def test_reconcile_article_store(spark, sf001, elements):
    names = {"author": "author", "publishedat": "publishedAt", "title": "title",
             "urltoimage": "urlToImage"}
    latest = {}
    for r, pos, a in elements:
        if a.get("url") is not None:
            key = (r.requested_at, r.response_id, pos)
            source = a.get("source") or {}
            row = {k: a.get(v) for k, v in names.items()}
            row |= {"source_id": source.get("id"), "source_name": source.get("name")}
            latest[a["url"]] = max(latest.get(a["url"], (key, row)), (key, row),
                                   key=lambda x: x[0])
    stored = collections.defaultdict(list)
    for s in _rows(spark, sf001, "article_store"):
        if s.url is not None:
            stored[s.url].append(s)
    expected = {}
    for url in latest.keys() | stored.keys():
        rows = stored.get(url, [])
        if not rows or url not in latest:
            expected[url] = ("unknown" if rows else "missing", [], len(rows))
            continue
        off = sorted(f for f, v in latest[url][1].items() if all(s[f] != v for s in rows))
        if off:
            expected[url] = ("outdated", off, len(rows))
    got = {r.url: (r.state, r.fields, r.stored_rows)
           for r in jobs.reconcile_article_store(spark, sf001).collect()}
    assert got == expected


def _address(url):
    m = re.match(r"([A-Za-z][A-Za-z0-9+.\-]*)://([^/]*)(.*)", re.split("[?#]", url)[0], re.S)
    scheme = m.group(1).lower().replace("https", "http")
    return f"{scheme}://{m.group(2).lower()}{m.group(3).removesuffix('/')}"


def test_remove_withdrawn_articles(spark, sf001):
    last = {}
    for p in _rows(spark, sf001, "fetched_pages"):
        attempt = (p.fetched_at, p.fetch_id, p.status)
        key = _address(p.url)
        last[key] = max(last.get(key, attempt), attempt, key=lambda x: x[:2])
    stored = _rows(spark, sf001, "article_store")
    expected = [s for s in stored
                if s.url is None or last.get(_address(s.url), (0, 0, 0))[2] not in (404, 410)]
    got = jobs.remove_withdrawn_articles(spark, sf001).collect()
    assert collections.Counter(got) == collections.Counter(expected)


def test_article_revisions(spark, sf001):
    versions = collections.defaultdict(list)
    for p in {p.fetch_id: p for p in _rows(spark, sf001, "fetched_pages")}.values():
        if p.html is not None:
            versions[p.url].append(p)
    expected = {}
    for pages in versions.values():
        pages.sort(key=lambda p: (p.fetched_at, p.fetch_id))
        for old, new in zip(pages, pages[1:]):
            before, after = RX.main_text(old.html), RX.main_text(new.html)
            if before != after:
                a, b = set(after.split("\n")) - {""}, set(before.split("\n")) - {""}
                expected[new.fetch_id] = (old.fetch_id, sorted(a - b), sorted(b - a))
    got = {r.fetch_id: (r.previous_fetch_id, r.added, r.removed)
           for r in jobs.article_revisions(spark, sf001).collect()}
    assert got == expected and got


def test_articles_without_searched_words_still_count_in_scores(spark):
    from newsloom.operators.search import search_articles

    stored = spark.createDataFrame(
        [("u1", "Ferry, ferry", None), ("u1", "Ferry", "Error"), ("u2", None, "Error"),
         ("u3", "harbour", ""), (None, "ferry", "ferry")], "url string, title string, content string")
    params = spark.createDataFrame([(" FERRY",), ("ferry",), ("tide",), ("",), (None,)], "q string")
    found = search_articles(params, stored).collect()
    # Three articles of 2, 0 and 1 words; the first one has the word twice.
    score = round(math.log(1 + 2.5 / 1.5) * 2.2 * 2 / (2 + 0.3 + 0.9 * 2), 6)
    assert [tuple(r) for r in found] == [("ferry", 1, "u1", "Ferry, ferry", score)]


def test_search_articles(spark, sf001):
    def words(text):
        return re.findall(r"[^\W_]+", text.lower())

    docs = {}
    for d in jobs.compact_article_store(spark, sf001).collect():
        content = "" if d.content in (None, "Error") else d.content
        docs[d.url] = collections.Counter(words(f"{d.title or ''} {content}"))
    mean = sum(c.total() for c in docs.values()) / len(docs)
    df = collections.Counter(w for c in docs.values() for w in c)
    expected = {}
    for phrase in {p.q.strip(" ").lower() for p in _rows(spark, sf001, "search_params")
                   if p.q is not None}:
        scores = []
        for url, c in docs.items():
            hits = [w for w in set(words(phrase)) if c[w]]
            score = sum(math.log(1 + (len(docs) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w]
                        / (c[w] + 0.3 + 0.9 * c.total() / mean) for w in hits)
            if hits:
                scores.append((-round(score, 6), url))
        for rank, (score, url) in enumerate(sorted(scores)[:10], 1):
            expected[phrase, rank] = (url, -score)
    got = {(r.phrase, r["rank"]): (r.url, r.score)
           for r in jobs.search_articles(spark, sf001).collect()}
    assert got.keys() == expected.keys() and got
    for key, (url, score) in expected.items():
        assert got[key][0] == url and got[key][1] == pytest.approx(score, abs=2e-6)


def test_search_stores_each_article_once_and_not_once_a_word(spark, tmp_path, monkeypatch):
    """Made-up articles with long titles that all hold every word of every phrase."""
    from newsloom.operators import search

    monkeypatch.setattr(search, "BLOCK_PHRASES", 7)
    monkeypatch.setattr(search, "CELLS", 300)
    words = [f"w{i}" for i in range(60)]
    params = spark.createDataFrame([(" ".join(words[i:]),) for i in range(20)], "q string")
    rows = [(f"https://a.example/{i:03}", "x" * 2000, " ".join(words)) for i in range(300)]
    stored = spark.createDataFrame(rows, "url string, title string, content string")
    monkeypatch.setattr(search, "best_row_per_url", lambda df: df)
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        found = search.search_articles(params, stored).collect()
    finally:
        spark.sparkContext.setCheckpointDir(before.removeprefix("file:").rsplit("/", 1)[0])
    assert sorted((r.phrase, r["rank"], r.url) for r in found) == sorted(
        (" ".join(words[i:]), n + 1, f"https://a.example/{n:03}") for i in range(20) for n in range(10))
    assert sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < 5 * 300 * 2000


def test_stream_reads_pages_that_arrive_between_batches(spark, tmp_path):
    """Made-up responses and pages: the second batch's page is stored after the first ran."""
    from newsloom.streaming.jobs import read_stream, stream_ingest_articles

    sentence = "The harbour reopened on Monday after three weeks of repairs, and ferries left " \
               "shortly after dawn with full decks."
    responses, pages = str(tmp_path / "responses"), str(tmp_path / "pages")

    def arrive(n, page_for):
        body = json.dumps({"articles": [{"url": f"https://a.example/{n}", "title": "t"}]})
        (spark.createDataFrame([(n, body)], "response_id long, body string")
         .write.mode("append").parquet(responses))
        (spark.createDataFrame([(page_for, f"https://a.example/{page_for}", page_for,
                                 f"<p>{sentence}</p>")],
                               "fetch_id long, url string, fetched_at long, html string")
         .write.mode("append").parquet(pages))

    def run():
        rows = stream_ingest_articles(
            spark, read_stream(spark, responses, "response_id long, body string"),
            lambda: spark.read.parquet(pages), str(tmp_path / "out"), str(tmp_path / "progress"))
        return {r.url: r.content for r in rows.collect()}

    arrive(1, page_for=1)
    assert run() == {"https://a.example/1": sentence}
    arrive(2, page_for=2)
    assert run() == {"https://a.example/1": sentence, "https://a.example/2": sentence}


def test_next_searches_go_on_where_articles_end(spark, sf001, elements):
    params = _rows(spark, sf001, "search_params")
    key = lambda p: (p.q, p.search_in, p.sources, p.domains, p.language, p.sort_by, p.page_size)
    search_of = {p.request_id: key(p) for p in params}
    ends = {}
    for r, _, a in elements:
        text = a.get("publishedAt") or ""
        m = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?", text)
        if r.request_id not in search_of or not m or text < "2000":
            continue
        zone = "+00:00" if m[3] in (None, "Z") else m[3]
        t = dt.datetime.fromisoformat(f"{m[1]}T{m[2]}{zone}").astimezone(dt.UTC)
        if t <= r.requested_at.astimezone(dt.UTC):
            search = search_of[r.request_id]
            ends[search] = max(ends.get(search, t), t)
    expected = {}
    for search in set(search_of.values()):
        rows = [p for p in params if key(p) == search]
        last = max(rows, key=lambda p: (p.created_at, p.request_id))
        start = ends[search].strftime("%Y-%m-%dT%H:%M:%SZ") if search in ends else last.from_date
        expected[search] = (min(p.request_id for p in rows), start, None, 1)
    got = jobs.next_search_params(spark, sf001)
    assert got.columns == [c for c in params[0].asDict() if c != "created_at"]
    assert {key(r): (r.request_id, r.from_date, r.to_date, r.page) for r in got.collect()} == expected
    assert any(search not in ends for search in expected) and len(ends) > 20
