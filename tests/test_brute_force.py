"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import hashlib
import json
import math
import re

import reference_extract as RX
from test_text import _six_steps

from newsloom.plans import jobs


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    if isinstance(v, dict):
        return "object"
    return None


def test_infer_response_schema(spark, sf001):
    kinds, bodies = collections.defaultdict(set), collections.defaultdict(set)

    def walk(rid, path, v):
        bodies[path].add(rid)
        if _kind(v):
            kinds[path].add(_kind(v))
        if isinstance(v, dict):
            for key, x in v.items():
                walk(rid, f"{path}.{key}", x)
        elif isinstance(v, list):
            for x in v:
                walk(rid, f"{path}[]", x)

    for r in spark.read.parquet(f"{sf001}/api_responses.parquet").collect():
        try:
            walk(r.response_id, "", json.loads(r.body))
        except (TypeError, ValueError):
            continue
    expected = {p: (sorted(kinds[p]), len(bodies[p])) for p in bodies}
    got = {r.path: (list(r.kinds), r.n_bodies) for r in
           jobs.infer_response_schema(spark, sf001).collect()}
    assert got == expected


def _fetches(spark, folder):
    return {r.fetch_id: r for r in spark.read.parquet(f"{folder}/fetched_pages.parquet").collect()
            if r.html is not None}


def test_host_template_blocks(spark, sf001):
    fetch = _fetches(spark, sf001)
    per_host, per_text = collections.defaultdict(set), collections.defaultdict(set)
    for fid, r in fetch.items():
        per_host[r.host].add(fid)
        for b in RX.blocks(r.html)[1]:
            per_text[(r.host, b["text"])].add(fid)
    expected = {k: (len(v), round(len(v) / len(per_host[k[0]]), 9))
                for k, v in per_text.items()
                if len(v) >= 3 and len(v) / len(per_host[k[0]]) >= 0.2}
    got = {(r.host, r.text): (r.pages, round(r.share, 9))
           for r in jobs.host_template_blocks(spark, sf001).collect()}
    assert got == expected


def test_page_changes(spark, sf001):
    fetch = _fetches(spark, sf001)
    by_url = collections.defaultdict(list)
    for fid, r in fetch.items():
        by_url[r.url].append((r.fetched_at, fid))
    expected = {}
    for url, seen in by_url.items():
        if len(seen) >= 2:
            seen.sort()
            first, last = seen[0][1], seen[-1][1]
            expected[url] = (first, last, len(seen),
                             RX.main_text(fetch[first].html) != RX.main_text(fetch[last].html))
    got = {r.url: (r.first_fetch_id, r.last_fetch_id, r.downloads, r.changed)
           for r in jobs.page_changes(spark, sf001).collect()}
    assert got == expected


def test_extraction_quality(spark, sf001):
    fetch = _fetches(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/block_labels.parquet").collect()
    votes = collections.defaultdict(lambda: [0, 0])
    for r in labels:
        if r.label in ("content", "boilerplate"):
            votes[(r.fetch_id, r.block_text)][r.label != "content"] += 1
    expected = {}
    for fid in {r.fetch_id for r in labels} & set(fetch):
        truth = collections.Counter()
        for (f, text), (c, b) in votes.items():
            if f == fid and c > b:
                truth.update(text.split(" "))
        got_words = collections.Counter(
            w for w in RX.main_text(fetch[fid].html).replace("\n", " ").split(" ") if w)
        ov, tw, ew = sum((truth & got_words).values()), sum(truth.values()), sum(got_words.values())
        expected[fid] = (tw, ew, ov, round(ov / ew, 9) if ew else None,
                         round(ov / tw, 9) if tw else None)
    got = {r.fetch_id: (r.truth_words, r.extracted_words, r.overlap,
                        None if r.precision is None else round(r.precision, 9),
                        None if r.recall is None else round(r.recall, 9))
           for r in jobs.extraction_quality(spark, sf001).collect()}
    assert got == expected


def test_block_classifier_accuracy(spark, sf001):
    held = jobs.train_block_classifier(spark, sf001).toPandas()
    accuracy = (held.label == held.predicted).mean()
    majority = max(held.label.mean(), 1 - held.label.mean())
    assert accuracy >= 0.9 and accuracy > majority
    scores = jobs.predict_content_blocks(spark, sf001)
    assert scores.where("score < 0 or score > 1 or (score >= 0.5) != is_content").count() == 0


def test_extraction_health_by_host(spark, sf001):
    fetch = _fetches(spark, sf001)
    per_host = collections.defaultdict(list)
    for r in fetch.values():
        text = RX.main_text(r.html)
        per_host[r.host].append(len([w for w in text.replace("\n", " ").split(" ") if w]))
    expected = {h: (len(v), sum(1 for n in v if n == 0), round(sum(v) / len(v), 9))
                for h, v in per_host.items()}
    got = {r.host: (r.pages, r.empty, round(r.avg_words, 9))
           for r in jobs.extraction_health_by_host(spark, sf001).collect()}
    assert got == expected


def test_stale_articles(spark, sf001):
    fetch = _fetches(spark, sf001)
    text = {fid: _six_steps(RX.main_text(r.html)) for fid, r in fetch.items()}
    by_url = collections.defaultdict(list)
    for fid, r in fetch.items():
        by_url[r.url].append((r.fetched_at, fid))
    held = collections.Counter(
        (r.url, r.content) for r in spark.read.parquet(f"{sf001}/article_store.parquet").collect()
        if r.url is not None and r.content != "Error")
    expected = {}
    for (url, content), n in held.items():
        if url not in by_url:
            continue
        seen = sorted(by_url[url])
        latest_at, latest = seen[-1]
        if text[latest] == content:
            continue
        producers = [fid for _, fid in seen if text[fid] == content]
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected[(url, digest)] = (n, producers[-1] if producers else None, latest, latest_at)
    got = {(r.url, r.content_digest): (r.stored_rows, r.produced_by, r.latest_fetch_id,
                                       r.latest_fetched_at)
           for r in jobs.stale_articles(spark, sf001).collect()}
    assert expected and got == expected


def _host(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#]*@)?([^/?#]*)", url)
    return m.group(1).lower() if m else ""


def test_fetch_latency_by_host(spark, sf001):
    first_seen, done = {}, set()
    for r in spark.read.parquet(f"{sf001}/api_responses.parquet").collect():
        if r.response_id in done:
            continue
        done.add(r.response_id)
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        articles = body.get("articles") if isinstance(body, dict) else None
        for a in articles if isinstance(articles, list) else []:
            url = a.get("url") if isinstance(a, dict) else None
            if isinstance(url, str):
                first_seen[url] = min(first_seen.get(url, r.requested_at), r.requested_at)
    oks = collections.defaultdict(list)
    for r in _fetches(spark, sf001).values():
        oks[r.url].append(r.fetched_at)
    per_host = collections.defaultdict(lambda: [0, 0, 0, 0, []])
    for url, seen in first_seen.items():
        h = per_host[_host(url)]
        h[0] += 1
        after = [f for f in oks.get(url, []) if f >= seen]
        if after:
            h[1] += 1
            h[4].append((min(after) - seen).total_seconds())
        elif oks.get(url):
            h[2] += 1
        else:
            h[3] += 1
    expected = {}
    for host, (n, fetched, pre, pending, lat) in per_host.items():
        lat.sort()
        rank = [lat[max(math.ceil(q * len(lat)), 1) - 1] if lat else None for q in (0.5, 0.9)]
        expected[host] = (n, fetched, pre, pending,
                          round(sum(lat) / len(lat), 6) if lat else None, *rank,
                          lat[-1] if lat else None)
    got = {r.host: (r.urls, r.fetched, r.prefetched, r.pending,
                    None if r.mean_latency_s is None else round(r.mean_latency_s, 6),
                    r.p50_latency_s, r.p90_latency_s, r.max_latency_s)
           for r in jobs.fetch_latency_by_host(spark, sf001).collect()}
    assert got == expected
