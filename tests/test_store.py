"""Stored-table jobs: upserts, compaction, sketches, sampling, clusters, exports."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from newsloom.operators import duplicates as D
from newsloom.plans import ingest as I
from newsloom.plans import jobs
from newsloom.session import staging_path

COLS = "author string, publishedat string, source_id string, source_name string, title string, " \
       "url string, urltoimage string, content string, description string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_upsert_replaces_by_url_and_is_idempotent(spark):
    stored = _rows(spark, [
        ("a", None, None, "S", "t", "u1", None, "old", None),
        ("a", None, None, "S", "t", "u1", None, "old", None),
        ("b", None, None, "S", "t", None, None, "keep", None),
        ("c", None, None, "S", "t", "U1", None, "case", None),
    ])
    new = _rows(spark, [
        ("z", None, None, "S", "t", "u1", None, "Error", None),
        ("y", None, None, "S", "t", "u1", None, "fresh", None),
        ("x", None, None, "S", "t", "u1", None, "fresh", None),
    ])
    once = I.upsert_articles(stored, new)
    got = sorted(((r.url, r.author, r.content) for r in once.collect()), key=str)
    assert got == sorted([("u1", "x", "fresh"), (None, "b", "keep"), ("U1", "c", "case")],
                         key=str)
    twice = I.upsert_articles(once, new)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_snapshot_written_at_new_path(spark):
    stored = _rows(spark, [("a", None, None, "S", "t", "u1", None, "old", None)])
    path = staging_path(spark, "snapshot-test")
    I.upsert_articles(stored, stored, snapshot_path=path)
    assert spark.read.parquet(path).count() == 1


def test_compaction_prefers_text_then_longest(spark):
    stored = _rows(spark, [
        ("a", None, None, "S", "t", "u1", None, "Error", None),
        ("b", None, None, "S", "t", "u1", None, "short", None),
        ("c", None, None, "S", "t", "u1", None, "longer text", None),
        (None, None, None, "S", "t", "u1", None, "longer text", None),
        ("d", None, None, "S", "t", None, None, "x", None),
    ])
    got = [(r.url, r.author) for r in I.compact_article_store(stored).collect()]
    assert got == [("u1", None)]


def test_steps_by_url_after_compaction_need_no_further_shuffle(spark):
    stored = _rows(spark, [("a", None, None, "S", "t", "u1", None, "text", None)])
    later = I.compact_article_store(stored).groupBy("url").agg(F.collect_list("title"))
    assert later._jdf.queryExecution().executedPlan().toString().count("Exchange hash") == 1


def test_duplicate_clusters_match_union_find(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/article_store.parquet")
    got = {r.url: (r.cluster_id, r.cluster_size) for r in D.duplicate_clusters(stored).collect()}
    rows = stored.select("url", "content", D.canonical_url("url").alias("c")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rows:
        if r.url is None:
            continue
        find(r.url)
        keys = [("c", r.c)]
        if r.content != "Error" and len(r.content) >= 200:
            keys.append(("t", r.content))
        for k in keys:
            a, b = find(r.url), find(k)
            parent[a] = b
    comps = {}
    for u in {r.url for r in rows if r.url is not None}:
        comps.setdefault(find(u), []).append(u)
    expected = {u: (min(m), len(m)) for m in comps.values() for u in m}
    assert got == expected


def test_export_round_trip(spark, sf001):
    out = jobs.export_articles_partitioned(spark, sf001).toPandas()
    stored = I.with_published_date(spark.read.parquet(f"{sf001}/article_store.parquet")).toPandas()
    key = list(stored.columns)
    a = out.astype(str).sort_values(key).reset_index(drop=True)
    b = stored.astype(str).sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_long_chains_are_one_cluster(spark):
    """Invented rows: each text is shared with the next address, in two spellings of it."""
    rows = []
    for i in range(120):
        rows.append((f"https://a.example/{i}", f"text {i} " * 60))
        rows.append((f"http://a.example/{i}?utm_source=x", f"text {i + 1} " * 60))
    columns = ["author", "publishedat", "source_id", "source_name", "title", "urltoimage",
               "description"]
    stored = spark.createDataFrame(rows, "url string, content string").withColumns(
        {c: F.lit(None).cast("string") for c in columns})
    assert D.duplicate_clusters(stored).select("cluster_id", "cluster_size").distinct().count() == 1


class MergingRows:
    """Stands for rows sent to a table that can merge; notes what it is asked to do."""

    def __init__(self, refusal=None):
        self.steps, self.refusal = [], refusal

    def __getattr__(self, step):
        def note(*args):
            self.steps.append((step, *map(str, args)))
            if self.refusal and step == "merge":
                raise self.refusal
            return self
        return note


def test_tables_that_merge_replace_rows_by_url(spark, monkeypatch):
    rows = spark.createDataFrame([("u", "new"), ("v", "x")], "url string, content string")
    asked = MergingRows()
    monkeypatch.setattr(I, "one_row_per_url", lambda _: asked)
    rows.limit(1).createOrReplaceTempView("merging")
    assert I.merge_articles(rows, "merging", "unused").count() == 1
    assert [s[0] for s in asked.steps] == ["alias", "mergeInto", "whenMatched", "updateAll",
                                           "whenNotMatched", "insertAll", "merge"]
    assert asked.steps[1][1] == "merging" and "merging.url" in asked.steps[1][2]


def test_other_tables_get_a_new_version(spark, tmp_path):
    stored = spark.createDataFrame([("u", "old"), ("w", "y"), (None, "z")], "url string, content string")
    name = "articles_" + tmp_path.name.replace("-", "_")
    stored.write.option("path", str(tmp_path / "stored")).saveAsTable(name)
    rows = spark.createDataFrame([("u", "new"), ("v", "x")], stored.schema)
    got = I.merge_articles(rows, name, str(tmp_path / "next")).collect()
    assert {tuple(r) for r in got} == {("u", "new"), ("v", "x"), ("w", "y"), (None, "z")}
    assert spark.table(name).count() == 3
