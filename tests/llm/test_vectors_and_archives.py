"""Nearest neighbours against brute force, and archives against the pages they hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from newsloom.llm import nearest
from newsloom.llm.nearest import nearest_neighbours
from newsloom.llm.warc import page_records, read_warc, write_warc


def test_neighbours_equal_brute_force(spark):
    x = np.random.default_rng(5).normal(size=(3000, 24)) * np.repeat([1, 4, 9], 1000)[:, None]
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0]),
           (None, x[0].tolist()), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], distance[own["vec_id"]])
        assert own["rank"].tolist() == list(range(1, 11))
    assert hits >= 0.9 * 600
    few = vectors.where("vec_id < 4")
    assert nearest_neighbours(few, few).count() == 12
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_recall_holds_with_many_more_lists_than_are_read_at_least(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 25)
    x = np.random.default_rng(6).normal(size=(8000, 24))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                    "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 80 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = ((x - x[query]) ** 2).sum(axis=1)
        hits += len(set(np.argsort(distance)[1:11]) & set(own["vec_id"]))
    assert hits >= 0.9 * 1000


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = [(3, "http://a.example/3", long), (1, None, long), (2, "u", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u\r\nX: y", long + "!")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    write_warc(page_records(frame), path)
    (tmp_path / "archive" / "left-by-a-lost-task.warc.gz").write_bytes(b"not an archive")
    found = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert len(found) == 6
    for page_id, _, html in pages:
        record = found[f"<urn:page:{page_id}>"]
        assert record.payload_bytes == len((html or "").encode())
        assert record.refers_to == ("<urn:page:1>" if page_id == 3 else None)
        assert record.payload == (None if page_id == 3 else (html or "").encode())
    revisits = read_warc(spark, path, payloads=False).where(F.col("record_type") == "revisit")
    assert [r.record_id for r in revisits.collect()] == ["<urn:page:3>"]
    assert "Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()


def test_copies_of_a_page_and_odd_rows_are_archived(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame([*[(i, long) for i in range(9, 0, -1)], (1, long), (None, long),
                                   (5, "other " * 40)], "page_id long, html string")
    pages = pages.withColumn("url", F.lit("u"))
    rows = page_records(pages).collect()
    assert len(rows) == 12 and {r.refers_to for r in rows} == {None, "<urn:page:1>"}
    # Page 5 stands for two texts, of which only the common one is a copy.
    assert sorted(r.record_id or "" for r in rows if r.record_type == "response") == [
        "", "<urn:page:1>", "<urn:page:1>", "<urn:page:5>"]
    write_warc(page_records(pages.limit(0)), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0
