"""The stages of the corpus pipeline over documents with odd rows, and the whole of it."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, slot string, dropped_lines string, row string")
CLASH = ("own score", "own slot", "own lines", "own row")
LINE = "Printed with kind permission of the harbour office"


def made_up_documents():
    """Invented texts: good ones (a few copied and repeated), bad ones, and odd rows."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("aeinrstlo", k=rnd.randint(2, 8))) for _ in range(2000)]
    good = ["\n".join(" ".join(rnd.choices(words, k=12)) + "." for _ in range(8)) for _ in range(60)]
    good[:8] = [f"{text}\n{LINE}" for text in good[:8]]
    rows = [(i, text, "en", "ab"[i % 2]) for i, text in enumerate(good)]
    rows += [(100 + i, good[20 + i] + " more", None, None) for i in range(5)] + rows[30:33]
    rows += [(200 + i, " ".join(w + "###" for w in rnd.choices(words, k=90)), "en", "c")
             for i in range(60)]
    rows += [(None, good[40], "en", "a"), (301, None, None, None), (302, "", "en", "a"),
             (303, "long " * 50_000, "en", "b")]
    return [(*r, len(r[1]) if r[1] else None, *CLASH) for r in rows]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_up_documents(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60)) for i in [*range(60), *range(200, 260)]] + [(None, 1), (5, None), (5, 1)]
    (spark.createDataFrame(labels, "doc_id long, quality int")
     .write.parquet(f"{folder}/labels.parquet"))
    return folder


def test_stages_keep_what_they_should(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    stages = {name: stage(spark, docs, tables_dir) for name, stage in pipeline.STAGES[:-1]}
    found = {name: df.collect() for name, df in stages.items()}
    for name, rows in found.items():
        assert stages[name].columns == docs.columns
        assert all((r.score, r.slot, r.dropped_lines, r.row) == CLASH for r in rows), name
    good = {r.doc_id for r in found["quality classifier"]}
    assert set(range(60)) <= good and not good & set(range(200, 260))
    lines = found["line dedup"]
    assert len(lines) == docs.count() and sum(LINE in (r.text or "") for r in lines) == 1
    assert all(r.n_chars == len(r.text) for r in lines if r.text)
    kept = [r.doc_id for r in found["near duplicates"]]
    everything = {r.doc_id for r in docs.collect()}
    assert len(kept) == len(set(kept)) and everything - set(kept) == set(range(100, 105))
    assert len(found["source mixture"]) == docs.count()


def test_stages_accept_an_empty_table(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables_dir).count() == 0, name
    if "TOKENIZER_DIR" in os.environ:
        path = f"{tables_dir}/none"
        docs.write.parquet(path)
        assert pipeline.pack_sequences(spark, spark.read.parquet(path), tables_dir).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_sequences_follow_the_order_of_the_files(spark, tmp_path):
    path = str(tmp_path / "ordered")
    text = F.repeat(F.concat(F.col("id").cast("string"), F.lit(" word ")), 100)
    for part in (spark.range(0, 500, 1, 1), spark.range(500, 3000, 1, 1)):
        part.select(F.col("id").alias("doc_id"), text.alias("text")).write.mode("append").parquet(path)
    small, large = sorted((tmp_path / "ordered").glob("*.parquet"), key=lambda f: f.stat().st_size)
    small.rename(small.with_name("part-00000.parquet"))
    large.rename(large.with_name("part-00001.parquet"))
    pieces = pipeline.pack_sequences(spark, spark.read.parquet(path), "").toPandas()
    assert pieces["doc_id"].nunique() == 3000
    number = pieces.groupby("doc_id")["sequence_id"].agg(["min", "max"])
    assert number["max"][:500].max() < number["min"][1500:].min()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_whole_pipeline_packs_the_documents_that_stay(spark, tables_dir):
    pieces = pipeline.run(spark, tables_dir).toPandas()
    packed = set(pieces["doc_id"].dropna().astype(int))
    assert set(range(60)) <= packed and not packed & {*range(100, 105), *range(200, 260)}
    assert np.array_equal(pieces["length"] * 4, pieces["ids"].str.len())
