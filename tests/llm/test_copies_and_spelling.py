"""Equal texts and spelling variants against brute force on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from newsloom.llm.exact_copies import mark_exact_copies, plain_text
from newsloom.llm.spelling import count_words, spelling_variants


def test_equal_texts_are_one_group_whatever_their_white_space(spark):
    long = "word " * 50_000
    texts = ["a b", "a\t\n b", "a b ", " a b", None, "", " ", long + "x", long + "y", long + "x",
             "ab", "a\xa0b", "é" * 300 + "1", "é" * 300 + "2", "same"] + ["hot text"] * 200
    rows = [(1000 - i, t, i) for i, t in enumerate(texts)] + [(None, "same", 0), (None, "alone", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long")
    found = mark_exact_copies(docs)
    assert found.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for _, t, _ in rows]
    for row in found.collect():
        text = re.sub("[\x20\x09-\x0d]+", " ", row.text or "")
        ids = [r[0] for r, p in zip(rows, plain, strict=True) if p == text]
        keep = min((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), row.doc_id == keep)
    assert mark_exact_copies(docs.limit(0)).count() == 0


def test_different_texts_are_never_copies_however_many_there_are(spark):
    # Every other length occurs twice, with different beginnings.
    texts = [start + "x" * n for n in range(2000) for start in "ab"[:1 + n % 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert mark_exact_copies(docs).where("group_size > 1 OR NOT kept OR keep_id <> doc_id").count() == 0


def test_rows_that_repeat_an_id_share_its_fate(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_exact_copies(docs).collect()}
    assert found == {(1, 1, 3, True), (2, 1, 3, False)}


def test_plain_text_has_one_space_for_any_run_of_white_space(spark):
    runs = ["".join(r) for n in range(5) for r in product(" \t\n\v\f\r", repeat=n)]
    runs += [" " * n for n in range(5, 70)]
    texts = [f"{run}é{run}b{run}\xa0" for run in runs] + [None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = rows.select("n", plain_text("text").alias("plain")).collect()
    assert all(r.plain == re.sub("[\x20\x09-\x0d]+", " ", texts[r.n] or "") for r in found)
    assert "regexp" not in rows.select(plain_text("text"))._jdf.queryExecution().toString()


def test_the_result_reads_no_text_again(spark, tmp_path):
    rows = [(1, "a", "x"), (2, "a ", "y"), (3, None, None), (None, "a", "z")]
    spark.createDataFrame(rows, "doc_id long, text string, `my.tag` string").write.parquet(
        str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = mark_exact_copies(docs, keep=("my.tag",))
    assert found.columns == ["my.tag", "keep_id", "group_size", "kept"]
    assert {tuple(r) for r in found.collect()} == {
        ("x", 1, 2, True), ("y", 2, 1, True), (None, 3, 1, True), ("z", 1, 2, False)}
    assert not set(docs.inputFiles()) & set(found.inputFiles())


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short
                                               for i in range(len(long)))


def test_spelling_variants_equal_all_pairs_compared(spark):
    draw = np.random.default_rng(3)
    counts = {"".join(draw.choice(list("abé"), draw.integers(1, 7))): int(10 ** draw.uniform(0, 4))
              for _ in range(400)}
    counts |= {"aaaa": 5, "aaa": 60, "aaaaa": 5, "b" * 2000: 3, "b" * 2001: 40, "lonely": 1}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = (best if near and counts[best] >= 10 * n else None, len(near))

    def root(word):
        return root(form[word][0]) if form[word][0] else word

    found = spelling_variants(words).collect()
    assert len(found) == len(counts)
    for r in found:
        assert (r.form, r.n_near) == form[r.word]
        assert (r.root, r.n, r.form_n) == (root(r.word), counts[r.word], counts.get(r.form))
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Zebra's ZEBRA zebra1zebras Über über", "x" * 300_000, None, "", "x" * 300_000 + "-ab"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: r.n for r in count_words(docs, least_letters=4, least_count=1).collect()}
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    runs = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert found == {w: n for w, n in runs.items() if len(w) >= 4}
    assert count_words(docs.where(F.lit(False))).count() == 0
