"""Recurring lines against a plain restatement of the rules, and texts with very many lines."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from newsloom.llm.line_templates import COPY_SHARE, SHARES, drop_recurring_lines


def _size(text):
    return len(re.findall(r"[^ \t-\r]+", text))


def _templates(lines):
    """(line key, shared words, template) for lines at places of four texts or more."""
    crowd, held = defaultdict(set), defaultdict(set)
    for (digest, _), (place, line) in lines.items():
        crowd[place].add(digest)
        for spot, token in enumerate(line.split(" ")[3:]):
            held[place, spot, token].add(digest)
    for key, (place, line) in lines.items():
        tokens = line.split(" ")[3:]
        if len(crowd[place]) < 4 or not tokens:
            continue
        share = [0 if re.search("[0-9]", t) else len(held[place, i, t]) for i, t in enumerate(tokens)]
        share = [n / len(crowd[place]) if n >= max(4, SHARES[-1] * len(crowd[place])) else 0
                 for n in share]
        for shape in {tuple(t if s >= least else None for t, s in zip(tokens, share, strict=True))
                      for least in SHARES}:
            constants = len(tokens) - shape.count(None)
            if constants >= 0.6 * len(tokens):
                yield key, max(0, _size(line) - 5 * shape.count(None)), (place, shape)


def _expected(texts):
    first_id = {}
    for i, text in enumerate(texts):
        first_id.setdefault(hashlib.md5(text.encode()).digest(), (i, text))
    lines = {}
    for digest, (_, text) in first_id.items():
        for at, line in enumerate(text.split("\n")):
            if _size(line):
                leading = re.sub("[0-9]+", "0", " ".join(line.split(" ")[:3]))
                lines[digest, at] = (line.count(" "), leading), line
    found = [(key, _size(line), line) for key, (_, line) in lines.items()] + [*_templates(lines)]
    groups = defaultdict(set)
    for (digest, _), _, group in found:
        groups[group].add(digest)
    recurs, source = defaultdict(bool), defaultdict(list)
    for key, shared, group in found:
        first = min(groups[group], key=lambda d: first_id[d][0])
        exact = isinstance(group, str)
        often = len(groups[group]) >= 4 or exact and shared >= 50 and len(groups[group]) > 1
        if key[0] != first and (exact or often):
            recurs[key] |= often
            source[key].append((shared, first))
    shares, drops = defaultdict(int), defaultdict(set)
    for (digest, at), sources in source.items():
        shares[digest, max(sources)[1]] += max(sources)[0]
        if recurs[digest, at]:
            drops[digest].add(at)
    for (digest, other), shared in shares.items():
        either = _size(first_id[digest][1]) + _size(first_id[other][1]) - shared
        if shared >= COPY_SHARE * either:
            drops[digest] = set()
    kept = lambda text: [line for at, line in enumerate(text.split("\n"))
                         if at not in drops[hashlib.md5(text.encode()).digest()]]
    return ["\n".join(kept(text)) for text in texts]


def test_dropped_lines_equal_a_restatement(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("aeinrst", k=5))
    names = [word() for _ in range(12)]
    templates = ["Posted by staff member {} from {} today", "Page {n} of the report on {} and more",
                 "All rights reserved", "Read {} next: {} and {} and {}", " ".join(["long"] * 55),
                 "The three first words {} {} {}"]
    texts = []
    for _ in range(150):
        lines = [" ".join(word() for _ in range(draw.randint(1, 12))) for _ in range(draw.randint(0, 6))]
        for t in draw.sample(templates, draw.randint(0, 4)):
            lines.append(re.sub(r"\{\}", lambda _: draw.choice(names), t)
                         .replace("{n}", str(draw.randint(1, 99))))
        draw.shuffle(lines)
        texts.append("\n".join(lines))
    texts += texts[:5] + [texts[5] + "\nmore", "", "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = drop_recurring_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in found] == _expected(texts)
    assert sum(r.dropped_lines for r in found) > 100


def test_texts_of_very_many_lines_and_no_texts(spark):
    line = lambda i: F.concat(F.lit("line "), F.when(i % 3 == 0, F.lit(7))
                              .otherwise(i * 10 + F.col("id")).cast("string"))
    lines = F.transform(F.sequence(F.lit(1), F.lit(200_000)), line)
    docs = spark.range(1, 7).select(F.col("id").alias("doc_id"),
                                    F.array_join(lines, "\n").alias("text"))
    found = {r.doc_id: r.dropped_lines for r in drop_recurring_lines(docs).collect()}
    assert found == {1: 0} | dict.fromkeys(range(2, 7), 66_666)
    assert drop_recurring_lines(docs.limit(0)).count() == 0
