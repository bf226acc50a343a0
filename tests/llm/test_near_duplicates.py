"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from newsloom.llm.near_duplicates import near_duplicates


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        n = min(words, len(w))
        sets[doc_id] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = sets[a] & sets[b]
            if a < b and both and 100 * len(both) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), g) for d, g in group.items()}


def made_up_documents():
    """Invented texts: groups of edited copies, chains of small edits, and odd rows."""
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, next_id = [], 100
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([6, 30, 120]))
        for _ in range(rnd.choice([1, 2, 5, 25])):
            copy = [rnd.choice(vocabulary) if rnd.random() < .06 else w for w in base]
            rows.append((next_id, " ".join(copy)))
            next_id += rnd.randint(1, 3)
    chain = rnd.choices(vocabulary, k=100)
    for i in range(15):
        chain = chain[:i * 6] + rnd.choices(vocabulary, k=4) + chain[i * 6 + 4:]
        rows.append((next_id + i, " ".join(chain)))
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "one two"),
             (7, "long " * 50_000), (8, "LONG long")]
    rnd.shuffle(rows)
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string")
    for words in (2, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id)
                 for r in near_duplicates(docs, words).collect()}
        assert found == brute_force(rows, words, 80)


def test_repeated_and_unnamed_rows(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (9, "A b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [
        (0, None, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
