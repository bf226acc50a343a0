"""Rare spellings and the frequent word that each of them stands for.

Words are the leaves of a trie; read backwards, they are those of another one. What precedes a
letter of a word is a node of the first trie, what follows it one of the second. Two words that
differ in one letter have both nodes in common there, and a word that lacks a letter has them around the
gap. So near words meet where pairs of node numbers are equal, and no others are compared. A pair with one letter left
out is shared by as many words as the alphabet has letters at most, one for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.storage import stored_table
from newsloom.llm.words import mixed

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
LEAST_RATIO = 10
SLICE_LETTERS = 500_000
_FORWARD, _BACKWARD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
WHOLE, SKIPPED, SKIPPED_AGAIN = 0, 1, 2


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text`` of ``docs``.

    A word is a whole run of Latin letters, of which A-Z are lower-cased. Shorter and
    rarer words are left out; null texts have none.
    """
    # A shorter run never matches, so every match is a whole run.
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", upper, upper.lower()).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """Pairs of trie nodes around every letter and every gap of ``words``.

    Returns, as arrays, the word's position in ``words``, the number of the node
    before, that of the node after, and the kind: ``WHOLE`` for a gap,
    ``SKIPPED`` for a letter, ``SKIPPED_AGAIN`` if it equals the letter before it. A
    node's number is the sum of 64-bit hashes of the letters on its path and their
    depths, so that all tasks number nodes alike without knowing each other's words.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.array([len(w) for w in words], np.int64)
    end = np.cumsum(length)
    start, word = end - length, np.repeat(np.arange(len(words)), length)
    at = np.arange(len(letters)) - start[word]
    left = length[word] - 1 - at

    def sums(depth: np.ndarray, seed: np.uint64) -> np.ndarray:
        step = mixed(mixed(letters + seed) + depth.astype(np.uint64) * seed)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(step, dtype=np.uint64)])

    forward, backward = sums(at, _FORWARD), sums(left, _BACKWARD)
    here = np.arange(len(letters))
    before = forward[here] - forward[start[word]]
    after = backward[end[word]] - backward[here + 1]
    again = (at > 0) & (letters == np.roll(letters, 1))
    gap = backward[end[word]] - backward[here]
    return (np.concatenate([word, word, np.arange(len(words))]),
            np.concatenate([before, before, forward[end] - forward[start]]).view(np.int64),
            np.concatenate([after, gap, np.zeros(len(words), np.uint64)]).view(np.int64),
            np.concatenate([np.where(again, SKIPPED_AGAIN, SKIPPED), np.full(len(word), WHOLE),
                            np.full(len(words), WHOLE)]).astype(np.int8))


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        part = batch["word"].str.len().cumsum() // SLICE_LETTERS
        for _, rows in batch.groupby(part):
            word, before, after, kind = node_pairs(rows["word"].tolist())
            yield pd.DataFrame({"before": before, "after": after, "kind": kind,
                                "id": rows["id"].to_numpy()[word], "n": rows["n"].to_numpy()[word]})


def near_words(words: DataFrame) -> DataFrame:
    """For every ``id`` with near words, their number and the most frequent one.

    ``words`` has ``id``, ``word`` and ``n``, each word once. Near are words that differ by
    one inserted, deleted or replaced letter. Returns ``id``, ``n_near`` and
    ``best`` (``n``, and ``order``, the negative id; the smallest id wins ties).
    """
    pairs = words.select("id", "word", "n").mapInPandas(
        _pairs, "before long, after long, kind byte, id long, n long")
    a, b = pairs.where(F.col("kind") != WHOLE).alias("a"), pairs.alias("b")
    gap = F.col("b.kind") == WHOLE
    # Leaving out either of two equal letters gives the same gap, so only the first one counts.
    met = a.join(b, (F.col("a.before") == F.col("b.before")) & (F.col("a.after") == F.col("b.after"))
                 & (F.col("a.id") != F.col("b.id")) & (~gap | (F.col("a.kind") == SKIPPED)))
    near = lambda one, other: F.struct(F.col(f"{one}.id").alias("id"), F.col(f"{other}.n").alias("n"),
                                       (-F.col(f"{other}.id")).alias("order"))
    # Replaced letters meet from both sides, a letter and a gap from one only.
    both = F.when(gap, F.array(near("a", "b"), near("b", "a"))).otherwise(F.array(near("a", "b")))
    return (met.select(F.inline(both)).groupBy("id")
            .agg(F.count("*").alias("n_near"), F.max(F.struct("n", "order")).alias("best")))


def _roots(links: DataFrame) -> DataFrame:
    """(id, root) for ``links`` (id, form): where following forms ends.

    A form is a number of times as frequent as the word, so chains are short and
    free of circles. Each pass doubles the steps taken.
    """
    now = links.select("id", F.col("form").alias("root"))
    while True:
        later = now.select(F.col("id").alias("root"), F.col("root").alias("next"))
        new = stored_table(now.join(later, "root", "left")
                           .select("id", F.coalesce("next", "root").alias("root"),
                                   F.col("next").isNotNull().alias("moved")), "roots")
        now = new.select("id", "root")
        if new.where("moved").isEmpty():
            return now


def spelling_variants(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``words`` (``word``, ``n``) with the form that each of them is a rare spelling of.

    ``form`` is the most frequent near word (the first in code-point order, if
    several are), provided that it occurs at least ``least_ratio`` (more than 1) times as
    often; else null. ``root`` is where following forms ends, the word itself if it has
    none. ``n_near`` counts the near words and ``form_n`` is the form's ``n``. Each
    word must occur once and not be null; an empty table gives an empty result.
    """
    ordered = stored_table(words.select("word", "n").orderBy("word")
                           .withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored_table(near_words(ordered), "near-words")
    links = (near.join(ordered.select("id", "n"), "id")
             .where(F.col("best.n") >= least_ratio * F.col("n"))
             .select("id", (-F.col("best.order")).alias("form"), F.col("best.n").alias("form_n")))
    links = stored_table(links, "forms")
    name = lambda c: ordered.select(F.col("id").alias(f"{c}_id"), F.col("word").alias(c))
    named = (links.withColumnRenamed("form", "form_id")
             .join(_roots(links).withColumnRenamed("root", "root_id"), "id")
             .join(name("form"), "form_id").join(name("root"), "root_id")
             .select("id", "form", "root", "form_n"))
    return (ordered.join(near.select("id", "n_near"), "id", "left").join(named, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
