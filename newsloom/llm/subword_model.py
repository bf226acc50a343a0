"""Likelihood of texts under a unigram model of subwords, summed over all segmentations.

The pieces are those of an existing SentencePiece vocabulary; how likely each is gets learned
from the corpus. A word can be cut into pieces in many ways, and its probability is the sum over
all of them, which a forward recursion over its characters gives. Pieces never reach across
words, so a text's probability is the product over its words and one end.

Word counts over a large corpus don't fit on one machine. A bounded number of the most frequent
words goes to every task, which adds up their part of a text's score on the spot; the other
words of each text meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, log, log10

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.storage import stored_table
from newsloom.llm.words import words_of

FREQUENT_WORDS = 200_000
END = b""  # stands for a text's end among its words; no word is empty
START = "▁"  # what the vocabulary puts before a word


@dataclass(frozen=True)
class SubwordModel:
    """Natural logarithms of the probability of each piece, single byte and text end."""

    pieces: dict[str, float]
    single_bytes: list[float]
    end: float
    longest: int

    def word(self, word: bytes) -> float:
        """Logarithm to base 10 of a word's probability, over all its segmentations."""
        if word == END:
            return self.end / log(10)
        text, known = START + word.decode("utf-8", "replace"), self.pieces
        reached = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                piece = known.get(text[start:end])
                if piece is not None:
                    ways.append(reached[start] + piece)
            if text[end - 1] not in known:
                ways.append(reached[-1] + sum(self.single_bytes[b] for b in text[end - 1].encode()))
            top = max(ways)
            reached.append(top + log(sum([exp(w - top) for w in ways])) if len(ways) > 1 else top)
        return reached[-1] / log(10)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of all texts with the number of times they occur in texts to learn from."""
    learned, other = Counter(), set()
    for batch in batches:
        for text, learn in zip(batch["text"], batch["learn"], strict=True):
            if learn:
                learned.update(words_of(text))
                learned[END] += 1
            else:
                other.update(words_of(text))
            if len(learned) + len(other) > 500_000:
                yield _as_rows(learned, other)
                learned, other = Counter(), set()
    yield _as_rows(learned, other)


def _as_rows(learned: Counter, other: set[bytes]) -> pd.DataFrame:
    only = [w for w in other if w not in learned]
    return pd.DataFrame({"word": [*learned, *only], "n": [*learned.values(), *[0] * len(only)]})


def learn_subwords(words: DataFrame, vocabulary: bytes) -> SubwordModel:
    """Piece probabilities from ``words`` (``word``, ``n``) as ``vocabulary`` segments them.

    ``vocabulary`` is the content of a SentencePiece model file. Half an
    occurrence is added to every piece, so that none is impossible.
    """
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(processor.vocab_size())
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"]]
            cut = processor.encode(texts, num_threads=1)
            weights = np.repeat(batch["n"].to_numpy(float), [len(ids) for ids in cut])
            total += np.bincount(np.array([i for ids in cut for i in ids], np.int64), weights,
                                 minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"piece": seen, "n": total[seen].astype(np.int64)})

    found = (words.where((F.col("n") > 0) & (F.length("word") > 0))
             .mapInPandas(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
             .toPandas())
    texts = words.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    count = np.full(processor.vocab_size(), 0.5)
    count[found["piece"]] += found["n"]
    score = np.log(count / (count.sum() + texts + 0.5))
    pieces, single_bytes = {}, [0.0] * 256
    for i in range(len(count)):
        name = processor.id_to_piece(i)
        if processor.is_byte(i):
            single_bytes[int(name[1:-1], 16)] = float(score[i])
        elif not processor.is_control(i) and not processor.is_unknown(i):
            pieces[name] = float(score[i])
    end = float(np.log((texts + 0.5) / (count.sum() + texts + 0.5)))
    return SubwordModel(pieces, single_bytes, end, max(map(len, pieces)))


def _least_count(words: DataFrame, most: int) -> int:
    """The smallest power of 1.2 that at most ``most`` words reach with their count."""
    step = F.floor(F.log(1.2, "n") + 1e-9)
    steps = words.where("n > 0").groupBy(step.alias("step")).count().collect()
    total, least = 0, 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        total += row["count"]
        if total > most:
            least = row["step"] + 1
            break
    return ceil(1.2 ** least)


def score_texts(docs: DataFrame, vocabulary: bytes, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probability of every text under word counts and under the subword model.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``held_out``; both models
    learn from the texts where it is false. Returns for every row ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that occur
    in the learned texts), ``train_tokens``, ``base_score`` (word counts with half
    an occurrence added) and ``score`` (subwords). Null texts are scored as empty
    ones, a null ``held_out`` as true, repeated rows one by one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    words = stored_table(docs.select("text", (~F.col("held_out")).alias("learn"))
                         .mapInPandas(_count_words, "word binary, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)),
                                 F.count_if(F.col("n") > 0)).first()
    model = spark.sparkContext.broadcast(learn_subwords(words, vocabulary))
    top = words.where(F.col("n") >= _least_count(words, frequent)).toPandas()
    head = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(top["word"])}, top["n"].to_numpy(),
        np.array([model.value.word(w) for w in top["word"]])))

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(rare_score=[model.value.word(w) for w in batch["word"]])

    def split_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, counts, scores = head.value
        logs = np.log10(counts + .5)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, rare, sums = batch.iloc[start:start + 500], [], []
                for row, text in zip(part["row"], part["text"], strict=True):
                    own = Counter(words_of(text))
                    own[END] = 1
                    at = np.array([place.get(w, -1) for w in own])
                    n = np.fromiter(own.values(), np.int64, len(own))
                    here = at >= 0
                    rare += [(row, w, k) for w, k, h in zip(own, n, here, strict=True) if not h]
                    at, k = at[here], n[here]
                    sums.append((n.sum(), k[counts[at] > 0].sum(), k @ logs[at], k @ scores[at]))
                # A blank before the row's number makes a key that no word has.
                summary = part.drop(columns="text").assign(
                    word=[b" %d" % row for row in part["row"]], k=0)
                summary[["n_tokens", "n_known", "base", "score"]] = np.array(sums, float)
                yield summary
                yield pd.DataFrame(rare, columns=["row", "word", "k"]).reindex(
                    columns=summary.columns)

    parts = (docs.withColumn("row", F.monotonically_increasing_id())
             .mapInPandas(split_texts, "doc_id long, held_out boolean, row long, word binary, "
                                       "k int, n_tokens double, n_known double, base double, "
                                       "score double"))
    rare = words.mapInPandas(score_words, "word binary, n long, rare_score double")
    k, n = F.col("k"), F.coalesce("n", F.lit(0))
    total = lambda *parts: F.sum(sum(F.coalesce(p, F.lit(0.0)) for p in parts))
    scored = (parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        total("n_tokens").cast("long").alias("n_tokens"),
        total("n_known", F.when(n > 0, k)).cast("long").alias("n_known"),
        total("base", k * F.log10(n + 0.5)).alias("base"),
        total("score", k * F.col("rare_score")).alias("score")))
    share = log10(tokens + 0.5 * (distinct + 1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * share).alias("base_score"), "score")
