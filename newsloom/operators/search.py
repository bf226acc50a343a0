"""Relevance search over the stored articles."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.arrays import explode_elements
from newsloom.operators.pages import ERROR_CONTENT
from newsloom.operators.store import best_row_per_url

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task compares about this many articles with as many phrases at a time.
BLOCK_ARTICLES = 10_000
BLOCK_PHRASES = 512
CELLS = 1 << 20


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``length`` of ``words``, and in ``counts`` each different word once with its ``tf``.

    Equal words stand side by side once they are sorted, so they are counted in the article's own row.
    """
    rest = [c for c in docs.columns if c != "words"]
    first = lambda word, i: F.when((i == 0) | (word != F.get("words", i - 1)), i)
    count = lambda i, n: F.struct(F.get("words", i).alias("word"), (
        F.coalesce(F.get("firsts", n + 1), F.col("length")) - i).alias("tf"))
    return (docs.select(*rest, F.sort_array("words").alias("words"), F.size("words").alias("length"))
            .withColumn("firsts", F.array_compact(F.transform("words", first)))
            .select(*rest, "length", F.transform("firsts", count).alias("counts")))


def _best_of_block(k: int):
    """The ``k`` best articles of a block for each phrase of a block."""
    columns = ["phrase_no", "url", "title", "score"]

    def spread(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """All elements, and the row that each comes from."""
        return np.concatenate(lists.to_list()), np.repeat(np.arange(len(lists)), lists.map(len))

    def run(articles: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        best = pd.DataFrame(columns=columns)
        if articles.empty or phrases.empty:
            return best
        word, phrase = spread(phrases["words"])
        words, place = np.unique(word, return_inverse=True)
        weights = np.zeros((len(words), len(phrases)))
        weights[place, phrase] = np.concatenate(phrases["weights"].to_list())
        step = max(1, CELLS // max(weights.shape))
        for start in range(0, len(articles), step):
            part = articles.iloc[start:start + step]
            word, row = spread(part["words"])
            asked = np.isin(word, words)
            shares = np.zeros((len(part), len(words)))
            shares[row[asked], np.searchsorted(words, word[asked])] = (
                np.concatenate(part["shares"].to_list())[asked])
            scores = shares @ weights
            scores = np.where(scores > 0, scores.round(6), -1)
            least = np.partition(scores, -k, axis=0)[-k] if len(part) > k else 0
            row, phrase = np.nonzero((scores >= least) & (scores >= 0))
            found = part[["url", "title"]].iloc[row].assign(
                phrase_no=phrases["phrase_no"].to_numpy()[phrase], score=scores[row, phrase])
            best = (pd.concat([best, found[columns]] if len(best) else [found[columns]])
                    .sort_values(["phrase_no", "score", "url"], ascending=[True, False, True],
                                 na_position="first").groupby("phrase_no").head(k))
        return best

    return run


def search_articles(params: DataFrame, stored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best matches among stored articles for every saved search phrase.

    BM25 (k1 = 1.2, b = 0.75) over title and content of each URL's best stored row. The texts are
    read once: an article stays where its best row was found and becomes one row with its length and
    the words that some phrase asks for, numbered and counted.
    Nearly every article holds a word of nearly every long phrase, so blocks of articles meet
    blocks of phrases, and only the best of each block are written anywhere.
    """
    phrases = (params.select(F.lower(F.btrim("q", F.lit(" "))).alias("phrase"))
               .where(F.col("phrase").isNotNull()).distinct()
               .select(F.monotonically_increasing_id().alias("phrase_no"), "phrase").checkpoint())
    asked = explode_elements(phrases, F.array_distinct(_words(F.col("phrase"))), ("phrase_no",),
                             "word")
    words = (asked.select("word").distinct()
             .select("word", F.monotonically_increasing_id().alias("word_no")).checkpoint())
    content = F.when(F.col("content") != ERROR_CONTENT, F.col("content"))
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce(content, F.lit("")))
    docs = best_row_per_url(stored).select("url", "title", _words(text).alias("words"))
    article = ("url", "title", "length")
    # Of the words that no phrase asks for, the first one keeps its article among the rows.
    hit = F.when(F.col("word_no").isNotNull(), F.struct("word_no", "tf"))
    articles = (_counted(docs).select(*article, F.posexplode_outer("counts").alias("pos", "count"))
                .select(*article, "pos", "count.word", "count.tf").join(words, "word", "left")
                .where(F.col("word_no").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
                .groupBy(*article).agg(F.collect_list(hit).alias("hits"))
                .checkpoint())
    n, mean = articles.agg(F.count("*"), F.avg("length")).first()
    found = articles.where(F.size("hits") > 0)
    df = found.select(F.explode("hits.word_no").alias("word_no")).groupBy("word_no").agg(
        F.count("*").alias("df"))
    weight = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = (asked.join(words, "word").join(df, "word_no")
                .groupBy("phrase_no").agg(F.collect_list(F.struct(
                    "word_no", weight.alias("weight"))).alias("asked")))
    share = F.transform("hits", lambda h: 2.2 * h["tf"] / (
        h["tf"] + 0.3 + 0.9 * F.col("length") / F.lit(mean)))

    blocks = max(stored.sparkSession.sparkContext.defaultParallelism, 1 + n // BLOCK_ARTICLES)
    slices = 1 + phrases.count() // BLOCK_PHRASES
    part = lambda key, number: F.pmod(F.xxhash64(key), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    parts = found.select(part("url", blocks).alias("block"), every(slices).alias("slice"), "url",
                         "title", F.col("hits.word_no").alias("words"), share.alias("shares"))
    asks = weighted.select(every(blocks).alias("block"), part("phrase_no", slices).alias("slice"),
                           "phrase_no", F.col("asked.word_no").alias("words"),
                           F.col("asked.weight").alias("weights"))
    best = (parts.groupBy("block", "slice").cogroup(asks.groupBy("block", "slice"))
            .applyInPandas(_best_of_block(k), "phrase_no long, url string, title string, "
                                              "score double"))
    rank = F.row_number().over(Window.partitionBy("phrase_no").orderBy(F.desc("score"), "url"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k).join(phrases, "phrase_no")
            .select("phrase", "rank", "url", "title", "score"))
