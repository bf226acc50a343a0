"""Search topics of articles: phrases that their texts mention, and phrases they belong to.

A topic is a search phrase, trimmed of spaces and in lower case. Ingestion drops the phrase that brought an article in;
``learn_topics`` learns from the responses which words go with which phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from newsloom.functions.arrays import explode_elements
from newsloom.operators.responses import flatten_articles
from newsloom.plans.ingest import compact_article_store
from newsloom.session import checkpoint_dir

SLICE_LETTERS = 4_000_000
MODEL_VALUES = 1 << 24
MOST_FEATURES = 1 << 16


def folded(text: Column | str) -> Column:
    """``text`` in lower case, each character by itself (a final sigma gets no form of its own)."""
    return F.lower(F.translate(text, "Σ", "σ"))


def topic_of(phrase: Column | str) -> Column:
    """The topic that a search phrase stands for; null if it is blank."""
    return F.nullif(folded(F.btrim(phrase, F.lit(" "))), F.lit(""))


def _finder(spark: SparkSession, phrases: list[str]):
    """All of ``phrases`` that stand in either of two texts, found in one pass over each."""
    shared = spark.sparkContext.broadcast(phrases)

    @F.pandas_udf(ArrayType(StringType()))
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for phrase in shared.value:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        for batch in batches:
            yield pd.Series([list({phrase for text in texts if text
                                   for _, phrase in automaton.iter(text)})
                             for texts in zip(*batch, strict=True)], dtype=object)

    return run


def topic_mentions(params: DataFrame, articles: DataFrame) -> DataFrame:
    """(phrase, url, first_seen) for every followed phrase that an article mentions.

    ``params`` has the phrases as ``q``; ``articles`` has ``url``, ``title``,
    ``description`` and ``requested_at``. Phrases are searched in slices of at most
    4 million letters (or one longer phrase), so that a slice fits into every task however many there are.
    """
    texts = (articles.where("url IS NOT NULL")
             .groupBy("url", folded("title").alias("title"), folded("description").alias("description"))
             .agg(F.min("requested_at").alias("seen")))
    phrases = (params.select(topic_of("q").alias("phrase")).where("phrase IS NOT NULL").distinct())
    letters = phrases.agg(F.sum(F.length("phrase"))).first()[0] or 0
    slices, found = 1 + letters // (SLICE_LETTERS // 2), None
    for i in range(slices):
        own = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(slices)) == i).toPandas()["phrase"]
        if len(own):
            mentioned = _finder(params.sparkSession, own.tolist())("title", "description")
            one = explode_elements(texts.withColumn("mentioned", mentioned), "mentioned",
                                   ("url", "seen"), "phrase")
            found = one if found is None else found.unionByName(one)
    if found is None:
        found = texts.select("url", "seen", F.lit("").alias("phrase")).limit(0)
    return found.groupBy("phrase", "url").agg(F.min("seen").alias("first_seen"))


def _words(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``words`` of an article's headline, and its first word once more as a word of its own.

    Headlines name their subject first. Articles without a headline are judged by
    their description, and those without one by their content.
    """
    words = lambda c: F.regexp_extract_all(folded(c), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    text = F.coalesce(*[F.when(F.col(c).rlike(r"[\p{L}\p{N}]"), F.col(c))
                        for c in ("title", "description", "content")], F.lit(""))
    found = rows.withColumn("words", words(text))
    first = F.transform(F.slice("words", 1, 1), lambda w: F.concat(F.lit("first "), w))
    return found.withColumn("words", F.concat("words", first))


def is_held_out(title: str = "title") -> Column:
    """Articles that never train the model: those whose title's length divides by 5."""
    return F.coalesce(F.length(title) % 5 == 0, F.lit(False))


def learn_topics(stored: DataFrame, responses: DataFrame, path: str) -> PipelineModel | None:
    """A naive Bayes model of the topics over hashed words, saved at ``path``.

    It learns from the articles that each phrase returned, save those held out here or in the
    ``stored`` table. An article with several topics trains each of them. There are fewer hash values the
    more topics there are, so that the model has at most 16 million values. None if no
    article with a topic is left to learn from.
    """
    checkpoint_dir(stored.sparkSession)
    texts = ["url", "title", "description"]
    known = (flatten_articles(responses, keep=("q",)).select(*texts, topic_of("q").alias("topic"))
             .where(~is_held_out() & F.col("url").isNotNull() & F.col("topic").isNotNull()).distinct()
             .join(stored.where(is_held_out()).select("url"), "url", "left_anti"))
    known = _words(known.withColumn("content", F.lit(None).cast("string")))
    known = known.select("words", "topic").checkpoint()
    topics = known.select("topic").distinct().count()
    if not topics:
        return None
    features = min(MOST_FEATURES, 1 << max(8, (MODEL_VALUES // topics).bit_length() - 1))
    labels = StringIndexer(inputCol="topic", outputCol="label", handleInvalid="skip").fit(known)
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="topic", labels=labels.labels),
    ]).fit(labels.transform(known).drop("topic"))
    model.write().save(path)
    return model


def tag_topics(stored: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(url, title, topic) for every URL of the stored table, by the article's own texts."""
    rows = compact_article_store(stored)
    if model is None:
        return rows.select("url", "title", F.lit(None).cast("string").alias("topic"))
    return model.transform(_words(rows)).select("url", "title", "topic")
