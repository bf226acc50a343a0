"""Document quality: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from newsloom.llm.boosting import BoostedTrees, fit_boosted_trees
from newsloom.llm.storage import sample_of

SAMPLE_ROWS = 20_000

_GROUPS = {
    "letters": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
    "sentence_ends": b".!?", "commas": b",;:", "symbols": b"#*$%&|<>", "brackets": b"()[]{}/\\",
    "marks": b"@_=+~^", "quotes": b"\"'", "beyond_ascii": bytes(range(128, 256)),
}
N_STATISTICS = len(_GROUPS) + 10
_IN_GROUP = np.stack([np.isin(np.arange(256), list(g)) for g in _GROUPS.values()], 1).astype(float)


def text_statistics(text: str | None) -> list[float]:
    """Shares and averages that describe a text; all zero when it has no word."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * N_STATISTICS
    bytes_seen = np.zeros(256)
    for start in range(0, len(raw), 1 << 20):
        bytes_seen += np.bincount(np.frombuffer(raw[start:start + (1 << 20)], np.uint8),
                                  minlength=256)
    counts = Counter(words)
    n, lines = len(words), [x for x in raw.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    share = bytes_seen[bytes_seen > 0] / len(raw)
    return [*(bytes_seen @ _IN_GROUP / len(raw)), np.log1p(n), lengths.mean(), lengths.std(),
            len(counts) / n, len(counts) / n ** .7, max(counts.values()) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), n / len(lines), -(share * np.log2(share)).sum()]


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts]).reshape(-1, N_STATISTICS)


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series(list(_matrix(texts)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Trees fitted to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    About ``sample_rows`` labelled documents, chosen by a hash of their id,
    take part, so that training fits in memory at any size. Null labels and ids
    are left out. Several labels of a document count as their mean, and of rows
    that repeat a ``doc_id`` one teaches.
    """
    usable = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .groupBy("doc_id").agg(F.avg("quality").alias("quality")))
    chosen = sample_of(usable, "doc_id", sample_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", _statistics("text").alias("x"))
            .dropDuplicates(["doc_id"]).toPandas())
    x = np.array(rows["x"].to_list()).reshape(-1, N_STATISTICS)
    return fit_boosted_trees(x, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with ``score``, the probability of quality label 1 given the text.

    Null and empty texts are scored alike, as texts without a word. A column
    named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probability(_matrix(texts)))

    return docs.withColumn("score", score("text"))
