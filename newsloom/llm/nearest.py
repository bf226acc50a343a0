"""Approximate nearest neighbours: inverted lists scanned with an adaptive number of dimensions.

Vectors are dealt to the lists of their nearest centres. A query looks into the lists nearest to
it, as many as sample queries needed to find their true neighbours. There, vectors lie rotated at random and in blocks of columns, so that the distance over the
first columns estimates the whole one. After each block a hypothesis test drops the candidates
whose partial distance shows that they can't be among the nearest; few are ever read to the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from newsloom.llm.storage import sample_of, stored

SAMPLE_ROWS = 20_000
LIST_ROWS = 1_000
MOST_LISTS = 4_096
PROBES = 12
RECALL = 0.95
SAMPLE_QUERIES = 256
BLOCK_VALUES = 2_000_000
BLOCK_COLUMNS = 16
ERROR_BOUND = 2.1


@dataclass(frozen=True)
class Lists:
    """Centres of the lists; at most 4,096, so that they fit into every task."""

    centres: np.ndarray

    def nearest(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists nearest to each row of ``x``, nearest first."""
        near = (self.centres ** 2).sum(axis=1) - 2 * x @ self.centres.T
        return np.argsort(near, axis=1, kind="stable")[:, :n]


def fit_lists(sample: np.ndarray, n: int, rounds: int = 10) -> Lists:
    """Centres by k-means over a sample."""
    if not len(sample):
        return Lists(np.zeros((1, sample.shape[1])))
    random = np.random.default_rng(0)
    centres = sample[random.permutation(len(sample))[:max(1, n)]].copy()
    for _ in range(rounds):
        own = Lists(centres).nearest(sample, 1)[:, 0]
        count = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = count > 0
        starts = (np.cumsum(count) - count)[filled]
        centres[filled] = np.add.reduceat(sample[order], starts) / count[filled, None]
    return Lists(centres)


def lists_needed(indexed: DataFrame, queries: DataFrame, lists: Lists, k: int,
                 recall: float) -> int:
    """Lists that a query has to read so that ``recall`` of all true neighbours lie in them.

    About 256 of ``queries`` are compared with every vector of ``indexed``.
    They are drawn independently of the vectors that the centres were fitted on.
    """
    drawn = queries.withColumn("draw", F.xxhash64("vec_id", F.lit("query")))
    sample = sample_of(drawn, "draw", SAMPLE_QUERIES).select("vec_id", "embedding").toPandas()
    if sample.empty:
        return 1
    ids, x = sample["vec_id"].to_numpy(), np.array(sample["embedding"].to_list(), np.float64)
    shared = indexed.sparkSession.sparkContext.broadcast((ids, x))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, x = shared.value
        near, own = np.full((len(x), k), np.inf), np.full((len(x), k), -1)
        for batch in batches:
            rows = np.array(batch["vector"].to_list(), np.float64).reshape(-1, x.shape[1])
            distance = (x ** 2).sum(axis=1)[:, None] - 2 * x @ rows.T + (rows ** 2).sum(axis=1)
            distance[ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
            near = np.hstack([near, distance])
            own = np.hstack([own, np.broadcast_to(batch["list"].to_numpy(), distance.shape)])
            best = np.argpartition(near, k - 1, axis=1)[:, :k]
            near, own = (np.take_along_axis(a, best, axis=1) for a in (near, own))
        query, place = np.nonzero(np.isfinite(near))
        yield pd.DataFrame({"query": query, "list": own[query, place],
                            "distance": near[query, place]})

    order = Window.partitionBy("query").orderBy("distance")
    true = (indexed.select("vec_id", "vector", "list")
            .mapInPandas(run, "query int, list int, distance double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "list").toPandas())
    if true.empty:
        return 1
    turn = np.argsort(lists.nearest(x, len(lists.centres)), axis=1)
    turns = np.sort(turn[true["query"], true["list"]])
    return int(turns[int(np.ceil(recall * len(turns))) - 1]) + 1


def scan(query: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Candidates (columns of ``columns``) that may be among the ``k`` nearest to ``query``.

    Both are rotated alike. The first candidates give a bound; a candidate is
    dropped once its distance over the dimensions read so far exceeds that
    bound by more than chance explains.
    """
    width, n = columns.shape
    first = min(n, max(4 * k, 64))
    near = ((columns[:, :first] - query[:, None]) ** 2).sum(axis=0)
    if n <= k:
        return np.arange(n)
    bound = np.partition(near, k - 1)[k - 1] * (1 + 1e-9) + 1e-12
    alive, partial = np.arange(n), np.zeros(n)
    for start in range(0, width, BLOCK_COLUMNS):
        end = min(width, start + BLOCK_COLUMNS)
        part = columns[start:end] if len(alive) == n else columns[start:end, alive]
        partial = partial + ((part - query[start:end, None]) ** 2).sum(axis=0)
        slack = (1 + ERROR_BOUND / np.sqrt(end)) ** 2 if end < width else 1.0
        keep = partial * width <= bound * end * slack
        alive, partial = alive[keep], partial[keep]
    return alive


def _search_block(rotation: np.ndarray, k: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["query"].to_numpy(bool)
        vectors = np.array(block["vector"].to_list(), np.float64)
        ids, rows = block["vec_id"].to_numpy(), vectors[~asks]
        members, columns, found = ids[~asks], (rows @ rotation).T.copy(), []
        for own, query, rotated in zip(ids[asks], vectors[asks], vectors[asks] @ rotation,
                                       strict=True):
            alive = scan(rotated, columns, k + 1) if len(rows) else np.empty(0, np.int64)
            alive = alive[members[alive] != own]
            exact = np.sqrt(((rows[alive] - query) ** 2).sum(axis=1))
            best = np.lexsort((members[alive], exact))[:k]
            found.append(pd.DataFrame({"query_id": own, "vec_id": members[alive][best],
                                       "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       probes: int = PROBES, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the distance; ties go to the smaller id and a row is
    no neighbour of itself. Vectors that are null or zero, hold a null or
    non-finite component or differ in length from most others take no part,
    nor do rows without an id; a repeated id counts once. Centres are fitted
    on about 20,000 vectors; all are indexed. A query reads at least ``probes``
    lists, more where those hold too few vectors, and as many, up to all, as it
    takes for ``recall`` of the true neighbours of sample queries to lie in them.
    """
    whole = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                                 & (F.abs(x) < float("inf")))
    usable = lambda df: (df.select("vec_id", F.col("embedding").cast("array<double>")
                                   .alias("embedding"))
                         .where(F.col("vec_id").isNotNull() & whole
                                & F.exists("embedding", lambda x: x != 0))
                         .dropDuplicates(["vec_id"]))
    rows = usable(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d")
    common = lengths.first()
    width, total = (common["d"], common["count"]) if common else (1, 0)
    rows = rows.where(F.size("embedding") == width)
    sample = sample_of(rows, "vec_id", SAMPLE_ROWS).select("embedding").toPandas()
    sample = np.array(sample["embedding"].to_list(), np.float64).reshape(-1, width)
    spark = vectors.sparkSession
    lists = fit_lists(sample, min(MOST_LISTS, 1 + total // LIST_ROWS))
    shared = spark.sparkContext.broadcast(lists)

    def lists_of(n: int, sizes: np.ndarray | None = None):
        @F.pandas_udf(ArrayType(IntegerType()))
        def run(embedding: pd.Series) -> pd.Series:
            x, result = np.array(embedding.to_list(), np.float64), []
            for start in range(0, len(x), 1000):
                near = shared.value.nearest(x[start:start + 1000],
                                            n if sizes is None else len(shared.value.centres))
                if sizes is not None:
                    before = np.cumsum(sizes[near], axis=1) - sizes[near]
                    read = (np.arange(near.shape[1]) < n) | (before <= k)
                    near = [row[r] for row, r in zip(near, read, strict=True)]
                result.extend(near)
            return pd.Series(result)

        return run

    indexed = stored(rows.select("vec_id", F.col("embedding").alias("vector"),
                                 lists_of(1)("embedding")[0].alias("list")))
    count = indexed.groupBy("list").count().toPandas()
    sizes = np.zeros(len(lists.centres), np.int64)
    sizes[count["list"]] = count["count"]
    asked = usable(queries).where(F.size("embedding") == width)
    if len(lists.centres) > probes:
        probes = max(probes, lists_needed(indexed, asked, lists, k, recall))
    asked = stored(asked.select("vec_id", F.col("embedding").alias("vector"),
                                F.explode(lists_of(probes, sizes)("embedding")).alias("list")))
    room = max(1, BLOCK_VALUES // width)
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / room).cast("int")
                                                    .alias(name))
    load = F.broadcast(parts(indexed, "blocks").join(parts(asked, "slices"), "list"))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    blocks = (indexed.join(load, "list")
              .select("list", part("blocks").alias("block"), every("slices").alias("slice"),
                      "vec_id", "vector", F.lit(False).alias("query"))
              .unionByName(asked.join(load, "list")
                           .select("list", every("blocks").alias("block"),
                                   part("slices").alias("slice"), "vec_id", "vector",
                                   F.lit(True).alias("query"))))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]
    found = blocks.groupBy("list", "block", "slice").applyInPandas(
        _search_block(rotation, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
