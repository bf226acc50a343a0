"""Hard negatives: rows of other labels that are almost as similar to an anchor as its positives.

Similarity is the inner product. Anchors with similar directions form a cluster. The angle to the
cluster's centre bounds the score that a candidate can reach with any member, so the candidates are
sorted by that bound once for each cluster, and every member walks the same list. It stops when no
later candidate can enter its result, which makes the result exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.nearest import Lists, fit_lists
from newsloom.llm.storage import sample_of, stored_table

SAMPLE_ROWS = 20_000
CLUSTER_ROWS = 64
MOST_CLUSTERS = 256
BLOCK_VALUES = 2_000_000
SLICE_ROWS = 2_048
STEP = 512


def _unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1 (zero rows stay zero), and their lengths."""
    length = np.sqrt((x ** 2).sum(axis=1))
    return x / np.where(length > 0, length, 1.0)[:, None], length


def upper_bounds(centre: np.ndarray, members: np.ndarray, units: np.ndarray,
                 lengths: np.ndarray) -> np.ndarray:
    """The highest score that each candidate can reach with any member of length 1.

    ``members`` and ``units`` are directions of the anchors and of the candidates.
    """
    angle = lambda x: np.arccos(np.clip(x @ centre, -1.0, 1.0))
    widest = angle(members).max(initial=0.0)
    bound = lengths * np.cos(np.maximum(0.0, angle(units) - widest))
    # The slack covers the rounding of angles, which is coarse near 0 and 180 degrees.
    return bound + 1e-6 * lengths


def walk(anchors: np.ndarray, wants: pd.DataFrame, x: np.ndarray, ids: np.ndarray,
         labels: np.ndarray, bounds: np.ndarray, k: int, same: bool) -> pd.DataFrame:
    """The ``k`` best candidates for each of ``wants``, exactly.

    A want has ``anchor`` (a row of ``anchors``), its ``own`` id and ``label``, and the
    ``low`` and ``high`` between which scores must lie. ``same`` tells whether candidates
    have the anchor's label or another one. Returns ``want``, ``vec_id`` and ``score``.
    """
    order = np.argsort(-bounds, kind="stable")
    reach = np.sqrt((anchors ** 2).sum(axis=1))[wants["anchor"]]
    low, high = wants["low"].to_numpy(float).copy(), wants["high"].to_numpy(float)
    own, label, row = (wants[c].to_numpy() for c in ("own", "label", "anchor"))
    alive = np.arange(len(wants))
    want, vec_id, score = np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0)
    for start in range(0, len(order), STEP):
        alive = alive[reach[alive] * bounds[order[start]] >= low[alive]]
        if not len(alive):
            break
        part = order[start:start + STEP]
        used, place = np.unique(row[alive], return_inverse=True)
        scores = (anchors[used] @ x[part].T)[place]
        fits = ((scores >= low[alive, None]) & (scores <= high[alive, None])
                & ((labels[part] == label[alive, None]) == same) & (ids[part] != own[alive, None]))
        asking, column = np.nonzero(fits)
        want = np.concatenate([want, alive[asking]])
        vec_id = np.concatenate([vec_id, ids[part][column]])
        score = np.concatenate([score, scores[asking, column]])
        ranked = np.lexsort((vec_id, -score, want))
        rank = np.arange(len(want)) - np.searchsorted(want[ranked], want[ranked])
        worst = ranked[rank == k - 1]
        low[want[worst]] = score[worst]
        want, vec_id, score = (values[ranked[rank < k]] for values in (want, vec_id, score))
    return pd.DataFrame({"want": want, "vec_id": vec_id, "score": score})


def _search(clusters: Lists, k: int, width: int, band: tuple[int, int] | None):
    """What one task does: a slice of the anchors walks the lists of a block of candidates."""
    vectors = lambda rows: np.array(rows["vector"].to_list(), np.float64).reshape(-1, width)

    def run(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        found = [pd.DataFrame({c: [] for c in columns})]
        if asked.empty or block.empty:
            return found[0]
        x, members = vectors(block), vectors(asked)
        (units, lengths), (directions, _) = _unit(x), _unit(members)
        cluster = clusters.nearest(directions, 1)[:, 0]
        wants = (asked[["label", "positive_id", "positive_score"]]
                 .assign(own=asked["vec_id"], row=np.arange(len(asked)), cluster=cluster)
                 .explode(["positive_id", "positive_score"], ignore_index=True))
        scored = wants["positive_score"].astype(float)
        wants["low"], wants["high"] = ((scored * share / 100 for share in band) if band
                                       else (-np.inf, np.inf))
        for c, own in wants.groupby("cluster"):
            mine = np.flatnonzero(cluster == c)
            own = own.assign(anchor=np.searchsorted(mine, own["row"])).reset_index(drop=True)
            centre = _unit(directions[mine].mean(axis=0, keepdims=True))[0][0]
            bounds = upper_bounds(centre, directions[mine], units, lengths)
            best = walk(members[mine], own, x, block["vec_id"].to_numpy(),
                        block["label"].to_numpy(), bounds, k, same=band is None)
            found.append(best.join(own.rename(columns={"own": "anchor_id"}), on="want")[columns])
        return pd.concat(found)

    return run


def _usable(vectors: DataFrame) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", "label", F.col("embedding").cast("array<double>")
                           .alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The best rows of other labels for each row of ``anchors`` and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` has the
    ``vec_id`` of some of its rows. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. Of the rows of other labels that score at least ``low`` and
    at most ``high`` per cent of the positive, the ``negatives`` with the highest scores are returned,
    with ``rank`` from 1. Ties go to the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or a label, and vectors that are null, hold a null or non-finite component or
    differ in length from most others take no part. Of rows that repeat an id, the smallest counts.
    Every task compares at most 2,048 anchors with one block of candidates.
    """
    spark = vectors.sparkSession
    rows = stored_table(_usable(vectors), "vectors")
    common = (rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d")
              .first())
    width, total = (common["d"], common["count"]) if common else (1, 0)
    rows = rows.where(F.size("vector") == width)
    asked = stored_table(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"),
                         "anchors")
    count = asked.count()
    sample = sample_of(asked, "vec_id", SAMPLE_ROWS).select("vector").toPandas()
    sample = _unit(np.array(sample["vector"].to_list(), np.float64).reshape(-1, width))[0]
    clusters = fit_lists(sample, min(MOST_CLUSTERS, 1 + count // CLUSTER_ROWS))
    blocks = max(2 * spark.sparkContext.defaultParallelism,
                 1 + total * width // BLOCK_VALUES)
    slices = 1 + count // SLICE_ROWS
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select(part(blocks).alias("block"), every(slices).alias("slice"), "*")

    def best(asked: DataFrame, k: int, band: tuple[int, int] | None) -> DataFrame:
        """The ``k`` best candidates of all blocks for each anchor and ``positive_id``."""
        asks = asked.select(every(blocks).alias("block"), part(slices).alias("slice"), "*")
        found = (asks.groupBy("block", "slice").cogroup(candidates.groupBy("block", "slice"))
                 .applyInPandas(_search(clusters, k, width, band),
                                "anchor_id long, positive_id long, positive_score double, "
                                "vec_id long, score double"))
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nothing = lambda kind: F.array(F.lit(0).cast(kind))
    near = best(asked.withColumns({"positive_id": nothing("long"),
                                   "positive_score": nothing("double")}), positives, None)
    near = (near.groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))
            .select("vec_id", F.col("near.vec_id").alias("positive_id"),
                    F.col("near.score").alias("positive_score")))
    return (best(asked.join(near, "vec_id"), negatives, (low, high))
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
