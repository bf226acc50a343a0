"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

Every document gets a signature of 40 MinHash values of 16 bits. The signature is split into
8 chunks of 5 values, and each chunk enters an index once for every value that may be wrong
in it, with that value left out. By the pigeonhole principle two signatures that differ in at
most 15 of their 40 values have a chunk with at most one difference and so meet in the index.
Pairs further apart meet with high probability too: a pair of sets with a Jaccard similarity
of exactly 0.8 is missed about twice in 100,000. Pairs that meet are confirmed on the full
shingle sets.

Groups of copies may hold a large share of all documents, so pairs inside a group are never
listed. Texts with equal sets count as one. In each index entry, members are compared with a
single hub, the one that shares the most entries with others; that is the text which copies
derive from. What this leaves apart is settled by comparing the members of the smaller component
with every member of the larger one, in blocks of bounded size that return one link at most for
each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from newsloom.llm.components import connected_components
from newsloom.llm.storage import stored
from newsloom.llm.words import mixed, shingle_set

CHUNKS, WIDTH, ERRORS = 8, 5, 1
BLOCK_SHINGLES = 200_000

# One-bit MinHash values of documents that meet. At a similarity of 0.8 a bit differs with
# probability 0.1; more than 83 of 512 differ in about one pair of 100,000.
SKETCH_WORDS = 8

_seeds = mixed(np.arange(1, 2 * CHUNKS * WIDTH + 1, dtype=np.uint64)).astype(np.uint32)
_FLIP, _FACTOR = _seeds[::2, None], _seeds[1::2, None] | np.uint32(1)
_more = mixed(np.arange(1001, 1001 + 128 * SKETCH_WORDS, dtype=np.uint64)).astype(np.uint32)
_sketch_seeds = [(w[:64, None], w[64:, None] | np.uint32(1)) for w in _more.reshape(-1, 128)]


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash under each of the hash functions."""
    least = np.full(CHUNKS * WIDTH, ~np.uint32(0))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        part = (values[None, start:start + 2048] ^ _FLIP) * _FACTOR
        np.minimum(least, part.min(axis=1), out=least)
    return mixed(least.astype(np.uint64)).astype(np.uint16)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of the smallest hash under each of 512 further hash functions, in 64-bit words."""
    values, bits = (shingles >> np.uint64(32)).astype(np.uint32), []
    for flip, factor in _sketch_seeds:
        least = np.full(len(flip), ~np.uint32(0))
        for start in range(0, len(values), 2048):
            part = (values[None, start:start + 2048] ^ flip) * factor
            np.minimum(least, part.min(axis=1), out=least)
        bits.append(np.packbits(mixed(least.astype(np.uint64)) & np.uint64(1) == 1))
    return np.concatenate(bits).view(np.int64)


def most_differing_bits(percent: int) -> int:
    """Bits that pairs as similar as ``percent`` practically never exceed: 4.7 deviations up."""
    n, p = 64 * SKETCH_WORDS, (100 - percent) / 200
    return int(n * p + 4.7 * (n * p * (1 - p)) ** 0.5)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of signatures (rows): one for each chunk and set of values left out of it."""
    chunks = signature.astype(np.uint64).reshape(-1, CHUNKS, WIDTH)
    keys = []
    for chunk in range(CHUNKS):
        for used in combinations(range(WIDTH), WIDTH - ERRORS):
            key = np.full(len(chunks), len(keys), np.uint64)
            for i in used:
                key = mixed(key * np.uint64(65_537) + chunks[:, chunk, i])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, words)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             minhash_signature(found).tobytes()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(
                ("n_shingles", "digest", "signature"), zip(*rows, strict=True), strict=True))})

    return docs.mapInPandas(run, "doc_id long, n_shingles long, digest binary, signature binary")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                sets = [shingle_set(text, words) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "shingles": [s.view(np.int64) for s in sets],
                                    "sketch": [bit_sketch(s) for s in sets]})

    return docs.mapInPandas(run, "doc_id long, shingles array<long>, sketch array<long>")


@F.pandas_udf(ArrayType(LongType()))
def _keys(signature: pd.Series) -> pd.Series:
    rows = np.frombuffer(b"".join(signature), np.uint16).reshape(len(signature), -1)
    return pd.Series(list(index_keys(rows)))


def _similar_sizes(a: str, b: str, percent: int):
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (doc_id, hub) whose full sets are similar enough."""
    own = sets.select("doc_id", F.col("shingles").alias("own"))
    other = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    return (pairs.join(own, "doc_id").join(other, "hub")
            .select(*pairs.columns, common.alias("common"),
                    (F.size("own") + F.size("other")).alias("both"))
            .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))))


def _compare_blocks(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(x).view(np.uint64) for x in block["shingles"]]
        sizes, is_member = np.array([len(x) for x in sets]), block["member"].to_numpy()
        labels, found = block["label"].to_numpy(), []
        for target, rows in block.groupby("target").indices.items():
            members = rows[is_member[rows]]
            if not len(members):
                continue
            theirs = sizes[members]
            values = np.concatenate([sets[i] for i in members])
            starts = np.concatenate(([0], np.cumsum(theirs)[:-1]))
            for i in rows[~is_member[rows]]:
                own = sets[i]
                at = np.minimum(np.searchsorted(own, values), len(own) - 1)
                common = np.add.reduceat((own[at] == values).astype(np.int64), starts)
                if (100 * common >= percent * (theirs + len(own) - common)).any():
                    found.append((labels[i], target))
        return pd.DataFrame(found, columns=["a", "b"]).drop_duplicates()

    return run


def _links_between_components(shared: DataFrame, labels: DataFrame, sets: DataFrame,
                              percent: int) -> DataFrame:
    """Links between components that still meet in the index, at most one per document and block.

    Of two components the one with fewer documents is compared, document by
    document, with all members of the other. Two single documents meet only
    in the first index entry they share, so that no pair is listed repeatedly,
    and only if their sketches don't rule a link out.
    """
    groups = labels.groupBy("label").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("total"),
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
        F.first("keys").alias("keys"), F.first("sketch").alias("sketch"))
    alone = {c: F.when(F.col("docs") == 1, F.col(c)) for c in ("keys", "sketch")}
    groups = stored(groups.withColumns(alone))
    met = (shared.select("key", "doc_id").join(labels.select("doc_id", "label"), "doc_id")
           .select("key", "label").distinct())
    met = (met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
           .join(met, "key").join(groups, "label"))
    met = stored(met.withColumn("size", F.struct("docs", "label")))
    other = met.select("key", *[F.col(c).alias(f"t_{c}") for c in met.columns if c != "key"])
    first = F.coalesce(F.array_intersect("keys", "t_keys")[0] == F.col("key"), F.lit(True))
    differing = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("t_sketch", F.lit(i))))
                    for i in range(SKETCH_WORDS))
    close = F.coalesce(differing <= most_differing_bits(percent), F.lit(True))
    apart = stored(met.join(other, "key")
                   .where((F.col("size") < F.col("t_size")) & close & first
                          & (100 * F.col("most") >= percent * F.col("t_least"))
                          & (100 * F.col("t_most") >= percent * F.col("least")))
                   .groupBy("label", F.col("t_label").alias("target"))
                   .agg(F.first("total").alias("own"), F.first("t_total").alias("total")))
    share = lambda c: F.ceil(F.col(c) / BLOCK_SHINGLES).cast("int")
    load = stored(apart.groupBy("target")
                  .agg(F.first("total").alias("total"), F.sum("own").alias("outside"))
                  .select("target", share("total").alias("blocks"), share("outside").alias("slices"),
                          (F.col("total") + F.col("outside")).alias("load")))
    small = F.col("blocks") * F.col("slices") == 1
    bins = 1 + (load.where(small).agg(F.sum("load")).first()[0] or 0) // BLOCK_SHINGLES
    load = load.select("target", "blocks", "slices", F.when(
        small, F.pmod(F.xxhash64("target"), F.lit(bins))).otherwise(-F.col("target") - 1)
        .alias("bin"))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    members = (load.join(labels.select("doc_id", F.col("label").alias("target")), "target")
               .select("bin", "target", part("blocks").alias("block"), upto("slices").alias("slice"),
                       "doc_id", F.col("target").alias("label"), F.lit(True).alias("member")))
    outside = (apart.select("label", "target").join(load, "target")
               .join(labels.select("doc_id", "label"), "label")
               .select("bin", "target", upto("blocks").alias("block"), part("slices").alias("slice"),
                       "doc_id", "label", F.lit(False).alias("member")))
    return (members.unionByName(outside).join(sets.drop("sketch"), "doc_id").groupBy("bin", "block", "slice")
            .applyInPandas(_compare_blocks(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Two
    documents are linked when the shingles they share are at least ``percent``
    of all shingles of either (``words`` words each, whole text). Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable over
    links) and ``kept`` (true for that document).

    A null text or one without words has no shingles and is linked to nothing.
    Rows that repeat a doc_id count as one document. A row without a doc_id
    takes no part: it is kept, and its component is null. An empty table gives
    an empty result.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(_sketches(texts, words))
    classes = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
                     .groupBy("digest", "n_shingles")
                     .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                     .select("digest", "n_shingles", "first.*"))
    entries = classes.select("doc_id", "n_shingles", F.explode(_keys("signature")).alias("key"))
    crowds = entries.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = stored(entries.join(crowds, "key"))
    members = stored(shared.groupBy("doc_id", "n_shingles")
                     .agg(F.sum("crowd").alias("weight"),
                          F.sort_array(F.collect_list("key")).alias("keys")))
    sets = stored(_shingle_sets(texts.join(members.select("doc_id"), "doc_id", "left_semi"),
                                words).dropDuplicates(["doc_id"]))
    hub = F.max(F.struct("weight", "doc_id", "n_shingles"))
    placed = shared.join(members.select("doc_id", "weight"), "doc_id")
    pairs = (placed.join(placed.groupBy("key").agg(hub.alias("hub")), "key")
             .where(F.col("doc_id") != F.col("hub.doc_id"))
             .where(_similar_sizes("n_shingles", "hub.n_shingles", percent))
             .select("doc_id", F.col("hub.doc_id").alias("hub")).distinct())
    roots = connected_components(_confirmed(pairs, sets, percent)
                                 .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    labels = stored(members.join(roots, F.col("doc_id") == F.col("node"), "left")
                    .join(sets.select("doc_id", "sketch"), "doc_id")
                    .select("doc_id", "n_shingles", "keys", "sketch",
                            F.coalesce("root", "doc_id").alias("label")))
    late = connected_components(_links_between_components(shared, labels, sets, percent))
    labels = (labels.join(late, F.col("label") == F.col("node"), "left")
              .select("doc_id", F.coalesce("root", "label").alias("label")))

    of_class = (classes.join(labels, "doc_id", "left")
                .select("digest", F.coalesce("label", "doc_id").alias("component_id")))
    alone = F.col("component_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketches.drop("signature").join(of_class, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                           F.lit(True))))
