"""Duplicate detection in the stored table: exact, near and transitive.

Exact copies are grouped by a content digest. Near copies are found with
MinHash signatures and LSH banding: only URLs that agree on a whole band
become candidate pairs, and their Jaccard similarity is then computed
exactly from the shingle digests. Clusters of URLs that denote one article
are the connected components of the "same canonical URL" and "same text"
relations, found by iterated min-label propagation over group keys, which
never materialises pairs inside a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.minhash import minhash_band_keys
from newsloom.functions.urls import canonical_url
from newsloom.operators.pages import ERROR_CONTENT
from newsloom.operators.store import best_row_per_url
from newsloom.session import staging_path

MIN_CHARS = 200


def _substantial(content) -> F.Column:
    return (content != ERROR_CONTENT) & (F.length(content) >= MIN_CHARS)


def exact_duplicate_content(stored: DataFrame) -> DataFrame:
    """Contents of at least 200 characters held by two or more distinct URLs.

    Rows are reduced to distinct (digest, url) first, so repeated rows and
    long texts stay out of the grouping shuffle.
    """
    rows = (stored.where(F.col("url").isNotNull() & _substantial(F.col("content")))
            .select(F.sha2("content", 256).alias("digest"),
                    F.length("content").alias("content_chars"), "url")
            .distinct())
    return (rows.groupBy("digest", "content_chars")
            .agg(F.count("*").alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls"))
            .where(F.col("n_urls") >= 2)
            .select(F.col("urls")[0].alias("first_url"), F.col("n_urls").cast("int"), "urls",
                    F.col("content_chars").cast("int")))


# Five consecutive space-separated words starting at a word start.
SHINGLE = r"(?:^| )(?=([^ ]+ [^ ]+ [^ ]+ [^ ]+ [^ ]+))"


def shingle_digests(text):
    """Distinct 64-bit digests of the 5-word shingles of a text (native regex)."""
    shingles = F.array_distinct(F.regexp_extract_all(text, F.lit(SHINGLE), 1))
    return F.transform(shingles, lambda s: F.xxhash64(s))


def band_keys(digests, bands: int, rows: int):
    """LSH band keys of a digest set, from its MinHash signature."""
    return minhash_band_keys(digests, F.lit(bands), F.lit(rows))


def near_duplicate_articles(stored: DataFrame, threshold: float = 0.8, bands: int = 12,
                            rows: int = 5) -> DataFrame:
    """Pairs of different URLs whose texts share most of their 5-word shingles.

    Each URL takes the text of its compacted row. Identical texts are
    collapsed to one digest before hashing, so LSH works on distinct texts.
    With 12 bands of 5 rows a pair with Jaccard 0.9 becomes a candidate with
    probability above 0.9999 and one with 0.5 about 0.3; every candidate is
    then scored exactly and kept when its similarity reaches ``threshold``.
    The shingle and signature table is checkpointed once, because both the
    banding and the scoring read it.
    """
    docs = (best_row_per_url(stored).where(_substantial(F.col("content")))
            .select("url", F.sha2("content", 256).alias("digest"), "content"))
    texts = (docs.dropDuplicates(["digest"])
             .select("digest", shingle_digests(F.col("content")).alias("sh"))
             .where(F.size("sh") > 0))
    texts = (texts.select("digest", "sh", band_keys(F.col("sh"), bands, rows).alias("bk"))
             .checkpoint(eager=True))
    keys = texts.select("digest", F.posexplode("bk").alias("band", "key"))
    a, b = keys.alias("a"), keys.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.digest") < F.col("b.digest")))
            .select(F.col("a.digest").alias("d1"), F.col("b.digest").alias("d2")).distinct())
    sh1 = texts.select(F.col("digest").alias("d1"), F.col("sh").alias("s1"))
    sh2 = texts.select(F.col("digest").alias("d2"), F.col("sh").alias("s2"))
    inter = F.size(F.array_intersect("s1", "s2"))
    sim = inter / (F.size("s1") + F.size("s2") - inter)
    text_pairs = (cand.join(sh1, "d1").join(sh2, "d2")
                  .select("d1", "d2", sim.alias("similarity"))
                  .where(F.col("similarity") >= threshold))
    same_text = docs.select("digest", "url")
    across = (text_pairs.join(same_text.withColumnRenamed("digest", "d1")
                              .withColumnRenamed("url", "u1"), "d1")
              .join(same_text.withColumnRenamed("digest", "d2")
                    .withColumnRenamed("url", "u2"), "d2")
              .select("u1", "u2", "similarity"))
    within = (same_text.alias("x").join(same_text.alias("y"), "digest")
              .where(F.col("x.url") < F.col("y.url"))
              .select(F.col("x.url").alias("u1"), F.col("y.url").alias("u2"),
                      F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("u1", "u2").alias("url_a"), F.greatest("u1", "u2").alias("url_b"),
                        "similarity")


def _written(df: DataFrame) -> DataFrame:
    """The same rows from a table of known size; a checkpoint would keep the size that
    Spark estimated for the joins behind it, which grows without bound over the rounds."""
    path = staging_path(df.sparkSession, "labels")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def duplicate_clusters(stored: DataFrame) -> DataFrame:
    """Connected components of URLs linked by canonical spelling or same text.

    Every URL joins one group per canonical form and one per substantial
    text digest. Labels start as the URL itself; each round a group takes
    the least label of its members and each URL the least label of its
    groups, then that URL's own label, so rounds grow with the logarithm of the
    longest chain. Each round's labels are written to the shared checkpoint
    folder; the loop ends when no label changes. The cluster id is the
    least URL of the component.
    """
    rows = stored.where(F.col("url").isNotNull())
    by_form = rows.select("url", F.concat(F.lit("u:"), canonical_url("url")).alias("g"))
    by_text = (rows.where(_substantial(F.col("content")))
               .select("url", F.concat(F.lit("t:"), F.sha2("content", 256)).alias("g")))
    member = by_form.unionByName(by_text).distinct().checkpoint(eager=True)
    labels = member.select("url").distinct().withColumn("label", F.col("url"))
    labels = labels.checkpoint(eager=True)
    while True:
        group_min = (member.join(labels, "url").groupBy("g")
                     .agg(F.min("label").alias("gl")))
        beyond = labels.select(F.col("url").alias("near"), F.col("label").alias("beyond"))
        new = (member.join(group_min, "g").groupBy("url").agg(F.min("gl").alias("near"))
               .join(beyond, "near")
               .select("url", F.least("near", "beyond").alias("label")))
        new = _written(new)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "url")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("url", F.col("label").alias("cluster_id"), "cluster_size"))
