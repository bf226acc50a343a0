"""Hand labels of page blocks: agreement, extraction scoring, a learned classifier.

Annotators label block texts as content or boilerplate. Labels are resolved
by majority, used to score the rule-based extraction page by page, and used
to train a gradient-boosted classifier (Spark ML) on features computed from
the pages alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.arrays import explode_elements
from newsloom.operators.extract import (
    CLAUSE, COMMENTS_HEADING, _classified, extract_main_text, page_structure)
from newsloom.operators.pages import only_fetches
from newsloom.session import checkpoint_dir

FEATURES = ("words", "link_words", "link_density", "prev_words", "prev_density",
            "next_words", "next_density", "position", "clause", "rule_content",
            "after_comments", "punct", "n_blocks")


def block_label_agreement(labels: DataFrame) -> DataFrame:
    """Majority label per (fetch_id, block_text), with vote counts and disputes."""
    return (labels.groupBy("fetch_id", "block_text")
            .agg(F.sum((F.col("label") == "content").cast("long")).alias("content_votes"),
                 F.sum((F.col("label") == "boilerplate").cast("long")).alias("boilerplate_votes"))
            .withColumn("label", F.when(F.col("content_votes") > F.col("boilerplate_votes"),
                                        "content")
                        .when(F.col("content_votes") < F.col("boilerplate_votes"), "boilerplate"))
            .withColumn("disputed", (F.col("content_votes") > 0)
                        & (F.col("boilerplate_votes") > 0)))


def _word_counts(df: DataFrame, words_col) -> DataFrame:
    return (explode_elements(df, words_col, ("fetch_id",), "w")
            .where(F.col("w") != "").groupBy("fetch_id", "w").agg(F.count("*").alias("n")))


def extraction_quality(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Per labelled page: word-multiset precision and recall of the extraction.

    Truth is the words of the distinct blocks resolved as content; the
    overlap is the multiset intersection, computed as a per-word minimum
    over a join on (fetch_id, word). Only labelled pages are extracted, once.
    """
    checkpoint_dir(pages.sparkSession)
    agreed = block_label_agreement(labels)
    labelled = labels.select("fetch_id").distinct()
    texts = extract_main_text(only_fetches(pages, labelled)).checkpoint()
    truth = _word_counts(agreed.where(F.col("label") == "content"),
                         F.split("block_text", " ")).withColumnRenamed("n", "t")
    got = _word_counts(texts, F.split("text", "[ \n]")).withColumnRenamed("n", "e")
    both = (truth.join(got, ["fetch_id", "w"], "full")
            .groupBy("fetch_id")
            .agg(F.sum(F.coalesce("t", F.lit(0))).alias("truth_words"),
                 F.sum(F.coalesce("e", F.lit(0))).alias("extracted_words"),
                 F.sum(F.least(F.coalesce("t", F.lit(0)), F.coalesce("e", F.lit(0))))
                 .alias("overlap")))
    return (texts.select("fetch_id").join(both, "fetch_id", "left")
            .select("fetch_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("truth_words", "extracted_words", "overlap")])
            .withColumn("precision", F.when(F.col("extracted_words") > 0,
                                            F.col("overlap") / F.col("extracted_words")))
            .withColumn("recall", F.when(F.col("truth_words") > 0,
                                         F.col("overlap") / F.col("truth_words"))))


def block_feature_table(pages: DataFrame) -> DataFrame:
    """One row per page block with numeric features taken from the page only."""
    s = page_structure(pages)
    s = s.select("fetch_id", "title", _classified(F.col("blocks")).alias("c"))
    cut = F.array_position(F.transform("c", lambda b: b["text"].rlike(COMMENTS_HEADING)), True)
    s = s.select("fetch_id", "c", F.size("c").alias("n_blocks"), cut.alias("cut"))

    def density(b):
        return F.coalesce(b["link_words"] / b["words"], F.lit(0.0))

    def row(b, i):
        prev = F.when(i > 0, F.try_element_at(F.col("c"), i))
        nxt = F.try_element_at(F.col("c"), i + 2)
        return F.struct(
            b["block_no"].alias("block_no"), b["text"].alias("text"),
            b["words"].cast("double").alias("words"),
            b["link_words"].cast("double").alias("link_words"),
            density(b).alias("link_density"),
            F.coalesce(prev["words"], F.lit(0)).cast("double").alias("prev_words"),
            F.coalesce(density(prev), F.lit(0.0)).alias("prev_density"),
            F.coalesce(nxt["words"], F.lit(0)).cast("double").alias("next_words"),
            F.coalesce(density(nxt), F.lit(0.0)).alias("next_density"),
            ((i + 1) / F.size(F.col("c"))).alias("position"),
            b["text"].rlike(CLAUSE).cast("double").alias("clause"),
            b["is_content"].cast("double").alias("rule_content"),
            ((F.col("cut") > 0) & (i + 1 >= F.col("cut"))).cast("double").alias("after_comments"),
            F.regexp_count(b["text"], F.lit(r"[.,;:!?]")).cast("double").alias("punct"))
    return (explode_elements(s, F.transform("c", row), ("fetch_id", "n_blocks"), "b")
            .select("fetch_id", "b.*", F.col("n_blocks").cast("double").alias("n_blocks")))


def labelled_blocks(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Page blocks whose exact text carries a resolved label (label as boolean)."""
    agreed = (block_label_agreement(labels).where(F.col("label").isNotNull())
              .select("fetch_id", F.col("block_text").alias("text"),
                      (F.col("label") == "content").alias("label")))
    return block_feature_table(only_fetches(pages, agreed)).join(agreed, ["fetch_id", "text"])


def is_held_out(fetch_id) -> F.Column:
    return F.pmod(fetch_id, F.lit(5)) == 0


def fit_block_classifier(training: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees over the block features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(labelCol="y", featuresCol="features", maxIter=40, maxDepth=5, seed=seed),
    ])
    return pipeline.fit(training.withColumn("y", F.col("label").cast("double")))


def train_block_classifier(pages: DataFrame, labels: DataFrame,
                           model_path: str | None = None) -> DataFrame:
    """Train on labelled blocks of fetches with fetch_id % 5 != 0 and report
    held-out predictions. With ``model_path`` the model is saved there. The
    labelled blocks are stored first, since every training step reads them."""
    checkpoint_dir(pages.sparkSession)
    data = labelled_blocks(pages, labels).checkpoint()
    model = fit_block_classifier(data.where(~is_held_out(F.col("fetch_id"))))
    if model_path is not None:
        model.write().overwrite().save(model_path)
    held = model.transform(data.where(is_held_out(F.col("fetch_id"))))
    return held.select("fetch_id", "block_no", "label",
                       (F.col("prediction") == 1.0).alias("predicted"))


def predict_content_blocks(pages: DataFrame, model: PipelineModel) -> DataFrame:
    """Score every block of every downloaded page with a trained classifier."""
    scored = model.transform(block_feature_table(pages))
    score = F.get(F.col("_p"), 1)
    return (scored.withColumn("_p", vector_to_array("probability"))
            .select("fetch_id", "block_no", score.alias("score"),
                    (score >= 0.5).alias("is_content")))


def load_block_classifier(path: str) -> PipelineModel:
    return PipelineModel.load(path)
