"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what it keeps. ``run`` writes every stage's
result to the session's checkpoint folder and reads it back for the next one, so a lost executor
costs no finished stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.columns import carried
from newsloom.llm.jobs import tokenizer_file
from newsloom.llm.line_templates import drop_recurring_lines
from newsloom.llm.mixing import mix_sources
from newsloom.llm.near_duplicates import near_duplicates
from newsloom.llm.packing import pack_documents
from newsloom.llm.quality import learn_quality, score_quality
from newsloom.llm.storage import stored_table
from newsloom.session import staging_path
from newsloom.sources.tables import table_path

WINDOW_TOKENS = 64 * 2048


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents more likely of good quality than not, judged by the labelled ones.

    Null and empty texts are judged as texts without a word.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    there, back = carried(docs.columns)
    scored = score_quality(docs.select("text", *there), learn_quality(docs, labels))
    return scored.where("score >= 0.5").select(*back.values())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them; their length follows."""
    there, back = carried([c for c in docs.columns if c != "text"])
    cleaned = drop_recurring_lines(docs.select("doc_id", "text", *there))
    back["text"] = F.col("text")
    back["n_chars"] = (F.when(F.col("dropped_lines") > 0, F.length("text"))
                       .otherwise(back["n_chars"]).cast("long").alias("n_chars"))
    return cleaned.select(*[back[c] for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Rows that repeat a ``doc_id`` are one document, of which one row stays. Rows
    without a ``doc_id`` and texts without words belong to no group and stay.
    """
    found = stored_table(near_duplicates(docs, words=5, percent=80).where("doc_id IS NOT NULL")
                         .groupBy("doc_id").agg(F.bool_and("kept").alias("kept"),
                                                F.count("*").alias("rows"))
                         .where("NOT kept OR rows > 1"), "copies")
    repeated = docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi")
    return (docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
            .unionByName(repeated.dropDuplicates(["doc_id"])))


def order_by_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order in which the mixture of sources takes them."""
    there, back = carried(docs.columns)
    mixed = mix_sources(docs.select("doc_id", "text", "source", *there)).drop("text", "source")
    place = F.xxhash64("doc_id")
    return (mixed.repartitionByRange("slot", place).sortWithinPartitions("slot", place)
            .select(*back.values()))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as token pieces of sequences of 2,048 tokens, numbered in the order of ``docs``.

    ``docs`` is read from files, in any order; their names and the places of the
    rows in them restore the one in which they were written. It holds between
    windows of about 64 sequences; inside a window, documents are mixed.
    """
    file = F.col("_metadata.file_name")
    order = ["digits", "file", "row"]
    placed = docs.select("doc_id", "text", F.length(file).alias("digits"), file.alias("file"),
                         F.col("_metadata.row_index").alias("row"))
    return pack_documents(placed.repartitionByRange(*order).sortWithinPartitions(*order),
                          tokenizer_file("byte_bpe_50k.json"), 2048, WINDOW_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixture", order_by_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = staging_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
