"""Named jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.exact_copies import mark_exact_copies, plain_text
from newsloom.llm.language import learn_languages, predict_language
from newsloom.llm.line_frequency import document_rules
from newsloom.llm.line_templates import drop_recurring_lines
from newsloom.llm.mixing import mix_sources
from newsloom.llm.near_duplicates import near_duplicates
from newsloom.llm.nearest import nearest_neighbours
from newsloom.llm.packing import pack_documents
from newsloom.llm.quality import learn_quality, score_quality
from newsloom.llm.subword_model import score_texts
from newsloom.llm.warc import page_records, read_warc, write_warc
from newsloom.session import staging_path
from newsloom.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=2, percent=80)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of equal text that stays, and a digest of its text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(plain_text("text"), 256))
    marked = mark_exact_copies(docs, keep=("doc_id", "text_sha256"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _fold(folds: int):
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the declared languages of four folds in five."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(_fold(5) != 0))
    return predict_language(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), "text"),
                            model).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels of three folds in four."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_quality(docs, _table(spark, tables_dir, "labels").where(_fold(4) != 2))
    scored = score_quality(docs.select("doc_id", (_fold(4) == 2).alias("held_out"), "text"), model)
    return scored.drop("text").withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens, with a checksum each."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"),
                            tokenizer_file("byte_bpe_50k.json"), 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from four folds in five."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold(5) == 1)
    return score_texts(docs, tokenizer_file("piece_bpe_32k.model"))


def document_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    return document_rules(_table(spark, tables_dir, "documents"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture of sources at smoothed weights."""
    return mix_sources(_table(spark, tables_dir, "documents")).drop("text", "lang", "n_chars")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: sizes, digests and record types."""
    path = staging_path(spark, "warc")
    write_warc(page_records(_table(spark, tables_dir, "pages")), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    kept = F.col("payload").isNotNull()
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"),
        F.when(kept, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long")
        .alias("payload_bytes"),
        F.when(kept, F.sha2("payload", 256))
        .otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
