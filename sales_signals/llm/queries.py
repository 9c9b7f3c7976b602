"""The corpus operators applied to the tables of a folder.

Each function takes (spark, tables_dir) and applies one operator with its
production parameters to every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_signals.llm import (
    byte_bpe,
    contamination,
    embedding_links,
    licences,
    line_dedup,
    line_quality,
    main_text,
    mixing,
    simhash,
    toxicity,
)
from sales_signals.llm.common import table
from sales_signals.llm.licence_texts import DIGESTS, KNOWN


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted, evidence).

    Labels are learned from documents outside fold 0 of 5 only; those in it
    are marked ``held_out``. A null doc_id is in no fold and not held out.
    """
    docs = table(spark, tables_dir, "documents")
    index = toxicity.learn(docs, table(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", toxicity.score(F.col("text"), index).alias("found"))
    return scored.select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.evidence",
    )


def bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to BPE ids and decoded again, as digests:
    (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.token_digests(table(spark, tables_dir, "documents"), ranks)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of all documents: (doc_id, fingerprint, component_id),
    the fingerprint as 16 hex digits."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document:
    (doc_id, size, source_size, target, taken)."""
    return mixing.taken_words(table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus:
    (doc_id, n_lines, n_removed, removed_lines, first_ids)."""
    return line_dedup.line_report(table(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are or state: (doc_id, whole_text, notices)."""
    known = spark.createDataFrame(KNOWN, "licence string, text string")
    more = spark.createDataFrame(DIGESTS, "licence string, digest string")
    return licences.scan(table(spark, tables_dir, "documents"), known, more)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label: (vec_id, n_links, component_id, kept)."""
    return embedding_links.linked_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars)."""
    return main_text.page_texts(table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document and whether to keep it."""
    return line_quality.judge(table(spark, tables_dir, "documents"), host="source")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in every document: (doc_id,
    n_words, n_hit, n_items, items_sha256, contaminated)."""
    found = contamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
