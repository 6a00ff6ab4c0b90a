"""Prepares a text corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
the columns it got; the last one returns token ids.  ``run`` applies all stages
to the table ``documents`` under ``root`` and writes each result as Parquet to
the shared work folder, from where the next stage reads it.

Rows without doc_id can't be compared with others and are kept by every stage
but the first; rows that share a doc_id count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import bpe, decontamination, language_id, simhash, substring_dedup
from vitrina.llm.common import read, stored, tokenizer_file


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts in no known language: those without letters (NULL and empty ones too) or with a score of 0."""
    classify = language_id.predictor(language_id.fit(docs))
    return docs.where(classify(F.col("text"))["score"] > 0)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicate_groups(docs).where("doc_id <> component_id"))


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes passages of 50 words or more that an earlier document has; a document goes if nothing is left of it."""
    kept = substring_dedup.without_repeats(docs, n_words="_n_words", n_removed="_n_removed")
    left = kept.where("_n_removed = 0 or _n_removed < _n_words")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("_n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that contain an item of the table ``benchmark``."""
    return _without(docs, decontamination.contaminated(docs, read(spark, root, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, ids) of the documents that are left."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", new_passages),
    ("benchmark decontamination", no_benchmark_items),
    ("byte-level BPE encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus-pipeline")
    return docs
