"""The text operators over whole tables: (spark, root) -> DataFrame.

Each function reads ``documents``, ``pages``, ``labels`` or ``benchmark`` under
``root`` and returns one row per document or page, or per finding.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (
    bpe, collocations, decontamination, language_id, licenses, ordered, quality_rules, rare_features, simhash, substring_dedup,
    token_files, toxicity, url_reputation,
)
from vitrina.llm.common import read, tokenizer_file
from vitrina.llm.url_reputation import ALLOW, BLOCK, Rule

#: The id written behind each document in token files.
END_ID = 2
URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, in whole or reordered, with its coverage."""
    return decontamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as Arrow token files and reads back each one's place, size and checksum."""
    docs = read(spark, root, "documents")
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizers)
    index = token_files.write_token_files(docs, vocabulary, token_files.new_folder(docs), END_ID)
    checked = token_files.map_documents(index, "ids_crc32", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return token_files.with_starts(checked).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "position")


def bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes all documents; returns the number of ids and digests of the ids and the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    decoded = bpe.decode(bpe.encode(read(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out third."""
    docs, held_out = read(spark, root, "documents"), _fold(3) == 1
    model = toxicity.fit(docs, read(spark, root, "labels").where(~held_out))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "n_words", "passage_start",
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Words, license phrases and license labels of all documents."""
    found = licenses.license_notices(read(spark, root, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    fixed = F.transform("phrases", lambda p: p["label"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(fixed).alias("base_labels"), joined(F.concat(fixed, F.transform("notices", lambda n: n["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["certainty"])), F.lit(0.0)).alias("score"), "notices",
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    groups = simhash.near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed, by rules and host reputation."""
    return url_reputation.judged(read(spark, root, "pages"), URL_RULES)


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words kept."""
    kept = substring_dedup.without_repeats(read(spark, root, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learned from those outside the held-out quarter."""
    docs, held_out = read(spark, root, "documents"), _fold(4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.predicted(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _edit_comparison(rarity: np.ndarray):
    """Per partition: digests of a text and its edited form, the digest of the next text being kept for its own turn."""
    held: dict[str, np.ndarray] = {}

    def compare(text: str, following: str) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own = held.pop(text, None)
        own = rare_features.digest(text.encode(), rarity) if own is None else own
        changed = rare_features.digest(edited.encode(), rarity)
        after = own if following == text else rare_features.digest(following.encode(), rarity)
        held.clear()
        held[following] = after
        return (len(text), hashlib.sha256(edited.encode()).hexdigest(), rare_features.as_text(own),
                rare_features.as_text(changed), rare_features.likeness(own, changed), rare_features.likeness(own, after))

    return compare


def feature_digests(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they are to half-replaced texts and to the next document."""
    docs = read(spark, root, "documents")
    rarity = rare_features.feature_rarity(docs)
    return ordered.map_with_next(
        docs, lambda: _edit_comparison(rarity),
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep, by the quality of their texts and of their sources."""
    found = quality_rules.judged(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failing")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read(spark, root, "documents"))
