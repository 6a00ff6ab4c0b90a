"""Removal of passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import RollingHash, small_batches, stored, word_hashes


def anchors(words: list[bytes], rolling: RollingHash, window: int, seed: int) -> np.ndarray:
    """For each run of ``window`` words: the smallest hash of its runs of ``seed`` words (winnowing)."""
    grams = rolling.runs(rolling.prefix(word_hashes(words)), seed)
    return np.lib.stride_tricks.sliding_window_view(grams, window - seed + 1).min(axis=1).view(np.int64)


def _seeds(window: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for b in batches:
            ids, found = [], []
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"]):
                words = (text.as_py() or "").encode().split()
                if doc is not None and len(words) >= window:
                    found.append(np.unique(anchors(words, rolling, window, seed)))
                    ids.append(np.full(len(found[-1]), doc))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], ["doc_id", "anchor"]
                )

    return run


def _windows(window: int, seed: int):
    """The hash of each run of ``window`` words whose anchor another document has as well."""

    def of_text(words: list[bytes], shared: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.isin(anchors(words, rolling, window, seed), shared))
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        first = np.concatenate([[0], ends[:-1]])[starts]
        last = ends[starts + window - 1] - 1
        hashes = (xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), last.tolist()))
        return starts, np.fromiter(hashes, dtype=np.uint64, count=len(starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for b in batches:
            for doc, version, text, shared in zip(*(b[c] for c in ("doc_id", "version", "text", "shared"))):
                words = (text.as_py() or "").encode().split()
                if len(words) < window:
                    continue
                starts, hashes = of_text(words, shared.values.to_numpy(), rolling)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc, len(starts)), pa.repeat(version, len(starts)), pa.array(hashes.view(np.int64)),
                     pa.array(starts, pa.int32())],
                    ["doc_id", "version", "content", "start"],
                )

    return run


def repeated_windows(docs: DataFrame, window: int = 50, seed: int = 25) -> DataFrame:
    """(doc_id, version, starts array<int>): where documents repeat ``window`` words of a document with a smaller doc_id.

    Seeds are winnowed anchors: the smallest hash among the ``seed``-word runs
    of each window, so two equal windows always have an equal anchor.  Anchors
    found in two documents at least are joined back to their documents, and
    every window with such an anchor is compared by its hash.  The windows of a
    longer repeat overlap and together cover all of it.  A window is compared
    with the first document that has it, never with all of them, so a passage
    in many documents gives one row per document and place.
    ``version`` (a hash of the text) tells rows apart that share a doc_id.
    """
    texts = docs.select("doc_id", F.hash("text").alias("version"), "text").where("doc_id is not null")
    with small_batches(docs.sparkSession):
        seeds = stored(texts.select("doc_id", "text").mapInArrow(_seeds(window, seed), "doc_id long, anchor long"), "anchors")
    shared = seeds.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    of_doc = seeds.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    found = texts.join(of_doc, "doc_id").mapInArrow(_windows(window, seed), "doc_id long, version int, content long, start int")
    with small_batches(docs.sparkSession):
        windows = stored(found, "windows")
    first = windows.groupBy("content").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return (
        windows.join(first.where("first_doc < last_doc"), "content")
        .where("doc_id > first_doc")
        .groupBy("doc_id", "version")
        .agg(F.collect_list("start").alias("starts"))
    )


def _cut(window: int, text_at: int):
    """Rewrites the text column; the last input column (window starts) becomes the two word counts."""

    def keep(text: str | None, starts: np.ndarray | None) -> tuple[str | None, int, int]:
        words = (text or "").encode().split()
        if starts is None or not len(starts):
            return text, len(words), 0
        covered = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + window, -1)
        kept = [w for w, n in zip(words, np.cumsum(covered).tolist()) if not n]
        return b" ".join(kept).decode(), len(words), len(words) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [
                keep(t.as_py(), s.values.to_numpy() if s.is_valid else None)
                for t, s in zip(b.column(text_at), b.column(b.num_columns - 1))
            ]
            columns = b.columns[:-1]
            columns[text_at] = pa.array([x[0] for x in found], pa.string())
            counts = [pa.array([x[i] for x in found], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], [str(i) for i in range(len(columns) + 2)])

    return run


def without_repeats(
    docs: DataFrame, window: int = 50, seed: int = 25, n_words: str = "n_words", n_removed: str = "n_removed"
) -> DataFrame:
    """``docs`` (doc_id, text, ...) with each passage removed that a document with a smaller doc_id has.

    A word goes if a run of ``window`` words around it also stands in a
    document with a smaller doc_id; runs are judged on the texts as given.
    Words are runs of other characters than ASCII white space.  A text that
    loses words is returned as its other words joined by single spaces, any
    other text unchanged.  The columns named by ``n_words`` and ``n_removed``
    are added.  A NULL or short text loses nothing, nor does a row without
    doc_id; rows that share a doc_id are not compared with each other.
    """
    starts = repeated_windows(docs, window, seed).toDF("_repeat_doc", "_repeat_version", "_repeat_starts")
    same = (docs["doc_id"] == F.col("_repeat_doc")) & (F.hash(docs["text"]) == F.col("_repeat_version"))
    joined = docs.join(starts, same, "left").drop("_repeat_doc", "_repeat_version")
    schema = T.StructType([*docs.schema.fields, T.StructField(n_words, T.LongType()), T.StructField(n_removed, T.LongType())])
    return joined.mapInArrow(_cut(window, docs.columns.index("text")), schema)
