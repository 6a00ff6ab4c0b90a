"""Fingerprints of documents from their statistically improbable byte windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a feature; bits of a filter; features in a filter; bits set for a feature.
WINDOW, BITS, CAPACITY, HASHES = 64, 2048, 128, 5
LEVELS = 256
#: Times a feature must be the rarest of WINDOW neighbouring ones.
POPULAR = 16


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """For each run of WINDOW bytes, its entropy in LEVELS steps.

    When the window moves on by a byte, only the counts of the byte that leaves
    and of the one that enters change; both follow from how many equal bytes
    stand within WINDOW behind and before each place.
    """
    n = len(data)
    behind, before = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for lag in range(WINDOW):
        same = (data[lag:] == data[: n - lag]).view(np.uint8)
        behind[: n - lag] += same
        before[lag:] += same
    counts = np.arange(WINDOW + 1)
    weight = counts * np.log2(np.maximum(counts, 1))
    change = np.concatenate([[0.0], np.diff(weight)])
    enter, leave = np.cumsum(change[before]), np.concatenate([[0.0], np.cumsum(change[behind])])
    spread = enter[WINDOW - 1 :] - leave[: n - WINDOW + 1]
    level = (1 - spread / (WINDOW * np.log2(WINDOW))) * (LEVELS - 1)
    return np.clip(np.rint(level), 0, LEVELS - 1).astype(np.int64)


def selected(data: bytes, rarity: np.ndarray) -> list[bytes]:
    """The windows of ``data`` that are the rarest of WINDOW neighbours at least POPULAR times, in their order."""
    if len(data) <= WINDOW:
        return [data] if data else []
    rank = rarity[entropy_levels(np.frombuffer(data, np.uint8))]
    n = len(rank)
    padded = np.full(n + 2 * WINDOW, np.iinfo(np.int64).max)
    padded[WINDOW - 1 : WINDOW - 1 + n] = (rank << 40) | np.arange(n)
    step = 1
    while step < WINDOW:  # minima over 2, 4, ... neighbours
        padded = np.minimum(padded[:-step], padded[step:])
        step *= 2
    wins = np.bincount(padded[: n + WINDOW - 1] & ((1 << 40) - 1), minlength=n)
    return [data[i : i + WINDOW] for i in np.flatnonzero(wins >= POPULAR).tolist()]


def digest(data: bytes, rarity: np.ndarray) -> np.ndarray:
    """Chained Bloom filters (filters x bits) of the selected features; an empty text has one empty filter."""
    features = list(dict.fromkeys(selected(data, rarity)))
    filters = np.zeros((max(1, -(-len(features) // CAPACITY)), BITS), dtype=bool)
    if features:
        hashes = np.array([xxhash.xxh64_intdigest(f) for f in features], dtype=np.uint64)
        for k in range(HASHES):
            filters[np.arange(len(features)) // CAPACITY, (hashes >> np.uint64(11 * k)) & np.uint64(BITS - 1)] = True
    return filters


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how far the bits that two digests share exceed what chance gives.

    Each filter of the digest with fewer filters is held against its best match
    in the other one; the results are averaged.  Two empty digests are alike,
    an empty and another one are not.
    """
    if len(a) > len(b) or (len(a) == len(b) and a.sum() > b.sum()):
        a, b = b, a
    ones, others = a.sum(axis=1).astype(float)[:, None], b.sum(axis=1).astype(float)[None, :]
    if not ones.all() or not others.all():
        return float(not ones.any() and not others.any())
    shared = a.astype(np.float32) @ b.T.astype(np.float32)
    chance, most = ones * others / BITS, np.minimum(ones, others)
    return float(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1).mean())


def as_text(filters: np.ndarray) -> str:
    return np.packbits(filters).tobytes().hex()


def feature_rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level by how seldom it is over all windows of ``docs``; level 0 comes last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for b in batches:
            for text in b["text"]:
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if len(data) > WINDOW:
                    counts += np.bincount(entropy_levels(data), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(counts)], ["level", "n"])

    found = docs.select("text").mapInArrow(run, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for r in found:
        counts[r["level"]] = r["n"]
    counts[0] = np.iinfo(np.int64).max  # one byte repeated says nothing
    rank = np.zeros(LEVELS, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return rank
