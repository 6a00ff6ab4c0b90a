"""What the text operators share: table access, intermediate tables and word arrays."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from vitrina.session import run_folder
from vitrina.sources.snapshots import write_and_read
from vitrina.sources.tables import table_path

#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 2**64)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, so that later steps never recompute it."""
    return write_and_read(df, run_folder(df.sparkSession, job))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder`` (default: ``$TOKENIZER_DIR``); a few MB, shipped to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def text_slices(batches: Iterator[pa.RecordBatch], chars: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``chars`` bytes of the column ``text`` (one row at least)."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"].fill_null("")).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + chars)))
            yield batch.slice(at, end - at)
            at = end


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run within it hand ``rows`` rows at a time to Python, so that long texts need smaller buffers on both sides."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of every run of ``k`` consecutive words, by one prefix sum per document (Karp-Rabin)."""

    def __init__(self) -> None:
        self.up, self.down = powers(BASE, 1024), powers(INVERSE, 1024)

    def prefix(self, words: np.ndarray) -> np.ndarray:
        if len(words) >= len(self.up):
            self.up, self.down = powers(BASE, 2 * len(words)), powers(INVERSE, 2 * len(words))
        out = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.up[: len(words)], out=out[1:])
        return out

    def runs(self, prefix: np.ndarray, k: int) -> np.ndarray:
        n = len(prefix) - k
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        h = (prefix[k:] - prefix[:n]) * self.down[:n]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
