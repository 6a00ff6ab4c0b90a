"""Fixed windows anchored at a key's first hit, replayed exactly at any key size.

A policy (window ``W``, limit ``M``) opens a key's window at its first hit and
reopens it at the first hit at or after the window's end; the hit number
within the window decides.  Each window start depends on the previous one, but
after a quiet gap of at least ``W`` a window always starts fresh.  Every key is
therefore cut into runs at such gaps, and runs of at most ``M`` hits are
dropped because none of them can be refused.

A client that never pauses is one run of any length, so runs are cut again
into blocks of a fixed number of windows, and three passes spread them:

1. every block but a run's last follows all window chains that may enter it and
   tells where each of them leaves it (chains that meet go on as one);
2. each run walks over its blocks, one short row per block, and learns which
   chain is the real one;
3. every block numbers its hits, starting from the window that was open.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_US = 1_000_000

VERDICT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("hit_number", T.LongType()),
    T.StructField("retry_after_s", T.LongType()),
])
_LONGS = T.ArrayType(T.LongType())
_EXITS_SCHEMA = T.StructType([
    T.StructField("_key", T.StringType()), T.StructField("_block", T.LongType()), T.StructField("_w", T.LongType()),
    T.StructField("_m", T.LongType()), T.StructField("entry", _LONGS), T.StructField("start", _LONGS),
    T.StructField("hits", _LONGS),
])
_OPEN_SCHEMA = T.StructType([
    T.StructField("_key", T.StringType()), T.StructField("_block", T.LongType()), T.StructField("request_id", T.LongType()),
    T.StructField("ts_us", T.LongType()), T.StructField("_w", T.LongType()), T.StructField("_m", T.LongType()),
    T.StructField("_open", T.LongType()),
])


class _Chains:
    """All window chains that can enter one block, followed hit by hit.

    A window opened before the block ends less than ``w`` after the block's
    start, so only the hits up to there, and the one after them, can be the
    first to open a window in it.  Each such hit starts a chain; chains that
    reach the same window are merged.
    """

    def __init__(self, begin: int, w: int):
        self.begin, self.w, self.n = begin, w, 0
        self.entries: list[int] = []  # time of each hit that may open the first window
        self.parent: list[int] = []  # chain each chain was merged into; itself while it lives
        self.start: list[int] = []  # time its last window opened
        self.before: list[int] = []  # hits of the block before that window
        self.live: deque[int] = deque()

    def hit(self, t: int) -> None:
        ended = []
        while self.live and self.start[self.live[0]] + self.w <= t:
            ended.append(self.live.popleft())
        enters = not self.entries or (self.entries[-1] < self.begin + self.w and self.entries[-1] < t)
        if enters:
            self.entries.append(t)
            ended.append(len(self.parent))
            self.parent.append(len(self.parent))
            self.start.append(t)
            self.before.append(self.n)
        if ended:
            kept = ended[0]
            for other in ended[1:]:
                self.parent[other] = kept
            self.start[kept], self.before[kept] = t, self.n
            self.live.append(kept)
        self.n += 1

    def exits(self) -> tuple[list[int], list[int], list[int]]:
        """Latest entry time, start of the last window and hits in it, one item per stretch of equal outcomes."""
        entry, start, hits = [], [], []
        for i, t in enumerate(self.entries):
            at = i
            while self.parent[at] != at:
                self.parent[at] = self.parent[self.parent[at]]
                at = self.parent[at]
            if start and start[-1] == self.start[at]:
                entry[-1] = t
            else:
                entry.append(t)
                start.append(self.start[at])
                hits.append(self.n - self.before[at])
        return entry, start, hits


def _follow_chains(batches):
    """``mapInPandas`` body: rows sorted by key, block and time; one row per block with its chains' exits."""
    current, chains, facts = None, None, None
    for pdf in batches:
        done = []
        for key, block, t, w, m, begin in zip(pdf["_key"], pdf["_block"], pdf["ts_us"], pdf["_w"], pdf["_m"], pdf["_begin"]):
            if (key, block) != current:
                if chains:
                    done.append((*current, *facts, *chains.exits()))
                current, chains, facts = (key, block), _Chains(int(begin), int(w)), (w, m)
            chains.hit(int(t))
        yield pd.DataFrame(done, columns=_EXITS_SCHEMA.names)
    if chains:
        yield pd.DataFrame([(*current, *facts, *chains.exits())], columns=_EXITS_SCHEMA.names)


def _walk_blocks(batches):
    """``mapInPandas`` body: block rows sorted by key and block; the window open at the start of each next block."""
    current, ends = None, None
    for pdf in batches:
        out = []
        for key, block, w, m, entry, start, hits in pdf[_EXITS_SCHEMA.names].itertuples(index=False):
            at = bisect_left(entry, ends) if key == current else 0
            current, ends = key, int(start[at]) + int(w)
            out.append((key, block + 1, 0, int(start[at]), w, m, int(hits[at])))
        yield pd.DataFrame(out, columns=_OPEN_SCHEMA.names)


def _number_hits(batches):
    """``mapInPandas`` body: rows sorted by key, block, ts, request_id; a row with ``_open`` is the window open before."""
    current, start, count = None, None, 0
    for pdf in batches:
        out_id, out_n, out_retry = [], [], []
        columns = (pdf[c] for c in ("_key", "_block", "request_id", "ts_us", "_w", "_m", "_open"))
        for key, block, request, t, w, m, opened in zip(*columns):
            if (key, block) != current:
                current, start, count = (key, block), None, 0
            if opened > 0:
                start, count = t, opened
                continue
            if start is None or t >= start + w:
                start, count = t, 1
            else:
                count += 1
            out_id.append(request)
            out_n.append(count)
            out_retry.append(-(-(start + w - t) // _US) if count > m else None)
        yield pd.DataFrame({"request_id": out_id, "hit_number": out_n, "retry_after_s": pd.array(out_retry, dtype="Int64")})


def key_positions(h: DataFrame, key: list[str]) -> DataFrame:
    """Adds ``_idx``, the 0-based position of each hit in its key by (ts, request_id), and ``_b``, its time bucket.

    ``h`` needs ts_us, request_id and ``_w``, the bucket width in µs.
    """
    b = h.withColumn("_b", F.floor(F.col("ts_us") / F.col("_w")).cast("long"))
    local = F.row_number().over(Window.partitionBy(*key, "_b").orderBy("ts_us", "request_id"))
    counts = b.groupBy(*key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, "_b", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"))
    return b.withColumn("_local", local).join(offsets, [*key, "_b"]).withColumn(
        "_idx", (F.col("_off") + F.col("_local") - 1).cast("long")
    ).drop("_local", "_off")


def _busy_runs(h: DataFrame, key: list[str]) -> DataFrame:
    """(key, _b) of the runs with more than ``_m`` hits, with the run's first and last time; ``_b`` is a window-wide bucket.

    Hits of one bucket are never a window apart, so a run is made of whole
    buckets and the gaps follow from each bucket's first and last hit.
    """
    buckets = h.groupBy(*key, "_b").agg(
        F.min("ts_us").alias("_lo"), F.max("ts_us").alias("_hi"), F.count(F.lit(1)).alias("_c"),
        F.max("_w").alias("_w"), F.max("_m").alias("_m"),
    )
    in_key = Window.partitionBy(*key).orderBy("_b")
    opens = F.when(F.col("_lo") - F.lag("_hi").over(in_key) >= F.col("_w"), 1).otherwise(0)
    runs = buckets.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_key))
    run = Window.partitionBy(*key, "_run")
    sized = runs.select(
        *key, "_b", "_m", F.sum("_c").over(run).alias("_size"), F.min("_lo").over(run).alias("_from"), F.max("_hi").over(run).alias("_until")
    )
    return sized.where(F.col("_size") > F.col("_m")).select(*key, "_b", "_from", "_until")


def anchored_windows(
    hits: DataFrame, key: list[str], window_s: Column, max_hits: Column, block_windows: int = 64
) -> DataFrame:
    """Hit number and retry wait of every hit of the runs that can exceed their limit.

    ``hits`` has request_id and ts_us (µs) plus the ``key`` columns;
    ``window_s`` and ``max_hits`` are per-row columns, constant within a key.
    A run is dealt out in blocks of ``block_windows`` (at least 2) window
    lengths, and no task holds more than the open windows of a block.
    Returns (request_id, hit_number, retry_after_s), the wait set only for
    refused hits.
    """
    if block_windows < 2:
        raise ValueError("a block holds at least 2 windows")
    h = hits.withColumn("_w", window_s.cast("long") * F.lit(_US)).withColumn("_m", max_hits.cast("long"))
    h = h.withColumn("_b", F.floor(F.col("ts_us") / F.col("_w")).cast("long"))
    length = F.col("_w") * block_windows

    def block_of(t: str) -> Column:
        return F.floor((F.col(t) - F.col("_from")) / length).cast("long")

    blocks = h.join(_busy_runs(h, key), [*key, "_b"]).select(
        F.to_json(F.struct(*key, "_from")).alias("_key"), block_of("ts_us").alias("_block"), "request_id", "ts_us", "_w", "_m",
        (F.col("_from") + block_of("ts_us") * length).alias("_begin"), block_of("_until").alias("_last"),
    )
    opened = (
        blocks.where(F.col("_block") < F.col("_last"))
        .select("_key", "_block", "ts_us", "_w", "_m", "_begin")
        .repartition("_key", "_block")
        .sortWithinPartitions("_key", "_block", "ts_us")
        .mapInPandas(_follow_chains, _EXITS_SCHEMA)
        .repartition("_key")
        .sortWithinPartitions("_key", "_block")
        .mapInPandas(_walk_blocks, _OPEN_SCHEMA)
    )
    return (
        blocks.select("_key", "_block", "request_id", "ts_us", "_w", "_m", F.lit(0).cast("long").alias("_open"))
        .unionByName(opened)
        .repartition("_key", "_block")
        .sortWithinPartitions("_key", "_block", "ts_us", "request_id")
        .mapInPandas(_number_hits, VERDICT_SCHEMA)
    )
