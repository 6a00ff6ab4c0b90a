"""Documents that contain benchmark items, found by greedy string tiling."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import RollingHash, word_hashes

WORD = re.compile(r"\w+")


def words_of(text: str | None) -> np.ndarray:
    """The hashes of the lower-cased words (letters, digits and underscores)."""
    return word_hashes([w.encode() for w in WORD.findall((text or "").lower())])


def tiles(item: np.ndarray, doc: np.ndarray, seeds: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (item start, doc start, length) of non-overlapping equal runs, the longest first.

    ``seeds`` are the places (item, doc) where ``least`` words agree.  Seeds
    next to each other on a diagonal form one maximal run.  The longest run is
    marked in both texts; a run that has lost words to earlier marks is cut to
    its unmarked parts and takes its turn again by its new length.
    """
    runs: list[tuple[int, int, int]] = []
    diagonals = defaultdict(list)
    for i, j in seeds:
        diagonals[j - i].append(i)
    for shift, starts in diagonals.items():
        starts.sort()
        first = last = starts[0]
        for i in [*starts[1:], -1]:
            if i != last + 1:
                runs.append((-(last - first + least), first, first + shift))
                first = i
            last = i
    heapq.heapify(runs)
    free_item, free_doc, marked = np.ones(len(item), dtype=bool), np.ones(len(doc), dtype=bool), []
    while runs:
        size, i, j = heapq.heappop(runs)
        free = free_item[i : i - size] & free_doc[j : j - size]
        if free.all():
            free_item[i : i - size] = free_doc[j : j - size] = False
            marked.append((i, j, -size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= least:
                heapq.heappush(runs, (a - b, i + a, j + a))
    return marked


def _tile_documents(ids: list[int | None], items: dict[int, np.ndarray], least: int, threshold: float):
    rolling = RollingHash()
    grams = {k: rolling.runs(rolling.prefix(w), least) for k, w in items.items()}
    keys = np.concatenate(list(grams.values()))
    owner = np.repeat(np.array(list(grams)), [len(g) for g in grams.values()])
    place = np.concatenate([np.arange(len(g)) for g in grams.values()])
    order = np.argsort(keys, kind="stable")
    keys, owner, place = keys[order], owner[order], place[order]

    def seeds_of(doc: np.ndarray, own: RollingHash) -> dict[int, list[tuple[int, int]]]:
        found = own.runs(own.prefix(doc), least)
        low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
        out = defaultdict(list)
        for j in np.flatnonzero(high > low).tolist():
            for at in range(low[j], high[j]):
                out[int(owner[at])].append((int(place[at]), j))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RollingHash()
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                doc = words_of(text.as_py())
                for k, seeds in seeds_of(doc, own).items():
                    if len({i for i, _ in seeds}) * least < threshold * len(items[k]):
                        continue  # the seeds can't cover enough, however they lie
                    found = tiles(items[k], doc, seeds, least)
                    matched = sum(n for _, _, n in found)
                    if matched >= threshold * len(items[k]):
                        rows.append((doc_id, ids[k], matched / len(items[k]), len(found), matched, [j for _, j, _ in found],
                                     [n for _, _, n in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else [[]] * 7,
                    [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())],
                )],
                ["doc_id", "item_id", "coverage", "n_tiles", "n_matched", "tile_starts", "tile_lengths"],
            )

    return run


def contaminated(
    docs: DataFrame, benchmark: DataFrame, least: int = 5, threshold: float = 0.8, block: int = 20_000
) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and item of ``benchmark`` (item_id, text) that it contains.

    An item is contained if tiles of ``least`` or more equal words, in any
    order and place, cover at least ``threshold`` of its words.  Columns:
    doc_id, item_id, coverage, n_tiles, n_matched and the tiles' word positions
    and lengths in the document.  The benchmark is the query set: it is read in
    blocks of ``block`` items, and each block goes over all documents, so the
    tasks never hold more than one block.  Items of fewer than ``least`` words
    and NULL texts match nothing; equal items are reported one by one.
    """
    listed = benchmark.select("item_id", "text").where("text is not null")
    parts = max(1, -(-listed.count() // block))
    schema = ("doc_id long, item_id long, coverage double, n_tiles int, n_matched int, "
              "tile_starts array<int>, tile_lengths array<int>")
    result = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        items = {k: w for k, r in enumerate(rows) if len(w := words_of(r["text"])) >= least}
        if items:
            tile = _tile_documents([r["item_id"] for r in rows], items, least, threshold)
            result = result.union(docs.select("doc_id", "text").mapInArrow(tile, schema))
    return result
