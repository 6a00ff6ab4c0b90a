"""Hard negatives: rows of another label that score almost as high as an anchor's own kind."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.common import stored

#: Rows in a block; two blocks make one matrix product.
BLOCK = 1024
BLOCK_COLUMNS = "lo long, hi long, ids binary, label binary, width long, kind string, vectors binary, limits binary"
LONG = np.iinfo(np.int64)


def usable(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, label, vector array<double>) of the rows whose id, label and components are all there and finite."""
    rows = vectors.select("vec_id", F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    missing = F.exists("vector", lambda x: x.isNull() | ~(F.abs(x * scale) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (~missing))


def narrowed(matrix: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them and their absolute values."""
    largest = np.abs(matrix).max(initial=0)
    return matrix.astype(next((t for t in ("i1", "i2", "i4") if largest <= np.iinfo(t).max), "f8"))


def _packed(scale: float):
    """Blocks of the rows (vec_id, label, vector, limits), each row's vector made whole numbers and padded with zeros."""

    def block(b: pa.RecordBatch) -> dict:
        order = np.argsort(b["vec_id"].to_numpy(), kind="stable")
        label = b["label"].to_numpy()[order]
        sizes = b["vector"].value_lengths().to_numpy()
        matrix = np.zeros((len(sizes), sizes.max()))
        matrix[np.arange(sizes.max()) < sizes[:, None]] = np.floor(scale * b["vector"].flatten().to_numpy())
        matrix = narrowed(matrix[order])
        limits = b["limits"].flatten().to_numpy().reshape(len(sizes), -1)
        return {
            "lo": label.min(), "hi": label.max(), "ids": b["vec_id"].to_numpy()[order].tobytes(), "label": label.tobytes(),
            "width": matrix.shape[1], "kind": matrix.dtype.str, "vectors": matrix.tobytes(), "limits": limits[order].tobytes(),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            held.append(b)
            while (n := sum(x.num_rows for x in held)) >= BLOCK:
                whole = pa.concat_batches(held)
                yield pa.RecordBatch.from_pylist([block(whole.slice(0, BLOCK))])
                held = [whole.slice(BLOCK)] if n > BLOCK else []
        if held:
            yield pa.RecordBatch.from_pylist([block(pa.concat_batches(held))])

    return run


def blocks(rows: DataFrame, limits: Column, scale: float) -> DataFrame:
    """``rows`` in blocks of one label as far as each partition has enough rows of it."""
    sorted_rows = rows.select("vec_id", "label", "vector", limits.cast("array<long>").alias("limits")).sortWithinPartitions("label", "vec_id")
    return sorted_rows.mapInArrow(_packed(scale), BLOCK_COLUMNS)


def products(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int]:
    """The inner product of every row of ``a`` with every row of ``b``, exactly, and a bound for their size.

    Floating-point products of whole numbers are exact as long as no sum
    outgrows the mantissa; beyond that, Python's integers take over, and
    results are cut to 64 bits.
    """
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if bound < 2**52:
        kind = np.float32 if bound < 2**24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64), bound
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -int(LONG.max), int(LONG.max)), min(bound, int(LONG.max))


def best_in_slots(scores: np.ndarray, bound: int, allowed: np.ndarray, limits: np.ndarray, k: int):
    """(anchor, slot, row, score) of the ``k`` highest allowed scores in each slot of each anchor.

    The descending ``limits`` of an anchor cut its scores into disjoint slots:
    slot i holds those up to limit i and above limit i + 1.  Of equal scores,
    the earlier row comes first.
    """
    n = scores.shape[1]
    scores = np.where(allowed, scores, -bound - 1)
    ranked = np.sort(scores * n + np.arange(n - 1, -1, -1), axis=1)  # unique keys: by score, then from the last row to the first
    ends = [(scores <= limit[:, None]).astype(bool).sum(axis=1) for limit in limits.T] + [n - allowed.sum(axis=1)]
    for slot, (end, start) in enumerate(zip(ends, ends[1:])):
        at = end[:, None] - 1 - np.arange(k)
        anchor, place = np.nonzero(at >= np.maximum(start, ends[-1])[:, None])
        keys = ranked[anchor, at[anchor, place]]
        yield anchor, np.full(len(anchor), slot), (n - 1 - keys % n).astype(np.int64), keys // n


def _compared(same_label: bool, k: int):
    def unpacked(b: pa.RecordBatch, i: int, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = {"ids": "i8", "label": "i8", "vectors": b[side + "kind"][i].as_py()}
        ids, label, vectors = (np.frombuffer(b[side + c][i].as_buffer(), t) for c, t in kinds.items())
        return ids, label, vectors.reshape(len(ids), b[side + "width"][i].as_py())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                ids, label, vectors = unpacked(b, i, "")
                anchors, own, theirs = unpacked(b, i, "anchor_")
                limits = np.frombuffer(b["anchor_limits"][i].as_buffer(), "i8").reshape(len(anchors), -1)
                allowed = ((own[:, None] == label) == same_label) & (anchors[:, None] != ids)
                for anchor, slot, row, score in best_in_slots(*products(theirs, vectors), allowed, limits, k):
                    columns = (anchors[anchor], slot, ids[row], score.astype(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "slot", "vec_id", "score"])

    return run


def _dealt(side: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
    """Each block in one of ``n`` lines of a grid, once for each of the ``others`` lines that cross it."""
    return side.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def best_matches(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score, place): each anchor's ``k`` best rows per slot, of its own label or of others.

    ``rows`` and ``anchors`` are blocks.  Every anchor block meets every row
    block in one cell of a grid, unless their labels rule out a match.  The
    cells are joined by a shuffle: both sides hold their blocks many times, and
    a broadcast of either would pass all of that through the driver.  Each pair
    of blocks, then each task, keeps ``k`` rows per slot, so that only those
    are shuffled afterwards.
    """
    cells = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across = math.ceil(math.sqrt(cells * max(anchors.count(), 1) / max(rows.count(), 1)))
    across = min(across, cells)
    down = math.ceil(cells / across)
    named = anchors.select([F.col(c).alias(f"anchor_{c}") for c in anchors.columns]).withColumnRenamed("anchor_ids", "ids")
    a = _dealt(named, "x", across, "y", down).withColumnRenamed("ids", "anchor_ids")
    b = _dealt(rows.drop("limits"), "y", down, "x", across)
    lo, hi = F.least("lo", "anchor_lo"), F.greatest("hi", "anchor_hi")
    shared = F.greatest("lo", "anchor_lo") <= F.least("hi", "anchor_hi")
    pairs = b.join(a.hint("merge"), ["x", "y"]).where(shared if same_label else lo < hi)
    found = pairs.mapInArrow(_compared(same_label, k), "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    least: int = 30, most: int = 90, scale: float = 256.0,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    Components become floor(``scale`` * x), so a score, the inner product with
    the anchor, is a whole number and the same on every machine.  An anchor's
    positives are its ``positives`` best rows of the same label.  For each, the
    ``negatives`` best rows of other labels are returned whose score is between
    ``least`` and ``most`` percent of the positive's.  Ties go to the smaller
    vec_id.

    The positives' upper limits cut the scores of other labels into disjoint
    slots.  Only the best rows of each slot are kept, and the answer for a
    positive is the start of the slots from its own limit downwards.

    Rows with a NULL id, label or vector, or with a NULL or non-finite
    component, take no part.  A shorter vector is padded with zeros.  Rows that
    repeat a vec_id count each, but never against an anchor with that id; an
    anchor that repeats counts once, with its smallest label and vector.  A
    score beyond 64 bits counts as the nearest that fits.  Other columns are
    not read.
    """
    rows = usable(vectors, scale)
    everything = F.array(F.lit(int(LONG.max)))
    row_blocks = stored(blocks(rows, everything, scale), "vectors")
    chosen = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("of"))
    anchors = stored(chosen.select("vec_id", "of.label", "of.vector"), "anchors")
    parts = math.ceil(anchors.count() / BLOCK) or 1

    def anchor_blocks(of: DataFrame, limits: Column) -> DataFrame:
        return stored(blocks(of.repartitionByRange(parts, "label", "vec_id"), limits, scale), "anchors")

    best = best_matches(row_blocks, anchor_blocks(anchors, everything), True, positives)
    own = stored(
        best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("positives")), "positives"
    )
    exact = "decimal(38,0)"
    limit = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(
        F.floor(F.try_element_at("positives", i)["score"].cast("decimal(19,0)") * most / 100).cast("long"), F.lit(int(LONG.min))))
    limited = anchors.join(own, anchors["vec_id"] == own["anchor_id"])
    others = best_matches(row_blocks, anchor_blocks(limited, limit), False, negatives)
    slots = others.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("slots"))

    def in_window(score: Column, of: Column) -> Column:
        return of.cast(exact) * least <= score.cast(exact) * 100

    each = own.join(slots, "anchor_id").select("anchor_id", "slots", F.posexplode("positives").alias("slot", "positive"))
    downwards = F.slice(F.filter("slots", lambda n: n["slot"] >= F.col("slot")), 1, negatives)
    answers = each.select("anchor_id", "positive", F.posexplode(F.filter(downwards, lambda n: in_window(n["score"], F.col("positive.score")))))
    return answers.select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("pos") + 1).alias("rank"),
        F.col("col.vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("col.score").alias("negative_score"),
    )
