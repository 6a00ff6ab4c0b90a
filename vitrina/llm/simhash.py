"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import stored
from vitrina.llm.components import connected_components

#: The lower bit of each of the 32 two-bit segments of a fingerprint.
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it set.

    Words are runs of other characters than ASCII white space, with A-Z
    lower-cased; a shorter text is one shingle, a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        runs = [words]
    else:
        runs = zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in b["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """The bit count (0 to 2) of each two-bit segment, packed in two bits each."""
    low, upper = F.lit(LOW_BITS).cast("long"), F.shiftrightunsigned(bits, 1)
    two, one = bits.bitwiseAND(upper).bitwiseAND(low), bits.bitwiseXOR(upper).bitwiseAND(low)
    return F.shiftleft(two, 1).bitwiseOR(one)


def links_within(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of different values of ``prints`` (fingerprint) that differ in at most ``max_bits`` <= 3 bits.

    A fingerprint is embedded as the bit counts of its 32 segments; the
    Manhattan distance of two such points never exceeds the number of differing
    bits.  With at most three differing bits, one half of the segments is at a
    distance of at most one, so points meet in an equal cell of that half's
    grid or in a neighbouring one that has a single count raised by one.  The
    pairs that meet are verified on the bits themselves.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    counts = _segment_counts(F.col("fingerprint"))
    halves = F.array(
        F.struct(F.lit(0).alias("half"), counts.bitwiseAND(F.lit(0xFFFFFFFF)).alias("cell")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned(counts, 32).alias("cell")),
    )
    cells = prints.select("fingerprint", F.explode(halves).alias("h")).select("fingerprint", "h.half", "h.cell")
    ones = F.array(*(F.lit(4**i).cast("long") for i in range(16)))
    full = F.col("cell").bitwiseAND(F.lit(2 * (LOW_BITS & 0xFFFFFFFF)).cast("long"))  # segments that count 2
    raised = F.transform(
        F.filter(ones, lambda one: full.bitwiseAND(one * 2) == 0), lambda one: F.col("cell") + one
    )
    probes = cells.select("fingerprint", "half", "cell", F.explode(F.concat(F.array("cell"), raised)).alias("probe"))
    a, b = probes.alias("x"), cells.alias("y")
    apart = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    once = (F.col("x.cell") != F.col("y.cell")) | (F.col("x.fingerprint") < F.col("y.fingerprint"))
    met = (F.col("x.half") == F.col("y.half")) & (F.col("x.probe") == F.col("y.cell"))
    return a.join(b, met & once & (apart <= max_bits)).select(
        F.least("x.fingerprint", "y.fingerprint").alias("a"), F.greatest("x.fingerprint", "y.fingerprint").alias("b")
    ).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Equal fingerprints are reduced to one before
    linking, so a group of copies of any size costs one node.  Rows that repeat
    a doc_id keep their rows; a group without any doc_id has a NULL component.
    Texts without words (NULL included) share fingerprint 0 and are linked like
    others.  Further columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(links_within(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of_print = placed.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
