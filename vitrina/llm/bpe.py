"""Byte-level BPE encoding of texts of any length, and decoding."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The pattern whose matches are encoded one by one; it belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file: lines of a base64 token and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def meeting_points(chunk: str, start: int, size: int, matcher: regex.Pattern) -> list[int]:
    """Ends of pre-tokens within ``size`` characters from ``start`` that hold wherever the scan began.

    These are the ends after a character that is no white space and before one
    that is: there every scan of the text ends a pre-token, and what stands
    behind has no influence on what stands before.
    """
    ends = (m.end() for m in matcher.finditer(chunk))
    return [e - start for e in ends
            if start < e < min(start + size, len(chunk)) and not chunk[e - 1].isspace() and chunk[e] in " \n\t\r"]


def _encode(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for b in batches:
            at = b.schema.get_field_index("text")
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                ids = pa.array([coder.encode_ordinary(t.as_py() or "") for t in part["text"]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:at], ids], [*part.schema.names[:at], "ids"])

    return run


def _pretokenise(chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = regex.compile(PATTERN)
        for b in batches:
            texts = b["text"].to_pylist()
            places = [pa.array([meeting_points(t, s, overlap, matcher) for t in texts], pa.list_(pa.int32()))
                      for s in (0, chunk)]
            yield pa.RecordBatch.from_arrays([*b.columns, *places], [*b.schema.names, "head", "tail"])

    return run


def encode(docs: DataFrame, ranks: bytes, chunk: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """(doc_id, ids array<int>) for every row of ``docs`` (doc_id, text), without special tokens.

    A text longer than ``chunk`` characters is dealt out as overlapping chunks.
    Each chunk is split into pre-tokens on its own; two neighbours are stitched
    at the first place in their overlap where a pre-token ends in both, and the
    pieces between such places are encoded in parallel.  Chunks without a
    common place (a word longer than the overlap) are encoded as one piece.
    The ids are those of encoding the whole text at once.  A NULL text is an
    empty one, with no ids.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = texts.where(F.length("text") <= chunk).mapInArrow(_encode(ranks), "doc_id long, ids array<int>")

    long = texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    parts = long.select(
        "doc_id", "row", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("part"),
        "text",
    ).select("doc_id", "row", "part", F.col("text").substr(F.col("part") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
    scanned = parts.repartition("row", "part").mapInArrow(
        _pretokenise(chunk, overlap),
        "doc_id long, row long, part int, text string, head array<int>, tail array<int>",
    )
    in_row = Window.partitionBy("row").orderBy("part")
    stitched = (
        scanned.withColumn("stop", F.array_min(F.array_intersect("tail", F.lead("head").over(in_row))))
        .withColumn("begin", F.coalesce(F.lag("stop").over(in_row), F.lit(0)))
        .withColumn("piece", F.count("stop").over(in_row.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("text", F.expr(f"substr(text, begin + 1, {chunk} + coalesce(stop, 0) - begin)"))
    )
    pieces = stitched.groupBy("doc_id", "row", "piece").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "text"))), lambda x: x["text"]), "").alias("text")
    )
    encoded = pieces.repartition("row", "piece").mapInArrow(
        _encode(ranks), "doc_id long, row long, piece long, ids array<int>"
    )
    joined = encoded.groupBy("doc_id", "row").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"])).alias("ids")
    )
    return whole.unionByName(joined.select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids array<int>) with ``decoded``: the bytes of all its tokens, joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for b in batches:
            texts = [coder.decode_bytes(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in b["ids"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
