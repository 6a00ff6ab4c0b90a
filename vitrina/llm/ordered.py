"""Work on each document together with the one that follows it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a missing doc_id, before all others.
NO_ID = -(2**63)


def _cut_points(docs: DataFrame, parts: int) -> np.ndarray:
    """About ``parts`` ids of ``docs``, the smallest among them, with as many documents from each to the next."""
    key = F.coalesce("doc_id", F.lit(NO_ID))
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts))) if parts > 1 else F.array(F.lit(0.5))
    row = docs.agg(F.min(key).alias("first"), F.percentile_approx(key, shares, F.lit(100 * parts)).alias("cuts")).first()
    if row["first"] is None:
        return np.array([0])
    if parts == 1:
        return np.array([row["first"]])
    # Percentiles are doubles, which large ids do not fit: each range starts with the smallest id at or above its cut.
    cuts = F.lit(np.unique(row["cuts"]).tolist()).cast("array<long>")
    part = F.size(F.filter(cuts, lambda cut: cut <= key))
    return np.unique([r["first"] for r in docs.groupBy(part).agg(F.min(key).alias("first")).collect()])


def map_with_next(docs: DataFrame, start: Callable[[], Callable[[str, str], tuple]], types: str) -> DataFrame:
    """doc_id and the columns ``types`` for every row of ``docs`` (doc_id, text).

    ``start`` is called once per partition and returns a function of a text and
    the text of the next document in ascending order of doc_id; after the last
    one comes the first.  NULL texts are empty; rows without doc_id come first,
    rows with the same one are ordered by text.  The rows are dealt out by
    ranges of doc_id, and the first document of each range goes to the range
    before it as well, so every text is shuffled once.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cut_points(docs, parts)

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(cuts, ids, side="right") - 1
        return pd.Series(2 * at + (cuts[at] == ids))

    at = F.floor(F.col("place") / 2).cast("int")
    both = F.array(F.struct(at.alias("range"), F.lit(0).alias("after")),
                   F.struct(F.pmod(at - 1, F.lit(len(cuts))).alias("range"), F.lit(1).alias("after")))
    dealt = (
        texts.withColumn("place", place(F.coalesce("doc_id", F.lit(NO_ID))))
        .select("doc_id", "text", F.explode(F.when(F.col("place") % 2 == 1, both).otherwise(F.slice(both, 1, 1))).alias("to"))
        .select("doc_id", "text", "to.range", "to.after")
        .repartitionById(len(cuts), F.col("range"))
        .sortWithinPartitions("range", "after", "doc_id", "text")
    )
    schema = f"doc_id long, {types}"
    names = [part.split()[0] for part in types.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_pair, last, rows = start(), None, []
        for b in batches:
            for doc, text, after in zip(b["doc_id"].to_pylist(), b["text"], b["after"].to_pylist()):
                text = text.as_py()
                if last is not None:
                    rows.append((last[0], *of_pair(last[1], text)))
                last = None if after else (doc, text)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(["doc_id", *names], r)) for r in rows])
                rows = []

    return dealt.mapInArrow(run, schema)
