"""Back-in-stock notices from a stream of stock changes.

Each product's last known stock is kept in Spark's state store (seeded from
the products snapshot through a stream-static join), changes are applied in
``seq`` order, and a change from 0 or NULL to above 0 is a restock.  Each
micro-batch then notifies the subscriptions pending at the restock that were
not notified before (the notice log is the outbox), so every subscription is
notified once, at its first restock.  A change whose ``seq`` is not above the
last applied one is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from vitrina.operators.account_changes import PRODUCT_LINK_PREFIX
from vitrina.operators.outbox import notification_outbox
from vitrina.sources.snapshots import read_or_empty
from vitrina.streaming.sinks import run_available

EDGE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("restocked_at", T.TimestampType()),
])
STATE_SCHEMA = T.StructType([T.StructField("stock", T.IntegerType()), T.StructField("seq", T.LongType())])
NOTICE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("notified_at", T.TimestampType()), T.StructField("product_link", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def _edges(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="mergesort")
    if state.exists:
        stock, last_seq = state.get
    else:
        stock, last_seq = rows["stored_stock"].iloc[0], None
        stock = None if pd.isna(stock) else int(stock)
    out = []
    for seq, ts, new in zip(rows["seq"], rows["ts"], rows["stock"]):
        if last_seq is not None and seq <= last_seq:
            continue
        new = None if pd.isna(new) else int(new)
        if (stock is None or stock == 0) and new is not None and new > 0:
            out.append((int(key[0]), int(seq), ts))
        stock, last_seq = new, int(seq)
    state.update((stock, last_seq))
    if out:
        yield pd.DataFrame(out, columns=["product_id", "seq", "restocked_at"])


def restock_edges(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Restocks (product_id, seq, restocked_at) from a stream of stock changes (product_id, seq, ts, stock)."""
    stored = products.select(F.col("id").alias("product_id"), F.col("stock").alias("stored_stock"))
    return (
        changes.select("product_id", F.col("seq").cast("long").alias("seq"), "ts", F.col("stock").cast("int").alias("stock"))
        .join(stored, "product_id", "left")
        .groupBy("product_id")
        .applyInPandasWithState(_edges, EDGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


def run_restock_notices(
    spark: SparkSession, changes: DataFrame, products: DataFrame, alerts: DataFrame, folder: str
) -> DataFrame:
    """Runs the restock stream over everything available; returns every notice sent so far."""
    notices_path = f"{folder}/notices"
    slugs = products.select(F.col("id").alias("product_id"), "slug")

    def sink(edges: DataFrame, batch_id: int) -> None:
        pending = alerts.where(F.col("notified_at").isNull())
        j = pending.join(edges, "product_id").where(F.col("created_at") <= F.col("restocked_at"))
        first = j.groupBy("product_id", "email").agg(F.min(F.struct("seq", "restocked_at")).alias("e"))
        sent = read_or_empty(spark, notices_path, NOTICE_SCHEMA).where(F.col("batch_id") < batch_id)
        new = notification_outbox(first, sent, ["product_id", "email"]).join(slugs, "product_id", "left")
        new.select(
            "product_id", "email", F.col("e.restocked_at").alias("notified_at"),
            F.concat(F.lit(PRODUCT_LINK_PREFIX), F.col("slug")).alias("product_link"),
        ).write.mode("overwrite").parquet(f"{notices_path}/batch_id={batch_id}")

    run_available(restock_edges(changes, products), f"{folder}/checkpoint", sink, "append")
    return read_or_empty(spark, notices_path, NOTICE_SCHEMA).drop("batch_id")
