"""Abandoned-checkout alerts over an order event stream.

An order gets one alert when it is still pending ``delay`` after its first
checkout start.  Events are ``(order_id, kind, status, ts, seq)`` with kind
'checkout_started' or 'status'.  The stream keeps, per order, its first start
and its status history in Spark's state store; when the watermark passes the
deadline the latest status at or before it decides (a checkout start implies
the order was pending, so no earlier status means pending).  Rows later than
the watermark are dropped by Spark, events for an order that was already
decided are ignored.  What is known of an order stays in the state store: until
its checkout starts its status history, and once it is decided a mere mark, so
that it never gets a second alert.

Orders are dealt by hash into ``BLOCKS`` blocks.  A block is one entry of the
state store, with one event-time timer at its earliest deadline, because
calling Python costs far more for each entry than for each order in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from vitrina.operators.changes import latest
from vitrina.sources.snapshots import read_or_empty

DEFAULT_DELAY_HOURS = 2
# Entries of the state store that orders are dealt to; a checkpoint is only good for the number it was written with.
BLOCKS = 4096

ALERT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("checkout_started_at", T.TimestampType()),
    T.StructField("alert_at", T.TimestampType()),
])
STATE_SCHEMA = T.StructType([
    # Undecided orders whose checkout has started, and their first starts.
    T.StructField("started", T.ArrayType(T.LongType())),
    T.StructField("first_start_us", T.ArrayType(T.LongType())),
    # The status history of all undecided orders.
    T.StructField("status_order", T.ArrayType(T.LongType())),
    T.StructField("status_ts", T.ArrayType(T.LongType())),
    T.StructField("status_seq", T.ArrayType(T.LongType())),
    T.StructField("status", T.ArrayType(T.StringType())),
    T.StructField("decided", T.ArrayType(T.LongType())),
])


def abandonment_alerts_batch(events: DataFrame, as_of: str, delay_hours: int = DEFAULT_DELAY_HOURS) -> DataFrame:
    """Batch twin: alerts whose deadline (first start + delay) is at or before ``as_of``."""
    delay = F.make_dt_interval(F.lit(0), F.lit(delay_hours))
    starts = events.where(F.col("kind") == "checkout_started").groupBy("order_id").agg(F.min("ts").alias("checkout_started_at"))
    starts = starts.withColumn("alert_at", F.col("checkout_started_at") + delay).where(
        F.col("alert_at") <= F.to_timestamp(F.lit(as_of))
    )
    status = events.where(F.col("kind") == "status").select("order_id", "ts", "seq", "status")
    last = (
        starts.join(status, "order_id", "left")
        .groupBy("order_id", "checkout_started_at", "alert_at")
        .agg(latest(F.col("status"), F.struct("ts", "seq"), F.col("ts") <= F.col("alert_at")).alias("status"))
    )
    return last.where(F.coalesce(F.col("status"), F.lit("pending")) == "pending").select(
        "order_id", "checkout_started_at", "alert_at"
    )


def _still_pending(deadlines: dict[int, int], history: list[tuple]) -> list[int]:
    """The orders of ``deadlines`` whose latest status (order, ts, seq, status) at or before their deadline is pending."""
    last: dict[int, tuple] = {}
    for order, ts, seq, status in history:
        if order in deadlines and ts <= deadlines[order] and (order not in last or (ts, seq) > last[order][:2]):
            last[order] = (ts, seq, status)
    return [order for order in deadlines if order not in last or last[order][2] == "pending"]


def _track(delay_hours: int):
    delay_us = delay_hours * 3600 * 1_000_000

    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        first, history, decided = {}, [], set()
        if state.exists:
            started, starts, *statuses, done = state.get
            first, history, decided = dict(zip(started, starts)), list(zip(*statuses)), set(done)
        for pdf in () if state.hasTimedOut else pdfs:
            us = pdf["ts"].astype("datetime64[us]").astype("int64")
            for order, kind, ts, seq, status in zip(pdf["order_id"], pdf["kind"], us, pdf["seq"], pdf["status"]):
                if order in decided:
                    continue
                if kind == "checkout_started":
                    first[order] = min(ts, first.get(order, ts))
                elif kind == "status":
                    history.append((order, ts, int(seq), str(status)))

        watermark = state.getCurrentWatermarkMs()
        due = {order: start + delay_us for order, start in first.items() if (start + delay_us) // 1000 < watermark}
        alerts = _still_pending(due, history)
        out = pd.DataFrame({
            "order_id": alerts,
            "checkout_started_at": pd.to_datetime([first[order] for order in alerts], unit="us"),
            "alert_at": pd.to_datetime([due[order] for order in alerts], unit="us"),
        })
        waiting = {order: start for order, start in first.items() if order not in due}
        history = [h for h in history if h[0] not in due]
        statuses = [list(column) for column in zip(*history)] or [[], [], [], []]
        state.update((list(waiting), list(waiting.values()), *statuses, [*decided, *due]))
        if waiting:
            state.setTimeoutTimestamp(max((min(waiting.values()) + delay_us) // 1000, watermark + 1))
        if alerts:
            yield out

    return fn


def alert_stream(events: DataFrame, delay_hours: int = DEFAULT_DELAY_HOURS, lateness: str = "1 hour") -> DataFrame:
    """Streaming alerts (append mode) from a stream of order events."""
    return (
        events.select("order_id", "kind", "status", "ts", F.col("seq").cast("long").alias("seq"))
        .withColumn("block", F.pmod(F.xxhash64("order_id"), F.lit(BLOCKS)))
        .withWatermark("ts", lateness)
        .groupBy("block")
        .applyInPandasWithState(
            _track(delay_hours), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def run_abandonment_alerts(
    spark: SparkSession, events: DataFrame, folder: str, delay_hours: int = DEFAULT_DELAY_HOURS, lateness: str = "1 hour"
) -> DataFrame:
    """Runs the alert stream over everything available; returns every alert emitted so far (once per order)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")

    q = (
        alert_stream(events, delay_hours, lateness)
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    written = T.StructType(ALERT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, f"{folder}/alerts", written).drop("batch_id")
