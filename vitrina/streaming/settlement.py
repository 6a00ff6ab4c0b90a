"""Payment settlement from webhook deliveries read as a stream.

A streaming query writes each micro-batch of deliveries to a log: those with
invalid JSON to a quarantine folder, the valid ones, parsed, to the audit
folder.  It overwrites its own ``batch_id=N`` folder, so replaying a batch
after a restart writes nothing twice.

Payments are then settled from the first deliveries of all logged events.
An event can arrive before the payment row that it is about; it stays in the
log, is listed as waiting, and applies in the first run that finds the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import events
from vitrina.sources.snapshots import write_and_read
from vitrina.streaming.sinks import run_available


def intake_sink(quarantine: str, audit: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(~F.col("valid")).select("event_id", "event_type", "created_at", "received_at", "payload").write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/batch_id={batch_id}")
        batch.where("valid").write.mode("overwrite").parquet(f"{audit}/batch_id={batch_id}")
        batch.unpersist()

    return write


def run_settlement(
    spark: SparkSession, delivery_stream: DataFrame, payments: DataFrame, orders: DataFrame, folder: str
) -> DataFrame:
    """Logs everything available and settles it; returns the settled payments.

    Also written under ``folder``: the payments and orders tables with the
    settled values, the audit log with one delivery per event, and the events
    that still wait for their payment.
    """
    parsed = events.parse_events(delivery_stream)
    run_available(parsed, f"{folder}/checkpoint/intake", intake_sink(f"{folder}/quarantine", f"{folder}/audit"), "append")
    log = spark.read.parquet(f"{folder}/audit").drop("batch_id")
    settling = write_and_read(events.settling_events(log), f"{folder}/settling", "overwrite")
    folded = events.settle_per_payment(events.settlement_changes(settling, payments))
    latest = write_and_read(folded, f"{folder}/folded", "overwrite")
    new_payments, new_orders = events.apply_settlement(payments, orders, latest)
    new_payments.write.mode("overwrite").parquet(f"{folder}/payments")
    new_orders.write.mode("overwrite").parquet(f"{folder}/shop_orders")
    events.waiting_events(settling, payments).write.mode("overwrite").parquet(f"{folder}/waiting")
    audit_log(spark, folder).write.mode("overwrite").parquet(f"{folder}/audit_log")
    return events.settled_payments(latest, payments, orders)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """First valid delivery of every event id seen by the intake query."""
    return events.first_deliveries(spark.read.parquet(f"{folder}/audit").drop("batch_id"))
