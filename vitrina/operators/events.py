"""Payment-provider webhook deliveries: parsing, delivery audit and settlement.

A delivery log can repeat an event (same id and payload, later receive time),
hold verbatim copies, arrive out of order, and carry truncated payloads.  The
first delivery of an event id is the one that counts; invalid JSON is set
aside, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Failure message stored when the provider gives none.
DEFAULT_FAILURE_MESSAGE = "Pago fallido"
# A first delivery later than this after the event counts as late.
LATE_AFTER_SECONDS = 3600


def event_delivery_lag(events: DataFrame, late_after_s: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per event type: deliveries, distinct events, repeated ones, late first deliveries and the worst lag.

    Deliveries are reduced to one row per event id first, so the per-type
    aggregate never sees more than one row per event.
    """
    per_event = events.groupBy("event_type", "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("received_at", "created_at"), F.col("received_at")).alias("first"),
    )
    lag_us = F.unix_micros("first.received_at") - F.unix_micros("first.created_at")
    lag_s = F.floor(lag_us / F.lit(1_000_000)).cast("long")
    return per_event.groupBy("event_type").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("n") > 1, 1)).alias("redelivered"),
        F.count(F.when(lag_us > late_after_s * 1_000_000, 1)).alias("late"),
        F.max(lag_s).alias("max_lag_s"),
    )


# Event types that change payments, and the status each one sets.
SETTLING_EVENTS = (
    ("payment_intent.succeeded", "succeeded"),
    ("payment_intent.payment_failed", "failed"),
    ("charge.refunded", "refunded"),
)


def parse_events(events: DataFrame) -> DataFrame:
    """Adds ``valid`` and the fields settlement needs, read from the JSON payload (``{"object": {...}}``)."""
    v = F.try_parse_json("payload")
    return events.select(
        "event_id", "event_type", "created_at", "received_at", "payload",
        v.isNotNull().alias("valid"),
        F.try_variant_get(v, "$.object.id", "string").alias("object_id"),
        F.try_variant_get(v, "$.object.last_payment_error.message", "string").alias("error_message"),
        F.try_variant_get(v, "$.object.amount_refunded", "long").alias("amount_refunded"),
        F.try_variant_get(v, "$.object.amount", "long").alias("amount"),
        F.upper(F.try_variant_get(v, "$.object.currency", "string")).alias("currency"),
    )


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """The audit log: each event id once, its earliest valid delivery (of equal receive times, the smallest row)."""
    cols = [c for c in parsed.columns if c not in ("event_id", "received_at")]
    return (
        parsed.where("valid")
        .groupBy("event_id")
        .agg(F.min(F.struct("received_at", *sorted(cols, key="payload".__eq__))).alias("e"))
        .select("event_id", *[F.col(f"e.{c}").alias(c) for c in parsed.columns if c != "event_id"])
    )


def dedup_payment_events(deliveries: DataFrame, audit_log: DataFrame | None = None) -> DataFrame:
    """New audit-log rows: the first delivery of each event id not logged before, unknown types included.

    ``deliveries`` are raw webhook rows; invalid JSON is kept out (see
    :func:`parse_events`).  The earliest delivery by receive time wins, so a
    redelivery never replaces it.
    """
    first = first_deliveries(parse_events(deliveries))
    if audit_log is None:
        return first
    return first.join(audit_log.select("event_id").distinct(), "event_id", "left_anti")


def settling_events(parsed: DataFrame) -> DataFrame:
    """The events that change payments, each with its first valid delivery; payloads are not carried along."""
    return first_deliveries(parsed.drop("payload")).where(F.col("event_type").isin(*[t for t, _ in SETTLING_EVENTS]))


def waiting_events(settling: DataFrame, payments: DataFrame) -> DataFrame:
    """Those of the :func:`settling_events` whose payment has no row yet; they apply once it has one."""
    known = payments.select(F.explode(F.array("payment_intent_id", "charge_id")).alias("object_id")).where("object_id is not null")
    return settling.join(known, "object_id", "left_anti")


def settlement_changes(settling: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment changes implied by the :func:`settling_events`.

    Intent events match payments by intent id; refunds match by charge id.
    """
    ev = settling
    by_intent = payments.where(F.col("payment_intent_id").isNotNull()).select(
        F.col("id").alias("payment_id"), "order_id", F.col("payment_intent_id").alias("object_id")
    )
    by_charge = payments.where(F.col("charge_id").isNotNull()).select(
        F.col("id").alias("payment_id"), "order_id", F.col("charge_id").alias("object_id")
    )
    intents = ev.where(F.col("event_type") != "charge.refunded").join(by_intent, "object_id")
    refunds = ev.where(F.col("event_type") == "charge.refunded").join(by_charge, "object_id")
    status = None
    for t, s in SETTLING_EVENTS:
        status = F.when(F.col("event_type") == t, s) if status is None else status.when(F.col("event_type") == t, s)
    return intents.unionByName(refunds).select(
        "payment_id", "order_id", "event_id", "created_at", status.alias("new_status"),
        F.when(
            F.col("event_type") == "payment_intent.payment_failed",
            F.coalesce("error_message", F.lit(DEFAULT_FAILURE_MESSAGE)),
        ).alias("failure_message"),
        F.when(F.col("event_type") == "charge.refunded", (F.col("amount_refunded").cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")).alias(
            "refund_amount_eur"
        ),
    )


def settle_per_payment(changes: DataFrame) -> DataFrame:
    """Folds the changes of each payment in event order (event time, then event id).

    Each figure is the value of the latest change that sets it, so the fold is
    a maximum and gives the same answer in any delivery order, for repeated
    deliveries, and in any micro-batching.
    """
    order_key = [F.col("created_at"), F.col("event_id")]
    last = F.max(F.struct(*order_key, F.col("new_status").alias("v")))
    last_fail = F.max(F.when(F.col("failure_message").isNotNull(), F.struct(*order_key, F.col("failure_message").alias("v"))))
    last_refund = F.max(
        F.when(F.col("new_status") == "refunded", F.struct(*order_key, F.col("refund_amount_eur").alias("v")))
    )
    return changes.groupBy("payment_id", "order_id").agg(
        last.alias("last_status"), last_fail.alias("last_failure"), last_refund.alias("last_refund")
    )


def settled_payments(folded: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Final state of every payment touched by an applied event, with its order's final status."""
    refunded_orders = folded.where(F.col("last_refund").isNotNull()).select("order_id").distinct().withColumn(
        "order_refunded", F.lit(True)
    )
    p = payments.select(
        F.col("id").alias("payment_id"), F.col("failure_message").alias("stored_message"),
        F.col("refund_amount_eur").alias("stored_refund"),
    )
    o = orders.select(
        F.col("id").alias("order_id"), F.col("status").alias("stored_order_status"), F.lit(True).alias("order_known")
    )
    return (
        folded.join(p, "payment_id", "left")
        .join(o, "order_id", "left")
        .join(refunded_orders, "order_id", "left")
        .select(
            "payment_id", "order_id", F.col("last_status.v").alias("status"),
            F.coalesce(F.col("last_failure.v"), F.col("stored_message")).alias("failure_message"),
            F.when(F.col("last_refund").isNotNull(), F.col("last_refund.v")).otherwise(F.col("stored_refund")).alias(
                "refund_amount_eur"
            ),
            F.when(F.col("order_known") & F.col("order_refunded"), F.lit("refunded"))
            .otherwise(F.col("stored_order_status"))
            .alias("order_status"),
        )
    )


def webhook_settlement(events: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Batch settlement of payments and orders from the whole delivery log."""
    parsed = parse_events(events)
    return settled_payments(settle_per_payment(settlement_changes(settling_events(parsed), payments)), payments, orders)


def apply_settlement(payments: DataFrame, orders: DataFrame, folded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The payments and orders tables with the changes of ``folded`` (from :func:`settle_per_payment`) written in.

    A row that changes takes the time of its last event as ``updated_at``,
    unless it was updated later; all other rows stay as they are.
    """
    new = {
        "status": F.coalesce("last_status.v", "status"),
        "failure_message": F.coalesce("last_failure.v", "failure_message"),
        "refund_amount_eur": F.when(F.col("last_refund").isNotNull(), F.col("last_refund.v")).otherwise(F.col("refund_amount_eur")),
    }
    same = F.lit(True)
    for name, value in new.items():
        same = same & value.eqNullSafe(F.col(name))
    new["updated_at"] = F.when(same, F.col("updated_at")).otherwise(F.greatest("updated_at", "last_status.created_at"))
    p = payments.join(folded.drop("order_id").withColumnRenamed("payment_id", "id"), "id", "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in payments.columns]
    )
    refunded = folded.where("last_refund is not null and order_id is not null").groupBy(F.col("order_id").alias("id")).agg(
        F.max("last_refund.created_at").alias("_at")
    )
    turns = F.col("_at").isNotNull() & ~F.col("status").eqNullSafe("refunded")
    new = {
        "status": F.when(turns, "refunded").otherwise(F.col("status")),
        "updated_at": F.when(turns, F.greatest("updated_at", "_at")).otherwise(F.col("updated_at")),
    }
    return p, orders.join(refunded, "id", "left").select(*[new.get(c, F.col(c)).alias(c) for c in orders.columns])


def provider_differences(deliveries: DataFrame, payments: DataFrame) -> DataFrame:
    """(intent_id, issue, first_event_at): where the provider's events and the stored payments disagree.

    Issues: ``missing_payment`` (money taken, no payment row), ``not_settled``
    (money taken, payment still pending or failed), ``amount_differs``,
    ``refund_missing`` and ``no_event`` (a settled payment the provider never
    confirmed).  Both sides are reduced to one row per intent before they meet;
    any two of several amounts differ exactly if the smallest and the largest do.
    """
    v = F.try_parse_json("payload")
    intent = F.when(F.col("event_type").startswith("payment_intent."), F.try_variant_get(v, "$.object.id", "string")).when(
        F.col("event_type").startswith("charge."), F.try_variant_get(v, "$.object.payment_intent", "string"))
    total = F.try_variant_get(v, "$.object.metadata.total_eur", "string").try_cast("decimal(20,4)")
    told = deliveries.select(
        "event_id", "event_type", "created_at", "received_at", v.isNotNull().alias("valid"), intent.alias("intent_id"), total.alias("total"))
    succeeded, refunded = F.col("event_type") == "payment_intent.succeeded", F.col("event_type") == "charge.refunded"
    told = first_deliveries(told).where("intent_id is not null").groupBy("intent_id").agg(
        F.min("created_at").alias("first_event_at"), F.max(succeeded).alias("taken"), F.max(refunded).alias("refunded"),
        F.min(F.when(succeeded, F.col("total"))).alias("low"), F.max(F.when(succeeded, F.col("total"))).alias("high"),
    )
    status = F.coalesce("status", F.lit("pending"))
    stored = payments.where("payment_intent_id is not null").groupBy(F.col("payment_intent_id").alias("intent_id")).agg(
        F.lit(True).alias("stored"), F.max(status.isin("pending", "failed")).alias("unsettled"),
        F.max(~status.isin("refunded", "partially_refunded")).alias("unrefunded"),
        F.max(status.isin("succeeded", "refunded", "partially_refunded")).alias("settled"),
        F.min("amount_eur").alias("least"), F.max("amount_eur").alias("most"),
    )
    taken = F.coalesce("taken", F.lit(False))
    issues = {
        "missing_payment": taken & F.col("stored").isNull(),
        "not_settled": taken & F.col("unsettled"),
        "amount_differs": taken & ((F.col("low") != F.col("most")) | (F.col("high") != F.col("least"))),
        "refund_missing": F.col("refunded") & F.col("unrefunded"),
        "no_event": F.col("settled") & ~taken,
    }
    found = F.filter(F.array(*(F.when(holds, name) for name, holds in issues.items())), lambda i: i.isNotNull())
    return told.join(stored, "intent_id", "full").select("intent_id", F.explode(found).alias("issue"), "first_event_at")
