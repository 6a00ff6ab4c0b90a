"""Every mail the shop owes its customers, as one list: confirmations, reminders and back-in-stock notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.joins import left_join_keyed
from vitrina.functions.ranking import next_at_or_after, previous_value
from vitrina.operators.orders import abandoned_checkouts, confirming_events
from vitrina.operators.outages import WEEK_US


def restocks(changes: DataFrame) -> DataFrame:
    """(product_id, restocked_at): when a product's stock went from exactly 0 (or NULL) to above 0.

    ``changes`` (id, product_id, changed_at, stock) is the stock log.  Copies
    of a change count once, changes of one instant apply by id, and a product's
    first change is no restock.
    """
    level = F.coalesce("stock", F.lit(0)).alias("level")
    steps = changes.groupBy("product_id", "changed_at").agg(F.array_sort(F.collect_set(F.struct("id", level))).alias("steps"))
    steps = steps.select("product_id", "changed_at", F.unix_micros("changed_at").alias("at_us"), F.col("steps.level").alias("levels"))
    steps = previous_value(steps.withColumn("last", F.element_at("levels", -1)), ["product_id"], "at_us", "last", "before", WEEK_US)
    pairs = F.zip_with(F.concat(F.array("before"), F.slice("levels", 1, F.size("levels") - 1)), "levels", lambda a, b: (a == 0) & (b > 0))
    return steps.where(F.exists(pairs, lambda back: F.coalesce(back, F.lit(False)))).select(
        "product_id", F.col("changed_at").alias("restocked_at"))


def restock_notices(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """(id, product_id, email, restocked_at) of each open subscription whose product came back at or after its creation."""
    pending = subscriptions.where("notified_at is null").select("id", "product_id", "email", "created_at")
    found = next_at_or_after(pending, restocks(changes), ["product_id"], "created_at", "restocked_at", "restocked_at")
    return found.where("restocked_at is not null").drop("created_at")


def customer_mail(
    events: DataFrame, payments: DataFrame, orders: DataFrame, accounts: DataFrame,
    stock_changes: DataFrame, subscriptions: DataFrame, as_of: str, delay_hours: int = 2,
) -> DataFrame:
    """(kind, entity_id, email, due_at): one row per mail due by ``as_of``.

    ``entity_id`` is the order of an ``order_confirmation`` or a
    ``checkout_reminder``, and the subscription of a ``restock_notice``.
    Recipients are as stored; an order without one gets no mail.
    """
    buyers = orders.select(F.col("id").alias("order_id"), "user_id", "guest_email").join(confirming_events(events, payments), "order_id")
    buyers = left_join_keyed(buyers, accounts.select(F.col("id").alias("user_id"), "email"), "user_id")
    parts = {
        "order_confirmation": buyers.select("order_id", F.coalesce("email", "guest_email").alias("email"), "event_at"),
        "checkout_reminder": abandoned_checkouts(orders, accounts, None, as_of, delay_hours).select(
            "order_id", "email", F.col("checkout_started_at") + F.make_dt_interval(F.lit(0), F.lit(delay_hours))),
        "restock_notice": restock_notices(stock_changes, subscriptions).select("id", "email", "restocked_at"),
    }
    due = None
    for kind, mails in parts.items():
        part = mails.toDF("entity_id", "email", "due_at").select(F.lit(kind).alias("kind"), "*")
        due = part if due is None else due.unionByName(part)
    return due.where("email is not null")
