"""The inbox of the contact form: messages that pass its checks, beside what support needs to know of the sender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import trim_ws
from vitrina.operators.orders import validate_contact_messages


def contact_inbox(requests: DataFrame, accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """(request_id, reason, topic_label, account_id, last_order_id) for every contact request.

    ``reason`` tells why the form refuses a message; then nothing else is set.
    The sender's account is the one with the smallest id among those with the
    address, and the latest order is one of that account or a guest order with
    the address.  Addresses are compared without case and outer white space.
    Orders are reduced to one row per account or address before they are joined.
    """
    messages = requests.where("action = 'contact'").select(
        F.col("id").alias("message_id"), F.col("first_name").alias("nombre"), "email", F.col("topic").alias("asunto"),
        F.col("message").alias("mensaje"))
    checked = validate_contact_messages(messages).join(messages.select("message_id", "email"), "message_id")
    checked = checked.withColumn("key", F.when(F.col("valid"), F.lower(trim_ws(F.col("email")))))
    owners = accounts.groupBy(F.lower(trim_ws(F.col("email"))).alias("key")).agg(F.min("id").alias("account_id"))
    latest = F.max(F.struct("created_at", "id"))
    own = orders.where("user_id is not null").groupBy(F.col("user_id").alias("account_id")).agg(latest.alias("own"))
    guest = orders.where("user_id is null and guest_email is not null").groupBy(
        F.lower(trim_ws(F.col("guest_email"))).alias("key")).agg(latest.alias("guest"))
    senders = checked.where("valid").select("key").distinct().join(owners, "key", "left").join(own, "account_id", "left").join(guest, "key", "left")
    senders = senders.select("key", "account_id", F.greatest("own", "guest")["id"].alias("last_order_id"))
    return checked.join(senders, "key", "left").select(
        F.col("message_id").alias("request_id"), "reason", F.when(F.col("valid"), F.col("topic_label")).alias("topic_label"),
        "account_id", "last_order_id")
