"""Mail jobs: each lists what is due, logs it as sent and marks the subscriptions it answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import mail
from vitrina.operators.account_changes import PRODUCT_LINK_PREFIX
from vitrina.operators.outbox import log_entries, notification_outbox
from vitrina.plans.common import AS_OF, shop
from vitrina.session import run_folder
from vitrina.sources.snapshots import read_or_empty, write_and_read

SENT_MAIL = "kind string, entity_id long, sent_at timestamp"


def _marked(subscriptions: DataFrame, notified: DataFrame, at: str) -> DataFrame:
    """``subscriptions`` with ``notified_at`` set on those whose id is in ``notified``."""
    told = notified.select("id", F.lit(at).cast("timestamp").alias("_at")).distinct()
    notified_at = F.coalesce("notified_at", "_at").alias("notified_at")
    return subscriptions.join(told, "id", "left").select(*[notified_at if c == "notified_at" else c for c in subscriptions.columns])


def customer_mail_run(spark: SparkSession, root: str, as_of: str = AS_OF, folder: str | None = None) -> DataFrame:
    """All mail due by ``as_of`` that the log of sent mail in ``folder`` doesn't hold yet.

    The returned mails are appended to that log, and the subscriptions are
    written there with the time of their notice.  The list is stored before it
    is logged, so a run that stopped in between lists the same mails again.
    """
    t = shop(spark, root)
    folder = folder or run_folder(spark, "customer_mail")
    log = read_or_empty(spark, f"{folder}/sent", spark.createDataFrame([], SENT_MAIL).schema)
    due = mail.customer_mail(t.payment_events, t.payments, t.shop_orders, t.accounts, t.stock_changes, t.stock_subscriptions, as_of)
    listed = write_and_read(notification_outbox(due, log, ["kind", "entity_id"]), run_folder(spark, "customer_mail"))
    log_entries(listed, ["kind", "entity_id"], as_of).write.mode("append").parquet(f"{folder}/sent")
    told = spark.read.parquet(f"{folder}/sent").where("kind = 'restock_notice'").select(F.col("entity_id").alias("id"))
    _marked(t.stock_subscriptions, told, as_of).write.mode("overwrite").parquet(f"{folder}/stock_subscriptions.parquet")
    return listed


def restock_alert_run(spark: SparkSession, root: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Back-in-stock notices from the stock log: each open subscription once, at its product's first restock.

    The subscriptions are written under ``out`` with the time of their notice.
    """
    t = shop(spark, root)
    out = out or run_folder(spark, "restock_alerts")
    notices = write_and_read(mail.restock_notices(t.stock_changes, t.stock_subscriptions), f"{out}/notices", "overwrite")
    _marked(t.stock_subscriptions, notices, as_of).write.mode("overwrite").parquet(f"{out}/stock_subscriptions.parquet")
    links = t.products.select(F.col("id").alias("product_id"), F.concat(F.lit(PRODUCT_LINK_PREFIX), F.col("slug")).alias("product_link"))
    return notices.join(links, "product_id", "left").select(
        F.col("id").alias("subscription_id"), "product_id", "email", "restocked_at", "product_link")
