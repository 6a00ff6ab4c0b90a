"""Jobs on customers' accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.account_book import updated_accounts
from vitrina.operators.deletions import deletion
from vitrina.plans.common import shop
from vitrina.session import run_folder
from vitrina.sources.snapshots import write_and_read
from vitrina.sources.tables import table_path


def current_favorites(requests: DataFrame, products: DataFrame) -> DataFrame:
    """(id, user_id, product_id, created_at): pairs whose last request was an add, for active products."""
    last = requests.where("action in ('add_favorite', 'remove_favorite')").groupBy("user_id", "product_id").agg(
        F.max(F.struct("requested_at", "id", "action")).alias("last"))
    return last.where("last.action = 'add_favorite'").join(
        products.where("is_active").select(F.col("id").alias("product_id")), "product_id", "left_semi"
    ).select("last.id", "user_id", "product_id", F.col("last.requested_at").alias("created_at"))


def account_erasure_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Erases the accounts whose owners asked for it, unless an order still needs them.

    Favourites and stock subscriptions go with the account; reviews and logged
    requests stay without it.  All five tables are written under ``out``.  They
    depend only on the tables under ``root``, so a run that stopped midway can
    be repeated, and a run over the written tables deletes nothing.
    """
    t = shop(spark, root)
    out = out or run_folder(spark, "account_erasure")
    asked = t.shop_requests.where("action = 'erase_account' and user_id is not null").select(F.col("user_id").alias("id")).distinct()
    asked = write_and_read(asked.join(t.accounts.select("id"), "id"), f"{out}/asked", "overwrite")
    # Subscriptions know an address, not an account.
    owners = t.accounts.join(asked, "id").select(F.col("id").alias("user_id"), F.lower("email").alias("_email"))
    subscriptions = t.stock_subscriptions.select("id", "product_id", F.lower("email").alias("_email")).join(owners, "_email")
    tables = {
        "accounts": t.accounts, "shop_orders": t.shop_orders, "product_reviews": t.product_reviews,
        "favorites": current_favorites(t.shop_requests, t.products), "stock_subscriptions": subscriptions,
        "request_log": t.request_log.withColumnRenamed("request_id", "id"),
    }
    found = deletion(tables, "accounts", asked)
    report = asked.select(F.col("id").alias("account_id")).join(
        found.refused.select(F.col("root").alias("account_id"), F.lit(True).alias("kept")), "account_id", "left")
    counts = {
        "reviews_detached": found.detached["product_reviews", "user_id"], "favorites_deleted": found.deleted["favorites"],
        "subscriptions_deleted": found.deleted["stock_subscriptions"], "requests_detached": found.detached["request_log", "user_id"],
    }
    for name, rows in counts.items():
        n = rows.distinct().groupBy(F.col("root").alias("account_id")).agg(F.count("*").alias(name))
        report = report.join(n, "account_id", "left")
    report = report.select("account_id", F.coalesce("kept", F.lit(False)).alias("kept"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
    for name in tables:
        if name != "shop_orders":
            whole = t.stock_subscriptions if name == "stock_subscriptions" else tables[name]
            after = found.applied(name, whole)
            after = after.withColumnRenamed("id", "request_id") if name == "request_log" else after
            after.write.mode("overwrite").parquet(table_path(out, name))
    return write_and_read(report, f"{out}/report", "overwrite")


def account_book_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Applies the journal of sign-ups, federated sign-ins and profile edits and writes the accounts table under ``out``.

    Returns one row per account created or left with a changed value.  The run
    depends only on the tables under ``root``, so one that stopped midway can
    be repeated, and new accounts get the same ids again.
    """
    t = shop(spark, root)
    out = out or run_folder(spark, "account_book")
    after = updated_accounts(t.accounts, t.shop_requests, run_folder(spark, "account_book_steps"))
    after = write_and_read(after, f"{out}/accounts_marked", "overwrite")
    after.drop("created_by", "changed").write.mode("overwrite").parquet(table_path(out, "accounts"))
    return after.where("changed").select(
        F.when(F.col("created_by").isNull(), F.col("id")).alias("account_id"), "created_by", "email", "first_name", "last_name",
        "phone", "google_id", "email_verified", "role",
    )
