"""Order jobs: histories, receipts, the admin list, address checks and mail lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.operators import fulfilment, orders
from vitrina.plans.common import AS_OF, shop
from vitrina.session import run_folder
from vitrina.sources.snapshots import read_or_empty, write_and_read

SENT_LOG_SCHEMA = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("sent_at", T.TimestampType())]
)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's orders with payment status and line count."""
    t = shop(spark, root)
    return orders.order_history(t.shop_orders, t.payments, t.order_lines)


def order_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipt fields of every order."""
    t = shop(spark, root)
    return orders.order_receipts(t.shop_orders, t.order_lines)


def orders_page(spark: SparkSession, root: str, status: str | None = "pending", page: int = 1, limit=20) -> DataFrame:
    """One page of the admin order list; by default the newest pending orders."""
    t = shop(spark, root)
    return orders.orders_page(t.shop_orders, t.accounts, t.payments, status=status, page=page, limit=limit)


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Admin order detail of every order: buyer, payment and lines with the products' current names."""
    t = shop(spark, root)
    return orders.order_documents(t.shop_orders, t.accounts, t.payments, t.order_lines, t.products)


def validate_shipping_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every order's shipping record checked against the checkout form rules."""
    t = shop(spark, root)
    return orders.validate_shipping_addresses(t.shop_orders, t.accounts)


def _send_once(spark: SparkSession, job: str, listed: DataFrame, sent_log: str | None, as_of: str) -> DataFrame:
    """Writes the listed rows, then appends their order ids to the sent log, and returns the written rows."""
    folder = run_folder(spark, job)
    out = write_and_read(listed, f"{folder}/listed")
    log = sent_log or f"{folder}/sent_log"
    out.select("order_id", F.lit(as_of).cast("timestamp").alias("sent_at")).write.mode("append").parquet(log)
    return out


def abandoned_cart_run(
    spark: SparkSession, root: str, as_of: str = AS_OF, delay_hours: int = 2, sent_log: str | None = None
) -> DataFrame:
    """One reminder per pending order whose checkout started over ``delay_hours`` ago.

    ``sent_log`` is the Parquet log of reminders already sent; each run appends
    to it, so a second run at the same ``as_of`` lists nothing.  Without a log
    path the run starts a fresh log (a first run).
    """
    t = shop(spark, root)
    log = read_or_empty(spark, sent_log, SENT_LOG_SCHEMA)
    listed = orders.abandoned_orders(t.shop_orders, t.accounts, t.order_lines, log, as_of, delay_hours)
    return _send_once(spark, "abandoned_cart", listed, sent_log, as_of)


def order_confirmations(spark: SparkSession, root: str, as_of: str = AS_OF, sent_log: str | None = None) -> DataFrame:
    """Order-confirmation mail list; each order is listed once across runs sharing ``sent_log``."""
    t = shop(spark, root)
    log = read_or_empty(spark, sent_log, SENT_LOG_SCHEMA)
    listed = orders.order_confirmations(
        t.payment_events, t.payments, t.shop_orders, t.accounts, t.order_lines, sent_log=log
    )
    return _send_once(spark, "order_confirmations", listed, sent_log, as_of)


ORDER_CONFIRMATION_COLUMNS = [
    "intent_id", "order_id", "status", "subtotal_eur", "shipping_eur", "discount_eur", "total_eur", "currency",
    "exchange_rate", "total_customer_currency", "coupon_id", "coupon_code", "line_count", "units",
]


def order_confirmation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turns succeeded intents that have no payment row yet into paid orders, and writes all that follows from them."""
    written = confirm_orders(spark, root, out or run_folder(spark, "order_confirmation"))
    return written["new_orders"].select(*ORDER_CONFIRMATION_COLUMNS)


def confirm_orders(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Commits the new intent orders: writes orders, lines, payments, stock and coupon snapshots under ``out``.

    Every output is derived from the same input snapshot with ids that are the
    same on every run, so a run that stopped midway can be repeated.  The
    payments snapshot holds the new intents, so running on the written snapshot
    finds nothing new.
    """
    t = shop(spark, root)

    def put(name: str, df: DataFrame) -> DataFrame:
        return write_and_read(df, f"{out}/{name}", "overwrite")

    intents = fulfilment.new_paid_intents(t.payment_events, t.payments)
    new_orders = put("new_orders", fulfilment.intent_orders(intents))
    lines = put("new_order_lines", fulfilment.intent_order_lines(intents, t.products, t.product_variants))
    payments = t.payments.unionByName(fulfilment.intent_payments(new_orders), allowMissingColumns=True)
    products, variants = fulfilment.decrement_stock(t.products, t.product_variants, lines)
    uses, coupons = fulfilment.record_coupon_uses(t.coupons, new_orders)
    return {
        "payments": put("payments", payments),
        "products": put("products", products),
        "product_variants": put("product_variants", variants),
        "coupon_uses": put("coupon_uses", uses),
        "coupons": put("coupons", coupons),
        "new_orders": new_orders,
        "new_order_lines": lines,
    }
