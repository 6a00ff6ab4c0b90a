"""The shop's books: new orders, settled payments, stock and coupon uses in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.money import is_revenue
from vitrina.operators import events, fulfilment
from vitrina.plans.common import shop
from vitrina.session import run_folder
from vitrina.sources.snapshots import current_edition, new_edition, publish_edition, read_or_empty, write_and_read
from vitrina.sources.tables import Shop, conform_schema, table_path


def _books() -> dict[str, tuple[str, list[str], Column]]:
    """Per written table: its key, the columns that a run may change, and the figure to add up."""
    return {
        "shop_orders": ("id", ["status"], F.when(is_revenue("status"), F.col("total_eur"))),
        "order_lines": ("id", ["quantity"], F.col("subtotal_eur")),
        "payments": ("id", ["status", "failure_message", "refund_amount_eur"], F.col("refund_amount_eur")),
        "products": ("id", ["stock"], F.col("stock")),
        "product_variants": ("id", ["stock"], F.col("stock")),
        "coupons": ("id", ["uses_count"], F.col("uses_count")),
        "coupon_uses": ("order_id", ["discount_eur"], F.col("discount_eur")),
    }


def _counted(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows inserted and updated, rows written and the control sum of a table."""
    key, changing, figure = _books()[name]
    compared = after.join(before.select(key, F.struct(*changing).alias("_before")), key, "left")
    known, same = F.col("_before").isNotNull(), F.struct(*changing).eqNullSafe(F.col("_before"))
    return compared.agg(
        F.count(F.when(~known, 1)).alias("inserted"), F.count(F.when(known & ~same, 1)).alias("updated"),
        F.count("*").alias("rows_after"), F.coalesce(F.sum(figure), F.lit(0)).cast("decimal(24,2)").alias("control"),
    ).select(F.lit(name).alias("table_name"), "*")


def shop_ledger_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turns paid intents into orders, settles all payment events and publishes every changed table under ``out``.

    Returns what happened to each table.  New rows get ids derived from their
    intent, and settling is a fold over all events, so a run that stopped
    midway can be repeated, and a run over the written tables changes nothing.
    The tables are written to a folder of their own and published together
    when all are there: who reads them by :func:`current_books` never sees new
    orders beside old stock, during a run or after one that stopped.  Beside
    them, events with invalid JSON are set aside in ``quarantine``, paid
    intents with an amount that is no number in ``unreadable_intents``.
    """
    t = shop(spark, root)
    books_root = out or run_folder(spark, "ledger")
    out = new_edition(books_root)

    def put(name: str, df: DataFrame) -> DataFrame:
        return write_and_read(df, table_path(out, name), "overwrite")

    t.payment_events.where(F.try_parse_json("payload").isNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    intents = fulfilment.new_paid_intents(t.payment_events, t.payments)
    put("unreadable_intents", fulfilment.unreadable_intents(t.payment_events, t.payments))
    new_orders = put("new_orders", fulfilment.intent_orders(intents))
    new_lines = put("new_order_lines", fulfilment.intent_order_lines(intents, t.products, t.product_variants))

    orders = new_orders.select(
        "*", F.col("order_id").alias("id"), F.col("paid_at").alias("created_at"), F.col("paid_at").alias("updated_at"))
    orders = t.shop_orders.unionByName(conform_schema(orders, "shop_orders"))
    payments = t.payments.unionByName(conform_schema(fulfilment.intent_payments(new_orders), "payments"))
    settling = events.settling_events(events.parse_events(t.payment_events))
    settled = put("settled", events.settle_per_payment(events.settlement_changes(settling, payments)))
    payments, orders = events.apply_settlement(payments, orders, settled)
    products, variants = fulfilment.decrement_stock(t.products, t.product_variants, new_lines)
    uses, coupons = fulfilment.record_coupon_uses(t.coupons, new_orders)
    earlier_uses = read_or_empty(spark, table_path(root, "coupon_uses"), uses.schema)

    books = {
        "shop_orders": (t.shop_orders, orders),
        "order_lines": (t.order_lines, t.order_lines.unionByName(conform_schema(new_lines, "order_lines"))),
        "payments": (t.payments, payments),
        "products": (t.products, products),
        "product_variants": (t.product_variants, variants),
        "coupons": (t.coupons, coupons),
        "coupon_uses": (earlier_uses, earlier_uses.unionByName(uses)),
    }
    counted = [_counted(name, before, put(name, after)) for name, (before, after) in books.items()]
    publish_edition(spark, books_root, out)
    report = counted[0]
    for part in counted[1:]:
        report = report.unionByName(part)
    return report


def current_books(spark: SparkSession, out: str) -> Shop:
    """The tables that the last finished run published under ``out``."""
    folder = current_edition(spark, out)
    if folder is None:
        raise ValueError(f"no books have been published under {out}")
    return Shop(spark, folder)
