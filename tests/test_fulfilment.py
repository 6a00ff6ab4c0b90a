"""Turning paid intents and free quotes into orders: writes, reruns and ledgers."""

import os

from pyspark.sql import functions as F
from vitrina.plans import orders
from vitrina.sources.tables import SHOP_TABLES, read_table


def _root_with(tmp_path, base, replaced):
    """A table folder linking every table of ``base`` except those given as written folders."""
    root = tmp_path / "root"
    root.mkdir()
    for name in SHOP_TABLES:
        src = replaced.get(name)
        target = root / f"{name}.parquet"
        if src:
            os.symlink(src, target)
        else:
            os.symlink(os.path.join(base, f"{name}.parquet"), target)
    return str(root)


def test_confirmed_intents_are_not_confirmed_twice(spark, sf01, tmp_path):
    first = orders.order_confirmation(spark, sf01)
    n = first.count()
    assert n > 0
    out = str(tmp_path / "commit")
    written = orders.confirm_orders(spark, sf01, out)
    assert written["new_orders"].count() == n
    assert written["payments"].count() == read_table(spark, sf01, "payments").count() + n
    lines = written["new_order_lines"]
    units = {r["order_id"]: r["units"] for r in written["new_orders"].collect()}
    got = {r["order_id"]: r["u"] for r in lines.groupBy("order_id").agg(F.sum("quantity").alias("u")).collect()}
    assert {k: v for k, v in units.items() if v} == got
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    before = read_table(spark, sf01, "products").select("id", F.col("stock").alias("s0"))
    after = written["products"].select("id", F.col("stock").alias("s1"))
    diff = before.join(after, "id").join(sold.withColumnRenamed("product_id", "id"), "id", "left")
    assert diff.where(F.coalesce(F.col("s0") - F.col("s1"), F.lit(0)) != F.coalesce("q", F.lit(0))).count() == 0
    rerun_root = _root_with(tmp_path, sf01, {"payments": f"{out}/payments"})
    assert orders.order_confirmation(spark, rerun_root).count() == 0


def test_mail_lists_send_once_per_log(spark, sf01, tmp_path):
    log = str(tmp_path / "sent_abandoned")
    first = orders.abandoned_cart_run(spark, sf01, sent_log=log).count()
    assert first > 0
    assert orders.abandoned_cart_run(spark, sf01, sent_log=log).count() == 0
    assert spark.read.parquet(log).count() == first
    log2 = str(tmp_path / "sent_confirmations")
    assert orders.order_confirmations(spark, sf01, sent_log=log2).count() > 0
    assert orders.order_confirmations(spark, sf01, sent_log=log2).count() == 0
