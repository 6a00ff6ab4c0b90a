"""The run over the shop's books: figures per table, written values, and runs that are repeated."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.plans import ledger


def test_matches_reference_sql(spark, data_root, duck_of):
    df = ledger.shop_ledger_update(spark, data_root)
    assert_same(spark_rows(df), duck_rows(duck_of(data_root), sql.text("shop_ledger_update"), df.columns))


def test_repeated_runs_change_nothing(spark, sf01, tmp_path):
    out = str(tmp_path / "books")
    first = spark_rows(ledger.shop_ledger_update(spark, sf01, out))
    assert sum(r["inserted"] for r in first) > 0
    assert_same(spark_rows(ledger.shop_ledger_update(spark, sf01, out)), first)
    books = ledger.current_books(spark, out).root
    for path in glob.glob(f"{sf01}/*.parquet"):
        if not os.path.exists(os.path.join(books, os.path.basename(path))):
            os.symlink(path, os.path.join(books, os.path.basename(path)))
    second = spark_rows(ledger.shop_ledger_update(spark, books, str(tmp_path / "again")))
    assert [(r["inserted"], r["updated"]) for r in second] == [(0, 0)] * 7
    assert_same([r["control"] for r in second], [r["control"] for r in first])


def test_readers_see_whole_editions_only(spark, sf01, tmp_path, monkeypatch):
    out = str(tmp_path / "books")
    with pytest.raises(ValueError):
        ledger.current_books(spark, out)
    ledger.shop_ledger_update(spark, sf01, out)
    books = ledger.current_books(spark, out)
    orders, stock = books.shop_orders.count(), books.products.agg(F.sum("stock")).first()

    def stop(*args):
        raise RuntimeError("stopped while writing the stock")

    monkeypatch.setattr(ledger.fulfilment, "record_coupon_uses", stop)
    with pytest.raises(RuntimeError):
        ledger.shop_ledger_update(spark, sf01, out)
    after = ledger.current_books(spark, out)
    assert after.root == books.root
    assert (after.shop_orders.count(), after.products.agg(F.sum("stock")).first()) == (orders, stock)
    monkeypatch.undo()
    ledger.shop_ledger_update(spark, sf01, out)
    assert ledger.current_books(spark, out).root != books.root
    assert books.shop_orders.count() == orders
