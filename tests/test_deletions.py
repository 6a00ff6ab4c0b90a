"""Deletes that follow the shop's foreign keys, and the erasure of accounts."""

import os

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.operators.deletions import deletion
from vitrina.plans import accounts


def _tables(spark):
    """Made-up shop: product 1 was never sold, 2 was, 3 has a variant that was sold; account 7 has an order, 8 has none."""
    rows = {
        "categories": ("id long", [(1,), (2,)]),
        "products": ("id long, category_id long", [(1, 1), (2, 1), (3, 1)]),
        "product_variants": ("id long, product_id long", [(10, 1), (11, 1), (30, 3)]),
        "product_images": ("id long, product_id long", [(5, 1), (6, 2), (7, None)]),
        "accounts": ("id long", [(7,), (8,)]),
        "shop_orders": ("id long, user_id long, coupon_id long", [(100, 7, None), (101, None, 4)]),
        "order_lines": ("id long, order_id long, product_id long, product_variant_id long", [(1, 100, 2, None), (2, 101, None, 30)]),
        "payments": ("id long, order_id long", [(1, 100)]),
        "product_reviews": ("id long, product_id long, user_id long, order_id long",
                            [(1, 1, 8, None), (2, 2, 8, 101), (3, 2, 7, 100), (4, 2, None, None)]),
    }
    return {name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()}


def _after(spark, parent, ids):
    tables = _tables(spark)
    found = deletion(tables, parent, spark.createDataFrame([(i,) for i in ids], "id long"))
    left = {n: {tuple(r) for r in found.applied(n, df).collect()} for n, df in tables.items()}
    before = {n: {tuple(r) for r in df.collect()} for n, df in tables.items()}
    return {r.root for r in found.refused.collect()}, {n: (before[n] - left[n], left[n] - before[n]) for n in left if left[n] != before[n]}


def test_products_take_their_parts_along_unless_they_were_sold(spark):
    refused, changed = _after(spark, "products", [1, 2, 3, 99])
    assert refused == {2, 3}
    assert changed == {"products": ({(1, 1)}, set()), "product_variants": ({(10, 1), (11, 1)}, set()),
                       "product_images": ({(5, 1)}, set()), "product_reviews": ({(1, 1, 8, None)}, set())}


def test_reviews_outlive_accounts_and_orders(spark):
    refused, changed = _after(spark, "accounts", [7, 8])
    assert refused == {7}
    assert changed == {"accounts": ({(8,)}, set()),
                       "product_reviews": ({(1, 1, 8, None), (2, 2, 8, 101)}, {(1, 1, None, None), (2, 2, None, 101)})}
    refused, changed = _after(spark, "shop_orders", [100, 101])
    assert refused == {100}
    assert changed == {"shop_orders": ({(101, None, 4)}, set()), "order_lines": ({(2, 101, None, 30)}, set()),
                       "product_reviews": ({(2, 2, 8, 101)}, {(2, 2, 8, None)})}


def test_a_category_or_coupon_in_use_stays(spark):
    assert _after(spark, "categories", [1, 2]) == ({1}, {"categories": ({(2,)}, set())})


def test_erasures_match_reference_sql(spark, data_root, duck_of):
    df = accounts.account_erasure_run(spark, data_root)
    assert_same(spark_rows(df), duck_rows(duck_of(data_root), sql.text("account_erasure_run"), df.columns))


def test_a_second_erasure_deletes_nothing(spark, sf01, tmp_path):
    out = str(tmp_path / "erased")
    gone = {r.account_id for r in accounts.account_erasure_run(spark, sf01, out).collect() if not r.kept}
    assert gone
    for name in ("products", "shop_orders", "shop_requests"):
        os.symlink(f"{sf01}/{name}.parquet", f"{out}/{name}.parquet")
    for name in ("product_reviews", "favorites", "request_log"):
        left = spark.read.parquet(f"{out}/{name}.parquet").select("user_id").distinct().collect()
        assert not gone & {r.user_id for r in left}
    again = accounts.account_erasure_run(spark, out, str(tmp_path / "again"))
    assert again.count() and all(r.kept for r in again.collect())
