"""Order jobs against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.plans import orders

NAMES = ["order_history", "order_receipts", "orders_page", "validate_shipping_addresses", "abandoned_cart_run",
         "order_confirmations", "order_documents"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, duck_of, name):
    df = getattr(orders, name)(spark, data_root)
    got = spark_rows(df)
    assert got, "expected rows"
    want = duck_rows(duck_of(data_root), sql.text(name), df.columns)
    assert_same(got, want)


def test_new_intent_orders_match_reference_sql(spark, data_root, duck_of):
    df = orders.order_confirmation(spark, data_root)
    want = duck_rows(duck_of(data_root), sql.text("order_confirmation"), df.columns)
    assert_same(spark_rows(df), want)
