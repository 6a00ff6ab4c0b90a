"""Report jobs against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.plans import reports

NAMES = [
    "sales_report", "admin_dashboard", "customer_order_stats", "product_monthly_sales", "coupon_performance",
    "coupon_usage", "refunds_by_month", "payment_reconciliation", "guest_order_linking", "checkout_funnel_by_day",
    "coupon_limit_breaches", "checkout_conversion_time", "bought_together", "customer_cohorts",
    "demand_forecast", "stock_outages", "net_line_revenue", "contact_inbox", "provider_reconciliation",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, duck_of, name):
    df = getattr(reports, name)(spark, data_root)
    got = spark_rows(df)
    want = duck_rows(duck_of(data_root), sql.text(name), df.columns)
    assert_same(got, want)
