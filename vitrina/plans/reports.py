"""Jobs behind the admin reports: each reads the shop tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import buying, contact, events, outages, sales
from vitrina.plans.common import AS_OF, shop


def sales_report(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30, k: int = 5) -> DataFrame:
    """Analytics report of one period (7, 30 or 90 days) as one nested row."""
    t = shop(spark, root)
    return sales.sales_report(t.shop_orders, t.order_lines, t.products, as_of=as_of, days=days, k=k)


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All-time order and revenue totals, active products, customers and the ten newest orders."""
    t = shop(spark, root)
    return sales.admin_dashboard(t.shop_orders, t.products, t.accounts)


def customer_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per account: orders, revenue orders, revenue, average ticket, first and last order."""
    return sales.customer_order_stats(shop(spark, root).shop_orders)


def product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, line revenue and orders per product and month from revenue orders."""
    t = shop(spark, root)
    return sales.product_monthly_sales(t.shop_orders, t.order_lines)


def coupon_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per coupon: revenue orders that used it, discount given, revenue, first and last use."""
    t = shop(spark, root)
    return sales.coupon_performance(t.coupons, t.shop_orders)


def coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Ledger count of uses beside each coupon's stored counter; the ledger is derived from orders."""
    t = shop(spark, root)
    return sales.coupon_usage(t.coupons, sales.coupon_ledger_from_orders(t.shop_orders))


def refunds_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly full and partial refund totals from payment records."""
    return sales.refunds_by_month(shop(spark, root).payments)


def order_total_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of revenue order totals per month."""
    return sales.order_total_quantiles_approx(shop(spark, root).shop_orders)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status or total disagrees with their payments, and orphan payments."""
    t = shop(spark, root)
    return sales.payment_reconciliation(t.shop_orders, t.payments)


def guest_order_linking(spark: SparkSession, root: str) -> DataFrame:
    """Guest orders linked to accounts by trimmed, lower-cased e-mail."""
    t = shop(spark, root)
    return sales.guest_order_linking(t.shop_orders, t.accounts)


def checkout_funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts started per day and how many converted, wait or were lost."""
    return sales.checkout_funnel_by_day(shop(spark, root).shop_orders)


def coupon_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Buyers who used a coupon more often than its per-user limit allows."""
    t = shop(spark, root)
    return sales.coupon_limit_breaches(t.shop_orders, t.coupons)


def checkout_conversion_time(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts started per day by how soon they were paid."""
    t = shop(spark, root)
    return sales.checkout_conversion_time(t.shop_orders, t.payments)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than chance."""
    t = shop(spark, root)
    return buying.bought_together(t.shop_orders, t.order_lines)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each month come back, and what they spend."""
    return buying.customer_cohorts(shop(spark, root).shop_orders)


def demand_forecast(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Expected sales of every active product in the next four weeks, beside its stock."""
    t = shop(spark, root)
    return buying.demand_forecast(t.shop_orders, t.order_lines, t.products, as_of)


def stock_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which products were out of stock, and the subscriptions waiting in each."""
    t = shop(spark, root)
    return outages.stock_outages(t.stock_changes, t.stock_subscriptions)


def net_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every sold line with its share of the order's discount, so that products add up to the shop's revenue."""
    t = shop(spark, root)
    return buying.net_line_revenue(t.shop_orders, t.order_lines)


def contact_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the contact form with their topic, the sender's account and latest order."""
    t = shop(spark, root)
    return contact.contact_inbox(t.shop_requests, t.accounts, t.shop_orders)


def provider_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payment intents whose provider events disagree with the shop's payments, one row per issue."""
    t = shop(spark, root)
    return events.provider_differences(t.payment_events, t.payments)
