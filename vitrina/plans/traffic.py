"""Request-log and webhook-delivery jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import events, traffic
from vitrina.plans.common import shop


def distinct_clients_by_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients per UTC day."""
    return traffic.distinct_clients_by_day_approx(shop(spark, root).request_log)


def top_clients_approx(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The heaviest clients of the whole request log."""
    return traffic.top_clients(shop(spark, root).request_log, k)


def rate_limit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every request the shop's rate limits would refuse, replayed from the request log."""
    return traffic.rate_limit_audit(shop(spark, root).request_log)


def event_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Webhook delivery audit per event type."""
    return events.event_delivery_lag(shop(spark, root).payment_events)


def site_visits(spark: SparkSession, root: str) -> DataFrame:
    """The request log grouped into visits, and how far each got towards an order."""
    return traffic.site_visits(shop(spark, root).request_log)
