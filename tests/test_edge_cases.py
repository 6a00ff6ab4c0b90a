"""Threshold and rule cases on small hand-built rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vitrina.operators import catalog, traffic
from vitrina.operators.catalog_changes import nearest_size, size_chart
from vitrina.sources.tables import SCHEMAS

AS_OF = "2026-07-01 00:00:00"


def frame(spark, name, rows):
    """A typed shop table from partial rows (missing columns are NULL)."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _catalog(spark):
    products = frame(spark, "products", [
        {"id": 1, "name": "a", "slug": "a", "price_eur": D("79.99"), "stock": 10, "is_active": True},
        {"id": 2, "name": "b", "slug": "b", "price_eur": D("10.35"), "stock": 3, "is_active": True},
        {"id": 3, "name": "c", "slug": "c", "price_eur": D("20.00"), "stock": 5, "is_active": False},
        {"id": 4, "name": "d", "slug": "d", "price_eur": D("0.00"), "stock": 5, "is_active": True},
        {"id": 5, "name": "e", "slug": "e", "price_eur": D("42.00"), "stock": None, "is_active": True},
        {"id": 6, "name": "f", "slug": "f", "price_eur": D("28.00"), "stock": 9, "is_active": True},
        {"id": 7, "name": "g", "slug": "g", "price_eur": D("84.00"), "stock": 9, "is_active": True},
    ])
    variants = frame(spark, "product_variants", [
        {"id": 11, "product_id": 1, "name": "v", "stock": 0, "price_extra": D("1.00")},
        {"id": 12, "product_id": 2, "name": "v", "stock": 9, "price_extra": None},
        {"id": 13, "product_id": 6, "name": "v", "stock": 9, "price_extra": D("2.50")},
    ])
    coupons = frame(spark, "coupons", [
        {"id": 100, "code": "TEN", "discount_type": "percent", "discount_value": D("10.00"), "min_order_eur": D("0.00"),
         "uses_count": 0, "is_active": True},
        {"id": 101, "code": "FIVE", "discount_type": "fixed", "discount_value": D("5.00"), "min_order_eur": D("30.00"),
         "max_uses": 500, "uses_count": 0, "is_active": True},
        {"id": 102, "code": "ALL", "discount_type": "percent", "discount_value": D("100.00"), "min_order_eur": D("0.00"),
         "uses_count": 0, "is_active": True},
        {"id": 103, "code": "OLD", "discount_type": "percent", "discount_value": D("10.00"), "min_order_eur": D("0.00"),
         "uses_count": 0, "is_active": True, "valid_until": dt.datetime(2026, 7, 1)},
        {"id": 104, "code": "NOMIN", "discount_type": "percent", "discount_value": D("10.00"), "min_order_eur": None,
         "uses_count": 0, "is_active": True},
    ])
    return products, variants, coupons


def test_stock_bands(spark):
    df = spark.createDataFrame([(-1,), (0,), (3,), (4,), (10,), (11,), (None,)], "stock int")
    got = [r[0] for r in df.select(catalog.stock_status(F.col("stock"))).collect()]
    assert got == ["pocas_unidades", "sin_stock", "pocas_unidades", "stock_bajo", "stock_bajo", "disponible", "disponible"]


def test_rate_limit_window_anchored_at_first_hit(spark, monkeypatch):
    monkeypatch.setattr(traffic, "GENERAL_POLICY", ("general", 60, 2))
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i + 1, t0 + dt.timedelta(seconds=s), "GET", "/api/x", "1.2.3.4", None, None, None)
            for i, s in enumerate([0, 10, 59, 60, 61, 130])]
    rows.append((3, t0 + dt.timedelta(seconds=59), "GET", "/api/x", "1.2.3.4", None, None, None))  # a repeated row
    log = spark.createDataFrame(rows, SCHEMAS["request_log"])
    denied = traffic.rate_limit_audit(log).collect()
    assert [(r["request_id"], r["hit_number"], r["retry_after_s"]) for r in denied] == [(3, 3, 1)]


def test_rate_limit_route_policy_after_general(spark, monkeypatch):
    monkeypatch.setattr(traffic, "GENERAL_POLICY", ("general", 60, 3))
    t0 = dt.datetime(2026, 1, 1)
    login = "/api/auth/login"
    # Eleven POSTs a minute apart: the general policy never refuses, the login policy refuses the eleventh.
    rows = [(i + 1, t0 + dt.timedelta(minutes=i), "POST", login, "9.9.9.9", None, None, None) for i in range(11)]
    # Four quick POSTs later: the general policy refuses the fourth, which then does not count for login.
    rows += [(100 + i, t0 + dt.timedelta(hours=2, seconds=i), "POST", login, "9.9.9.9", None, None, None) for i in range(4)]
    log = spark.createDataFrame(rows, SCHEMAS["request_log"])
    got = sorted((r["request_id"], r["policy"], r["hit_number"]) for r in traffic.rate_limit_audit(log).collect())
    assert got == [(11, "login", 11), (103, "general", 4)]


def test_client_from_forwarded_for(spark):
    df = spark.createDataFrame(
        [(" 203.0.113.9 , 10.0.0.1", "10.0.0.1"), ("", "10.0.0.2"), (None, None), ("  ,x", "10.0.0.3")],
        "xff string, ip string",
    )
    from vitrina.functions.text import client_of

    got = [r[0] for r in df.select(client_of(F.col("xff"), F.col("ip"))).collect()]
    assert got == ["203.0.113.9", "10.0.0.2", "unknown", "10.0.0.3"]


def test_nearest_ring_size(spark):
    m = spark.createDataFrame(
        [(1, "circumference", D("52.00")), (2, "circumference", D("39.50")), (3, "diameter", D("23.00")),
         (4, "diameter", D("14.80")), (5, "diameter", D("14.15")), (6, "diameter", D("10.00"))],
        "measurement_id long, kind string, value_mm decimal(6,2)",
    )
    got = {r["measurement_id"]: r["size_es"] for r in nearest_size(m, size_chart(spark)).collect()}
    assert got == {1: 14, 2: None, 3: 23, 4: 8, 5: 6, 6: 6}


def test_mean_half_up_exact(spark):
    from vitrina.functions.money import mean_half_up

    df = spark.createDataFrame([(D("10.01"), 2), (D("-10.01"), 2), (D("13"), 3), (D("0"), 0)], "s decimal(20,2), n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [D("5.01"), D("-5.01"), D("4.33"), None]


def test_first_deliveries_skip_logged_events(spark):
    from vitrina.operators.events import dedup_payment_events

    t0 = dt.datetime(2026, 1, 1)
    # Webhook payloads are made up for the test; the last one is truncated.
    rows = [("e1", "charge.refunded", t0, t0 + dt.timedelta(seconds=5), '{"object":{"id":"ch_1","amount_refunded":500}}'),
            ("e1", "charge.refunded", t0, t0 + dt.timedelta(hours=5), '{"object":{"id":"ch_1","amount_refunded":500}}'),
            ("e2", "payout.paid", t0, t0 + dt.timedelta(seconds=1), '{"object":{"id":"po_1"}}'),
            ("e3", "charge.refunded", t0, t0, '{"object":{"id":"ch_')]
    deliveries = spark.createDataFrame(rows, SCHEMAS["payment_events"])
    log = spark.createDataFrame([("e2",)], "event_id string")
    got = {r["event_id"]: r["received_at"] for r in dedup_payment_events(deliveries, log).collect()}
    assert got == {"e1": t0 + dt.timedelta(seconds=5)}
