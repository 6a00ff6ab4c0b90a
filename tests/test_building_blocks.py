"""Small building blocks: schema conforming, outbox, contact form, stock view, picture keywords."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from vitrina.operators import catalog, orders
from vitrina.operators.outbox import log_entries, notification_outbox
from vitrina.sources.tables import SCHEMAS, conform_schema


def test_conform_schema_fills_defaults_and_keeps_nulls(spark):
    old = spark.createDataFrame([(1, "a", "a", D("9.90"), None), (2, "b", "b", D("1.00"), 4)],
                                "id long, name string, slug string, price_eur decimal(10,2), stock int")
    out = conform_schema(old, "products")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in SCHEMAS["products"]]
    rows = {r["id"]: r for r in out.collect()}
    assert rows[1]["stock"] is None and rows[2]["stock"] == 4
    assert rows[1]["purity"] == "925" and rows[1]["is_active"] is True and rows[1]["rating_avg"] == D("0.00")
    assert rows[1]["category_id"] is None


def test_outbox_skips_logged(spark):
    cand = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    log = spark.createDataFrame([(2, dt.datetime(2026, 1, 1))], "order_id long, sent_at timestamp")
    todo = notification_outbox(cand, log, ["order_id"])
    assert sorted(r[0] for r in todo.collect()) == [1, 3]
    entries = log_entries(todo, ["order_id"], "2026-07-01 00:00:00").collect()
    assert {r["sent_at"] for r in entries} == {dt.datetime(2026, 7, 1)}


def test_contact_messages(spark):
    # Messages are made up for the test.
    rows = [(1, "Ana", "ana@example.com", "talla", "Hola"), (2, "", "b@example.com", "otro", "x"),
            (3, "C", "c@example", "pedido", "x"), (4, "D", "d@example.com", "joyas", "x")]
    df = spark.createDataFrame(rows, "message_id long, nombre string, email string, asunto string, mensaje string")
    got = {r["message_id"]: (r["valid"], r["reason"], r["topic_label"]) for r in orders.validate_contact_messages(df).collect()}
    assert got == {1: (True, None, "Consulta de talla / medida"), 2: (False, "missing_field", "Otro"),
                   3: (False, "invalid_email", "Consulta sobre mi pedido"), 4: (True, None, "joyas")}


def test_stock_view_and_picture_keywords(spark):
    products = spark.createDataFrame(
        [(1, "Anillo Sello Oval", "x", 0, True), (2, "Collar largo", "y", 5, True), (3, "Broche", "z", None, True),
         (4, "Anillo", "w", 2, False)],
        "id long, name string, slug string, stock int, is_active boolean",
    )
    view = {r["product_id"]: (r["stock_status"], r["show_stock_count"]) for r in catalog.stock_status_view(products).collect()}
    assert view == {1: ("sin_stock", False), 2: ("stock_bajo", True), 3: ("disponible", False)}
    keys = [r[0] for r in products.orderBy("id").select(catalog.fallback_image_key(F.col("name"))).collect()]
    assert keys == ["anillo sello oval", "collar", "default", "anillo"]


def test_previous_value_and_count_before_across_buckets(spark):
    import random

    from vitrina.functions.ranking import count_before, previous_value

    rnd = random.Random(3)
    rows = [(k, s, rnd.randint(-2, 5), dt.datetime(2026, 1, 1) + dt.timedelta(hours=rnd.randint(0, 200)), rnd.randint(0, 1))
            for k in range(3) for s in rnd.sample(range(100), 30)]
    df = spark.createDataFrame(rows, "k long, seq long, v int, t timestamp, f int")
    got = {(r["k"], r["seq"]): r["p"] for r in previous_value(df, ["k"], "seq", "v", "p", bucket_size=7).collect()}
    for k in range(3):
        mine = sorted((s, v) for kk, s, v, _, _ in rows if kk == k)
        for i, (s, _) in enumerate(mine):
            assert got[(k, s)] == (mine[i - 1][1] if i else None)
    got = {(r["k"], r["seq"]): r["n"] for r in count_before(df, ["k"], "t", "f", "n", bucket_seconds=3600 * 24).collect()}
    for kk, s, _, t, _ in rows:
        want = sum(f for k2, _, _, t2, f in rows if k2 == kk and t2 < t)
        assert got[(kk, s)] == want
