"""Streaming jobs: equal to their reference SQL, and a restart from the checkpoint neither loses nor repeats."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from vitrina.streaming import traffic


def _land(df, folder, parts):
    """Writes ``df`` as ``parts`` files into ``folder``, one call per part, returning the part paths."""
    paths = []
    for i, part in enumerate(parts):
        p = os.path.join(folder, f"part-{i:03d}")
        df.where(part).coalesce(1).write.parquet(p + ".tmp")
        paths.append(p)
    return paths


def test_first_delivery_counts_and_early_events_wait_for_their_payment(spark, tmp_path):
    """Deliveries made up for the test: event e1 comes twice with different payloads, e2 before its payment exists."""
    from vitrina.operators import events as ev
    from vitrina.streaming import settlement

    def delivery(event, kind, day, received, about):
        return (event, f"payment_intent.{kind}", f"2026-01-{day:02}", f"2026-02-{received:02}", '{"object": {"id": "%s"}}' % about)

    rows = [delivery("e1", "payment_failed", 3, 9, "pi_1"), delivery("e1", "succeeded", 2, 5, "pi_1"), delivery("e2", "succeeded", 4, 6, "pi_2")]
    names = ["event_id", "event_type", "created_at", "received_at", "payload"]
    log = spark.createDataFrame(rows, names).withColumns({c: F.to_timestamp(c) for c in ("created_at", "received_at")})
    orders = spark.createDataFrame([(10, "pending", None), (20, "pending", None)], "id long, status string, updated_at timestamp")
    payments = spark.createDataFrame(
        [(1, 10, "pi_1"), (2, 20, "pi_2")], "id long, order_id long, payment_intent_id string"
    ).selectExpr("*", "cast(null as string) charge_id", "'pending' status", "cast(null as string) failure_message",
                 "cast(null as decimal(10,2)) refund_amount_eur", "cast(null as timestamp) updated_at")
    log.write.parquet(str(tmp_path / "log"))
    folder = str(tmp_path / "settle")

    def run(known):
        stream = spark.readStream.schema(log.schema).parquet(str(tmp_path / "log"))
        settled = settlement.run_settlement(spark, stream, known, orders, folder)
        return {(r.payment_id, r.status) for r in settled.collect()}, [r.event_id for r in spark.read.parquet(f"{folder}/waiting").collect()]

    assert run(payments.where("id = 1")) == ({(1, "succeeded")}, ["e2"])
    assert run(payments) == ({(1, "succeeded"), (2, "succeeded")}, [])
    assert {(r.payment_id, r.status) for r in ev.webhook_settlement(log, payments, orders).collect()} == {(1, "succeeded"), (2, "succeeded")}


def test_abandonment_stream_equals_batch_twin(spark, sf01, tmp_path):
    import datetime as dt

    from vitrina.streaming import abandonment

    t0 = dt.datetime(2026, 1, 1)
    h = lambda n: t0 + dt.timedelta(hours=n)
    rows = [
        (1, "status", "pending", h(0), 0), (1, "checkout_started", None, h(1), 1),  # still pending at 3h: alert
        (2, "status", "pending", h(0), 0), (2, "checkout_started", None, h(1), 1), (2, "status", "paid", h(2), 2),
        (3, "status", "pending", h(0), 0), (3, "checkout_started", None, h(2), 1), (3, "checkout_started", None, h(1), 2),
        (3, "status", "paid", h(3.5), 3),  # earliest start counts: deadline 3h, paid later: alert
        (4, "status", "pending", h(0), 0),  # never started: no alert
        (5, "checkout_started", None, h(1), 1), (5, "status", "paid", h(2), 2), (5, "status", "pending", h(0), 0),
        (6, "status", "pending", h(0), 0), (6, "checkout_started", None, h(20), 1),  # decided in the second file
        (9, "status", "pending", h(40), 0),  # advances the watermark
    ]
    schema = "order_id long, kind string, status string, ts timestamp, seq long"
    landing = tmp_path / "events"
    spark.createDataFrame(rows[:12], schema).coalesce(1).write.parquet(str(landing / "a"))
    folder = str(tmp_path / "ab")
    src = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(landing))
    abandonment.run_abandonment_alerts(spark, src, folder)
    spark.createDataFrame(rows[12:], schema).coalesce(1).write.parquet(str(landing / "b"))
    src = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(landing))
    got = abandonment.run_abandonment_alerts(spark, src, folder)
    events = spark.createDataFrame(rows, schema)
    want = abandonment.abandonment_alerts_batch(events, "2026-01-02 15:00:00")
    assert sorted(r["order_id"] for r in got.collect()) == [1, 3, 6]
    assert_same(spark_rows(got), spark_rows(want.select(*got.columns)))


def test_restock_stream_equals_batch(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal as D

    from tests.test_changes import frame
    from vitrina.operators.account_changes import restock_alerts
    from vitrina.streaming import restock

    t0 = dt.datetime(2026, 1, 1)
    products = frame(spark, "products", [
        {"id": 1, "name": "a", "slug": "a", "price_eur": D("1"), "stock": 0},
        {"id": 2, "name": "b", "slug": "b", "price_eur": D("1"), "stock": -1},
        {"id": 3, "name": "c", "slug": "c", "price_eur": D("1"), "stock": None},
    ])
    alerts = spark.createDataFrame([
        (1, "a@example.com", t0, None), (1, "late@example.com", t0 + dt.timedelta(days=2), None),
        (2, "b@example.com", t0, None), (3, "c@example.com", t0, None),
    ], "product_id long, email string, created_at timestamp, notified_at timestamp")
    rows = [(1, 1, t0 + dt.timedelta(days=1), 5), (2, 1, t0 + dt.timedelta(days=1), 5), (3, 1, t0 + dt.timedelta(days=1), 2),
            (1, 2, t0 + dt.timedelta(days=3), 0), (1, 3, t0 + dt.timedelta(days=4), 2), (3, 2, t0 + dt.timedelta(days=5), 0)]
    schema = "product_id long, seq long, ts timestamp, stock int"
    landing = tmp_path / "changes"
    spark.createDataFrame(rows[:3], schema).coalesce(1).write.parquet(str(landing / "a"))
    folder = str(tmp_path / "rs")
    src = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(landing))
    restock.run_restock_notices(spark, src(), products, alerts, folder)
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.parquet(str(landing / "b"))
    got = restock.run_restock_notices(spark, src(), products, alerts, folder)
    want = restock_alerts(spark.createDataFrame(rows, schema), products, alerts)
    assert_same(spark_rows(got), spark_rows(want.select(*got.columns)))


def test_many_orders_share_few_entries_of_the_state_store(spark, tmp_path, monkeypatch):
    import datetime as dt
    import random

    from vitrina.streaming import abandonment

    monkeypatch.setattr(abandonment, "BLOCKS", 4)
    rng = random.Random(5)
    rows = []
    for order in range(150):
        at = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=10 * (order // 2 + rng.randrange(24)))
        rows += [(order, "checkout_started", None, at(), 0) for _ in range(rng.randrange(3))]
        rows += [(order, "status", rng.choice(["pending", "paid"]), at(), i) for i in range(1, 1 + rng.randrange(4))]
    rows = sorted(rows, key=lambda r: r[3]) + [(1000, "status", "pending", dt.datetime(2026, 1, 9), 0)]
    schema = "order_id long, kind string, status string, ts timestamp, seq long"
    source = str(tmp_path / "events")
    for start in range(0, len(rows), 150):
        spark.createDataFrame(rows[start:start + 150], schema).coalesce(1).write.mode("append").parquet(source)
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    query = (
        abandonment.alert_stream(events).writeStream.format("memory").queryName("few_entries").outputMode("append")
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    want = abandonment.abandonment_alerts_batch(spark.createDataFrame(rows, schema), "2026-01-08 00:00:00").collect()
    assert sorted(map(tuple, spark.table("few_entries").collect())) == sorted(map(tuple, want)) != []
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4


def test_request_volume_shuffles_only_what_it_counts(spark):
    """Made-up requests, one shipped twice, one without a path or a client."""
    import datetime as dt
    import re

    from vitrina.sources.tables import SCHEMAS

    noon = dt.datetime(2026, 1, 1, 12)
    rows = [
        (1, noon, "GET", "/api/products/1", "9.9.9.9", "1.1.1.1, 9.9.9.9", None, None),
        (2, noon + dt.timedelta(seconds=59), "GET", "/api/products/2/", "1.1.1.1", None, None, None),
        (3, noon, "GET", None, None, None, None, None),
    ]
    counts = traffic.client_minute_counts(spark.createDataFrame(rows + rows[:1], SCHEMAS["request_log"]))
    assert {tuple(r) for r in counts.collect()} == {(noon, "/api/products/*", "1.1.1.1", 2), (noon, None, "unknown", 1)}
    below = counts._jdf.queryExecution().analyzed().toString().split("Deduplicate")[1].splitlines()[1]
    assert re.findall(r" AS (\w+)#\d+", below) == ["minute", "route", "client"]
