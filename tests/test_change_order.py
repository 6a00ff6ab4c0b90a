"""Change batches whose rows depend on each other, and numbering of large tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vitrina.functions.ranking import global_rank
from vitrina.operators.account_changes import resolve_identities
from vitrina.operators.catalog_changes import expand_variants, import_products, reorder_images
from vitrina.operators.order_changes import apply_deletes, upsert_coupons


def test_every_rank_once_in_a_large_wide_table(spark):
    wide = spark.range(600_000).select(
        F.col("id"), (F.xxhash64("id") % 1000).alias("day"), F.repeat(F.sha2(F.col("id").cast("string"), 512), 3).alias("body")
    )
    ranks = global_rank(wide, [F.col("day"), F.col("id")], partitions=16)
    got = ranks.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(got) == (1, 600_000, 600_000)


def test_a_rejected_row_does_not_block_a_later_one(spark):
    rows = [(1, 11, "ring", "nowhere"), (2, 12, "ring", "rings"), (3, 13, "ring", "rings"), (4, 14, None, "rings")]
    batch = spark.createDataFrame(rows, "seq long, new_id long, slug string, category_slug string").selectExpr(
        "*", "'n' name", "null description", "null material", "1.0 price_eur", "cast(null as int) stock",
        "cast(null as string) purity", "cast(null as boolean) is_featured")
    categories = spark.createDataFrame([(5, "rings")], "id long, slug string")
    out = import_products(batch, categories, spark.createDataFrame([], "slug string")).orderBy("seq").collect()
    assert [r.outcome for r in out] == ["unknown_category", "inserted", "duplicate_slug", "missing_slug"]


def test_gallery_lists_in_one_batch_or_two(spark):
    images = spark.createDataFrame([(i, 9, i + 10) for i in (1, 2, 3)], "id long, product_id long, position int")
    lists = spark.createDataFrame([(9, 1, [3, 2, 1]), (9, 2, [2])], "product_id long, seq long, image_ids array<long>")
    once = {r.id: r.position for r in reorder_images(images, lists).collect()}
    twice = reorder_images(reorder_images(images, lists.where("seq = 1")), lists.where("seq = 2"))
    assert once == {r.id: r.position for r in twice.collect()} == {3: 0, 2: 0, 1: 2}


def test_variant_ids_of_long_size_lists(spark):
    products = spark.createDataFrame([(1, "a"), (2, "a")], "id long, list_key string")
    sizes = spark.createDataFrame([("a", [str(i) for i in range(250)], 0)], "list_key string, sizes array<string>, stock int")
    assert expand_variants(products, sizes).select("id").distinct().count() == 500


def test_a_row_is_deleted_once(spark):
    reviews = spark.createDataFrame([(1, 7)], "id long, user_id long")
    deletes = spark.createDataFrame(
        [(1, "review", 1, None, 8), (2, "review", 1, None, 7), (3, "review", 1, None, 7)],
        "seq long, kind string, target_id long, product_id long, requester_id long")
    out = apply_deletes(
        reviews, spark.createDataFrame([], "id long, product_id long"), spark.createDataFrame([], "id long"),
        spark.createDataFrame([], "coupon_id long"), spark.createDataFrame([(7, "customer"), (8, "customer")], "id long, role string"),
        deletes)
    assert [r.outcome for r in out["outcomes"].orderBy("seq").collect()] == ["forbidden", "deleted", "not_found"]
    assert out["product_reviews"].count() == 0


def test_one_alert_per_order_over_several_runs(spark, tmp_path):
    """Made-up events: a status before the checkout, a payment in time, and a second checkout days later."""
    from vitrina.streaming.abandonment import abandonment_alerts_batch, run_abandonment_alerts

    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2026, 1, day, hour)

    runs = [
        [(1, "status", "pending", at(1, 0), 1), (1, "checkout_started", None, at(1, 1), 2), (2, "status", "pending", at(1, 0), 3)],
        [(3, "status", "paid", at(4, 0), 4), (2, "checkout_started", None, at(4, 1), 5)],
        [(2, "status", "paid", at(4, 2), 6), (1, "checkout_started", None, at(6, 1), 7), (9, "status", "pending", at(8, 0), 8)],
        [(9, "status", "pending", at(9, 0), 9)],
    ]
    schema = "order_id long, kind string, status string, ts timestamp, seq long"
    source = str(tmp_path / "events")
    for rows in runs:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        alerts = run_abandonment_alerts(spark, spark.readStream.schema(schema).parquet(source), str(tmp_path / "out"))
    expected = abandonment_alerts_batch(spark.read.schema(schema).parquet(source), "2026-01-08 00:00:00")
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, expected.collect())) == [(1, at(1, 1), at(1, 3))]


def test_sign_ins_equal_a_replay_one_after_the_other(spark):
    """Made-up sign-ins of few people who mix ids and addresses, on accounts with and without an id."""
    rng = random.Random(11)
    accounts = [(1, "A0@example.com", None), (2, "a1@example.com", "g1"), (3, "a2@example.com", None), (4, "other@example.com", "g9")]
    logins = [(i, 100 + i, f"g{rng.randrange(14)}", rng.choice("aA") + f"{rng.randrange(14)}@Example.com") for i in range(90)]
    logins += [(90, 190, None, "a0@example.com"), (91, 191, "g50", None)]
    by_sub = {g: i for i, _, g in accounts if g}
    by_email = {e.lower(): i for i, e, _ in accounts}
    has_id, expected = {i for i, _, g in accounts if g}, {}
    for seq, new_id, sub, email in logins:
        key = (email or "").lower()
        if sub is None or email is None:
            expected[seq] = (None, "rejected")
        elif sub in by_sub:
            expected[seq] = (by_sub[sub], "matched_provider_id")
        elif key in by_email and by_email[key] in has_id:
            expected[seq] = (by_email[key], "matched_email")
        else:
            expected[seq] = (by_email[key], "attached_provider_id") if key in by_email else (new_id, "created")
            by_sub[sub] = by_email[key] = expected[seq][0]
            has_id.add(expected[seq][0])
    users = spark.createDataFrame(accounts, "id long, email string, google_id string")
    batch = spark.createDataFrame([(*row, None, None) for row in logins],
                                  "seq long, new_id long, sub string, email string, given_name string, family_name string")
    got = {r.seq: (r.user_id, r.action) for r in resolve_identities(users, batch).collect()}
    assert got == expected
    assert len({action for _, action in expected.values()}) == 5


def test_coupon_changes_in_one_batch_or_one_by_one(spark):
    coupons = spark.createDataFrame([(1, "OLD", 3, None)], "id long, code string, uses_count int, created_at timestamp").selectExpr(
        "id", "code", "'d' description", "'fixed' discount_type", "cast(5 as decimal(10,2)) discount_value",
        "cast(0 as decimal(10,2)) min_order_eur", "cast(null as int) max_uses", "1 max_uses_per_user",
        "cast(null as timestamp) valid_from", "cast(null as timestamp) valid_until", "true is_active", "uses_count", "created_at")
    rows = [(1, "update", 7, None, None, "percent", 1), (2, "create", None, 7, "new", "percent", 10), (3, "update", 7, None, None, "percent", 20),
            (4, "create", None, 8, "New", "fixed", 2), (5, "update", 8, None, None, "fixed", 3), (6, "update", 7, None, None, "bogus", 4),
            (7, "create", None, 9, "x", "fixed", 2), (8, "update", 9, None, None, "fixed", 7), (9, "update", 1, None, None, "fixed", 6)]
    changes = spark.createDataFrame(
        rows, "seq long, op string, coupon_id long, new_id long, code string, discount_type string, value int"
    ).selectExpr("*", "cast(value as decimal(10,2)) discount_value", "timestamp'2026-01-01' ts", "'' description",
                 "cast(null as decimal(10,2)) min_order_eur", "0 max_uses", "0 max_uses_per_user", "cast(null as timestamp) valid_from",
                 "cast(null as timestamp) valid_until", "cast(null as boolean) is_active")
    together, outcomes = upsert_coupons(coupons, changes)
    found, table = {}, coupons
    for seq in range(1, len(rows) + 1):
        table, outcome = upsert_coupons(table, changes.where(F.col("seq") == seq))
        found |= {r.seq: r.outcome for r in outcome.collect()}
        table = spark.createDataFrame(table.collect(), table.schema)
    assert {r.seq: r.outcome for r in outcomes.collect()} == found
    assert sorted(together.collect()) == sorted(table.collect())
    assert (found[1], found[3], found[5]) == ("not_found", "updated", "not_found")
