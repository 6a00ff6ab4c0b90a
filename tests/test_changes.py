"""Change batches against a one-change-at-a-time replay, and the split-batch property."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from vitrina.operators import account_changes as acc
from vitrina.operators import order_changes as oc
from vitrina.operators.changes import membership, overwrite_columns
from vitrina.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _replay_membership(start, changes, allowed):
    """Sequential reference: pair → created time."""
    state = dict(start)
    for seq, key, op, ts in sorted(changes):
        if op == "remove":
            state.pop(key, None)
        elif allowed(key) and key not in state:
            state[key] = ts
    return state


def _membership_case(seed):
    rnd = random.Random(seed)
    keys = [(u, p) for u in range(3) for p in range(3)]
    start = {k: T0 for k in rnd.sample(keys, 3)}
    changes = [(i, rnd.choice(keys), rnd.choice(["add", "add", "remove"]), T0 + dt.timedelta(hours=i)) for i in range(1, 25)]
    return start, changes


def test_membership_matches_sequential_replay(spark):
    allowed = lambda k: k[1] != 2  # product 2 is inactive
    for seed in range(4):
        start, changes = _membership_case(seed)
        cur = spark.createDataFrame([(u, p, t) for (u, p), t in start.items()], "user_id long, product_id long, created_at timestamp")
        ch = spark.createDataFrame([(u, p, s, t, op) for s, (u, p), op, t in changes],
                                   "user_id long, product_id long, seq long, ts timestamp, op string")
        got = membership(cur, ch, ["user_id", "product_id"], F.col("product_id") != 2)
        want = _replay_membership(start, changes, allowed)
        assert {(r["user_id"], r["product_id"]): r["created_at"] for r in got.collect()} == want


def test_membership_split_batch_gives_same_snapshot(spark):
    start, changes = _membership_case(7)
    cur = spark.createDataFrame([(u, p, t) for (u, p), t in start.items()], "user_id long, product_id long, created_at timestamp")
    schema = "user_id long, product_id long, seq long, ts timestamp, op string"
    rows = [(u, p, s, t, op) for s, (u, p), op, t in changes]
    cond = F.col("product_id") != 2
    whole = membership(cur, spark.createDataFrame(rows, schema), ["user_id", "product_id"], cond)
    first = membership(cur, spark.createDataFrame(rows[:11], schema), ["user_id", "product_id"], cond)
    both = membership(first, spark.createDataFrame(rows[11:], schema), ["user_id", "product_id"], cond)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, both.collect()))


def test_stock_subscriptions_rules(spark):
    products = frame(spark, "products", [
        {"id": 1, "name": "a", "slug": "a", "price_eur": D("1"), "stock": 0, "is_active": True},
        {"id": 2, "name": "b", "slug": "b", "price_eur": D("1"), "stock": 4, "is_active": True},
        {"id": 3, "name": "c", "slug": "c", "price_eur": D("1"), "stock": None, "is_active": True},
        {"id": 4, "name": "d", "slug": "d", "price_eur": D("1"), "stock": -2, "is_active": False},
    ])
    alerts = spark.createDataFrame([], "product_id long, email string, created_at timestamp, notified_at timestamp")
    # Addresses are made up for the test; one is padded and one has no domain dot.
    ch = spark.createDataFrame([
        (1, "Ana@Example.com", 1, T0, "add"), (1, "ana@example.com", 2, T0, "add"), (2, "b@example.com", 3, T0, "add"),
        (3, "c@example.com", 4, T0, "add"), (4, "d@example.com", 5, T0, "add"), (1, " e@example.com", 6, T0, "add"),
        (1, "f@example", 7, T0, "add"), (3, " C@example.com ", 8, T0, "remove"),
    ], "product_id long, email string, seq long, ts timestamp, op string")
    got = {(r["product_id"], r["email"]) for r in acc.apply_stock_subscriptions(alerts, ch, products).collect()}
    assert got == {(1, "ana@example.com")}


def test_restock_alerts_edges(spark):
    products = frame(spark, "products", [
        {"id": 1, "name": "a", "slug": "a", "price_eur": D("1"), "stock": 0},
        {"id": 2, "name": "b", "slug": "b", "price_eur": D("1"), "stock": -1},
        {"id": 3, "name": "c", "slug": "c", "price_eur": D("1"), "stock": 2},
        {"id": 4, "name": "d", "slug": "d", "price_eur": D("1"), "stock": None},
    ])
    alerts = spark.createDataFrame([
        (1, "a@example.com", T0, None), (2, "b@example.com", T0, None), (3, "c@example.com", T0, None),
        (4, "d@example.com", T0, None), (1, "late@example.com", T0 + dt.timedelta(days=2), None),
        (1, "done@example.com", T0, T0),
    ], "product_id long, email string, created_at timestamp, notified_at timestamp")
    changes = spark.createDataFrame([
        (1, 1, T0 + dt.timedelta(days=1), 5), (1, 2, T0 + dt.timedelta(days=3), 0), (1, 3, T0 + dt.timedelta(days=4), 2),
        (2, 1, T0 + dt.timedelta(days=1), 5), (3, 1, T0 + dt.timedelta(days=1), 5), (4, 1, T0 + dt.timedelta(days=1), 1),
    ], "product_id long, seq long, ts timestamp, stock int")
    got = {(r["product_id"], r["email"]): r["notified_at"] for r in acc.restock_alerts(changes, products, alerts).collect()}
    assert got == {
        (1, "a@example.com"): T0 + dt.timedelta(days=1),
        (1, "late@example.com"): T0 + dt.timedelta(days=4),
        (4, "d@example.com"): T0 + dt.timedelta(days=1),
    }


def test_overwrite_last_write_wins_and_omitted_is_null(spark):
    table = spark.createDataFrame([(1, "a", "x", None), (2, "b", "y", None)], "id long, name string, badge string, updated_at timestamp")
    changes = spark.createDataFrame([(1, 2, T0, "a2", None), (1, 1, T0, "a1", "z"), (9, 1, T0, "ghost", "q")],
                                    "id long, seq long, ts timestamp, name string, badge string")
    got = {r["id"]: (r["name"], r["badge"], r["updated_at"]) for r in overwrite_columns(table, changes, "id", ["name", "badge"], "updated_at").collect()}
    assert got == {1: ("a2", None, T0), 2: ("b", "y", None)}


def test_order_status_and_checkout_start(spark):
    orders = frame(spark, "shop_orders", [
        {"id": 1, "status": "paid", "subtotal_eur": D("1"), "total_eur": D("1"), "tracking_number": "T0"},
        {"id": 2, "status": "pending", "subtotal_eur": D("1"), "total_eur": D("1")},
        {"id": 3, "status": "paid", "subtotal_eur": D("1"), "total_eur": D("1")},
        {"id": 4, "status": "pending", "subtotal_eur": D("1"), "total_eur": D("1"), "guest_email": "old@example.com",
         "checkout_started_at": T0},
    ])
    t1, t2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    changes = spark.createDataFrame([(1, 1, t1, "shipped", "TRK"), (1, 2, t2, "delivered", None), (3, 1, t1, "bogus", "X")],
                                    "order_id long, seq long, ts timestamp, status string, tracking_number string")
    got = {r["id"]: r for r in oc.apply_order_status(orders, changes).collect()}
    assert (got[1]["status"], got[1]["tracking_number"], got[1]["shipped_at"], got[1]["delivered_at"]) == ("delivered", None, t1, t2)
    assert (got[3]["status"], got[3]["tracking_number"]) == ("paid", None)
    starts = spark.createDataFrame([(2, 2, t2, "b@example.com"), (2, 1, t1, None), (3, 1, t1, "c@example.com"),
                                    (4, 1, t1, "new@example.com")], "order_id long, seq long, ts timestamp, email string")
    got = {r["id"]: r for r in oc.mark_checkout_started(orders, starts).collect()}
    assert (got[2]["checkout_started_at"], got[2]["guest_email"]) == (t2, "b@example.com")
    assert got[3]["checkout_started_at"] is None
    assert (got[2]["updated_at"], got[3]["updated_at"]) == (t2, None)
    assert (got[4]["checkout_started_at"], got[4]["guest_email"]) == (T0, "old@example.com")


def test_reviews_upsert_and_patch(spark):
    products = frame(spark, "products", [
        {"id": 1, "name": "a", "slug": "a", "price_eur": D("1"), "is_active": True},
        {"id": 2, "name": "b", "slug": "b", "price_eur": D("1"), "is_active": False},
    ])
    reviews = frame(spark, "product_reviews", [
        {"id": 10, "product_id": 1, "user_id": 7, "rating": 2, "title": "t", "body": "b", "is_verified": False,
         "is_approved": False, "created_at": T0},
    ])
    subs = spark.createDataFrame([
        (1, T0, 20, 1, 7, 5, "new", "nb"), (2, T0, 21, 1, 8, 4, "x", "y"), (3, T0, 22, 1, 8, 9, "bad", "bad"),
        (4, T0, 23, 2, 9, 5, "inactive", "p"), (5, T0, 24, 1, 8, 3, "again", "z"),
    ], "seq long, ts timestamp, new_id long, product_id long, user_id long, rating short, title string, body string")
    verified = spark.createDataFrame([(8, 1, True, 99), (7, 1, True, 98)], "user_id long, product_id long, verified boolean, order_id long")
    got = {r["id"]: r for r in oc.upsert_reviews(reviews, subs, products, verified).collect()}
    assert set(got) == {10, 21}
    assert (got[10]["rating"], got[10]["title"], got[10]["is_verified"], got[10]["is_approved"]) == (5, "new", False, False)
    assert (got[21]["rating"], got[21]["title"], got[21]["is_verified"], got[21]["order_id"]) == (3, "again", True, 99)
    patches = spark.createDataFrame([(10, 1, T0, True, 0, None, "edited"), (10, 2, T0, None, 4, None, None)],
                                    "review_id long, seq long, ts timestamp, is_approved boolean, rating short, title string, body string")
    r = oc.patch_reviews(reviews, patches).collect()[0]
    assert (r["is_approved"], r["rating"], r["title"], r["body"]) == (True, 4, "t", "edited")


def test_tokens_and_attempts(spark):
    import hashlib

    users = frame(spark, "accounts", [{"id": 1, "email": "ana@example.com"}, {"id": 2, "email": "b@example.com"},
                                      {"id": 3, "email": "Cap@example.com"}])
    # Tokens are made up for the test.
    tok = {n: hashlib.sha256(n.encode()).hexdigest() for n in ("t1", "t2", "t3")}
    req = spark.createDataFrame([
        (1, T0, " ana@example.com", tok["t1"]), (2, T0 + dt.timedelta(minutes=5), "ANA@example.com", tok["t2"]),
        (3, T0, "b@example.com", tok["t3"]), (4, T0, "nobody@example.com", "zz"), (5, T0, "Cap@example.com", "cc"),
    ], "seq long, ts timestamp, email string, token_hash string")
    red = spark.createDataFrame([(T0 + dt.timedelta(minutes=20), tok["t2"]), (T0 + dt.timedelta(hours=2), tok["t3"])],
                                "ts timestamp, token_hash string")
    live = acc.current_tokens(users, req, red, "2026-01-02 00:00:00")
    got = {r["user_id"]: (r["token_hash"], r["used_at"]) for r in live.collect()}
    assert got == {1: (tok["t2"], T0 + dt.timedelta(minutes=20)), 2: (tok["t3"], None)}
    attempts = spark.createDataFrame([(1, T0 + dt.timedelta(minutes=30), "t2"), (2, T0 + dt.timedelta(minutes=30), "t1"),
                                      (3, T0 + dt.timedelta(hours=3), "t3"), (4, T0 + dt.timedelta(minutes=10), "t3")],
                                     "attempt_id long, ts timestamp, token string")
    got = {r["attempt_id"]: r["status"] for r in acc.token_status(attempts, live).collect()}
    assert got == {1: "already_used", 2: "unknown", 3: "expired", 4: "valid"}


def test_consent(spark):
    ms = lambda d: int(d.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    log = spark.createDataFrame([
        ("v1", 1, '{"analytics":true,"marketing":true,"functional":true,"date":"x","expires":%d}' % ms(dt.datetime(2027, 1, 1))),
        ("v1", 2, '{"analytics":false,"marketing":true,"functional":true,"date":"y","expires":%d}' % ms(dt.datetime(2027, 1, 1))),
        ("v2", 1, '{"analytics":true,"marketing":true,"functional":true,"date":"x","expires":%d}' % ms(dt.datetime(2026, 1, 1))),
        ("v3", 1, '{"analytics":true,"mark'),
    ], "visitor_id string, seq long, raw string")
    got = {r["visitor_id"]: (r["in_force"], r["functional"], r["analytics"], r["marketing"])
           for r in acc.effective_consent(log, "2026-07-01 00:00:00").collect()}
    assert got == {"v1": (True, True, False, True), "v2": (False, True, False, False), "v3": (False, True, False, False)}


def test_deletes_follow_referential_actions(spark):
    accounts = frame(spark, "accounts", [{"id": 1, "email": "a", "role": "customer"}, {"id": 2, "email": "b", "role": "admin"},
                                         {"id": 3, "email": "c", "role": "customer"}])
    reviews = frame(spark, "product_reviews", [{"id": 10, "product_id": 1, "user_id": 1, "rating": 5},
                                               {"id": 11, "product_id": 1, "user_id": 1, "rating": 5},
                                               {"id": 12, "product_id": 1, "user_id": 1, "rating": 5}])
    images = frame(spark, "product_images", [{"id": 20, "product_id": 1, "url": "u"}, {"id": 21, "product_id": 1, "url": "u"}])
    coupons = frame(spark, "coupons", [{"id": 30, "code": "A"}, {"id": 31, "code": "B"}])
    orders = frame(spark, "shop_orders", [{"id": 40, "coupon_id": 30, "subtotal_eur": D("1"), "total_eur": D("1")}])
    deletes = spark.createDataFrame([
        (1, "review", 10, None, 1), (2, "review", 11, None, 3), (3, "review", 12, None, 2), (4, "image", 20, 1, None),
        (5, "image", 21, 2, None), (6, "coupon", 30, None, None), (7, "coupon", 31, None, None), (8, "review", 99, None, 1),
    ], "seq long, kind string, target_id long, product_id long, requester_id long")
    res = oc.apply_deletes(reviews, images, coupons, orders, accounts, deletes)
    out = {r["seq"]: r["outcome"] for r in res["outcomes"].collect()}
    assert out == {1: "deleted", 2: "forbidden", 3: "deleted", 4: "deleted", 5: "not_found", 6: "refused_referenced",
                   7: "deleted", 8: "not_found"}
    assert {r["id"] for r in res["product_reviews"].collect()} == {11}
    assert {r["id"] for r in res["product_images"].collect()} == {21}
    assert {r["id"] for r in res["coupons"].collect()} == {30}


def test_favorite_products_newest_first_with_positions(spark):
    favs = spark.createDataFrame(
        [(1, 10, T0), (1, 11, T0 + dt.timedelta(days=3)), (1, 12, None), (1, 13, T0 + dt.timedelta(days=3)), (2, 10, T0)],
        "user_id long, product_id long, created_at timestamp",
    )
    products = frame(spark, "products", [
        {"id": p, "name": n, "slug": n, "price_eur": D("1"), "is_active": p != 12, "category_id": 1}
        for p, n in ((10, "anillo a"), (11, "collar b"), (12, "pulsera c"), (13, "broche d"))
    ])
    categories = frame(spark, "categories", [{"id": 1, "name": "Joyas", "slug": "joyas"}])
    images = frame(spark, "product_images", [{"id": 5, "product_id": 11, "url": "u11", "position": 0}])
    got = [(r["user_id"], r["position"], r["product_id"], r["image_url"], r["fallback_image"])
           for r in acc.favorite_products(favs, products, categories, images).orderBy("user_id", "position").collect()]
    assert got == [(1, 1, 11, "u11", None), (1, 2, 13, None, "default"), (1, 3, 10, None, "anillo"),
                   (1, 4, 12, None, "pulsera"), (2, 1, 10, None, "anillo")]


def test_visible_orders_owner_or_admin(spark):
    from vitrina.operators.orders import visible_orders

    accounts = frame(spark, "accounts", [{"id": 1, "email": "a", "role": "customer"}, {"id": 2, "email": "b", "role": "admin"},
                                         {"id": 3, "email": "c", "role": "customer"}])
    orders = frame(spark, "shop_orders", [
        {"id": 10, "user_id": 1, "status": "paid", "subtotal_eur": D("1"), "total_eur": D("1")},
        {"id": 11, "user_id": None, "status": None, "subtotal_eur": D("1"), "total_eur": D("1")},
    ])
    payments = frame(spark, "payments", [{"id": 20, "order_id": 10, "amount_eur": D("1"), "currency": "EUR", "status": "succeeded",
                                          "card_brand": "visa", "card_last4": "4242"}])
    lines = frame(spark, "order_lines", [{"id": 30, "order_id": 10, "product_name": "x", "quantity": 1,
                                          "unit_price_eur": D("1"), "subtotal_eur": D("1")}])
    req = spark.createDataFrame([(1, 1, 10, False), (2, 3, 10, False), (3, 2, 10, False), (4, 2, 10, True),
                                 (5, 2, 11, True), (6, 1, 99, True)],
                                "request_id long, requester_id long, order_id long, allow_admin boolean")
    got = {r["request_id"]: (r["reason"], r["card_last4"], len(r["lines"]) if r["lines"] is not None else None)
           for r in visible_orders(req, orders, payments, lines, accounts).collect()}
    assert got == {1: (None, "4242", 1), 2: ("not_found", None, None), 3: ("not_found", None, None),
                   4: (None, "4242", 1), 5: (None, None, 0), 6: ("not_found", None, None)}


def test_resolve_identities(spark):
    users = frame(spark, "accounts", [{"id": 1, "email": "Ana@example.com", "google_id": None},
                                      {"id": 2, "email": "bo@example.com", "google_id": "g-bo"}])
    # Sign-ins are made up for the test.
    logins = spark.createDataFrame([
        (1, 101, "g-ana", "ANA@example.com", "Ana", None), (2, 102, "g-bo", "other@example.com", "Bo", "B"),
        (3, 103, "g-new", "new@example.com", None, "N"), (4, 104, "g-new", "new@example.com", "x", "y"),
        (5, 105, "g-new2", "NEW@example.com", "z", None),
    ], "seq long, new_id long, sub string, email string, given_name string, family_name string")
    got = {r["seq"]: (r["user_id"], r["action"], r["first_name"], r["last_name"])
           for r in acc.resolve_identities(users, logins).collect()}
    assert got == {1: (1, "attached_provider_id", None, None), 2: (2, "matched_provider_id", None, None),
                   3: (103, "created", "", "N"), 4: (103, "matched_provider_id", None, None),
                   5: (103, "matched_email", None, None)}


def test_register_users(spark):
    users = frame(spark, "accounts", [{"id": 1, "email": "Old@example.com"}, {"id": 2, "email": "b@example.com"}])
    # Sign-ups are made up for the test.
    s = spark.createDataFrame([
        (1, T0, 11, "B@example.com", "B", None, None), (2, T0, 12, "old@example.com", "O", None, None),
        (3, T0, 13, " new@example.com", "N", None, None), (4, T0, 14, "NEW@example.com", "N2", None, None),
        (5, T0, 15, " new@example.com", "N3", None, None), (6, T0, 16, None, "x", None, None),
    ], "seq long, ts timestamp, new_id long, email string, first_name string, last_name string, phone string")
    got = {r["seq"]: (r["user_id"], r["outcome"]) for r in acc.register_users(users, s).collect()}
    assert got == {1: (None, "email_taken"), 2: (12, "registered"), 3: (13, "registered"), 4: (14, "registered"),
                   5: (None, "email_taken"), 6: (None, "missing_email")}


def test_upsert_coupons_rules(spark):
    coupons = frame(spark, "coupons", [{"id": 1, "code": "OLD", "discount_type": "fixed", "discount_value": D("5"),
                                        "min_order_eur": D("10"), "max_uses": 5, "max_uses_per_user": 2, "uses_count": 3,
                                        "is_active": True}])
    cols = ("seq long, ts timestamp, op string, coupon_id long, new_id long, code string, description string, "
            "discount_type string, discount_value decimal(10,2), min_order_eur decimal(10,2), max_uses int, "
            "max_uses_per_user int, valid_from timestamp, valid_until timestamp, is_active boolean")
    changes = spark.createDataFrame([
        (1, T0, "create", None, 10, "new10", "", "percent", D("10"), None, 0, 0, None, None, False),
        (2, T0, "create", None, 11, "NEW10", "dup", "percent", D("10"), None, None, None, None, None, None),
        (3, T0, "create", None, 12, "old", "taken", "fixed", D("1"), None, None, None, None, None, None),
        (4, T0, "create", None, 13, "BAD", "type", "bogus", D("1"), None, None, None, None, None, None),
        (5, T0, "update", 1, None, None, "upd", "percent", D("20"), None, 0, None, None, None, None),
        (6, T0, "update", 99, None, None, "ghost", "percent", D("20"), None, None, None, None, None, None),
    ], cols)
    nxt, outcomes = oc.upsert_coupons(coupons, changes)
    out = {r["seq"]: r["outcome"] for r in outcomes.collect()}
    assert out == {1: "created", 2: "duplicate_code", 3: "duplicate_code", 4: "invalid_type", 5: "updated", 6: "not_found"}
    rows = {r["id"]: r for r in nxt.collect()}
    new = rows[10]
    assert (new["code"], new["description"], new["min_order_eur"], new["max_uses"], new["max_uses_per_user"],
            new["is_active"], new["uses_count"]) == ("NEW10", None, D("0.00"), None, 1, True, 0)
    old = rows[1]
    assert (old["code"], old["discount_type"], old["min_order_eur"], old["max_uses"], old["max_uses_per_user"],
            old["is_active"], old["uses_count"]) == ("OLD", "percent", D("0.00"), None, 1, True, 3)
