"""The accounts after a journal, against a replay one request at a time."""

import datetime as dt
import random

from tests.oracle import spark_rows
from vitrina.operators.account_book import updated_accounts
from vitrina.plans import accounts as plans
from vitrina.plans.common import shop
from vitrina.sources.tables import SCHEMAS

SHOWN = ["email", "first_name", "last_name", "phone", "google_id", "email_verified", "role"]


def replay(stored: list[dict], requests: list[dict]) -> list[dict]:
    """Every account as the requests leave it; new ones have no id but ``created_by``."""
    book = [{**a, "created_by": None} for a in stored]
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["id"])):
        email, google = (r["email"] or "").lower(), r["google_id"]
        same = sorted((a for a in book if email and a["email"] == email), key=lambda a: (a["id"] is None, a["id"]))
        new = {"id": None, "created_by": r["id"], "email": email, "phone": r["phone"], "role": "customer"}
        if r["action"] == "register" and email and not same:
            book.append({**new, "first_name": r["first_name"], "last_name": r["last_name"], "google_id": None, "email_verified": False})
        elif r["action"] == "google_sign_in" and email and google and not any(a["google_id"] == google for a in book):
            if not same:
                names = {c: r[c] or "" for c in ("first_name", "last_name")}
                book.append({**new, **names, "google_id": google, "email_verified": True})
            elif not same[0]["google_id"]:
                same[0]["google_id"] = google
        elif r["action"] == "edit_profile":
            for a in book:
                if a["id"] is not None and a["id"] == r["user_id"]:
                    a.update({c: r[c] for c in ("first_name", "last_name", "phone")})
    return book


def changed(stored: list[dict], book: list[dict]) -> set:
    before = {a["id"]: tuple(a[c] for c in SHOWN) for a in stored}
    rows = {(a["id"], a["created_by"], *(a[c] for c in SHOWN)) for a in book}
    return {r for r in rows if before.get(r[0]) != r[2:]}


def test_whole_journal_equals_a_replay(spark, data_root, tmp_path):
    t = shop(spark, data_root)
    stored, requests = ([r.asDict() for r in df.collect()] for df in (t.accounts, t.shop_requests))
    got = plans.account_book_update(spark, data_root, str(tmp_path / "book"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) > 0
    assert set(rows) == changed(stored, replay(stored, requests))
    written = spark.read.parquet(str(tmp_path / "book" / "accounts.parquet"))
    assert written.columns == t.accounts.columns
    assert written.count() == len(stored) + sum(r[0] is None for r in rows)
    assert written.select("id").distinct().count() == written.count()


def test_random_journals_at_once_and_in_two_parts(spark, tmp_path):
    """Made-up people who share few addresses and provider ids, so that requests depend on each other."""
    rng, day = random.Random(5), dt.datetime(2026, 5, 1)
    names = [f.name for f in SCHEMAS["accounts"].fields]
    stored = [
        dict.fromkeys(names) | {"id": i, "email": e, "google_id": g, "role": "customer", "email_verified": False}
        for i, (e, g) in enumerate([("a@x.es", None), ("a@x.es", "g1"), ("B@x.es", ""), ("c@x.es", "g2"), ("d@x.es", "")], 1)
    ]
    blank, requests = dict.fromkeys(f.name for f in SCHEMAS["shop_requests"].fields), []
    for i in range(160):
        requests.append(blank | {
            "id": i, "requested_at": day + dt.timedelta(hours=rng.randrange(60)),
            "action": rng.choice(["register", "google_sign_in", "google_sign_in", "edit_profile", "contact"]),
            "email": rng.choice([None, "", *(f"{c}@x.es" for c in "aAbBcdefghijklmn")]),
            "google_id": rng.choice([None, "", *(f"g{n}" for n in range(14))]),
            "user_id": rng.choice([None, 1, 2, 3, 99]), "first_name": rng.choice([None, "Ana", "Leo"]), "phone": rng.choice([None, "600"]),
        })

    def run(accounts, part, folder):
        batch = spark.createDataFrame([tuple(r.values()) for r in part], SCHEMAS["shop_requests"])
        return updated_accounts(accounts, batch, str(tmp_path / folder))

    accounts = spark.createDataFrame([tuple(a.values()) for a in stored], SCHEMAS["accounts"])
    once = run(accounts, requests, "once")
    got = {(None if r.created_by is not None else r.id, r.created_by, *(r[c] for c in SHOWN)) for r in once.where("changed").collect()}
    assert got == changed(stored, replay(stored, requests))
    ordered = sorted(requests, key=lambda r: (r["requested_at"], r["id"]))
    first = run(accounts, ordered[:70], "first").drop("created_by", "changed")
    second = run(first, ordered[70:], "second")
    key = lambda r: r["id"]
    assert sorted(spark_rows(second.select("id", *SHOWN)), key=key) == sorted(spark_rows(once.select("id", *SHOWN)), key=key)
