"""Request-log and delivery jobs against their reference SQL at sf0.01, and approximate jobs against exact counts."""

import pytest

from tests.oracle import assert_same, duck_rows, spark_rows
from vitrina.operators import sql
from vitrina.plans import reports, traffic

NAMES = ["event_delivery_lag", "top_clients_approx", "rate_limit_audit", "site_visits"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, duck_of, name):
    df = getattr(traffic, name)(spark, data_root)
    got = spark_rows(df)
    assert got, "expected rows"
    want = duck_rows(duck_of(data_root), sql.text(name), df.columns)
    assert_same(got, want)


def test_distinct_clients_within_five_percent(spark, sf01, duck01):
    got = {r["day"]: r["clients_approx"] for r in traffic.distinct_clients_by_day_approx(spark, sf01).collect()}
    exact = dict(duck01.execute(
        """SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE),
                  count(DISTINCT coalesce(nullif(regexp_replace(split_part(x_forwarded_for, ',', 1), '^\\s+|\\s+$', '', 'g'), ''), ip, 'unknown'))
           FROM request_log GROUP BY 1"""
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_order_total_quantiles_rank_within_one_percent(spark, sf01, duck01):
    rows = reports.order_total_quantiles_approx(spark, sf01).collect()
    totals = duck01.execute(
        """SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'Europe/Madrid') AS DATE) AS m, total_eur
           FROM shop_orders WHERE status IN ('paid','processing','shipped','delivered')"""
    ).fetchall()
    by_month: dict = {}
    for m, t in totals:
        by_month.setdefault(m, []).append(t)
    assert {r["month"] for r in rows} == set(by_month)
    for r in rows:
        vals = sorted(by_month[r["month"]])
        n = len(vals)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol, (r["month"], q, v, lo, hi, target)


def test_windows_equal_a_replay_hit_by_hit(spark):
    """Made-up hits of three keys, with quiet gaps, gaps of exactly one window, bursts and ties."""
    import random

    from pyspark.sql import functions as F

    from vitrina.operators.rate_limits import anchored_windows

    rng, hits, expected = random.Random(4), [], {}
    for key in "abc":
        t, start, count = 0, None, 0
        for _ in range(400):
            t += rng.choice([0, 1, 3, 9, 10, 25]) * 1_000_000
            hits.append((len(hits), t, key))
            start, count = (t, 1) if start is None or t >= start + 10_000_000 else (start, count + 1)
            if count > 3:
                expected[len(hits) - 1] = (count, -(-(start + 10_000_000 - t) // 1_000_000))
    found = anchored_windows(spark.createDataFrame(hits, "request_id long, ts_us long, key string"), ["key"], F.lit(10), F.lit(3))
    refused = found.where("retry_after_s is not null").collect()
    assert {r.request_id: (r.hit_number, r.retry_after_s) for r in refused} == expected


def test_a_client_without_pauses_is_replayed_in_blocks(spark):
    """Made-up hits less than a window apart, evenly spaced, at random and in bursts; blocks of 2, 3 and 64 windows."""
    import random

    from pyspark.sql import functions as F

    from vitrina.operators.rate_limits import anchored_windows

    rng, hits, expected, window = random.Random(9), [], {}, 10_000_000
    steps = {"even": [3_000_000], "any": range(1, window), "bursts": [0, 0, 1, 1, 1_000_000, window - 1]}
    for key, gaps in steps.items():
        t, start, count = 5_000_000, None, 0
        for _ in range(700):
            start, count = (t, 1) if start is None or t >= start + window else (start, count + 1)
            expected[len(hits)] = (count, -(-(start + window - t) // 1_000_000) if count > 2 else None)
            hits.append((len(hits), t, key))
            t += rng.choice(gaps)
    rows = spark.createDataFrame(hits, "request_id long, ts_us long, key string")
    for blocks in (2, 3, 64):
        found = anchored_windows(rows, ["key"], F.lit(10), F.lit(2), blocks).collect()
        assert {r.request_id: (r.hit_number, r.retry_after_s) for r in found} == expected


def _replay(log, general, routes):
    """The refused requests of ``log`` rows (request_id, ts, method, path, client), one hit at a time."""
    windows, refused = {}, set()

    def full(policy, key, t, seconds, most):
        start, count = windows.get((policy, key), (None, 0))
        start, count = (t, 1) if start is None or (t - start).total_seconds() >= seconds else (start, count + 1)
        windows[policy, key] = start, count
        return count > most

    for request, t, method, path, client in sorted(set(log), key=lambda r: (r[1], r[0])):
        if full("general", (path, client), t, *general[1:]):
            refused.add((request, "general"))
        elif method == "POST":
            refused |= {(request, name) for p, name, *limit in routes if p == path and full(name, (path, client), t, *limit)}
    return refused


def test_quiet_hours_are_left_out_of_the_replay(spark, monkeypatch):
    """Made-up requests around full hours, with repeated rows, against a replay of every hit."""
    import datetime as dt
    import random

    from vitrina.operators import traffic as operators
    from vitrina.sources.tables import SCHEMAS

    monkeypatch.setattr(operators, "GENERAL_POLICY", ("general", 60, 3))
    rng, rows = random.Random(5), []
    for client in ("1.1.1.1", "2.2.2.2", None):
        for path in ("/api/x", "/api/auth/login", "/api/auth/register"):
            t = dt.datetime(2026, 1, 1, 0, 59)
            for _ in range(250):
                t += dt.timedelta(seconds=rng.choice([0, 5, 20, 59, 60, 240, 899, 900, 3600]))
                rows.append((len(rows), t, rng.choice(["POST", "POST", "GET"]), path, client))
    rows += rng.sample(rows, 100)
    log = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMAS["request_log"])
    want = _replay([(*r[:4], r[4] or "unknown") for r in rows], operators.GENERAL_POLICY, operators.ROUTE_POLICIES)
    assert {name for _, name in want} == {"general", "login", "register"}
    assert {(r.request_id, r.policy) for r in operators.rate_limit_audit(log).collect()} == want


def test_rate_limits_shuffle_the_whole_log_once(spark):
    """Made-up requests: a lone one, 21 that exceed a limit, one just after a full hour and one without a time."""
    import datetime as dt

    from vitrina.operators import traffic as operators
    from vitrina.sources.tables import SCHEMAS

    noon = dt.datetime(2026, 1, 1, 12)
    times = [("/api/x", noon + dt.timedelta(minutes=30)), *[("/api/coupons/validate", noon + dt.timedelta(minutes=30, seconds=i)) for i in range(21)]]
    times += [("/api/y", noon + dt.timedelta(seconds=59)), ("/api/z", None)]
    log = spark.createDataFrame([(i, t, "POST", p, "1.1.1.1", None, None, None) for i, (p, t) in enumerate(times)] * 2, SCHEMAS["request_log"])
    kept = operators.crowded_hits(operators.unique_hits(log, ["client", "path", "hour"]))
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.request_id for r in kept.collect()) == list(range(1, 23))


def test_visits_over_several_hours(spark):
    """Made-up requests: pauses of exactly and just over 30 minutes, a page seen in two hours, repeats, no time or path."""
    import datetime as dt

    from vitrina.operators import traffic as operators
    from vitrina.sources.tables import SCHEMAS

    def at(minute, second=0):
        return dt.datetime(2026, 1, 1, 10) + dt.timedelta(minutes=minute, seconds=second)

    ring, chain, order = "/api/products/ring", "/api/products/chain/", "/api/payments/confirm-order"
    hits = [
        (at(40), "GET", ring), (at(50), "GET", None), (at(65), "GET", ring), (at(95), "GET", chain), (at(125), "POST", order),
        (at(155, 1), "GET", ring), (at(155, 1), "GET", chain), (at(200), None, ring), (None, "GET", ring),
    ]
    rows = [(i, *hit, "1.1.1.1", None, None, None) for i, hit in enumerate(hits)]
    visits = operators.site_visits(spark.createDataFrame(rows + rows[::2], SCHEMAS["request_log"]))
    assert sorted(tuple(r)[1:] for r in visits.collect()) == [
        (at(40), at(125), 5, 2, "order"), (at(155, 1), at(155, 1), 2, 2, "product"), (at(200), at(200), 1, 0, "none"),
    ]
    plan = visits._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == 1 and "hashpartitioning(request_id" not in plan
