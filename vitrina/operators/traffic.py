"""Request-log analytics: traffic volume, clients and the rate-limit replay.

The log can carry the same request twice (identical rows); every job counts a
request id once.  The client of a request is the first forwarded-for entry,
else the proxy peer, else 'unknown'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import client_of
from vitrina.operators.rate_limits import anchored_windows

# Rate-limit policies: (name, window seconds, max hits per window).  The general
# policy sees every request first; a request it refuses goes no further.
GENERAL_POLICY = ("general", 60, 200)
# Route policies, for POST requests to these exact paths.
ROUTE_POLICIES = (
    ("/api/auth/login", "login", 15 * 60, 10),
    ("/api/auth/register", "register", 60 * 60, 5),
    ("/api/coupons/validate", "coupon", 5 * 60, 20),
    ("/api/auth/forgot-password", "forgot_password", 60 * 60, 5),
    ("/api/auth/reset-password", "reset_password", 15 * 60, 10),
)
# Paths under these prefixes are grouped into one route; the category list is its own route.
GROUPED_PREFIXES = ("/api/products/", "/api/reviews/")
UNGROUPED_PATHS = ("/api/products/categories/all",)
HOUR_US = 3_600_000_000


def with_client(log: DataFrame) -> DataFrame:
    return log.withColumn("client", client_of(F.col("x_forwarded_for"), F.col("ip")))


def unique_requests(log: DataFrame) -> DataFrame:
    """One row per request id (repeated shipments of a request are identical rows)."""
    return log.dropDuplicates(["request_id"])


def unique_hits(log: DataFrame, by: list[str]) -> DataFrame:
    """(request_id, ts_us, method, path, client, hour) once per request.

    Repeated shipments are identical rows.  The rows are sorted in groups of
    the columns ``by``, which include the hour, and repeats are found next to
    each other.  A job that goes on with windows over the same groups needs no
    second shuffle.
    """
    hits = log.select(
        "request_id", F.unix_micros("ts").alias("ts_us"), "method", "path",
        client_of(F.col("x_forwarded_for"), F.col("ip")).alias("client"),
    ).withColumn("hour", F.floor(F.col("ts_us") / HOUR_US))
    others = ["ts_us", *[c for c in hits.columns if c not in ("ts_us", *by)]]
    order = Window.partitionBy(*by).orderBy(*others)
    repeated = F.row_number().over(order) > 1
    for c in others:
        repeated &= F.lag(c).over(order).eqNullSafe(F.col(c))
    return hits.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated")


def route_of(path: Column) -> Column:
    """Path without a trailing '/', with product and review pages grouped into one route each."""
    p = F.regexp_replace(path, "/$", "")
    out = F.when(p.isin(*UNGROUPED_PATHS), p)
    for prefix in GROUPED_PREFIXES:
        out = out.when(p.startswith(prefix), F.lit(prefix + "*"))
    return out.otherwise(p)


def request_volume_by_minute(log: DataFrame) -> DataFrame:
    """Requests and distinct clients per UTC minute and route."""
    return (
        with_client(log)
        .select("request_id", "client", F.date_trunc("minute", "ts").alias("minute"), route_of(F.col("path")).alias("route"))
        .groupBy("minute", "route")
        .agg(F.count_distinct("request_id").alias("requests"), F.count_distinct("client").alias("clients"))
    )


def distinct_clients_by_day_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients per UTC day (HyperLogLog++, relative error about ``rsd``).

    Duplicated rows carry the same client, so they change nothing and need no
    dedup shuffle.
    """
    return (
        with_client(log)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.approx_count_distinct("client", rsd).alias("clients_approx"))
    )


def top_clients(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clients with the most distinct requests, heaviest first (ties by client)."""
    counts = with_client(log).select("request_id", "client").distinct().groupBy("client").agg(
        F.count(F.lit(1)).alias("requests_approx")
    )
    return counts.orderBy(F.col("requests_approx").desc(), F.col("client").asc()).limit(k)


DENIAL_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("policy", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("hit_number", T.LongType()),
    T.StructField("retry_after_s", T.LongType()),
])


def split_window(path: Column) -> Column:
    """Longest window, in seconds, of any policy counting hits on ``path``: a quieter gap resets them all."""
    w = F.lit(GENERAL_POLICY[1])
    for p, _, win, _ in ROUTE_POLICIES:
        w = F.when(path == p, F.lit(max(win, GENERAL_POLICY[1]))).otherwise(w)
    return w


def route_column(path: Column, index: int) -> Column:
    """Field ``index`` of the route policy of ``path`` (1 name, 2 window seconds, 3 limit); NULL without one."""
    out = None
    for p in ROUTE_POLICIES:
        out = F.when(path == p[0], F.lit(p[index])) if out is None else out.when(path == p[0], F.lit(p[index]))
    return out


def crowded_hits(hits: DataFrame) -> DataFrame:
    """The ``hits`` (request_id, ts_us, method, path, client, hour) that can matter to any rate limit.

    If a client's hits on a path in one hour are no more than the lowest limit,
    and none is within a window's length of the hour's ends, then no hit of
    another hour shares a window with them and none of them can be refused.
    """
    together = Window.partitionBy("client", "path", "hour")
    window = split_window(F.col("path")).cast("long") * 1_000_000
    limit = F.least(F.lit(GENERAL_POLICY[2]), route_column(F.col("path"), 3))
    begin = F.col("hour") * HOUR_US
    return (
        hits.withColumns({
            "_n": F.count("*").over(together), "_first": F.min("ts_us").over(together), "_last": F.max("ts_us").over(together),
        })
        .where((F.col("_n") > limit) | (F.col("_first") < begin + window) | (F.col("_last") > begin + HOUR_US - window))
        .drop("_n", "_first", "_last")
    )


def rate_limit_audit(log: DataFrame) -> DataFrame:
    """Every request of the log the shop's rate limits would refuse, with its policy, hit number and retry wait."""
    return rate_limit_denials(crowded_hits(unique_hits(log, ["client", "path", "hour"])).drop("hour"))


def rate_limit_denials(hits: DataFrame) -> DataFrame:
    """Refused requests among ``hits`` (request_id, ts_us, method, path, client; one row per request).

    The general policy replays every request per (path, client); the POST
    requests it lets through to a path with its own policy are replayed again
    under that policy.  Each replay is exact at any key size
    (:func:`vitrina.operators.rate_limits.anchored_windows`).
    """

    key = ["path", "client"]
    # Every layer reads the hits several times; the written copy is read instead of the plan that made it.
    hits = hits.checkpoint()
    gname, gw, gmax = GENERAL_POLICY
    general = anchored_windows(hits, key, F.lit(gw), F.lit(gmax))
    refused = general.where(F.col("retry_after_s").isNotNull())
    denied_general = hits.join(refused, "request_id").select(
        "request_id", F.lit(gname).alias("policy"), "path", "client", F.timestamp_micros("ts_us").alias("ts"),
        "hit_number", "retry_after_s",
    )
    routed = hits.where((F.col("method") == "POST") & route_column(F.col("path"), 1).isNotNull()).join(
        refused.select("request_id"), "request_id", "left_anti"
    )
    per_route = anchored_windows(routed, key, route_column(F.col("path"), 2), route_column(F.col("path"), 3))
    denied_route = routed.join(per_route.where(F.col("retry_after_s").isNotNull()), "request_id").select(
        "request_id", route_column(F.col("path"), 1).alias("policy"), "path", "client",
        F.timestamp_micros("ts_us").alias("ts"), "hit_number", "retry_after_s",
    )
    return denied_general.unionByName(denied_route)


def site_visits(log: DataFrame, pause_s: int = 30 * 60) -> DataFrame:
    """Visits: runs of a client's requests without a pause of more than ``pause_s`` seconds.

    ``furthest`` tells how close a visit came to an order: none, product,
    payment or order.  Requests are first joined to pieces inside single
    hours, then the pieces, of which an hour has only a few, to visits; a
    client with very many requests is thus spread over as many tasks as it has
    hours, and no task holds more than one hour of it.
    """
    path = F.regexp_replace("path", r"/\z", "")
    post = F.col("method") == "POST"
    product = F.when((F.col("method") == "GET") & path.rlike(r"\A/api/products/[^/]+\z"), path)
    # Requests without a time belong to no visit.
    hits = unique_hits(log, ["client", "hour"]).where(F.col("hour").isNotNull()).select(
        "client", "ts_us", "hour", product.alias("product"),
        (post & (path == "/api/payments/confirm-order")).alias("ordered"),
        (post & (path == "/api/payments/create-intent")).alias("paying"),
    )

    def with_run(df: DataFrame, keys: list[str], start: str, end: str, name: str) -> DataFrame:
        """Adds ``name``: the first time of the run that a row belongs to."""
        order = Window.partitionBy(*keys).orderBy(start)
        previous = F.lag(end).over(order)
        opens = previous.isNull() | (F.col(start) - previous > pause_s * 1_000_000)
        marked = df.withColumn("_opened", F.when(opens, F.col(start)))
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return marked.withColumn(name, F.max("_opened").over(so_far)).drop("_opened")

    placed = with_run(hits, ["client", "hour"], "ts_us", "ts_us", "piece")
    pieces = placed.groupBy("client", "hour", "piece").agg(F.max("ts_us").alias("until"))
    # Only the first piece of an hour can go on with a visit of an earlier hour.
    hours = with_run(pieces, ["client"], "piece", "until", "visit").groupBy("client", "hour").agg(
        F.min("piece").alias("first"), F.min("visit").alias("earlier")
    )
    visit = F.when(F.col("piece") == F.col("first"), F.col("earlier")).otherwise(F.col("piece"))
    seen = placed.join(hours, ["client", "hour"]).withColumn("visit", visit).groupBy("client", "visit").agg(
        F.max("ts_us").alias("until"), F.count("*").alias("requests"), F.count_distinct("product").alias("products_viewed"),
        F.max("ordered").alias("ordered"), F.max("paying").alias("paying"),
    )
    furthest = F.when(F.col("ordered"), "order").when(F.col("paying"), "payment").when(F.col("products_viewed") > 0, "product")
    return seen.select(
        "client", F.timestamp_micros("visit").alias("started_at"), F.timestamp_micros("until").alias("ended_at"), "requests",
        "products_viewed", furthest.otherwise("none").alias("furthest"),
    )
