"""Accounts, subscriptions, favourites, reset tokens and consent, as change batches over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.ranking import bucketed_row_number, next_at_or_after, previous_value
from vitrina.functions.text import is_email, trim_ws
from vitrina.functions.time import instant
from vitrina.operators.catalog import fallback_image_key
from vitrina.operators.changes import earliest, latest, membership
from vitrina.session import run_folder
from vitrina.sources.snapshots import write_and_read

# Lifetime of a password-reset token.
TOKEN_LIFETIME_HOURS = 1
# Stored tokens are purged this long after they expire.
TOKEN_PURGE_AFTER_DAYS = 1
# Cookie consent stays valid this many days.
CONSENT_DAYS = 365
# Link sent in a back-in-stock mail: the product page by slug.
PRODUCT_LINK_PREFIX = "/producto/"


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Outcome of each sign-up (seq, ts, new_id, email, first_name, last_name, phone).

    The e-mail is required and lower-cased but not trimmed.  The first sign-up
    of an address not yet stored is accepted as a customer; any other is
    rejected as ``email_taken``.  Stored addresses are compared as stored, so
    an older account kept with capitals does not block its lower-cased form,
    as in the shop.  Credentials are not part of the output.
    """
    s = signups.withColumn("email_key", F.lower("email"))
    first = s.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(F.min("seq").alias("_first"))
    taken = users.select(F.col("email").alias("email_key"), F.lit(True).alias("_taken")).distinct()
    j = s.join(first, "email_key", "left").join(taken, "email_key", "left")
    missing = F.col("email_key").isNull() | (F.col("email_key") == "")
    accepted = ~missing & F.col("_taken").isNull() & (F.col("seq") == F.col("_first"))
    outcome = F.when(missing, "missing_email").when(accepted, "registered").otherwise("email_taken")
    return j.select(
        "seq", F.when(accepted, F.col("new_id")).alias("user_id"), F.col("email_key").alias("email"), "first_name",
        "last_name", "phone", F.when(accepted, F.lit("customer")).alias("role"), outcome.alias("outcome"),
        F.col("ts").alias("created_at"),
    )


def merge_subscribers(subscribers: DataFrame, signups: DataFrame) -> DataFrame:
    """Newsletter list after sign-ups (seq, ts, email): the raw e-mail must be valid (padding fails), is
    lower-cased, and the first sign-up per address is kept; existing subscribers stay."""
    ok = signups.where(is_email(F.col("email"))).select(F.lower("email").alias("email"), "seq", "ts")
    first = ok.groupBy("email").agg(earliest(F.col("ts"), F.col("seq")).alias("created_at"))
    new = first.join(subscribers.select(F.lower("email").alias("email")), "email", "left_anti")
    return subscribers.select("email", "created_at").unionByName(new)


def first_links(logins: DataFrame, folder: str) -> DataFrame:
    """The sign-ins (seq, sub, email) that tie a provider id to an address, as if they came one after the other.

    A sign-in ties the two if no earlier one tied either of them.  Each pass
    settles all sign-ins that are the first one left for their provider id and
    for their address, and drops what these rule out; what is left shrinks
    fast, and no group of linked identities is gathered in one place.
    """
    spark, left, tied, turn = logins.sparkSession, logins, None, 0
    while True:
        left = write_and_read(left, f"{folder}/left-{turn}")
        if left.isEmpty():
            return left if tied is None else tied
        first = left
        for key in ("sub", "email"):
            first = first.join(left.groupBy(key).agg(F.min("seq").alias("seq")), [key, "seq"], "left_semi")
        write_and_read(first.select("seq", "sub", "email"), f"{folder}/tied/turn={turn}")
        tied = spark.read.parquet(f"{folder}/tied").drop("turn")
        left = left.join(tied.select("sub"), "sub", "left_anti").join(tied.select("email"), "email", "left_anti")
        turn += 1


def resolve_identities(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Matches federated sign-ins (seq, ts, new_id, sub, email, given_name, family_name) to accounts.

    The result is that of handling them one after the other by ``seq``.  A
    sign-in matches the account with its provider id, else the one with its
    lower-cased address, which gets the provider id if it has none.  Otherwise
    it creates a verified account with both, with missing names as ''.  So an
    account can be found by an id or an address that an earlier sign-in of the
    same batch brought.  A sign-in without provider id or address is rejected.
    """
    folder = run_folder(users.sparkSession, "identities")
    by_sub = users.where("google_id is not null").groupBy(F.col("google_id").alias("sub")).agg(F.min("id").alias("_by_sub"))
    by_email = users.groupBy(F.lower("email").alias("key")).agg(F.min(F.struct("id", "google_id")).alias("_known"))
    known = logins.withColumn("key", F.lower("email")).join(by_sub, "sub", "left").join(by_email, "key", "left")
    known = write_and_read(known, f"{folder}/known")
    complete = F.col("sub").isNotNull() & F.col("key").isNotNull()
    open_ones = known.where(complete & F.col("_by_sub").isNull() & F.col("_known.google_id").isNull())
    ties = first_links(open_ones.groupBy("sub", F.col("key").alias("email")).agg(F.min("seq").alias("seq")), folder)

    account = F.coalesce("_known.id", "new_id")
    tying = known.join(ties.select("seq"), "seq", "left_semi")
    of_sub = tying.select("sub", F.struct("seq", account.alias("id")).alias("_tied"))
    of_email = tying.where("_known is null").select("key", F.col("new_id").alias("_created"))
    j = known.join(of_sub, "sub", "left").join(of_email, "key", "left")
    ties_now = F.col("_tied.seq") == F.col("seq")
    action = (
        F.when(~complete, "rejected")
        .when(F.col("_by_sub").isNotNull() | (F.col("_tied.seq") < F.col("seq")), "matched_provider_id")
        .when(ties_now & F.col("_known").isNotNull(), "attached_provider_id")
        .when(ties_now, "created")
        .otherwise("matched_email")
    )
    matched = F.when(action == "matched_email", F.coalesce("_known.id", "_created")).otherwise(F.coalesce("_by_sub", "_tied.id"))
    return j.select(
        "seq", "sub", "email", F.when(complete, matched).alias("user_id"), action.alias("action"),
        F.when(action == "created", F.coalesce("given_name", F.lit(""))).alias("first_name"),
        F.when(action == "created", F.coalesce("family_name", F.lit(""))).alias("last_name"),
        F.when(action == "created", F.lit(True)).alias("email_verified"),
    )


def current_tokens(users: DataFrame, requests: DataFrame, redemptions: DataFrame, as_of: str, purge: bool = False) -> DataFrame:
    """Compacts the reset-token log to one live token per user.

    ``requests`` (seq, ts, email, token_hash) match users whose stored e-mail
    equals the requested one lower-cased and trimmed (a stored address with
    capitals is not found, as in the shop); unknown addresses are ignored.  A user's newest request
    replaces the earlier ones and lasts one hour.  ``redemptions`` (ts,
    token_hash) stamp ``used_at`` on the first use inside the token's lifetime.
    With ``purge``, tokens more than a day past expiry at ``as_of`` are dropped.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("email").alias("_key"))
    req = requests.withColumn("_key", F.lower(trim_ws(F.col("email")))).join(u, "_key")
    live = req.groupBy("user_id").agg(latest(F.struct("token_hash", "ts"), F.col("seq")).alias("t")).select(
        "user_id", F.col("t.token_hash").alias("token_hash"), F.col("t.ts").alias("created_at"),
        (F.col("t.ts") + F.make_dt_interval(F.lit(0), F.lit(TOKEN_LIFETIME_HOURS))).alias("expires_at"),
    )
    uses = redemptions.join(live.select("token_hash", "created_at", "expires_at"), "token_hash").where(
        (F.col("ts") >= F.col("created_at")) & (F.col("ts") <= F.col("expires_at"))
    ).groupBy("token_hash").agg(F.min("ts").alias("used_at"))
    out = live.join(uses, "token_hash", "left").select("user_id", "token_hash", "created_at", "expires_at", "used_at")
    if purge:
        cutoff = instant(as_of) - F.make_dt_interval(F.lit(TOKEN_PURGE_AFTER_DAYS))
        out = out.where(F.col("expires_at") >= cutoff)
    return out


def token_status(attempts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Audits reset attempts (attempt_id, ts, token) against stored digests.

    The token's SHA-256 digest is looked up; the first match of unknown,
    already_used, expired (``expires_at`` before the attempt) and valid is the
    verdict.
    """
    t = tokens.select("token_hash", "user_id", "expires_at", "used_at")
    j = attempts.withColumn("token_hash", F.sha2(F.col("token"), 256)).join(t, "token_hash", "left")
    status = (
        F.when(F.col("user_id").isNull(), "unknown")
        .when(F.col("used_at").isNotNull(), "already_used")
        .when(F.col("expires_at") < F.col("ts"), "expired")
        .otherwise("valid")
    )
    return j.select("attempt_id", "ts", "user_id", status.alias("status"))


CONSENT_SCHEMA = "analytics BOOLEAN, marketing BOOLEAN, functional BOOLEAN, date STRING, expires BIGINT"


def effective_consent(consent_log: DataFrame, as_of: str) -> DataFrame:
    """Latest cookie choice per visitor (visitor_id, seq, raw JSON) and whether it is still in force.

    The latest record wins.  It is void when unparsable or when ``as_of`` is
    past its ``expires`` time (epoch ms, set 365 days after the choice).
    Functional cookies are always on; analytics and marketing as chosen, off
    when void.
    """
    last = consent_log.groupBy("visitor_id").agg(latest(F.col("raw"), F.col("seq")).alias("raw"))
    parsed = last.withColumn("c", F.from_json("raw", CONSENT_SCHEMA))
    valid_json = F.try_parse_json("raw").isNotNull() & F.col("c.expires").isNotNull()
    now_ms = F.unix_millis(instant(as_of))
    in_force = valid_json & (now_ms <= F.col("c.expires"))
    return parsed.select(
        "visitor_id",
        in_force.alias("in_force"),
        F.lit(True).alias("functional"),
        (in_force & F.coalesce(F.col("c.analytics"), F.lit(False))).alias("analytics"),
        (in_force & F.coalesce(F.col("c.marketing"), F.lit(False))).alias("marketing"),
        F.when(in_force, F.col("c.date")).alias("chosen_at"),
    )


def apply_favorites(favorites: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """Favourite adds and removes (user_id, product_id, seq, ts, op): an add needs an active product."""
    active = products.where(F.col("is_active")).select(F.col("id").alias("product_id"), F.lit(True).alias("_active"))
    c = changes.join(active, "product_id", "left")
    return membership(favorites, c, ["user_id", "product_id"], F.coalesce(F.col("_active"), F.lit(False)))


def favorite_products(favorites: DataFrame, products: DataFrame, categories: DataFrame, images: DataFrame) -> DataFrame:
    """Each user's favourites, newest first, inactive products included, with the primary image.

    One row per (user, favourite) with its 1-based ``position`` in the user's
    list, so a user with a very long list never becomes one huge row; the bare
    id list is the ``product_id`` column in position order.  The primary image
    is the one flagged primary, else the one at position 0 (legacy rows: sort
    order 0), smallest id first; without one the product name picks a stock
    picture keyword.
    """

    pos = F.coalesce("position", "sort_order")
    prim = images.withColumn("_is_primary", F.coalesce(F.col("is_primary"), pos == 0)).where("_is_primary")
    primary = prim.groupBy("product_id").agg(F.min_by("url", F.col("id")).alias("image_url"))
    p = products.select(
        F.col("id").alias("product_id"), "name", "slug", "price_eur", "is_active", "category_id"
    ).join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id", "left")
    j = favorites.join(p, "product_id").join(primary, "product_id", "left")
    # Newest first, NULL times last: bucket by day (descending), then order within the day.
    day = -F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000))
    numbered = bucketed_row_number(
        j, ["user_id"], day, [F.col("created_at").desc_nulls_last(), F.col("product_id")], "position"
    )
    return numbered.select(
        "user_id", "position", "product_id", "name", "slug", "price_eur", "is_active",
        "category_name", "image_url",
        F.when(F.col("image_url").isNull(), fallback_image_key(F.col("name"))).alias("fallback_image"),
        F.col("created_at").alias("added_at"),
    )


def apply_stock_subscriptions(alerts: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """Back-in-stock subscribe and unsubscribe requests (product_id, email, seq, ts, op).

    Subscribing needs a valid raw e-mail and an active product whose stock is
    not above 0; the e-mail is then lower-cased and trimmed, and a present
    subscription is left as is.  Unsubscribing deletes the pair (same address
    normalisation).
    """
    p = products.select(
        F.col("id").alias("product_id"), (F.col("is_active") & ~F.coalesce(F.col("stock") > 0, F.lit(False))).alias("_ok")
    )
    c = (
        changes.withColumn("_valid_email", is_email(F.col("email")))
        .withColumn("email", F.lower(trim_ws(F.col("email"))))
        .join(p, "product_id", "left")
    )
    allowed = F.coalesce(F.col("_ok"), F.lit(False)) & F.col("_valid_email")
    return membership(alerts, c, ["product_id", "email"], allowed)


def restock_alerts(stock_changes: DataFrame, products: DataFrame, alerts: DataFrame) -> DataFrame:
    """Back-in-stock notices: one per subscription pending when its product's stock went from 0 (or NULL) to above 0.

    ``stock_changes`` (product_id, seq, ts, stock) are new stock levels; the
    level before the first change is the product's stored stock.  A restock
    from negative stock alerts nobody.  Each pending subscription (not yet
    notified, created before the restock) is notified once, at the first such
    restock, with the product link.
    """
    seeded = products.select(
        F.col("id").alias("product_id"), F.lit(-1).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"), "stock"
    )
    slugs = products.select(F.col("id").alias("product_id"), "slug")
    ch = stock_changes.select("product_id", F.col("seq").cast("long"), "ts", "stock").join(slugs, "product_id", "left_semi")
    edges = (
        previous_value(seeded.unionByName(ch), ["product_id"], "seq", "stock", "_prev")
        .where((F.col("seq") >= 0) & (F.coalesce(F.col("_prev"), F.lit(0)) == 0) & (F.col("stock") > 0))
        .select("product_id", F.col("ts").alias("restocked_at"))
    )
    pending = alerts.where(F.col("notified_at").isNull()).select("product_id", "email", "created_at")
    found = next_at_or_after(pending, edges, ["product_id"], "created_at", "restocked_at", "notified_at").where("notified_at is not null")
    return found.groupBy("product_id", "email").agg(F.min("notified_at").alias("notified_at")).join(slugs, "product_id").select(
        "product_id", "email", "notified_at", F.concat(F.lit(PRODUCT_LINK_PREFIX), F.col("slug")).alias("product_link"))


def stamp_notified(alerts: DataFrame, notices: DataFrame) -> DataFrame:
    """The subscription table with ``notified_at`` set from sent notices."""
    n = notices.select("product_id", "email", F.col("notified_at").alias("_n"))
    return alerts.join(n, ["product_id", "email"], "left").select(
        *[F.coalesce("notified_at", "_n").alias(c) if c == "notified_at" else F.col(c) for c in alerts.columns]
    )
