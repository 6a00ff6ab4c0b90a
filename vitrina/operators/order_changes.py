"""Change batches for orders, coupons and reviews, and deletes with the schema's referential actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.money import ORDER_STATUSES
from vitrina.operators.changes import earliest, latest

# Coupon fields an admin update replaces (never the code or the use counter).
COUPON_RULE_FIELDS = (
    "description", "discount_type", "discount_value", "min_order_eur", "max_uses", "max_uses_per_user", "valid_from",
    "valid_until", "is_active",
)
# Discount types a coupon may have.
DISCOUNT_TYPES = ("percent", "fixed")
# Smallest and largest review rating.
RATING_RANGE = (1, 5)


def apply_order_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies admin status changes (order_id, seq, ts, status, tracking_number) in ``seq`` order.

    Any of the seven statuses may follow any other.  'shipped' and 'delivered'
    stamp their time (again when repeated); every change overwrites the
    tracking number, so a change without one erases it.  Unknown statuses and
    unknown orders are ignored.
    """
    valid = changes.where(F.col("status").isin(*ORDER_STATUSES))
    seq = F.col("seq")
    per_order = valid.groupBy(F.col("order_id").alias("id")).agg(
        latest(F.struct("status", "tracking_number", "ts"), seq).alias("_last"),
        latest(F.col("ts"), seq, F.col("status") == "shipped").alias("_shipped"),
        latest(F.col("ts"), seq, F.col("status") == "delivered").alias("_delivered"),
    )
    j = orders.join(per_order, "id", "left")
    hit = F.col("_last").isNotNull()
    replace = {
        "status": F.when(hit, F.col("_last.status")).otherwise(F.col("status")),
        "tracking_number": F.when(hit, F.col("_last.tracking_number")).otherwise(F.col("tracking_number")),
        "shipped_at": F.coalesce(F.col("_shipped"), F.col("shipped_at")),
        "delivered_at": F.coalesce(F.col("_delivered"), F.col("delivered_at")),
        "updated_at": F.when(hit, F.col("_last.ts")).otherwise(F.col("updated_at")),
    }
    return j.select(*[replace.get(c, F.col(c)).alias(c) for c in orders.columns])


def mark_checkout_started(orders: DataFrame, starts: DataFrame) -> DataFrame:
    """Records checkout starts (order_id, seq, ts, email) on pending orders.

    The first write wins: a start time or guest e-mail already set is kept,
    and among new starts the earliest (by ``seq``) counts.  A start without an
    e-mail is refused, and orders that are not pending are left alone.  An
    order's last accepted start is its ``updated_at``, unless it was updated later.
    """
    valid = starts.where(F.col("email").isNotNull() & (F.col("email") != ""))
    first = valid.groupBy(F.col("order_id").alias("id")).agg(
        earliest(F.col("ts"), F.col("seq")).alias("_start"),
        earliest(F.col("email"), F.col("seq")).alias("_email"),
        F.max("ts").alias("_last"),
    )
    j = orders.join(first, "id", "left")
    pending = F.col("status") == "pending"
    replace = {
        "checkout_started_at": F.when(pending, F.coalesce("checkout_started_at", "_start")).otherwise(F.col("checkout_started_at")),
        "guest_email": F.when(pending, F.coalesce("guest_email", "_email")).otherwise(F.col("guest_email")),
        "updated_at": F.when(pending, F.greatest("updated_at", "_last")).otherwise(F.col("updated_at")),
    }
    return j.select(*[replace.get(c, F.col(c)).alias(c) for c in orders.columns])


def upsert_coupons(coupons: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applies admin coupon creates and updates; returns (next coupons, one outcome row per change).

    ``changes`` has seq, ts, op ('create' or 'update'), coupon_id (updates),
    new_id (creates), code and the rule fields.  A create upper-cases the code,
    needs a known discount type and a code not used before (in the table or by
    an earlier create); ``max_uses`` 0 means unlimited, a per-user limit of 0 or
    NULL becomes 1, a missing minimum order is 0, an empty description is
    NULL, and a new coupon is always active.  An update replaces every rule
    field of an existing coupon with the same defaults (active unless
    explicitly false), and never the code or the use counter; the last update
    wins.  An update also finds a coupon that an earlier change of the batch
    created.
    """
    norm = changes.select(
        "seq", "ts", "op", "coupon_id", "new_id", F.upper(F.col("code")).alias("code"),
        F.nullif(F.col("description"), F.lit("")).alias("description"),
        "discount_type", "discount_value", F.coalesce(F.col("min_order_eur"), F.lit(0)).alias("min_order_eur"),
        F.when(F.col("max_uses") != 0, F.col("max_uses")).alias("max_uses"),
        F.when(F.coalesce("max_uses_per_user", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("max_uses_per_user")).alias(
            "max_uses_per_user"
        ),
        "valid_from", "valid_until", F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
    )
    creates = norm.where(F.col("op") == "create")
    type_ok = F.col("discount_type").isin(*DISCOUNT_TYPES)
    first_per_code = creates.where(type_ok).groupBy("code").agg(F.min("seq").alias("_first"))
    taken = coupons.select(F.upper("code").alias("code"), F.lit(True).alias("_taken"))
    create_checks = (
        creates.join(first_per_code, "code", "left")
        .join(taken, "code", "left")
        .withColumn(
            "outcome",
            F.when(F.col("code").isNull() | (F.col("code") == ""), "missing_code")
            .when(~F.coalesce(type_ok, F.lit(False)), "invalid_type")
            .when(F.col("_taken") | (F.col("seq") != F.col("_first")), "duplicate_code")
            .otherwise("created"),
        )
    )
    created = create_checks.where(F.col("outcome") == "created").select(
        F.col("new_id").alias("id"), "code", *[c for c in COUPON_RULE_FIELDS if c != "is_active"],
        F.lit(True).alias("is_active"), F.lit(0).alias("uses_count"), F.col("ts").alias("created_at"), F.col("seq").alias("_from"),
    )
    cols = coupons.columns
    table = coupons.withColumn("_from", F.lit(None).cast("long")).unionByName(
        created.select(*[F.col(c).cast(coupons.schema[c].dataType).alias(c) for c in cols], "_from"))
    # A coupon exists from its creation on; there is no way to delete one here.
    there = table.select(F.col("id").alias("coupon_id"), F.lit(True).alias("_exists"), "_from")
    exists = F.col("_exists") & (F.col("_from").isNull() | (F.col("_from") < F.col("seq")))
    update_checks = norm.where(F.col("op") == "update").join(there, "coupon_id", "left").withColumn(
        "outcome",
        F.when(~F.coalesce(exists, F.lit(False)), "not_found")
        .when(~F.coalesce(F.col("discount_type").isin(*DISCOUNT_TYPES), F.lit(False)), "invalid_type")
        .otherwise("updated"),
    )
    last_update = update_checks.where("outcome = 'updated'").groupBy(F.col("coupon_id").alias("id")).agg(
        latest(F.struct(*COUPON_RULE_FIELDS), F.col("seq")).alias("_u")
    )
    nxt = table.join(last_update, "id", "left").select(
        *[
            F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)).cast(coupons.schema[c].dataType).alias(c)
            if c in COUPON_RULE_FIELDS else F.col(c)
            for c in cols
        ]
    )
    outcomes = create_checks.select("seq", "op", F.col("new_id").alias("coupon_id"), "code", "outcome").unionByName(
        update_checks.select("seq", "op", "coupon_id", "code", "outcome")
    )
    return nxt, outcomes


def upsert_reviews(reviews: DataFrame, submissions: DataFrame, products: DataFrame, verified: DataFrame) -> DataFrame:
    """Applies review submissions (seq, ts, new_id, product_id, user_id, rating, title, body).

    A submission needs a rating of 1 to 5 and an active product.  The first
    accepted submission of a new (product, user) pair inserts a review with the
    purchase verdict from ``verified`` (user_id, product_id, verified, order_id),
    approved by default; later ones, and any for an existing pair, replace only
    rating, title, body and ``updated_at`` (verification and approval are not
    refreshed).
    """
    active = products.where(F.col("is_active")).select(F.col("id").alias("product_id"))
    ok = (
        submissions.where(F.col("rating").between(*RATING_RANGE))
        .join(active, "product_id", "left_semi")
        .withColumn("title", F.nullif(F.col("title"), F.lit("")))
        .withColumn("body", F.nullif(F.col("body"), F.lit("")))
    )
    keys = ["product_id", "user_id"]
    per_pair = ok.groupBy(*keys).agg(
        earliest(F.struct("new_id", "ts"), F.col("seq")).alias("_first"),
        latest(F.struct("rating", "title", "body", "ts"), F.col("seq")).alias("_last"),
    )
    cur = reviews
    verdicts = verified.select("user_id", "product_id", "verified", F.col("order_id").alias("verified_order_id"))
    j = cur.join(per_pair, keys, "full_outer").join(verdicts, ["user_id", "product_id"], "left")
    is_new = F.col("id").isNull()
    hit = F.col("_last").isNotNull()
    values = {
        "id": F.coalesce(F.col("id"), F.col("_first.new_id")),
        "order_id": F.when(is_new, F.col("verified_order_id")).otherwise(F.col("order_id")),
        "rating": F.when(hit, F.col("_last.rating")).otherwise(F.col("rating")),
        "title": F.when(hit, F.col("_last.title")).otherwise(F.col("title")),
        "body": F.when(hit, F.col("_last.body")).otherwise(F.col("body")),
        "is_verified": F.when(is_new, F.coalesce(F.col("verified"), F.lit(False))).otherwise(F.col("is_verified")),
        "is_approved": F.when(is_new, F.lit(True)).otherwise(F.col("is_approved")),
        "created_at": F.when(is_new, F.col("_first.ts")).otherwise(F.col("created_at")),
        "updated_at": F.when(hit, F.col("_last.ts")).otherwise(F.col("updated_at")),
    }
    return j.select(*[values.get(c, F.col(c)).cast(reviews.schema[c].dataType).alias(c) for c in reviews.columns])


def patch_reviews(reviews: DataFrame, patches: DataFrame) -> DataFrame:
    """Applies admin edits (review_id, seq, ts, is_approved, rating, title, body).

    A NULL field, or a rating of 0, keeps the old value; otherwise the latest
    edit of each field wins.
    """
    seq = F.col("seq")
    per = patches.groupBy(F.col("review_id").alias("id")).agg(
        latest(F.col("is_approved"), seq, F.col("is_approved").isNotNull()).alias("_approved"),
        latest(F.col("rating"), seq, F.col("rating").isNotNull() & (F.col("rating") != 0)).alias("_rating"),
        latest(F.col("title"), seq, F.col("title").isNotNull()).alias("_title"),
        latest(F.col("body"), seq, F.col("body").isNotNull()).alias("_body"),
        F.max("ts").alias("_ts"),
    )
    j = reviews.join(per, "id", "left")
    values = {
        "is_approved": F.coalesce("_approved", "is_approved"),
        "rating": F.coalesce("_rating", "rating"),
        "title": F.coalesce("_title", "title"),
        "body": F.coalesce("_body", "body"),
        "updated_at": F.coalesce("_ts", "updated_at"),
    }
    return j.select(*[values.get(c, F.col(c)).cast(reviews.schema[c].dataType).alias(c) for c in reviews.columns])


def apply_deletes(
    reviews: DataFrame,
    images: DataFrame,
    coupons: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    deletes: DataFrame,
    coupon_uses: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Applies delete requests (seq, kind, target_id, product_id, requester_id) with the schema's actions.

    * review: deleted when the requester wrote it or is an admin;
    * image: deleted when it belongs to the given product; the gallery is not renumbered;
    * coupon: refused while an order or a ledger row references it.

    Returns the next reviews, images and coupons and one outcome row per request.
    """
    admins = accounts.where(F.col("role") == "admin").select(F.col("id").alias("requester_id"), F.lit(True).alias("_admin"))
    d = deletes.join(admins, "requester_id", "left")
    review_ids = reviews.select(F.col("id").alias("target_id"), F.lit(True).alias("_found"))
    rv = d.where(F.col("kind") == "review").join(
        reviews.select(F.col("id").alias("target_id"), F.col("user_id").alias("_owner")), "target_id", "left"
    ).join(review_ids, "target_id", "left").withColumn(
        "outcome",
        F.when(F.col("_found").isNull(), "not_found")
        .when((F.col("_owner") == F.col("requester_id")) | F.coalesce(F.col("_admin"), F.lit(False)), "deleted")
        .otherwise("forbidden"),
    )
    im = d.where(F.col("kind") == "image").join(
        images.select(F.col("id").alias("target_id"), F.col("product_id").alias("_product")), "target_id", "left"
    ).withColumn(
        "outcome",
        F.when(F.col("_product").isNull() | (F.col("_product") != F.col("product_id")), "not_found").otherwise("deleted"),
    )
    refs = orders.where(F.col("coupon_id").isNotNull()).select(F.col("coupon_id").alias("target_id"))
    if coupon_uses is not None:
        refs = refs.unionByName(coupon_uses.select(F.col("coupon_id").alias("target_id")))
    refs = refs.distinct().withColumn("_referenced", F.lit(True))
    cp = d.where(F.col("kind") == "coupon").join(
        coupons.select(F.col("id").alias("target_id"), F.lit(True).alias("_found")), "target_id", "left"
    ).join(refs, "target_id", "left").withColumn(
        "outcome",
        F.when(F.col("_found").isNull(), "not_found").when(F.col("_referenced"), "refused_referenced").otherwise("deleted"),
    )
    cols = ["seq", "kind", "target_id", "requester_id", "outcome"]
    outcomes = rv.select(*cols).unionByName(im.select(*cols)).unionByName(cp.select(*cols))
    # Only the first successful delete of a row finds it; later requests come too late.
    first = F.min(F.when(F.col("outcome") == "deleted", F.col("seq"))).over(Window.partitionBy("kind", "target_id"))
    outcomes = outcomes.withColumn("_first", first).withColumn(
        "outcome", F.when(F.col("seq") > F.col("_first"), "not_found").otherwise(F.col("outcome"))
    ).drop("_first")
    gone = outcomes.where(F.col("outcome") == "deleted")
    return {
        "product_reviews": reviews.join(gone.where(F.col("kind") == "review").select(F.col("target_id").alias("id")), "id", "left_anti"),
        "product_images": images.join(gone.where(F.col("kind") == "image").select(F.col("target_id").alias("id")), "id", "left_anti"),
        "coupons": coupons.join(gone.where(F.col("kind") == "coupon").select(F.col("target_id").alias("id")), "id", "left_anti"),
        "outcomes": outcomes,
    }
