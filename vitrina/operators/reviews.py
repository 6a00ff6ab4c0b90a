"""Review statistics, review pages and the moderation queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.arrays import asc_key, desc_num_key, desc_ts_key
from vitrina.functions.money import is_revenue, mean_half_up
from vitrina.functions.ranking import global_rank
from vitrina.functions.time import instant

# Review orders offered on product pages and in the admin queue; anything else means 'recent'.
REVIEW_SORTS = ("recent", "oldest", "rating_asc", "rating_desc")


def _approved(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("is_approved"))


def _existing(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return reviews.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def review_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product (all of them): approved review count, mean to 2 places and the five star counts."""
    stars = {5: "five_stars", 4: "four_stars", 3: "three_stars", 2: "two_stars", 1: "one_star"}
    agg = _approved(reviews).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("rating").cast("long").alias("rating_sum"),
        *[F.count(F.when(F.col("rating") == s, 1)).alias(n) for s, n in stars.items()],
    )
    out = products.select(F.col("id").alias("product_id")).join(agg, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce("total", F.lit(0).cast("long")).alias("total"),
        mean_half_up(F.col("rating_sum"), F.col("total"), scale=2, precision=6).alias("avg_rating"),
        *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in stars.values()],
    )


def refresh_product_ratings(products: DataFrame, reviews: DataFrame, since: str) -> DataFrame:
    """Recomputed ``review_count`` and ``rating_avg`` (0 when none) of products whose reviews changed since ``since``."""
    t = instant(since)
    changed = reviews.where((F.col("created_at") >= t) | (F.col("updated_at") >= t)).select("product_id").distinct()
    touched = products.select(F.col("id").alias("product_id")).join(changed, "product_id", "left_semi")
    agg = (
        _approved(reviews)
        .join(touched, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("long").alias("s"))
    )
    return touched.join(agg, "product_id", "left").select(
        "product_id",
        F.coalesce("n", F.lit(0)).cast("int").alias("review_count"),
        F.coalesce(mean_half_up(F.col("s"), F.col("n"), scale=2, precision=3), F.lit(0).cast("decimal(3,2)")).alias(
            "rating_avg"
        ),
    )


def apply_rating_refresh(products: DataFrame, refreshed: DataFrame, as_of: str) -> DataFrame:
    """The products table with refreshed rating columns, updated at ``as_of`` where they differ from the stored ones."""
    r = refreshed.select(F.col("product_id").alias("id"), F.col("review_count").alias("_n"), F.col("rating_avg").alias("_a"))
    count, mean = F.coalesce("_n", "review_count"), F.coalesce("_a", "rating_avg")
    same = count.eqNullSafe(F.col("review_count")) & mean.eqNullSafe(F.col("rating_avg"))
    new = {
        "review_count": count, "rating_avg": mean,
        "updated_at": F.when(same, F.col("updated_at")).otherwise(instant(as_of)),
    }
    return products.join(r, "id", "left").select(*[new.get(c, F.col(c)).alias(c) for c in products.columns])


def review_sort_keys(sort: str, tie_newest_first: bool = False) -> list[Column]:
    """Ascending keys for a review order (NULL values last); ties end with the review id."""
    created_desc = desc_ts_key(F.col("created_at"))
    if sort == "oldest":
        keys = asc_key(F.col("created_at"))
    elif sort == "rating_asc":
        keys = asc_key(F.col("rating")) + (created_desc if tie_newest_first else [])
    elif sort == "rating_desc":
        keys = desc_num_key(F.col("rating")) + (created_desc if tie_newest_first else [])
    else:
        keys = created_desc
    return keys + [F.col("review_id")]


def author_label(first: Column, last: Column) -> Column:
    """First name, a space, the surname's initial and a dot; NULL if either name is NULL."""
    return F.concat(first, F.lit(" "), F.substring(last, 1, 1), F.lit("."))


def reviews_page(
    reviews: DataFrame, products: DataFrame, accounts: DataFrame, sort: str = "recent", page: int = 1, limit: int = 10
) -> DataFrame:
    """One page of approved reviews for every product.

    ``row_number`` over each product followed by a rank filter lets Spark keep
    only the top rows per product before the shuffle (window group limit).
    """
    page = max(int(page), 1)
    limit = max(int(limit), 1)
    lo, hi = (page - 1) * limit + 1, page * limit
    r = _existing(_approved(reviews), products).select(
        F.col("id").alias("review_id"), "product_id", "user_id", "rating", "title", "body", "is_verified", "created_at"
    )
    keys = review_sort_keys(sort)
    ranked = r.withColumn("rank", F.row_number().over(Window.partitionBy("product_id").orderBy(*keys))).where(
        (F.col("rank") >= lo) & (F.col("rank") <= hi)
    )
    return ranked.join(
        accounts.select(F.col("id").alias("user_id"), "first_name", "last_name"), "user_id", "left"
    ).select(
        "product_id", F.col("rank").cast("int").alias("rank"), "review_id", "rating", "title", "body", "is_verified",
        "created_at", author_label(F.col("first_name"), F.col("last_name")).alias("author"),
    )


def moderation_queue(
    reviews: DataFrame, products: DataFrame, accounts: DataFrame, approved: bool | None = None, sort: str = "recent"
) -> DataFrame:
    """Every review with product and author, optionally filtered by approval, ranked in one of four orders."""
    r = reviews if approved is None else reviews.where(F.col("is_approved") == F.lit(approved))
    j = (
        r.select(
            F.col("id").alias("review_id"), "product_id", "user_id", "rating", "is_approved", "is_verified", "created_at"
        )
        .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                              F.col("slug").alias("product_slug")), "product_id")
        .join(accounts.select(F.col("id").alias("user_id"), F.col("email").alias("user_email"), "first_name",
                              "last_name"), "user_id", "left")
    )
    ranked = global_rank(j, review_sort_keys(sort, tie_newest_first=True))
    return ranked.select(
        "rank", "review_id", "product_id", "product_name", "product_slug", "user_email", "first_name", "last_name",
        "rating", "is_approved", "is_verified", "created_at",
    )


def verified_purchases(pairs: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether each (user_id, product_id) pair bought the product in a revenue order, and the smallest such order.

    Purchases are reduced to one row per (user, product) before meeting the
    pairs, so a best-selling product does not multiply rows in the join.
    """
    rev = orders.where(is_revenue("status") & F.col("user_id").isNotNull()).select(
        F.col("id").alias("order_id"), "user_id"
    )
    bought = (
        lines.select("order_id", "product_id")
        .join(rev, "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.min("order_id").alias("order_id"))
    )
    return pairs.join(bought, ["user_id", "product_id"], "left").select(
        "user_id", "product_id", F.col("order_id").isNotNull().alias("verified"), "order_id"
    )


def review_author_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) of reviews with both set."""
    return reviews.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_id", "product_id"
    ).distinct()
