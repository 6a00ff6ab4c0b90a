"""Review jobs: summaries, rating refreshes, review pages, the moderation queue and purchase checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import accounts, reviews
from vitrina.plans.common import AS_OF, shop
from vitrina.session import run_folder
from vitrina.sources.snapshots import write_and_read

# Reviews changed on or after this instant have their product's stored rating refreshed.
RATINGS_SINCE = "2026-06-01 00:00:00"


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approved-review count, mean and star counts of every product."""
    t = shop(spark, root)
    return reviews.review_summary(t.product_reviews, t.products)


def refresh_product_ratings(
    spark: SparkSession, root: str, since: str = RATINGS_SINCE, as_of: str = AS_OF, out: str | None = None
) -> DataFrame:
    """Recomputes the stored ratings of products whose reviews changed since ``since``.

    The refreshed ratings and the products table that holds them are written
    under ``out``; products whose rating changes are updated at ``as_of``.
    """
    t = shop(spark, root)
    out = out or run_folder(spark, "ratings")
    refreshed = write_and_read(reviews.refresh_product_ratings(t.products, t.product_reviews, since), f"{out}/ratings", "overwrite")
    reviews.apply_rating_refresh(t.products, refreshed, as_of).write.mode("overwrite").parquet(f"{out}/products")
    return refreshed


def reviews_page(spark: SparkSession, root: str, sort: str = "recent", page: int = 1, limit: int = 10) -> DataFrame:
    """First page of approved reviews of every product."""
    t = shop(spark, root)
    return reviews.reviews_page(t.product_reviews, t.products, t.accounts, sort=sort, page=page, limit=limit)


def moderation_queue(spark: SparkSession, root: str, approved: bool | None = False, sort: str = "rating_asc") -> DataFrame:
    """Admin review queue; by default unapproved reviews, lowest rating first."""
    t = shop(spark, root)
    return reviews.moderation_queue(t.product_reviews, t.products, t.accounts, approved=approved, sort=sort)


def verified_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchase check of every review author and reviewed product."""
    t = shop(spark, root)
    return reviews.verified_purchases(reviews.review_author_pairs(t.product_reviews), t.shop_orders, t.order_lines)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Credential-free account export."""
    return accounts.user_profiles(shop(spark, root).accounts)
