"""Catalog jobs: product lists and pages, galleries, the category menu and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import catalog, search
from vitrina.plans.common import shop


def products_with_main_image(spark: SparkSession, root: str) -> DataFrame:
    """Admin product list with category name and first image."""
    t = shop(spark, root)
    return catalog.products_with_main_image(t.products, t.categories, t.product_images)


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    """Product page document of every active product."""
    t = shop(spark, root)
    return catalog.product_detail(t.products, t.categories, t.product_images, t.product_variants)


def product_gallery(spark: SparkSession, root: str) -> DataFrame:
    """Every image with its place in its product's gallery."""
    return catalog.product_gallery(shop(spark, root).product_images)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Category menu with active product counts."""
    t = shop(spark, root)
    return catalog.category_counts(t.categories, t.products)


def tag_products(spark: SparkSession, root: str) -> DataFrame:
    """Tone and placement tags of every product."""
    t = shop(spark, root)
    return catalog.tag_products(t.products, t.categories)


def catalog_listing(
    spark: SparkSession,
    root: str,
    category: str | None = None,
    search: str | None = "plata",
    sort: str = "price_asc",
    page: int = 1,
    limit: int = 20,
) -> DataFrame:
    """One catalog page; by default the first 20 products matching 'plata', cheapest first."""
    t = shop(spark, root)
    return catalog.catalog_listing(
        t.products, t.categories, t.product_images, t.product_variants,
        category=category, search=search, sort=sort, page=page, limit=limit,
    )


def stock_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Active products per stock band and category."""
    t = shop(spark, root)
    return catalog.stock_band_summary(t.products, t.categories)


def search_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Words to offer while a shopper types a search, with the number of products each would list."""
    return search.search_suggestions(shop(spark, root).products)
