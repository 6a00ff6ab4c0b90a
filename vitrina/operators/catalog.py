"""Catalog documents: product lists, product pages, galleries, menus and tags.

Each child table (images, variants) is aggregated per product before it is
joined, so a product with many images and many variants never multiplies rows
and the join input is one row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.arrays import desc_ts_key, ordered_list
from vitrina.functions.ranking import bucketed_row_number

# Stock bands shown on product pages, checked in this order: exactly 0, at most
# 3 (negative stock too), at most 10, otherwise (NULL stock included).
STOCK_BANDS = (("sin_stock", 0), ("pocas_unidades", 3), ("stock_bajo", 10))
STOCK_AVAILABLE = "disponible"

# Catalog sort keys; anything else means newest first.
CATALOG_SORTS = ("price_asc", "price_desc", "created_at_desc", "name_asc")

# Keyword rules for tagging, first match wins.  Metal tone from the material.
TONE_RULES = (("gold", ("oro", "gold", "vermeil")), ("silver", ("plata", "silver", "925")))
TONE_DEFAULT = "other"
# Body placement from the category name.
PLACEMENT_RULES = (
    ("finger", ("anillo",)),
    ("wrist", ("pulsera",)),
    ("neck", ("collar", "gargantilla")),
    ("ear", ("pendiente",)),
)
PLACEMENT_DEFAULT = "body"


def stock_status(stock: Column) -> Column:
    out = None
    for label, limit in STOCK_BANDS:
        cond = stock == limit if limit == 0 else stock <= limit
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(STOCK_AVAILABLE)


def show_stock_count(stock: Column) -> Column:
    return F.coalesce(stock.between(1, 10), F.lit(False))


def image_position(images: DataFrame) -> Column:
    """Gallery position: ``position`` where set, else the legacy ``sort_order``."""
    return F.coalesce(images["position"], images["sort_order"])


def _image_order_key(pos: Column, image_id: Column) -> list[Column]:
    return [pos.isNull(), pos, image_id]


def main_images(images: DataFrame) -> DataFrame:
    """Per product, the image with the lowest position (NULL last), ties by image id."""
    pos = image_position(images)
    first = F.min_by(
        F.struct(
            F.col("url").alias("image_url"),
            F.col("url_thumb").alias("image_thumb"),
            F.col("url_medium").alias("image_medium"),
            F.coalesce("alt_text", "alt").alias("image_alt"),
        ),
        F.struct(*_image_order_key(pos, F.col("id"))),
    )
    return images.groupBy("product_id").agg(first.alias("img")).select("product_id", "img.*")


def image_arrays(images: DataFrame) -> DataFrame:
    """Per product, its images once each, ordered by position (NULL last) then id."""
    pos = image_position(images)
    img = images.select(
        "product_id", "id", "url", "url_thumb", "url_medium",
        F.coalesce("alt_text", "alt").alias("alt_text"), pos.alias("position"),
    ).dropDuplicates(["id"])
    return img.groupBy("product_id").agg(
        ordered_list(
            _image_order_key(F.col("position"), F.col("id")),
            F.struct("id", "url", "url_thumb", "url_medium", "alt_text", "position"),
        ).alias("images")
    )


def variant_arrays(variants: DataFrame, with_sort_order: bool = True) -> DataFrame:
    """Per product, its variants once each, ordered by ``sort_order`` (NULL last) then id."""
    fields = ["id", "name", "stock", "price_extra"] + (["sort_order"] if with_sort_order else [])
    v = variants.dropDuplicates(["id"])
    return v.groupBy("product_id").agg(
        ordered_list([F.col("sort_order").isNull(), F.col("sort_order"), F.col("id")], F.struct(*fields)).alias(
            "variants"
        )
    )


def _category(categories: DataFrame, *cols: str) -> DataFrame:
    named = {"name": "category_name", "slug": "category_slug"}
    return categories.select(F.col("id").alias("category_id"), *[F.col(c).alias(named[c]) for c in cols])


def products_with_main_image(products: DataFrame, categories: DataFrame, images: DataFrame) -> DataFrame:
    """Admin product list: every product with its category name and first image."""
    return (
        products.select(
            F.col("id").alias("product_id"), "category_id", "name", "slug", "price_eur", "stock", "is_active",
            "created_at",
        )
        .join(_category(categories, "name"), "category_id", "left")
        .join(main_images(images), "product_id", "left")
        .select(
            "product_id", "name", "slug", "price_eur", "stock", "is_active", "category_name", "image_url",
            "image_thumb", "image_medium", "image_alt", "created_at",
        )
    )


def product_detail(products: DataFrame, categories: DataFrame, images: DataFrame, variants: DataFrame) -> DataFrame:
    """The product page document of every active product."""
    return (
        products.where(F.col("is_active"))
        .select(
            F.col("id").alias("product_id"), "category_id", "name", "slug", "description", "material", "price_eur",
            stock_status(F.col("stock")).alias("stock_status"), show_stock_count(F.col("stock")).alias(
                "show_stock_count"
            ),
        )
        .join(_category(categories, "name", "slug"), "category_id", "left")
        .join(image_arrays(images), "product_id", "left")
        .join(variant_arrays(variants), "product_id", "left")
        .select(
            "product_id", "name", "slug", "description", "material", "price_eur", "stock_status",
            "show_stock_count", "category_name", "category_slug", "images", "variants",
        )
    )


def product_gallery(images: DataFrame) -> DataFrame:
    """Every image with its 1-based place in its product's gallery order."""
    pos = image_position(images)
    base = images.select(
        F.col("id").alias("image_id"), "product_id", pos.alias("position"), "url",
        F.coalesce("alt_text", "alt").alias("alt_text"),
    )
    # Positions are numbered by blocks of 1000 (NULL last), so a very large gallery is numbered by many tasks.
    block = F.floor(F.col("position") / F.lit(1000)).cast("long")
    numbered = bucketed_row_number(
        base, ["product_id"], block, [F.col("position").asc_nulls_last(), F.col("image_id").asc()], "ordinal"
    )
    return numbered.select("image_id", "product_id", "position", "ordinal", "url", "alt_text")


def category_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category with its number of active products, empty ones at zero."""
    counts = (
        products.where(F.col("is_active") & F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    return (
        categories.select(F.col("id").alias("category_id"), "name", "slug", "sort_order")
        .join(counts, "category_id", "left")
        .select(
            "category_id", "name", "slug", "sort_order",
            F.coalesce("product_count", F.lit(0).cast("long")).alias("product_count"),
        )
    )


def _first_keyword_rule(text: Column, rules, default: str) -> Column:
    t = F.lower(F.coalesce(text, F.lit("")))
    out = None
    for label, words in rules:
        cond = None
        for w in words:
            c = t.contains(w)
            cond = c if cond is None else cond | c
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def tag_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Metal tone from the material and body placement from the category name, by keyword rules."""
    return products.select(F.col("id").alias("product_id"), "category_id", "material").join(
        _category(categories, "name"), "category_id", "left"
    ).select(
        "product_id",
        _first_keyword_rule(F.col("material"), TONE_RULES, TONE_DEFAULT).alias("tone"),
        _first_keyword_rule(F.col("category_name"), PLACEMENT_RULES, PLACEMENT_DEFAULT).alias("placement"),
    )


def like_pattern(term: str) -> str:
    """``%term%`` where ``%`` and ``_`` in the term stay wildcards and a backslash is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"


def search_products(products: DataFrame, categories: DataFrame, category: str | None, search: str | None) -> DataFrame:
    """Active products, optionally of one category slug and matching a case-insensitive search term."""
    p = products.where(F.col("is_active")).join(_category(categories, "slug"), "category_id", "left")
    if category:
        p = p.where(F.col("category_slug") == category)
    if search:
        pat = like_pattern(search)
        p = p.where(
            F.coalesce(F.col("name").ilike(pat), F.lit(False))
            | F.coalesce(F.col("description").ilike(pat), F.lit(False))
            | F.coalesce(F.col("material").ilike(pat), F.lit(False))
        )
    return p


def catalog_sort_keys(sort: str) -> list[Column]:
    """Ascending keys that order candidates as the catalog sort asks, ties by id."""
    if sort == "price_asc":
        return [F.col("price_eur"), F.col("product_id")]
    if sort == "price_desc":
        return [-F.col("price_eur"), F.col("product_id")]
    if sort == "name_asc":
        return [F.col("name").isNull(), F.col("name"), F.col("product_id")]
    return desc_ts_key(F.col("created_at")) + [F.col("product_id")]


def catalog_listing(
    products: DataFrame,
    categories: DataFrame,
    images: DataFrame,
    variants: DataFrame,
    category: str | None = None,
    search: str | None = None,
    sort: str = "created_at_desc",
    page: int = 1,
    limit: int = 20,
) -> DataFrame:
    """One page of the public catalog with stock band, main image and variants per card.

    The page is cut first (a top-k over the candidates) and only its products
    are enriched, so images and variants are aggregated for at most ``limit``
    products.  ``total`` counts every candidate.
    """
    page = max(int(page), 1)
    limit = max(int(limit), 1)
    offset = (page - 1) * limit
    cand = search_products(products, categories, category, search).select(
        F.col("id").alias("product_id"), "name", "slug", "price_eur", "stock", "created_at", "category_slug"
    )
    keys = catalog_sort_keys(sort)
    card = F.struct("product_id", "name", "slug", "price_eur", "stock", "category_slug")
    ranked_page = (
        cand.orderBy(*keys)
        .offset(offset)
        .limit(limit)
        .agg(ordered_list(keys, card).alias("cards"))
    )
    total = cand.agg(F.count(F.lit(1)).alias("total"))
    both = ranked_page.unionByName(total.select(F.lit(None).alias("cards"), "total"), allowMissingColumns=True).agg(
        F.first("cards", ignorenulls=True).alias("cards"), F.first("total", ignorenulls=True).alias("total")
    )
    rows = both.select(F.posexplode("cards").alias("pos", "c"), "total").select(
        (F.col("pos") + offset + 1).cast("int").alias("rank"), "c.*", "total"
    )
    page_ids = rows.select("product_id")
    imgs = main_images(images.join(page_ids, "product_id", "left_semi")).select("product_id", "image_url")
    vars_ = variant_arrays(variants.join(page_ids, "product_id", "left_semi"), with_sort_order=False)
    return rows.join(imgs, "product_id", "left").join(vars_, "product_id", "left").select(
        "rank", "product_id", "name", "slug", "price_eur", stock_status(F.col("stock")).alias("stock_status"),
        "category_slug", F.col("image_url").alias("main_image_url"), "variants", "total",
        F.ceil(F.col("total") / F.lit(limit)).cast("int").alias("pages"),
    )


def stock_status_view(products: DataFrame) -> DataFrame:
    """Active products with their stock band and whether the page shows the count (1 to 10 units)."""
    return products.where(F.col("is_active")).select(
        F.col("id").alias("product_id"), "name", "slug", "stock",
        stock_status(F.col("stock")).alias("stock_status"), show_stock_count(F.col("stock")).alias("show_stock_count"),
    )


# Keywords of product names, most specific first, that pick a stock picture when a product has no image.
FALLBACK_IMAGE_KEYWORDS = (
    "anillo sello oval", "anillo medio dedo", "anillo", "collar cadena anchor", "collar luna creciente", "collar",
    "pulsera", "pendiente",
)


def fallback_image_key(name: Column) -> Column:
    """The first keyword contained in the lower-cased name, else 'default'."""
    n = F.lower(F.coalesce(name, F.lit("")))
    out = None
    for k in FALLBACK_IMAGE_KEYWORDS:
        out = F.when(n.contains(k), k) if out is None else out.when(n.contains(k), k)
    return out.otherwise("default")


def stock_band_summary(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category (every category, empty ones at zero): active products in each stock band."""
    bands = [label for label, _ in STOCK_BANDS] + [STOCK_AVAILABLE]
    band = stock_status(F.col("stock"))
    counts = (
        products.where(F.col("is_active") & F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(*[F.count(F.when(band == b, 1)).alias(b) for b in bands],
             F.count(F.when(show_stock_count(F.col("stock")), 1)).alias("showing_count"))
    )
    return categories.select(F.col("id").alias("category_id"), "slug").join(counts, "category_id", "left").select(
        "category_id", "slug", *[F.coalesce(b, F.lit(0).cast("long")).alias(b) for b in bands + ["showing_count"]]
    )
