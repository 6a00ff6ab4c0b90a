"""Data-quality checks against the shop schema, and snapshot loading.

Every rule is evaluated over whole tables with joins and aggregates; a broken
rule yields one (table, row id, rule) row.  Like the database the rules come
from, CHECK and FOREIGN KEY rules pass on NULL and NULLs never collide in a
UNIQUE key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NOT NULL columns per table.
NOT_NULL = (
    ("categories", ("name", "slug")),
    ("products", ("name", "slug", "price_eur")),
    ("product_variants", ("name",)),
    ("product_images", ("product_id", "url")),
    ("accounts", ("email",)),
    ("shop_orders", ("subtotal_eur", "total_eur")),
    ("order_lines", ("product_name", "unit_price_eur", "quantity", "subtotal_eur")),
    ("payments", ("amount_eur", "currency")),
    ("coupons", ("code", "discount_type", "discount_value")),
    ("product_reviews", ("rating",)),
)
# CHECK rules: (table, rule name, condition that holds for a valid non-NULL value).
CHECKS = (
    ("order_lines", "quantity", lambda: F.col("quantity") > 0),
    ("product_reviews", "rating", lambda: F.col("rating").between(1, 5)),
    ("coupons", "discount_type", lambda: F.col("discount_type").isin("percent", "fixed")),
    ("coupons", "discount_value", lambda: F.col("discount_value") > 0),
)
# UNIQUE keys: (table, columns).
UNIQUE = (
    ("categories", ("slug",)),
    ("products", ("slug",)),
    ("accounts", ("email",)),
    ("accounts", ("google_id",)),
    ("payments", ("payment_intent_id",)),
    ("coupons", ("code",)),
    ("product_reviews", ("product_id", "user_id")),
)
# FOREIGN KEYS: (child table, column, parent table).
FOREIGN_KEYS = (
    ("products", "category_id", "categories"),
    ("product_variants", "product_id", "products"),
    ("product_images", "product_id", "products"),
    ("shop_orders", "user_id", "accounts"),
    ("shop_orders", "coupon_id", "coupons"),
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_id", "products"),
    ("order_lines", "product_variant_id", "product_variants"),
    ("payments", "order_id", "shop_orders"),
    ("product_reviews", "product_id", "products"),
    ("product_reviews", "user_id", "accounts"),
    ("product_reviews", "order_id", "shop_orders"),
)


def _row_rules(table: str, df: DataFrame) -> DataFrame | None:
    rules: list[Column] = []
    for t, cols in NOT_NULL:
        if t == table:
            rules += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]
    for t, name, ok in CHECKS:
        if t == table:
            rules.append(F.when(~ok(), F.lit(f"check:{name}")))
    if not rules:
        return None
    return df.select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
        F.explode(F.array_compact(F.array(*rules))).alias("rule"),
    )


def _unique_rule(table: str, df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    keyed = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) if len(cols) > 1 else df.where(
        F.col(cols[0]).isNotNull()
    )
    dup_keys = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(*cols)
    return keyed.join(dup_keys, list(cols), "left_semi").select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("unique:" + ",".join(cols)).alias("rule")
    )


def _fk_rule(table: str, df: DataFrame, col: str, parent: DataFrame) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull())
        .join(parent.select(F.col("id").alias(col)), col, "left_anti")
        .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(f"fk:{col}").alias("rule"))
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, rule) broken, over every rule of the shop schema."""
    parts: list[DataFrame] = []
    for name, df in tables.items():
        r = _row_rules(name, df)
        if r is not None:
            parts.append(r)
    parts += [_unique_rule(t, tables[t], cols) for t, cols in UNIQUE if t in tables]
    parts += [_fk_rule(t, tables[t], c, tables[p]) for t, c, p in FOREIGN_KEYS if t in tables and p in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_images(images: DataFrame) -> DataFrame:
    """Brings legacy image rows to the current schema.

    ``position`` falls back to the legacy ``sort_order``, ``alt_text`` to the
    legacy ``alt``, and a missing ``is_primary`` means the image is first
    (filled position 0).  Columns and other values are unchanged.
    """
    pos = F.coalesce("position", "sort_order")
    return images.select(
        *[
            pos.alias("position") if c == "position"
            else F.coalesce("alt_text", "alt").alias("alt_text") if c == "alt_text"
            else F.coalesce(F.col("is_primary"), pos == 0).alias("is_primary") if c == "is_primary"
            else F.col(c)
            for c in images.columns
        ]
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
