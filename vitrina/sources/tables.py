"""Declared schemas of the shop tables and their typed readers.

Every table is read with an explicit ``StructType``; nothing is inferred, so a
file with a drifted column type fails loudly instead of silently changing the
meaning of a query.  Readers are lazy: a table is only scanned when an action
runs, and Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _B, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        ("id", _L), ("name", _S), ("slug", _S), ("description", _S), ("sort_order", _I), ("created_at", _TS)
    ),
    "products": _schema(
        ("id", _L), ("category_id", _L), ("name", _S), ("slug", _S), ("description", _S), ("material", _S),
        ("price_eur", MONEY), ("stock", _I), ("is_active", _B), ("is_featured", _B), ("badge", _S),
        ("weight_grams", T.DecimalType(6, 2)), ("purity", _S), ("finish", _S), ("review_count", _I),
        ("rating_avg", T.DecimalType(3, 2)), ("created_at", _TS), ("updated_at", _TS),
    ),
    "product_variants": _schema(
        ("id", _L), ("product_id", _L), ("name", _S), ("stock", _I), ("price_extra", MONEY), ("sort_order", _I)
    ),
    "product_images": _schema(
        ("id", _L), ("product_id", _L), ("url", _S), ("url_thumb", _S), ("url_medium", _S), ("asset_id", _S),
        ("position", _I), ("sort_order", _I), ("alt_text", _S), ("alt", _S), ("is_primary", _B),
        ("created_at", _TS),
    ),
    "accounts": _schema(
        ("id", _L), ("email", _S), ("first_name", _S), ("last_name", _S), ("phone", _S), ("role", _S),
        ("email_verified", _B), ("google_id", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    "shop_orders": _schema(
        ("id", _L), ("user_id", _L), ("guest_email", _S), ("status", _S), ("subtotal_eur", MONEY),
        ("shipping_eur", MONEY), ("tax_eur", MONEY), ("discount_eur", MONEY), ("total_eur", MONEY),
        ("coupon_id", _L), ("coupon_code", _S), ("currency", _S),
        ("total_customer_currency", T.DecimalType(12, 2)), ("exchange_rate", T.DecimalType(10, 6)),
        ("ship_first_name", _S), ("ship_last_name", _S), ("ship_address1", _S), ("ship_address2", _S),
        ("ship_city", _S), ("ship_state", _S), ("ship_postal_code", _S), ("ship_country", _S),
        ("ship_phone", _S), ("tracking_number", _S), ("shipped_at", _TS), ("delivered_at", _TS),
        ("notes", _S), ("checkout_started_at", _TS), ("created_at", _TS), ("updated_at", _TS),
    ),
    "order_lines": _schema(
        ("id", _L), ("order_id", _L), ("product_id", _L), ("product_variant_id", _L), ("product_name", _S),
        ("variant_name", _S), ("unit_price_eur", MONEY), ("quantity", _I), ("subtotal_eur", MONEY),
        ("created_at", _TS),
    ),
    "payments": _schema(
        ("id", _L), ("order_id", _L), ("payment_intent_id", _S), ("charge_id", _S), ("amount_eur", MONEY),
        ("currency", _S), ("status", _S), ("payment_method", _S), ("card_brand", _S), ("card_last4", _S),
        ("failure_code", _S), ("failure_message", _S), ("refund_amount_eur", MONEY), ("metadata", _S),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "payment_events": _schema(
        ("event_id", _S), ("event_type", _S), ("created_at", _TS), ("received_at", _TS), ("payload", _S)
    ),
    "coupons": _schema(
        ("id", _L), ("code", _S), ("description", _S), ("discount_type", _S), ("discount_value", MONEY),
        ("min_order_eur", MONEY), ("max_uses", _I), ("max_uses_per_user", _I), ("uses_count", _I),
        ("valid_from", _TS), ("valid_until", _TS), ("is_active", _B), ("created_at", _TS),
    ),
    "product_reviews": _schema(
        ("id", _L), ("product_id", _L), ("user_id", _L), ("order_id", _L), ("rating", T.ShortType()),
        ("title", _S), ("body", _S), ("is_verified", _B), ("is_approved", _B), ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "request_log": _schema(
        ("request_id", _L), ("ts", _TS), ("method", _S), ("path", _S), ("ip", _S), ("x_forwarded_for", _S),
        ("user_agent", _S), ("user_id", _L),
    ),
}

SHOP_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Logs kept beside the shop's tables; snapshots don't hold them.
SCHEMAS |= {
    "stock_changes": _schema(("id", _L), ("product_id", _L), ("changed_at", _TS), ("stock", _I), ("reason", _S)),
    "stock_subscriptions": _schema(
        ("id", _L), ("product_id", _L), ("email", _S), ("created_at", _TS), ("notified_at", _TS)
    ),
    "shop_requests": _schema(
        ("id", _L), ("requested_at", _TS), ("action", _S), ("user_id", _L), ("product_id", _L), ("order_id", _L), ("email", _S),
        ("google_id", _S), ("first_name", _S), ("last_name", _S), ("phone", _S), ("status", _S), ("tracking_number", _S),
        ("rating", T.ShortType()), ("topic", _S), ("message", _S),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed batch scan of one shop table stored as Parquet under ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Shop:
    """Lazy, attribute-style access to the shop tables under one root folder.

    ``Shop(spark, root).shop_orders`` is a typed DataFrame; each attribute is
    built once per instance so plans that use a table twice share one scan node.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


# Column defaults of the shop schema, applied to rows written before a column existed.
DEFAULTS: dict[str, dict[str, object]] = {
    "categories": {"sort_order": 0},
    "products": {"stock": 0, "is_active": True, "is_featured": False, "purity": "925", "review_count": 0, "rating_avg": 0},
    "product_variants": {"stock": 0, "price_extra": 0, "sort_order": 0},
    "product_images": {"position": 0},
    "accounts": {"role": "customer", "email_verified": False},
    "shop_orders": {"status": "pending", "shipping_eur": 0, "tax_eur": 0, "discount_eur": 0, "currency": "EUR",
                    "exchange_rate": 1},
    "payments": {"status": "pending"},
    "coupons": {"min_order_eur": 0, "max_uses_per_user": 1, "uses_count": 0, "is_active": True},
    "product_reviews": {"is_verified": False, "is_approved": True},
}


def conform_schema(df: DataFrame, name: str) -> DataFrame:
    """Brings rows of an older layout to the declared schema of table ``name``.

    A missing column gets its default (NULL when it has none); an existing
    column is cast to its declared type and its NULLs stay NULL.  Extra
    columns are dropped.  Several layouts conformed this way can be combined
    with ``unionByName``.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            default = DEFAULTS.get(name, {}).get(f.name)
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(*cols)
