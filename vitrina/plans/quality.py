"""Data-quality and loading jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import quality
from vitrina.plans.common import shop
from vitrina.session import run_folder
from vitrina.sources.tables import SHOP_TABLES

CHECKED_TABLES = (
    "categories", "products", "product_variants", "product_images", "accounts", "shop_orders", "order_lines",
    "payments", "coupons", "product_reviews",
)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every row breaking a NOT NULL, CHECK, UNIQUE or foreign-key rule of the shop schema."""
    t = shop(spark, root)
    return quality.constraint_violations({n: getattr(t, n) for n in CHECKED_TABLES})


def shop_snapshot_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reads every shop table with its declared schema, conforms legacy image rows and writes one snapshot each.

    Each snapshot is written with overwrite to its own folder under ``out``, so
    a run stopped midway and started again leaves every snapshot complete
    once.  Returns the row count of each written snapshot, which equals the
    rows read since nothing is filtered or deduplicated.
    """
    t = shop(spark, root)
    out = out or run_folder(spark, "snapshots")

    def write(name: str) -> tuple[str, DataFrame]:
        df = getattr(t, name)
        if name == "product_images":
            df = quality.conform_images(df)
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path)

    # The twelve writes are independent Spark jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = dict(pool.map(write, SHOP_TABLES))
    return quality.table_counts({n: written[n] for n in SHOP_TABLES})
