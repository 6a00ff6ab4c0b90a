"""Catalog loading and gallery maintenance: imports, variant expansion, uploads, image order, ring sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.ids import derived_id


# Defaults of a newly imported product.
DEFAULT_STOCK = 0
DEFAULT_PURITY = "925"
# Image uploads: accepted types, size cap per file, files per upload.
ALLOWED_IMAGE_TYPES = ("image/jpeg", "image/png", "image/webp", "image/gif")
MAX_IMAGE_BYTES = 5 * 1024 * 1024
MAX_FILES_PER_UPLOAD = 10
# Spanish ring sizes: (size, inner diameter mm, circumference mm, EU size).
RING_SIZES = (
    (6, "14.0", "44.0", 44), (7, "14.3", "45.0", 45), (8, "14.6", "46.0", 46), (9, "15.0", "47.1", 47),
    (10, "15.3", "48.1", 48), (11, "15.6", "49.0", 49), (12, "16.0", "50.3", 50), (13, "16.3", "51.2", 51),
    (14, "16.6", "52.1", 52), (15, "17.0", "53.4", 53), (16, "17.3", "54.4", 54), (17, "17.6", "55.3", 55),
    (18, "18.0", "56.5", 57), (19, "18.5", "58.1", 58), (20, "18.8", "59.1", 59), (21, "19.1", "60.0", 60),
    (22, "19.5", "61.3", 61), (23, "20.0", "62.8", 63),
)
# A circumference measurement must lie in this range (mm).
CIRCUMFERENCE_RANGE = (40, 80)


def import_products(rows: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """Bulk insert of catalog rows (seq, new_id, name, slug, category_slug, description, material, price_eur,
    stock, purity, is_featured); returns one outcome row per input row.

    The category is resolved by slug (an unknown slug inserts nothing); stock
    defaults to 0, purity to '925', featured to false and active to true; a slug
    already in the catalog, or inserted by an earlier row of the batch, is rejected,
    and so is a row without a slug.
    """
    cats = categories.select(F.col("slug").alias("category_slug"), F.col("id").alias("category_id"))
    taken = products.select("slug", F.lit(True).alias("_taken"))
    known = rows.join(cats, "category_slug", "left_semi").where(F.col("slug").isNotNull())
    first = known.groupBy("slug").agg(F.min("seq").alias("_first"))
    j = rows.join(cats, "category_slug", "left").join(taken, "slug", "left").join(first, "slug", "left")
    outcome = (
        F.when(F.col("category_id").isNull(), "unknown_category")
        .when(F.col("slug").isNull(), "missing_slug")
        .when(F.col("_taken") | (F.col("seq") != F.col("_first")), "duplicate_slug")
        .otherwise("inserted")
    )
    ok = outcome == "inserted"
    return j.select(
        "seq", F.when(ok, F.col("new_id")).alias("product_id"), "slug", "category_id", "name",
        F.when(ok, F.coalesce("stock", F.lit(DEFAULT_STOCK))).alias("stock"),
        F.when(ok, F.coalesce("purity", F.lit(DEFAULT_PURITY))).alias("purity"),
        F.when(ok, F.coalesce("is_featured", F.lit(False))).alias("is_featured"),
        F.when(ok, F.lit(True)).alias("is_active"), "price_eur", outcome.alias("outcome"),
    )


def expand_variants(products: DataFrame, size_lists: DataFrame) -> DataFrame:
    """Products × their size list → variant rows (id, product_id, name, stock, price_extra, sort_order).

    ``size_lists`` has a join key (``list_key``), ``sizes`` (array of names) and
    ``stock`` per size; ``products`` carries the same ``list_key``.  The sort
    order is the size's position in its list; ids derive from product id and position.
    """
    j = products.select(F.col("id").alias("product_id"), "list_key").join(size_lists, "list_key")
    return j.select("product_id", "stock", F.posexplode("sizes").alias("sort_order", "name")).select(
        derived_id("variant", F.concat_ws("#", "product_id", "sort_order")).alias("id"), "product_id", "name",
        F.col("stock").cast("int").alias("stock"), F.lit(0).cast("decimal(10,2)").alias("price_extra"),
        F.col("sort_order").cast("int").alias("sort_order"),
    )


def screen_image_uploads(manifest: DataFrame) -> DataFrame:
    """Checks an upload manifest (upload_id, file_id, product_id, mimetype, size_bytes).

    A file is bad when its type is not JPEG, PNG, WebP or GIF or it is over
    5 MiB.  An upload passes only with 1 to 10 files and no bad one.  Returns
    one row per file with the file's and its upload's verdicts.
    """
    bad_type = ~F.coalesce(F.lower("mimetype").isin(*ALLOWED_IMAGE_TYPES), F.lit(False))
    too_big = F.coalesce(F.col("size_bytes") > MAX_IMAGE_BYTES, F.lit(True))
    f = manifest.withColumn(
        "file_reason", F.when(bad_type, "unsupported_type").when(too_big, "too_large")
    )
    per = f.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("files"), F.count("file_reason").alias("bad_files")
    )
    upload_reason = (
        F.when(F.col("files") > MAX_FILES_PER_UPLOAD, "too_many_files")
        .when(F.col("bad_files") > 0, "bad_file")
    )
    return f.join(per, "upload_id").select(
        "upload_id", "file_id", "product_id", "file_reason", upload_reason.alias("upload_reason"),
        upload_reason.isNull().alias("accepted"),
    )


def append_images(images: DataFrame, uploads: DataFrame) -> DataFrame:
    """New gallery rows for accepted uploads (product_id, seq, new_id, url, url_thumb, url_medium, alt_text).

    New images take consecutive positions after the product's current maximum
    (0 for an empty gallery), in ``seq`` order; thumb and medium URLs fall back
    to the original, alt text to ''.  Positions are counted per product with a
    window over the new rows only, which are few per product.
    """
    top = images.groupBy("product_id").agg(F.max(F.coalesce("position", "sort_order")).alias("_max"))
    w = Window.partitionBy("product_id").orderBy("seq", "new_id")
    return uploads.join(top, "product_id", "left").select(
        F.col("new_id").alias("id"), "product_id", "url",
        F.coalesce("url_thumb", "url").alias("url_thumb"), F.coalesce("url_medium", "url").alias("url_medium"),
        (F.coalesce(F.col("_max"), F.lit(-1)) + F.row_number().over(w)).cast("int").alias("position"),
        F.coalesce("alt_text", F.lit("")).alias("alt_text"),
    )


def reorder_images(images: DataFrame, orderings: DataFrame) -> DataFrame:
    """Applies requested gallery orders (product_id, seq, image_ids array).

    An image's position becomes its 0-based index in the latest list that has
    it; unlisted images keep theirs and ids of another product are ignored.
    """
    latest_list = (
        orderings.select("product_id", "seq", F.posexplode("image_ids").alias("_pos", "id"))
        .groupBy("product_id", "id")
        .agg(F.max(F.struct("seq", (-F.col("_pos")).alias("back"))).alias("_latest"))
        .select("product_id", "id", (-F.col("_latest.back")).alias("_pos"))
    )
    j = images.join(latest_list, ["product_id", "id"], "left")
    return j.select(
        *[F.coalesce(F.col("_pos").cast("int"), F.col("position")).alias("position") if c == "position" else F.col(c)
          for c in images.columns]
    )


def size_chart(spark: SparkSession) -> DataFrame:
    """The 18-row ring-size chart with the diameter band each size covers.

    Band edges are the exact midpoints between neighbouring diameters; a tie
    at a midpoint takes the smaller size, and values beyond the chart take its
    end sizes (open outer bands).
    """
    from decimal import Decimal

    diams = [Decimal(d) for _, d, _, _ in RING_SIZES]
    rows = []
    for i, (es, d, c, eu) in enumerate(RING_SIZES):
        lo = str((diams[i - 1] + diams[i]) / 2) if i > 0 else None
        hi = str((diams[i] + diams[i + 1]) / 2) if i + 1 < len(diams) else None
        rows.append((es, d, c, eu, lo, hi))
    schema = T.StructType([
        T.StructField("size_es", T.IntegerType()), T.StructField("diameter_mm", T.StringType()),
        T.StructField("circumference_mm", T.StringType()), T.StructField("size_eu", T.IntegerType()),
        T.StructField("band_low", T.StringType()), T.StructField("band_high", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema).select(
        "size_es", F.col("diameter_mm").cast("decimal(4,1)").alias("diameter_mm"),
        F.col("circumference_mm").cast("decimal(4,1)").alias("circumference_mm"), "size_eu",
        F.col("band_low").cast("decimal(5,2)").alias("band_low"), F.col("band_high").cast("decimal(5,2)").alias("band_high"),
    )


def nearest_size(measurements: DataFrame, chart: DataFrame) -> DataFrame:
    """Maps finger measurements (measurement_id, kind 'diameter' or 'circumference', value_mm) to ring sizes.

    A circumference must lie within 40–80 mm and is divided by π; others are
    rejected.  The chart is a fixed 18-row table, so it is broadcast and matched
    as a range join on each size's band (low exclusive, high inclusive).
    """
    circ = F.col("kind") == "circumference"
    lo, hi = CIRCUMFERENCE_RANGE
    rejected = circ & ~F.col("value_mm").between(lo, hi)
    diam = F.when(circ, F.col("value_mm").cast("double") / F.pi()).otherwise(F.col("value_mm").cast("double"))
    m = measurements.select("measurement_id", "kind", "value_mm", F.when(~rejected, diam).alias("diameter"))
    bands = chart.select(
        "size_es", "size_eu", F.col("diameter_mm").alias("size_diameter_mm"),
        F.col("band_low").cast("double").alias("lo"), F.col("band_high").cast("double").alias("hi"),
    )
    cond = (F.col("lo").isNull() | (F.col("diameter") > F.col("lo"))) & (F.col("hi").isNull() | (F.col("diameter") <= F.col("hi")))
    return m.join(F.broadcast(bands), cond & F.col("diameter").isNotNull(), "left").select(
        "measurement_id", "kind", "value_mm", F.round("diameter", 2).alias("diameter_mm"), "size_es", "size_eu",
        "size_diameter_mm", F.when(F.col("diameter").isNull(), F.lit("out_of_range")).alias("reason"),
    )

