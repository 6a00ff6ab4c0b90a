"""Numbering a whole sorted table without pulling it into one partition.

A window with an ORDER BY and no PARTITION BY moves every row into a single
task.  :func:`global_rank` instead range-partitions the rows on the sort keys,
numbers each range locally, and adds the number of rows in all earlier ranges;
only one count per range travels to the driver side of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import run_folder
from vitrina.sources.snapshots import write_and_read


def global_rank(df: DataFrame, keys: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based position in the total order given by ascending ``keys``.

    ``keys`` must make the order total (end with a unique column).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    key_cols = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    keyed = df.select("*", *key_cols)
    sort_keys = [F.col(f"_k{i}").asc_nulls_first() for i in range(len(keys))]
    # Written once: planned again, the partitioning would sample other range boundaries.
    ranged = write_and_read(
        keyed.repartitionByRange(n, *sort_keys).withColumn("_range", F.spark_partition_id()),
        run_folder(df.sparkSession, "ranking"),
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: prefix sums over a sorted array of (range, size), no
    # window and no join needed; the array is as long as the partition count.
    ordered = sizes.agg(F.sort_array(F.collect_list(F.struct("_range", "_n"))).alias("_s"))
    offsets = ordered.select(
        F.explode(
            F.transform(
                "_s",
                lambda x, i: F.struct(
                    x["_range"].alias("_range"),
                    F.aggregate(F.slice("_s", 1, i), F.lit(0).cast("long"), lambda acc, y: acc + y["_n"]).alias("_offset"),
                ),
            )
        ).alias("o")
    ).select("o._range", "o._offset")
    local = Window.partitionBy("_range").orderBy(*sort_keys)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    out = numbered.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    )
    return out.drop("_range", "_local", "_offset", *[f"_k{i}" for i in range(len(keys))])


def count_before(df: DataFrame, keys: list[str], ts: str, flag: str, name: str, bucket_seconds: int = 86400) -> DataFrame:
    """Adds ``name``: per row, how many rows of the same ``keys`` with ``flag`` = 1 have a strictly earlier ``ts``.

    Rows are counted inside (keys, time bucket) groups, and each bucket adds
    the flagged rows of the key's earlier buckets from a small per-bucket
    table, so one key holding a large share of the rows is spread over as many
    tasks as it has buckets instead of one window partition.  ``keys`` must not
    be NULL.
    """
    us = F.unix_micros(F.col(ts))
    b = df.withColumn("_bucket", F.floor(us / F.lit(bucket_seconds * 1_000_000)).cast("long")).withColumn("_us", us)
    local = F.sum(flag).over(
        Window.partitionBy(*keys, "_bucket").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.sum(flag).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        b.withColumn("_local", F.coalesce(local, F.lit(0)))
        .join(offsets, [*keys, "_bucket"])
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_bucket", "_us", "_local", "_off")
    )


def previous_value(
    df: DataFrame, keys: list[str], order: str, value: str, name: str, bucket_size: int = 1_000_000
) -> DataFrame:
    """Adds ``name``: the ``value`` of the row before, in ``order``, within the same ``keys`` (NULL for the first).

    Rows are ordered inside (keys, order bucket) groups of ``bucket_size``
    consecutive order values; a bucket's first row takes the last value of the
    key's previous non-empty bucket from a small per-bucket table.  ``order``
    must be an integer column, unique within a key.
    """
    b = df.withColumn("_ob", F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))
    inside = F.lag(value).over(Window.partitionBy(*keys, "_ob").orderBy(order))
    first_in_bucket = F.row_number().over(Window.partitionBy(*keys, "_ob").orderBy(order)) == 1
    last = b.groupBy(*keys, "_ob").agg(F.max_by(value, order).alias("_last"))
    before = last.select(*keys, "_ob", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_ob")).alias("_carry"))
    return (
        b.withColumn("_inside", inside)
        .withColumn("_first", first_in_bucket)
        .join(before, [*keys, "_ob"])
        .withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inside")))
        .drop("_ob", "_inside", "_first", "_carry")
    )


def bucketed_row_number(
    df: DataFrame, keys: list[str], bucket: Column, order: list[Column], name: str
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within ``keys`` in the order (``bucket``, ``order``).

    ``bucket`` must be ascending-compatible with the wanted order (rows of a
    lower bucket come first; a NULL bucket comes last); positions are numbered
    inside (keys, bucket) groups and offset by the row counts of the key's
    earlier buckets, so a key with a large share of the rows is numbered by
    many tasks.
    """
    b = df.withColumn("_nb", F.coalesce(bucket.cast("long"), F.lit(2**62)))
    local = F.row_number().over(Window.partitionBy(*keys, "_nb").orderBy(*order))
    counts = b.groupBy(*keys, "_nb").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_nb", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"))
    return (
        b.withColumn("_local", local)
        .join(offsets, [*keys, "_nb"], "left")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("int"))
        .drop("_nb", "_local", "_off")
    )


def next_at_or_after(
    rows: DataFrame, events: DataFrame, keys: list[str], at: str, event_at: str, name: str, bucket_seconds: int = 604800
) -> DataFrame:
    """As-of join: adds ``name``, the first ``event_at`` of the same ``keys`` at or after the row's ``at`` (NULL if none).

    Rows and events are merged by time instead of being paired.  Inside a
    (keys, time bucket) group a running minimum finds the event; a row after
    its bucket's last event takes the first one of a later bucket from a small
    per-bucket table.  So a key with a large share of the rows is spread over
    as many tasks as it has buckets.  ``keys`` must not be NULL.
    """
    marked = rows.withColumns({"_at": F.col(at), "_row": F.lit(True)}).unionByName(
        events.select(*keys, F.col(event_at).alias("_at"), F.col(event_at).alias("_event")), allowMissingColumns=True
    )
    marked = marked.withColumn("_us", F.unix_micros("_at")).withColumn("_bucket", F.floor(F.col("_us") / (bucket_seconds * 1_000_000)))
    inside = F.min("_event").over(
        Window.partitionBy(*keys, "_bucket").orderBy("_us").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    firsts = marked.groupBy(*keys, "_bucket").agg(F.min("_event").alias("_first"))
    later = F.min("_first").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing))
    return (
        marked.withColumn("_inside", inside)
        .where("_row")
        .join(firsts.select(*keys, "_bucket", later.alias("_later")), [*keys, "_bucket"])
        .select(*rows.columns, F.coalesce("_inside", "_later").alias(name))
    )
