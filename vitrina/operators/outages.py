"""Periods in which products were out of stock, and who waited for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.ranking import count_before, previous_value
from vitrina.session import run_folder
from vitrina.sources.snapshots import write_and_read

WEEK_US = 7 * 86400 * 1_000_000
#: Stands for "not notified yet" where times are compared.
NEVER = "9999-01-01 00:00:00"


def outages(changes: DataFrame) -> DataFrame:
    """(product_id, outage, started_at, ended_at, lowest_stock) from stock levels after each change.

    ``changes`` has id, product_id, changed_at and stock (NULL counts as 0);
    copies of a change count once, and of changes at one instant the one with
    the largest id.  A product's outages are numbered from 1; ``ended_at`` is
    NULL while the stock has not come back.  Changes are ordered by week, so a
    product with very many of them is spread over many tasks.
    """
    levels = changes.groupBy("product_id", "changed_at").agg(
        F.max_by(F.coalesce("stock", F.lit(0)), "id").alias("level")
    ).withColumn("at_us", F.unix_micros("changed_at"))
    steps = previous_value(levels, ["product_id"], "at_us", "level", "before", WEEK_US)
    begins = (F.col("level") <= 0) & (F.coalesce("before", F.lit(1)) > 0)
    numbered = count_before(steps.withColumn("begins", begins.cast("int")), ["product_id"], "changed_at", "begins", "earlier")
    down = F.col("level") <= 0
    return (
        numbered.withColumn("outage", F.col("earlier") + F.col("begins")).where("outage > 0")
        .groupBy("product_id", "outage")
        .agg(
            F.min(F.when(down, F.col("changed_at"))).alias("started_at"),
            F.min(F.when(~down, F.col("changed_at"))).alias("ended_at"),
            F.min("level").alias("lowest_stock"),
        )
    )


def _turns_before(rows: DataFrame, turns: DataFrame, at: Column, name: str) -> DataFrame:
    """``rows`` with the number of starts and ends of outages (``turns``) of its product before ``at``."""
    events = rows.withColumn("_at", at).withColumn("_turn", F.lit(0)).unionByName(turns, allowMissingColumns=True)
    return count_before(events, ["product_id"], "_at", "_turn", name).where("_turn = 0").drop("_at", "_turn")


def stock_outages(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every outage with the number of subscriptions that waited during it.

    A subscription waits from its creation to its notice, so it covers a row of
    consecutive outages.  Their first and last number follow from how many
    outages began and ended before either time; it is counted where it begins
    and after it ends, and sums over these counts give the number waiting,
    without pairing subscriptions and outages.
    """
    found = write_and_read(outages(changes), run_folder(changes.sparkSession, "outages"))
    turns = found.select("product_id", F.explode(F.array("started_at", "ended_at")).alias("_at")).where("_at is not null")
    turns = turns.withColumn("_turn", F.lit(1))
    waits = subscriptions.select("product_id", "created_at", F.coalesce("notified_at", F.lit(NEVER).cast("timestamp")).alias("until"))
    after_creation = F.timestamp_micros(F.unix_micros("created_at") + 1)  # an outage that ends at that instant is over
    waits = _turns_before(waits, turns, after_creation, "at_creation")
    waits = _turns_before(waits, turns, F.col("until"), "at_notice")
    first, last = F.floor(F.col("at_creation") / 2) + 1, F.floor((F.col("at_notice") + 1) / 2)
    edges = F.array(F.struct(first.alias("outage"), F.lit(1).alias("n")), F.struct((last + 1).alias("outage"), F.lit(-1).alias("n")))
    change = waits.where(first <= last).select("product_id", F.inline(edges)).groupBy("product_id", "outage").agg(F.sum("n").alias("n"))
    changed = found.join(change, ["product_id", "outage"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return count_before(changed, ["product_id"], "started_at", "n", "before").select(
        "product_id", "started_at", "ended_at", "lowest_stock", (F.col("before") + F.col("n")).alias("waiting")
    )
