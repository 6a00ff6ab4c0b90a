"""What customers buy: products bought together, returning customers and expected demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.money import is_revenue, wide_sum
from vitrina.functions.time import SHOP_ZONE, instant, local_month


def bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of products that share a revenue order, with its lift over chance.

    A lift of 2 means that the two are in one basket twice as often as their
    own sales would give.  Lines are moved once, by order; the removal of
    repeated lines and the pairing work on that layout, so the number of rows
    is that of the pairs inside single orders, whatever a product sells.
    """
    baskets = (
        lines.where("product_id is not null and order_id is not null").select("order_id", "product_id")
        .join(orders.where(is_revenue("status")).select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .distinct()
    )
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    counted = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * total / chance).alias("lift"),
    )


def customer_cohorts(orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Per month of first purchase: customers, orders and revenue of each month since.

    Orders are reduced to one row per customer and month before anything else,
    so a customer with very many orders weighs no more than one with a few.
    """
    monthly = (
        orders.where(is_revenue("status") & F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id", local_month(F.col("created_at"), zone).alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("total_eur").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", months_since.cast("int").alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"), wide_sum("revenue", 22).alias("revenue"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "orders", "revenue")


def demand_forecast(
    orders: DataFrame, lines: DataFrame, products: DataFrame, as_of: str, days: int = 28, recent: int = 3
) -> DataFrame:
    """Units each active product is expected to sell in the ``days`` from ``as_of``, with a backtest.

    A product is expected to keep its share of all units sold so far, and the
    shop to sell per period what it sold on average in the last ``recent``
    periods: single products sell too little for a trend of their own, the
    shop as a whole doesn't.  ``backtest_units`` is what the method gives for
    the period that ends at ``as_of``, from earlier orders alone, and
    ``actual_units`` what was sold in it.  Undated orders don't count.
    """
    now = instant(as_of)
    units, at = F.col("quantity"), F.col("created_at")

    def ago(periods: int) -> Column:
        return now - F.make_dt_interval(F.lit(days * periods))

    def units_between(start: Column | None, end: Column) -> Column:
        inside = at < end if start is None else (at >= start) & (at < end)
        return F.coalesce(F.sum(F.when(inside, units)), F.lit(0))

    dated = orders.where(is_revenue("status") & (at < now)).select(F.col("id").alias("order_id"), "created_at")
    sold = (
        lines.where("product_id is not null").select("order_id", "product_id", "quantity")
        .join(dated, "order_id")
        .groupBy("product_id")
        .agg(
            units_between(None, now).alias("past"), units_between(ago(recent), now).alias("late"),
            units_between(None, ago(1)).alias("past_before"), units_between(ago(recent + 1), ago(1)).alias("late_before"),
            units_between(ago(1), now).alias("actual_units"),
        )
    )

    def expected(past: str, late: str) -> Column:
        per_unit = sold.agg(F.try_divide(F.sum(late), F.sum(past) * recent)).scalar()
        return F.coalesce(F.greatest(F.col(past) * per_unit, F.lit(0.0)), F.lit(0.0))

    return products.where("is_active").select(F.col("id").alias("product_id"), "stock").join(sold, "product_id", "left").select(
        "product_id", "stock", expected("past", "late").alias("expected_units"),
        expected("past_before", "late_before").alias("backtest_units"),
        F.coalesce("actual_units", F.lit(0)).cast("long").alias("actual_units"),
    )


def net_line_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(line_id, order_id, product_id, gross_eur, discount_eur, net_eur) for every line of a revenue order.

    An order's discount is spread over its lines, taken by id, in proportion
    to their subtotals: what is spread up to a line is rounded to the cent, and
    the line gets what it adds.  So the shares always add up to the discount.
    If all subtotals are 0, the last line takes it whole.  All steps are whole
    numbers of cents.
    """
    sold = orders.where(is_revenue("status")).select(
        F.col("id").alias("order_id"), (F.coalesce("discount_eur", F.lit(0)) * 100).cast("decimal(12,0)").alias("discount"))
    by_id = Window.partitionBy("order_id").orderBy("id")
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gross = (F.col("subtotal_eur") * 100).cast("decimal(12,0)")
    j = lines.select("id", "order_id", "product_id", "subtotal_eur").join(sold, "order_id").select(
        "*", F.sum(gross).over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(18,0)").alias("so_far"),
        F.sum(gross).over(whole).cast("decimal(18,0)").alias("total"), F.last("id").over(whole).alias("last_id"))
    rounded = F.expr("(2 * abs(discount * so_far) + abs(total)) div (2 * abs(total))")
    sign = (F.signum("discount") * F.signum("so_far") * F.signum("total")).cast("int")
    share = F.when(F.col("total") != 0, rounded * sign).when(F.col("id") == F.col("last_id"), F.col("discount"))
    spread = j.withColumn("spread", F.coalesce(share, F.lit(0)).cast("decimal(18,0)"))
    own = ((F.col("spread") - F.coalesce(F.lag("spread").over(by_id), F.lit(0))).cast("decimal(18,0)") / 100).cast("decimal(20,2)")
    return spread.withColumn("discount_eur", own).select(
        F.col("id").alias("line_id"), "order_id", "product_id", F.col("subtotal_eur").alias("gross_eur"), "discount_eur",
        (F.col("subtotal_eur") - F.col("discount_eur")).cast("decimal(20,2)").alias("net_eur"))
