"""Exact decimal money helpers.

Money stays ``decimal`` end to end.  Means are computed from integer units with
a half-up rule, ``(2·|units| + n) div (2·n)``, because Spark's ``avg`` over a
decimal is already rounded to six places and a second rounding could move a
cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as revenue.
REVENUE_STATUSES = ("paid", "processing", "shipped", "delivered")
# Every order status the shop uses.
ORDER_STATUSES = ("pending", "paid", "processing", "shipped", "delivered", "cancelled", "refunded")


def is_revenue(status: Column | str) -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return c.isin(*REVENUE_STATUSES)


def wide_sum(c: Column | str, precision: int = 20, scale: int = 2) -> Column:
    """Sum cast to a wide decimal so that large tables never overflow."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(f"decimal({precision},{scale})")


def zero_if_null(c: Column, precision: int = 20, scale: int = 2) -> Column:
    return F.coalesce(c, F.lit(0).cast(f"decimal({precision},{scale})"))


def mean_half_up(total: Column, n: Column, scale: int = 2, precision: int = 20) -> Column:
    """Exact mean ``total / n`` rounded half away from zero to ``scale`` places.

    ``total`` must be exact at ``scale`` places (a decimal sum or an integer
    sum).  Returns NULL when ``n`` is 0 or NULL.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    count = F.greatest(n, F.lit(1)).cast("decimal(38,0)")
    num = F.abs(units) * 2 + count
    den = count * 2
    mag = (num - F.pmod(num, den)) / den
    out = (mag * F.signum(units).cast("decimal(38,0)")).cast("decimal(38,0)") / F.lit(10**scale)
    return F.when(n > 0, out.cast(f"decimal({precision},{scale})"))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """``round`` on a decimal column is HALF_UP in Spark; kept as a named helper."""
    return F.round(c, scale)
