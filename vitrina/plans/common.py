"""What every job shares: the report instant and typed table access."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitrina.functions.time import use_utc
from vitrina.sources.tables import Shop

# The instant jobs report at unless told otherwise: the end of the shop's
# current data snapshot, 2026-07-01 00:00 UTC.  Jobs never read the clock, so
# a rerun of the same snapshot gives the same answer.
AS_OF = "2026-07-01 00:00:00"


def shop(spark: SparkSession, root: str) -> Shop:
    """Typed access to the shop tables under ``root``, with the session zone pinned to UTC."""
    use_utc(spark)
    return Shop(spark, root)
