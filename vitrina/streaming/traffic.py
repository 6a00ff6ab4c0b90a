"""Per-minute request volume maintained by a streaming aggregate over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import client_of
from vitrina.operators.traffic import route_of
from vitrina.streaming.sinks import latest_versions, run_available, versioned_sink

VOLUME_KEYS = ["minute", "route", "client"]


def client_minute_counts(log_stream: DataFrame) -> DataFrame:
    """Distinct requests per (minute, route, client).

    Repeated shipments of a request are identical rows, so a request id is
    dropped when seen again.  The dedup state keeps every id, because a row may
    arrive arbitrarily late, and the counts are exact.  Minute, route and client
    are taken first, so that only they are shuffled with the id.
    Counting per client keeps both final figures exact: requests are the sum
    over clients and clients the number of rows.
    """
    return (
        log_stream.select(
            "request_id", F.date_trunc("minute", "ts").alias("minute"), route_of(F.col("path")).alias("route"),
            client_of(F.col("x_forwarded_for"), F.col("ip")).alias("client"),
        )
        .dropDuplicates(["request_id"])
        .groupBy(*VOLUME_KEYS)
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def volume_from_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("minute", "route").agg(
        F.sum("requests").cast("long").alias("requests"), F.count(F.lit(1)).alias("clients")
    )


def run_request_volume(spark: SparkSession, log_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Runs the request-volume stream over everything available and returns requests and clients per minute and route."""
    run_available(client_minute_counts(log_stream), checkpoint, versioned_sink(out))
    return volume_from_counts(latest_versions(spark, out, VOLUME_KEYS, VOLUME_KEYS + ["requests"]))
