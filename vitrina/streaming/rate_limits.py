"""The rate-limit replay over the request log read as a stream.

Windows are anchored at a key's first hit, so a late row can change the
verdict of hits that came after it.  Each micro-batch therefore:

1. appends its rows, one per request id, to the hit log (its own
   ``batch_id=N`` folder, overwritten on replay);
2. takes the (path, client) keys it touched and, for each, the hits from
   its last reset point (a quiet gap of at least the longest window) before
   the earliest new hit, and replays them with the batch replay;
3. writes a verdict (refused or not) for every replayed hit.

The current verdict of a request is its latest written one, so the result
equals the batch replay for any arrival order, duplication or batching, and a
restart from the checkpoint repeats nothing.  A key that is busy without a
quiet gap is replayed from its last gap, which for a key busy without pause is
its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import client_of
from vitrina.operators import traffic
from vitrina.operators.rate_limits import key_positions
from vitrina.sources.snapshots import read_or_empty
from vitrina.streaming.sinks import run_available

HIT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts_us", T.LongType()),
    T.StructField("method", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("client", T.StringType()), T.StructField("batch_id", T.LongType()),
])
VERDICT_SCHEMA = T.StructType(
    [f for f in traffic.DENIAL_SCHEMA.fields] + [T.StructField("denied", T.BooleanType()), T.StructField("batch_id", T.LongType())]
)


def _hits(log: DataFrame) -> DataFrame:
    return log.select(
        "request_id", F.unix_micros("ts").alias("ts_us"), "method", "path",
        client_of(F.col("x_forwarded_for"), F.col("ip")).alias("client"),
    )


def replay_suffix(history: DataFrame, new: DataFrame) -> DataFrame:
    """The hits of each touched key from its last reset point at or before its earliest new hit.

    A reset point is a key's first hit or a hit that follows a quiet gap of
    at least the longest window counting on the path; every window of both
    policy layers starts fresh there, so replaying from it reproduces the
    verdicts of all later hits and the earlier ones stay as written.
    """
    key = ["path", "client"]
    h = history.withColumn("_w", traffic.split_window(F.col("path")).cast("long") * F.lit(1_000_000))
    pos = key_positions(h, key)
    prev = pos.select(*key, (F.col("_idx") + 1).alias("_idx"), F.col("ts_us").alias("_prev_ts"))
    first_new = new.groupBy(*key).agg(F.min("ts_us").alias("_t_min"))
    resets = (
        pos.join(prev, [*key, "_idx"], "left")
        .where(F.col("_prev_ts").isNull() | (F.col("ts_us") - F.col("_prev_ts") >= F.col("_w")))
        .join(first_new, key)
        .where(F.col("ts_us") <= F.col("_t_min"))
        .groupBy(*key)
        .agg(F.max("ts_us").alias("_reset"))
    )
    return history.join(resets, key).where(F.col("ts_us") >= F.col("_reset")).drop("_reset")


def batch_writer(spark: SparkSession, folder: str):
    hits_path, verdicts_path = f"{folder}/hits", f"{folder}/verdicts"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _hits(batch).distinct()
        new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{hits_path}/batch_id={batch_id}"
        )
        stored = read_or_empty(spark, hits_path, HIT_SCHEMA).where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = new.select("path", "client").distinct()
        history = stored.join(touched, ["path", "client"], "left_semi").distinct()
        history = replay_suffix(history, new).checkpoint()
        denials = traffic.rate_limit_denials(history)
        verdicts = history.select("request_id", "path", "client", "ts_us").join(
            denials.select("request_id", "policy", "hit_number", "retry_after_s"), "request_id", "left"
        ).select(
            "request_id", "policy", "path", "client", F.timestamp_micros("ts_us").alias("ts"), "hit_number",
            "retry_after_s", F.col("policy").isNotNull().alias("denied"),
        )
        verdicts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{verdicts_path}/batch_id={batch_id}"
        )

    return write


def current_denials(spark: SparkSession, folder: str) -> DataFrame:
    """The latest verdict of every request, kept where it is a denial."""
    v = read_or_empty(spark, f"{folder}/verdicts", VERDICT_SCHEMA)
    cols = [f.name for f in traffic.DENIAL_SCHEMA.fields if f.name != "request_id"]
    last = v.groupBy("request_id").agg(F.max_by(F.struct(*cols, "denied"), F.col("batch_id")).alias("v"))
    return last.where("v.denied").select("request_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def run_rate_limit_audit(spark: SparkSession, log_stream: DataFrame, folder: str) -> DataFrame:
    """Runs the streaming replay over everything available and returns the current denials."""
    run_available(log_stream, f"{folder}/checkpoint", batch_writer(spark, folder), "append")
    return current_denials(spark, folder)
