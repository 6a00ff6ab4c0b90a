"""Notification outbox: what to send, given what was already sent.

A mail job lists its candidates, removes those already in its sent log, and
appends the rest to the log once they are handed over.  A failed hand-over is
not logged, so the candidate stays eligible for the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def notification_outbox(candidates: DataFrame, sent_log: DataFrame | None, keys: list[str]) -> DataFrame:
    """Candidates (one row per ``keys``) that the sent log does not hold yet."""
    if sent_log is None:
        return candidates
    return candidates.join(sent_log.select(*keys).distinct(), keys, "left_anti")


def log_entries(sent: DataFrame, keys: list[str], sent_at: str) -> DataFrame:
    """Sent-log rows for handed-over notifications: the keys and the hand-over instant."""
    return sent.select(*keys, F.to_timestamp(F.lit(sent_at)).alias("sent_at"))
