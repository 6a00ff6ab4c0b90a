"""Deterministic nested results.

``collect_list`` gathers values in whatever order the shuffle delivers them.
These helpers sort the gathered values by explicit keys, so a nested document
is the same on every run and at every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_list(keys: list[Column], value: Column, descending: bool = False, where: Column | None = None) -> Column:
    """Aggregate: ``value`` of every row (where ``where`` holds), ordered by ``keys`` (NULL keys first when ascending).

    Mixed directions are expressed by the caller, e.g. by negating a numeric key.
    """
    pair = F.struct(F.struct(*keys).alias("k"), value.alias("v"))
    pairs = F.collect_list(pair if where is None else F.when(where, pair))
    return F.transform(F.sort_array(pairs, asc=not descending), lambda x: x["v"])


def desc_ts(ts: Column) -> Column:
    """A key that sorts timestamps newest first when used ascending."""
    return -F.unix_micros(ts)


def nulls_last(c: Column) -> list[Column]:
    """Two ascending keys that put NULLs of ``c`` last."""
    return [c.isNull(), c]


def asc_key(c: Column) -> list[Column]:
    """Ascending keys with NULLs last."""
    return [c.isNull(), c]


def desc_ts_key(ts: Column) -> list[Column]:
    """Newest-first keys for a timestamp with NULLs last."""
    return [ts.isNull(), desc_ts(ts)]


def desc_num_key(c: Column) -> list[Column]:
    """Largest-first keys for a number with NULLs last."""
    return [c.isNull(), -c]
