"""Snapshot folders: written tables that later runs read back.

Jobs with side effects (sent logs, new orders, refreshed ratings) write
Parquet folders under the shared checkpoint root.  A write goes to a fresh
folder and is published by a ``_SUCCESS`` marker, so a reader never sees a
half-written table; reading the result back also cuts the lineage of the plan
that produced it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDITION_SCHEMA = T.StructType([T.StructField("published_us", T.LongType()), T.StructField("folder", T.StringType())])


def read_or_empty(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    if path:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    return spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def new_edition(root: str) -> str:
    """A fresh folder under ``root`` for the tables of one run; nobody reads it before :func:`publish_edition`."""
    return f"{root.rstrip('/')}/editions/{uuid.uuid4().hex}"


def publish_edition(spark: SparkSession, root: str, folder: str) -> None:
    """Makes all tables in ``folder`` the current ones of ``root`` at once.

    The list of editions gets one row, in one file.  Spark's commit makes that
    file visible as a whole or not at all, so a reader finds either all tables
    of the new edition or all of the one before.
    """
    row = spark.createDataFrame([(time.time_ns() // 1000, folder)], EDITION_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")


def current_edition(spark: SparkSession, root: str) -> str | None:
    """The folder with the tables that were published last under ``root``; None before the first time."""
    listed = read_or_empty(spark, f"{root.rstrip('/')}/published", EDITION_SCHEMA)
    return listed.agg(F.max_by("folder", F.struct("published_us", "folder"))).first()[0]
