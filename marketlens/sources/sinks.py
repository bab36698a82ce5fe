"""Writing results: text lines, reloadable tables, and named cached views."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession


def write_lines(df: DataFrame, line: Column, path: str, replace: bool = True) -> None:
    """Write one text line per row.  Earlier output at ``path`` is replaced only when
    ``replace`` is set; otherwise an existing folder makes the write fail."""
    df.select(line.alias("value")).write.mode("overwrite" if replace else "errorifexists").text(path)


def write_table(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a reloadable Parquet table (the binary sink)."""
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def run_path(out: str, name: str) -> str:
    """A folder of its own for one run's table below ``out``, so that a job can run again
    with the same output folder while earlier results are still being read."""
    return f"{out}/{name}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back.

    Cuts the lineage: later actions read the written files instead of recomputing the
    job, and a lost executor costs a re-read, not a rerun.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def cached_view(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Register ``df`` as a cached temporary view for the duration of a block.

    Dropping the view on exit also releases its cache.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.catalog.dropTempView(name)


def is_cached(spark: SparkSession, name: str) -> bool:
    return spark.catalog.isCached(name)
