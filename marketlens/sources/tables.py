"""Reading the project's tables from a folder of Parquet files.

Each table ``name`` lives at ``<data_dir>/<name>.parquet``.  Reads use the declared
schema, so a missing input fails when the DataFrame is defined, before any work runs,
and only the columns a job selects are read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema; raises if the path does not exist."""
    schema = schemas.BY_TABLE.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def retail(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several tables at once, in the order asked for."""
    return [read_table(spark, data_dir, n) for n in names]
