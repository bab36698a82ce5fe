"""Writing small hand-built tables into a fresh folder, in the layout jobs read."""

import datetime as dt
import tempfile

from marketlens.sources import schemas


def write_tables(spark, tables: dict, folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="marketlens-fixture-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.BY_TABLE[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def ts(seconds: float) -> dt.datetime:
    """A UTC timestamp ``seconds`` after 2017-03-04 06:00."""
    base = dt.datetime(2017, 3, 4, 6, 0, tzinfo=dt.timezone.utc)
    return base + dt.timedelta(seconds=seconds)
