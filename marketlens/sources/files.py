"""Readers for text-based inputs: plain lines, headerless comma-separated records under
a declared schema, CSV read raw or with a header and inferred types, JSON lines, and
ragged lines whose extra fields are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.strings import COMMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType,
                   strict: bool = True, sep: str = ",") -> DataFrame:
    """Headerless delimited records typed by ``schema``, without quote handling.

    ``strict`` stops on a malformed record (bad number, wrong field count); otherwise
    malformed fields become null.
    """
    return spark.read.csv(path, schema=schema, sep=sep, quote="", header=False,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                          mode="FAILFAST" if strict else "PERMISSIVE")


def read_csv_raw(spark: SparkSession, path: str, columns: int | None = None) -> DataFrame:
    """Every column a string named ``_c0``, ``_c1``...; a header line is data.

    The first line decides how many columns there are, unless ``columns`` does: missing
    values are null then, further ones are left out, blank lines are rows like any other, and
    ``_line`` holds the whole line.
    """
    if columns is None:
        return spark.read.csv(path)
    schema = ", ".join(f"_c{i} string" for i in range(columns))
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    return spark.read.text(path).select(F.from_csv("value", schema, options).alias("v"), "value").select(
        "v.*", F.col("value").alias("_line"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the header and types inferred from the data (an extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines, under ``schema`` when given, else with an inferred schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_ragged(spark: SparkSession, path: str, schema: StructType, sep: str = COMMA,
                null: str | None = None) -> DataFrame:
    """Comma-separated lines whose fields are taken by position; fields beyond the
    schema are ignored, missing or unreadable ones are null, and an empty field is
    null for non-string columns.  Empty fields at a line's end are fields like any other.  A
    field that equals ``null`` is null."""
    fields = F.split("value", sep, -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        if null is not None:
            raw = F.nullif(raw, F.lit(null))
        if f.dataType.typeName() == "string":
            cols.append(raw.alias(f.name))
        else:
            cols.append(F.when(raw != "", raw.try_cast(f.dataType)).alias(f.name))
    return spark.read.text(path).select(*cols)


def table_from_values(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A small table from local values under a declared schema (lookup lists,
    parameters); large inputs belong in files."""
    return spark.createDataFrame(rows, schema)
