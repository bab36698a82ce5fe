"""Parsing comma-separated name records ``STATE,GENDER,YEAR,NAME[,COUNT,...]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.phone import phone_number
from marketlens.functions.strings import COMMA, split_tokens


def with_fields(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``fields`` (the line split at every comma) and ``field_count``."""
    fields = split_tokens(text, COMMA)
    return lines.withColumn("fields", fields).withColumn("field_count", F.size("fields").cast("int"))


def valid_record(fields: str = "fields") -> F.Column:
    """At least four fields, and the year field made only of ASCII digits and fitting
    a 32-bit integer.  Fields past the fourth are ignored."""
    year = F.get(F.col(fields), 2)
    ok = (F.size(fields) >= 4) & year.rlike("^[0-9]+\\z") & year.try_cast("int").isNotNull()
    return F.coalesce(ok, F.lit(False))


def person_records(lines: DataFrame, key: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of the valid lines, with a synthetic phone fixed per ``key``."""
    f = with_fields(lines)
    return (f.where(valid_record())
            .select(*keep, key,
                    F.get(F.col("fields"), 0).alias("state"), F.get(F.col("fields"), 1).alias("gender"),
                    F.get(F.col("fields"), 2).try_cast("int").alias("year"),
                    F.get(F.col("fields"), 3).alias("name"),
                    phone_number(key).alias("phone")))


def invalid_lines(lines: DataFrame, key: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that fail ``valid_record``, with their key, for a quarantine table."""
    return with_fields(lines).where(~valid_record()).select(*keep, key, "line")
