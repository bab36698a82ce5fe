"""Name-record jobs: counting lines and fields, splitting lines into fields, and
parsing records with a synthetic phone number while quarantining bad lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import people, ranking
from marketlens.session import new_run_dir
from marketlens.sources import files, sinks
from marketlens.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "person_lines")


def count_person_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, distinct lines, and comma-separated fields over the distinct lines.

    One shuffle on ``line_id`` collapses copies; the totals are a global aggregate of
    one row per line id.
    """
    per_line = (people.with_fields(_lines(spark, data_dir))
                .groupBy("line_id")
                .agg(F.count("*").alias("rows"), F.first("field_count").alias("fields")))
    return per_line.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("line_count"),
                        F.count("*").alias("distinct_line_count"),
                        F.coalesce(F.sum("fields"), F.lit(0)).cast("long").alias("token_count"))


def _distinct_lines(spark, data_dir):
    return _lines(spark, data_dir).distinct()


def person_line_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line split into its comma-separated fields."""
    return people.with_fields(_distinct_lines(spark, data_dir)).select("line_id", "fields",
                                                                       "field_count")


def enrich_person_records_job(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Typed name records with a synthetic phone; invalid lines go to ``<out>/quarantine``."""
    out = output_dir or new_run_dir(spark, "enrich_person_records")
    lines = _distinct_lines(spark, data_dir).select("line_id", "line")
    # Kept for the two writes, so the input is scanned and deduplicated once.
    lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_table(people.invalid_lines(lines), f"{out}/quarantine")
        return sinks.materialize(spark, people.person_records(lines), f"{out}/records")
    finally:
        lines.unpersist()


BIRTHS_FIELDS = ("state", "gender", "year", "name", "births")


def popular_names_from_lines(spark: SparkSession, path: str, n: int = 10, output_dir: str | None = None) -> DataFrame:
    """The ``n`` most frequent names per birth year and gender over all states, from text
    lines ``state,gender,year,name,births``.

    ``share`` is a name's part of all births of its year and gender, null if there were
    none.  Lines without these fields, or whose year or births are no numbers of up to
    nine digits, go to ``<output>/quarantine``.
    """
    out = output_dir or new_run_dir(spark, "popular_names")
    lines = people.with_fields(files.read_lines(spark, path), "value").select(
        "value", *[F.trim(F.get("fields", i)).alias(name) for i, name in enumerate(BIRTHS_FIELDS)])
    number = "^[0-9]{1,9}\\z"
    usable = F.coalesce(F.col("year").rlike(number) & F.col("births").rlike(number)
                        & (F.col("gender") != "") & (F.col("name") != ""), F.lit(False))
    run = sinks.run_path(out, "run")
    sinks.write_table(lines.where(~usable).select("value"), f"{out}/quarantine", replace=True)
    names = sinks.materialize(spark, lines.where(usable).groupBy(F.col("year").cast("int").alias("year"), "gender", "name")
                              .agg(F.sum(F.col("births").cast("long")).alias("births")), f"{run}/names")
    totals = names.groupBy("year", "gender").agg(F.sum("births").alias("total"))
    top = ranking.top_n_per_group(names, ["year", "gender"], [F.col("births").desc(), F.col("name")], n)
    return top.join(totals, ["year", "gender"]).select(
        "year", "gender", "position", "name", "births",
        F.when(F.col("total") > 0, F.col("births") / F.col("total")).alias("share"))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

_FIELDS = """d AS (SELECT DISTINCT line_id, line FROM person_lines),
f AS (SELECT line_id, CASE WHEN line = '' THEN ['']
                           WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
      FROM d)"""

COUNT_PERSON_LINES_SQL = f"""WITH {_FIELDS}
SELECT (SELECT COUNT(*) FROM person_lines) AS line_count,
       (SELECT COUNT(*) FROM d) AS distinct_line_count,
       (SELECT CAST(COALESCE(SUM(len(fields)), 0) AS BIGINT) FROM f) AS token_count"""

PERSON_LINE_FIELDS_SQL = f"""WITH {_FIELDS}
SELECT line_id, fields, CAST(len(fields) AS INTEGER) AS field_count FROM f"""

POPULAR_NAMES_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM (SELECT DISTINCT line_id, line FROM person_lines)),
n AS (SELECT CAST(trim(f[3]) AS INTEGER) AS year, trim(f[2]) AS gender, trim(f[4]) AS name,
             CAST(SUM(CAST(trim(f[5]) AS BIGINT)) AS BIGINT) AS births
      FROM f WHERE len(f) >= 5 AND regexp_full_match(trim(f[3]), '[0-9]{1,9}')
                   AND regexp_full_match(trim(f[5]), '[0-9]{1,9}') AND trim(f[2]) <> '' AND trim(f[4]) <> ''
      GROUP BY 1, 2, 3)
SELECT year, gender,
       CAST(ROW_NUMBER() OVER (PARTITION BY year, gender ORDER BY births DESC, name) AS INTEGER) AS position,
       name, births, births / NULLIF(SUM(births) OVER (PARTITION BY year, gender), 0) AS share
FROM n QUALIFY position <= 10"""
