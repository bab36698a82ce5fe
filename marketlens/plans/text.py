"""Token jobs over free text lines and social posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import formats
from marketlens.functions.strings import COMMA_OR_SPACE, SPACE
from marketlens.operators import filters, tokens
from marketlens.operators.windows import tumbling_start
from marketlens.session import new_run_dir
from marketlens.sources import sinks
from marketlens.sources.tables import read_table


def line_tokens(word_lines: DataFrame) -> DataFrame:
    """Comma- or space-separated tokens of each line, untrimmed, with positions."""
    return tokens.explode_tokens(word_lines, "line_id", "line", COMMA_OR_SPACE)


def line_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_tokens(read_table(spark, data_dir, "word_lines"))


def tokens_except_job(spark: SparkSession, data_dir: str, token: str = "Reta") -> DataFrame:
    """Tokens of the lines with every exact occurrence of ``token`` removed."""
    return filters.without_token(line_tokens_job(spark, data_dir), token)


def token_counts_job(spark: SparkSession, data_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Case-sensitive token frequencies, also written as ``token<TAB>count`` lines.

    The input is resolved first, so a missing input stops the job before any work.
    """
    lines = read_table(spark, data_dir, "word_lines")
    out = output_dir or new_run_dir(spark, "token_counts")
    table = sinks.materialize(spark, tokens.count_tokens(line_tokens(lines)), sinks.run_path(out, "table"))
    sinks.write_lines(table, formats.tab_pair("token", "token_count"), f"{out}/lines")
    return table


def token_counts_folded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies after full Unicode lower-casing."""
    return tokens.count_tokens(line_tokens_job(spark, data_dir), fold_case=True)


def _distinct_posts(spark, data_dir, *cols):
    # Copies of a post are whole-row equal: a distinct keyed on the row stays a hash
    # aggregate even with the text column.
    return read_table(spark, data_dir, "posts").select("post_id", *cols).distinct()


def post_hashtags(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every hashtag occurrence of each post: ``(post_id, *keep, position, hashtag)``."""
    t = tokens.explode_tokens(posts, "post_id", "text", SPACE, keep)
    return tokens.hashtags(t).withColumnRenamed("token", "hashtag")


def post_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_hashtags(_distinct_posts(spark, data_dir, "text"))


def hashtag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag over all distinct posts."""
    return (post_hashtags_job(spark, data_dir).groupBy("hashtag")
            .agg(F.count("*").alias("tag_count")))


def hourly_top_hashtags_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags per hour of arrival, ties by hashtag."""
    tags = post_hashtags(_distinct_posts(spark, data_dir, "text", "received_at"),
                         keep=("received_at",))
    counts = (tags.groupBy(tumbling_start("received_at", 3600).alias("hour_start"), "hashtag")
              .agg(F.count("*").alias("tag_count")))
    w = Window.partitionBy("hour_start").orderBy(F.col("tag_count").desc(), F.col("hashtag"))
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("hour_start", "position", "hashtag", "tag_count"))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests
# DuckDB has no split with the JVM's trailing-empty rule, so the SQL below strips
# trailing separators itself and special-cases empty and separator-only text.

def _split_sql(col: str, sep_class: str, sep_plain: str) -> str:
    return (f"CASE WHEN {col} = '' THEN [''] "
            f"WHEN regexp_replace({col}, '{sep_class}+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array(regexp_replace({col}, '{sep_class}+$', ''), "
            f"'{sep_plain}') END")


_WORD_TOKENS = f"""t AS (
  SELECT line_id, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
  FROM (SELECT line_id, {_split_sql('line', '[, ]', '[, ]')} AS toks FROM word_lines),
       LATERAL generate_series(1, len(toks)) AS g(i))"""

LINE_TOKENS_SQL = f"WITH {_WORD_TOKENS} SELECT line_id, position, token FROM t"
TOKENS_EXCEPT_SQL = f"WITH {_WORD_TOKENS} SELECT line_id, position, token FROM t WHERE token <> 'Reta'"
TOKEN_COUNTS_SQL = f"WITH {_WORD_TOKENS} SELECT token, COUNT(*) AS token_count FROM t GROUP BY 1"
# DuckDB lower-cases U+0130 to a plain 'i'; full Unicode mapping gives 'i' + U+0307.
TOKEN_COUNTS_FOLDED_SQL = (f"WITH {_WORD_TOKENS} SELECT lower(replace(token, 'İ', 'i̇')) AS token, "
                           "COUNT(*) AS token_count FROM t GROUP BY 1")

_POST_TAGS = f"""p AS (SELECT DISTINCT post_id, received_at, text FROM posts),
t AS (
  SELECT post_id, received_at, CAST(i - 1 AS INTEGER) AS position, toks[i] AS hashtag
  FROM (SELECT post_id, received_at, {_split_sql('text', ' ', ' ')} AS toks FROM p),
       LATERAL generate_series(1, len(toks)) AS g(i)
  WHERE starts_with(toks[i], '#'))"""

POST_HASHTAGS_SQL = f"WITH {_POST_TAGS} SELECT post_id, position, hashtag FROM t"
HASHTAG_COUNTS_SQL = f"WITH {_POST_TAGS} SELECT hashtag, COUNT(*) AS tag_count FROM t GROUP BY 1"
HOURLY_TOP_HASHTAGS_SQL = f"""WITH {_POST_TAGS},
c AS (SELECT date_trunc('hour', received_at) AS hour_start, hashtag, COUNT(*) AS tag_count
      FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY hour_start
                ORDER BY tag_count DESC, hashtag) AS INTEGER) AS position FROM c)
SELECT hour_start, position, hashtag, tag_count FROM r WHERE position <= 10"""
