"""Tokens of free text: splitting lines into positioned tokens, counting them and
picking hashtags.  Counting is a grouped count, combined map-side, so a very frequent
token costs one partial row per task, not a skewed shuffle partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.strings import COMMA_OR_SPACE, is_hashtag, split_tokens


def explode_tokens(df: DataFrame, id_col: str, text_col: str, separator: str = COMMA_OR_SPACE,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``(id_col, *keep, position, token)``, position 0-based."""
    return df.select(id_col, *keep,
                     F.posexplode(split_tokens(text_col, separator)).alias("position", "token")
                     ).withColumn("position", F.col("position").cast("int"))


def count_tokens(tokens: DataFrame, token: str = "token", fold_case: bool = False,
                 count: str = "token_count") -> DataFrame:
    """Occurrences per distinct token (exact code points, or lower-cased)."""
    key = F.lower(F.col(token)) if fold_case else F.col(token)
    return tokens.groupBy(key.alias(token)).agg(F.count("*").alias(count))


def hashtags(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Keep the tokens that are hashtags, as written."""
    return tokens.where(is_hashtag(token))
