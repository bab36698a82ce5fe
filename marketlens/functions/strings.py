"""Splitting text the way the JVM's ``String.split(regex)`` does.

``String.split`` keeps empty tokens between separators and at the start, drops the
empty tokens at the end, turns an empty string into one empty token and a string made
only of separators into no tokens.  Spark's ``split`` keeps the trailing empties, so
trailing separators are stripped first and the two special inputs are handled apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns (Java regular expressions) used by the jobs.
COMMA = ","
SPACE = " "
COMMA_OR_SPACE = "[, ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str, separator: str = COMMA_OR_SPACE) -> Column:
    """Array of tokens of ``text`` split at every match of ``separator``; null stays null."""
    text = _col(text)
    stripped = F.regexp_replace(text, f"(?:{separator})+\\z", "")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator, -1)))


def is_hashtag(token: Column | str) -> Column:
    """A hashtag is any token whose first character is ``#``, the bare ``#`` included."""
    return _col(token).startswith("#")
