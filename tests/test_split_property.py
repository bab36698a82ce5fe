"""The splitting rule checked against a direct statement of it on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions.strings import COMMA, COMMA_OR_SPACE, SPACE, split_tokens

ALPHABET = ["a", "B", ",", " ", "\t", "\n", "İ", "#", "ﬁ"]


def jvm_split(text: str, pattern: str) -> list[str]:
    """Split at every match, keep inner and leading empties, drop trailing empties;
    an empty string gives one empty token."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=50, max_size=80))
def test_split_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", split_tokens("s", COMMA_OR_SPACE).alias("cs"),
                     split_tokens("s", COMMA).alias("c"),
                     split_tokens("s", SPACE).alias("sp")).collect()
    for r in rows:
        assert r.cs == jvm_split(r.s, "[, ]"), repr(r.s)
        assert r.c == jvm_split(r.s, ","), repr(r.s)
        assert r.sp == jvm_split(r.s, " "), repr(r.s)
