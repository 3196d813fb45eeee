"""Token and tag expressions.

A token is a non-empty piece of text between runs of ASCII white space
(space, tab, LF, VT, FF, CR).  U+00A0 and U+3000 are not white space here,
so they stay inside tokens.  A tag is a token starting with the prefix
(``#`` by default), kept byte for byte: no case folding, no trimming of
punctuation, and the full-width sign does not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one run of ASCII white space:
# space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

TAG_PREFIX = "#"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of the non-empty tokens of ``text``; null for null text."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda t: t != "")


def tag_tokens(text: str | Column, prefix: str = TAG_PREFIX) -> Column:
    """Array of the tokens of ``text`` that start with ``prefix``, in order."""
    return F.filter(tokens(text), lambda t: t.startswith(prefix))


def positioned_tags(text: str | Column, prefix: str = TAG_PREFIX) -> Column:
    """Array of ``struct(pos, tag)``: tags with their 1-based token positions."""
    return F.filter(
        F.transform(tokens(text), lambda t, i: F.struct((i + 1).cast("long").alias("pos"), t.alias("tag"))),
        lambda s: s["tag"].startswith(prefix),
    )


def has_tag(text: str | Column, prefix: str = TAG_PREFIX) -> Column:
    """True when ``text`` holds at least one tag; false for null text."""
    return F.coalesce(F.size(tag_tokens(text, prefix)) > 0, F.lit(False))


def tag_count(text: str | Column, prefix: str = TAG_PREFIX) -> Column:
    """Number of tag occurrences in ``text``; 0 for null text."""
    return F.coalesce(F.size(tag_tokens(text, prefix)), F.lit(0)).cast("long")
