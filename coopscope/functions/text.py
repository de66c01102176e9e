"""Helpers for trimming, searching and quoting strings."""

import re

from coopscope.functions.sql import string

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's built-in `trim` leaves tabs and non-breaking spaces."""
    return f"btrim({text}, {string(WHITE_SPACE)})"


def quote_sql_literal(text: str) -> str:
    """Format text as a standard SQL literal: single-quoted with embedded quotes doubled, or the keyword NULL."""
    quote = string("'")
    return f"coalesce({quote} || replace({text}, {quote}, {quote} || {quote}) || {quote}, 'NULL')"


def like_to_regex(pattern: str) -> str:
    """Convert a LIKE pattern with no escape character to a regex that ignores ASCII case.

    Spark's `ilike` would also case-fold non-ASCII letters and treat a backslash as an escape. Each inner
    segment matches its first occurrence atomically, so many wildcards cannot cause catastrophic backtracking.
    """
    first, *rest = (
        ".".join(map(re.escape, segment.split("_"))) for segment in pattern.split("%")
    )
    inner = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    last = f".*{rest[-1]}" if rest else ""
    return rf"(?is)\A{first}{inner}{last}\z"
