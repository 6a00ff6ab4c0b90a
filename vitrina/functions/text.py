"""String rules shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plausible e-mail: no white space or '@' anywhere, one '@', and a dot inside
# the domain part.  \A and \z anchor the whole value; \s and \p{Z} cover every
# kind of space, including non-breaking ones.
EMAIL_SHAPE = r"\A[^\s\p{Z}@]+@[^\s\p{Z}@]+\.[^\s\p{Z}@]+\z"

# Characters counted as white space when trimming form input.
_WS = r"[\s\p{Z}]"


def trim_ws(c: Column) -> Column:
    """Removes leading and trailing white space of any kind (newlines too)."""
    return F.regexp_replace(c, rf"\A{_WS}+|{_WS}+\z", "")


def is_email(c: Column) -> Column:
    return c.rlike(EMAIL_SHAPE)


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def client_of(x_forwarded_for: Column, ip: Column) -> Column:
    """The requesting client: first forwarded-for entry (trimmed) if any, else the peer, else 'unknown'."""
    first = trim_ws(F.substring_index(x_forwarded_for, ",", 1))
    return F.coalesce(blank_to_null(first), ip, F.lit("unknown"))
