"""Comma-separated id lists stored in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.text import INTEGER_TEXT


def list_tokens(c: Column, sep: str = ",") -> Column:
    """The raw tokens of a list (NULL list gives NULL; empty text gives one empty token)."""
    return F.split(c, sep if sep != "|" else r"\|")


def token_as_id(token: Column, strict: bool = False) -> Column:
    """A token read as bigint after trimming blanks; empty, non-numeric or too large gives NULL.

    With ``strict`` an unreadable token fails the job instead.
    """
    t = F.trim(token)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    if strict:
        return F.when(value.isNull() & token.isNotNull(),
                      F.raise_error(F.concat(F.lit("unreadable id token: '"), token, F.lit("'"))).cast("bigint")
                      ).otherwise(value)
    return value
