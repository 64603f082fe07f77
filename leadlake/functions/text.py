"""Text cleaning: casing, integer-looking text and coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus and digits, anchored at the true end of text (``$`` would also match before a final newline).
INTEGER_TEXT = r"^-?[0-9]+\z"


def keep_integer_text(c: Column) -> Column:
    """The text if it is an optional minus followed by digits, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c)


def integer_text_to_long(c: Column) -> Column:
    """Integer-looking text as bigint; anything else, or a value that does not fit, gives NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decode_codes(code: Column, labels: list[str]) -> Column:
    """Array lookup of a 0-based code: ``labels[code]``; out of range or NULL gives NULL."""
    return F.get(F.array(*[F.lit(x) for x in labels]), code.cast("int"))


def decode_sex(code: Column) -> Column:
    """0 is 'M', 1 is 'F', any other code or NULL is NULL."""
    return decode_codes(code, ["M", "F"])


def to_boolean_flag(c: Column) -> Column:
    """0 is false, any other number true, NULL stays NULL."""
    return c != F.lit(0)


def text_to_boolean(c: Column) -> Column:
    """Boolean text as a relational database reads it: 'on'/'off' as well as true/false, yes/no, 1/0."""
    t = F.lower(F.trim(c))
    return F.when(t == "on", F.lit(True)).when(t == "off", F.lit(False)).otherwise(t.try_cast("boolean"))
