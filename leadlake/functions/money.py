"""Money: rounding to cents and reading amounts out of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(c: Column, scale: int = 2, precision: int = 19) -> Column:
    """Round half away from zero to ``scale`` places, as ``decimal(precision, scale)``."""
    return F.round(c.cast("decimal(28,8)"), scale).cast(f"decimal({precision},{scale})")


def amount_after_marker(text: Column, marker: str = "R$", strict: bool = False) -> Column:
    """The loose amount reading used by the dispute report.

    Takes all text after the first (case-sensitive) marker, keeps digits, commas and dots, turns commas
    into dots and reads the rest as decimal(10,2). No marker, nothing left, not one valid number
    (``1.234.56``) or too large gives NULL. Later digits in the sentence join the amount. With
    ``strict`` a marker followed by digits that do not read as one amount fails the job instead.
    """
    pos = F.instr(text, marker)
    rest = F.when(pos > 0, F.substring(text, pos + F.lit(len(marker)), F.lit(2 ** 31 - 1)))
    kept = F.nullif(F.replace(F.regexp_replace(rest, r"[^0-9,.]", ""), F.lit(","), F.lit(".")), F.lit(""))
    value = kept.try_cast("decimal(10,2)")
    if strict:
        bad = kept.isNotNull() & value.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit("unreadable amount: "), kept)).cast("decimal(10,2)")).otherwise(value)
    return value


# One Brazilian currency amount right after the marker: thousands with dots, decimals with a comma,
# or a plain number with a dot or comma as the decimal separator.
_PT_BR_AMOUNT = r"^\s*(-?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]{1,2})?|-?[0-9]+\.[0-9]{1,2})(?![0-9.,]*[0-9])"


def amount_pt_br(text: Column, marker: str = "R$") -> Column:
    """One well-formed Brazilian amount right after the first marker, as decimal(10,2).

    ``R$ 1.234,56`` gives 1234.56, ``R$45.5`` gives 45.50 and ``R$ 50 em 12/03`` gives 50.00.
    A marker followed by no number gives NULL.
    """
    pos = F.instr(text, marker)
    rest = F.when(pos > 0, F.substring(text, pos + F.lit(len(marker)), F.lit(2 ** 31 - 1)))
    token = F.nullif(F.regexp_extract(rest, _PT_BR_AMOUNT, 1), F.lit(""))
    normal = F.when(
        token.contains(","), F.replace(F.replace(token, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    ).when(token.rlike(r"^-?[0-9]{1,3}(\.[0-9]{3})+\z"), F.replace(token, F.lit("."), F.lit(""))).otherwise(token)
    return normal.try_cast("decimal(10,2)")
