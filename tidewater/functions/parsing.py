"""Strict text-to-value conversions for CSV cells.

CSV cells arrive as text. A loader must tell a readable number or time from an
unreadable one and quarantine the row, so every conversion here yields NULL for
text it cannot read (never an error, never a lenient guess) and comes with a
matching ``is_*`` predicate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c) -> Column:
    """True when the cell is a plain decimal number; false for empty, NULL or junk."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def strict_decimal(c) -> Column:
    """The cell as a double when ``is_decimal``, else NULL."""
    return F.when(is_decimal(c), _col(c).try_cast("double"))


def is_integer(c) -> Column:
    """True when the cell is integer text that fits a 32-bit signed integer."""
    c = _col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def strict_int(c) -> Column:
    return F.when(is_integer(c), _col(c).try_cast("int"))


def true_flag(c) -> Column:
    """True exactly when the cell, lower-cased, is ``true``; ``1``, empty and NULL are false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def empty_as(c, default: str) -> Column:
    """Replace an empty (or missing) tag cell by ``default``; any other text is kept as is."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def parse_local_utc(c, pattern: str) -> Column:
    """Read zoneless text in ``pattern`` as a UTC instant, whatever the session zone.

    The text gets an explicit ``+0000`` offset so the session time zone never
    enters the conversion. Unreadable text gives NULL.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_with_offset(c, pattern: str) -> Column:
    """Read text that carries its own offset (``Z`` in ``pattern``) as an instant."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))
