"""Text encodings of points and messages: line-protocol pieces and key hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def crc32_partition(key, n: int) -> Column:
    """Topic partition of a message key: CRC-32 of its UTF-8 bytes modulo ``n``; a NULL key counts as empty."""
    return F.pmod(F.crc32(F.encode(F.coalesce(_col(key), F.lit("")), "UTF-8")), F.lit(n)).cast("int")


def escape_tag(c) -> Column:
    """Line-protocol tag escaping: a backslash before each comma, equals sign and space."""
    return F.regexp_replace(_col(c), r"([ ,=])", r"\\$1")


def line_protocol_number(c) -> Column:
    """A double as the shortest decimal that reads back to it, always with a fraction digit.

    Spark renders doubles like Java (``101.24``, ``0.0``), switching to an
    exponent outside [1e-3, 1e7). There the point is moved in the text, so that
    no digit changes.
    """
    text = _col(c).cast("string")
    form = r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$"
    sign, first, rest = (F.regexp_extract(text, form, i) for i in (1, 2, 3))
    rest = F.when(rest == "0", "").otherwise(rest)
    power = F.regexp_extract(text, form, 4).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    whole = F.rpad(F.concat(first, F.substring(rest, F.lit(1), power)), power + 1, F.lit("0"))
    fraction = F.substring(rest, power + 1, F.length(rest))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(~text.rlike(form), text).when(power < 0, small).otherwise(large)
