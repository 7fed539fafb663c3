"""Edge files of link graphs.

A web-link dump is text: comment lines starting with ``#``, blank lines, and
``from<TAB>to`` lines of decimal page ids. Lines are trimmed of outer spaces,
tabs and carriage returns; any run of spaces or tabs separates the two ids.
Every other line is malformed and quarantined with its line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_LINE = r"^([0-9]+)[ \t]+([0-9]+)$"
OUTER_BLANKS = " \t\r"


def classify_lines(lines: DataFrame) -> DataFrame:
    """``line_no, kind, src, dst`` with kind ``edge``, ``comment``, ``blank`` or ``malformed``.

    One regular expression recognises an edge line and captures both ids, so
    the expressions stay cheap even where the optimizer inlines them into
    later filters.
    """
    text = F.btrim(F.col("line"), F.lit(OUTER_BLANKS))
    src = F.regexp_extract(text, EDGE_LINE, 1).try_cast("bigint")
    dst = F.regexp_extract(text, EDGE_LINE, 2).try_cast("bigint")
    kind = (F.when(text == "", F.lit("blank"))
             .when(text.startswith("#"), F.lit("comment"))
             .when(src.isNotNull() & dst.isNotNull(), F.lit("edge"))
             .otherwise(F.lit("malformed")))
    return lines.select("line_no", "line", kind.alias("kind"), src.alias("src"), dst.alias("dst"))


def edges_of(lines: DataFrame) -> DataFrame:
    """One ``(line_no, src, dst)`` row per edge line; repeats and self links kept."""
    text = F.btrim(F.col("line"), F.lit(OUTER_BLANKS))
    pairs = lines.select("line_no", F.regexp_extract(text, EDGE_LINE, 1).try_cast("bigint").alias("src"),
                         F.regexp_extract(text, EDGE_LINE, 2).try_cast("bigint").alias("dst"))
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def quarantine_of(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(F.col("kind") == "malformed").select("line_no", "line")
