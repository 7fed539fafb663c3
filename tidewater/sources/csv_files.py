"""CSV files with a header line, whose columns are found by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import join_summary, materialize


def _most_columns(spark: SparkSession, path: str) -> int:
    """An upper bound on the cells in any file's header, which stands on the first line."""
    lines = spark.read.text(path, recursiveFileLookup=True).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"),
        F.regexp_count("value", F.lit(",")).alias("commas"))
    first = lines.groupBy("_file").agg(F.min_by("commas", "_id").alias("commas"))
    return (first.agg(F.max("commas")).first()[0] or 0) + 1


def read_by_header(spark: SparkSession, path: str, columns: dict[str, str], folder: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected files) of the CSV files in the ``folder=value`` folders under ``path``.

    ``columns`` maps header names to column names. They may stand in any order
    and place, which each file's own header tells; other columns are ignored. A file
    whose header lacks one is rejected whole. Rows carry ``folder`` as text and
    ``row_no``, which grows along each file. Cells keep their text, quoted line breaks
    included; empty cells are NULL.
    """
    cells = [f"_c{i}" for i in range(_most_columns(spark, path))]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in [*cells, folder]))
           .options(multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
           .select(F.col("_metadata.file_path").alias("_file"), folder, F.array(*cells).alias("_cells"),
                   F.monotonically_increasing_id().alias("row_no")))
    raw = materialize(raw, "csv")  # parsed once, and row numbers stay as they are
    headers = raw.groupBy("_file").agg(F.min("row_no").alias("_first"), F.min_by("_cells", "row_no").alias("_names"))
    headers = headers.withColumn("_names", F.transform("_names", lambda n: F.regexp_replace(n, "^\ufeff", "")))
    places = [F.coalesce(F.array_position("_names", F.lit(name)), F.lit(0)) for name in columns]
    headers = headers.select("_file", "_first", F.array(*places).alias("_places"))
    complete = ~F.array_contains("_places", F.lit(0).cast("bigint"))
    rows = join_summary(raw, headers.where(complete), ["_file"]).where(F.col("row_no") > F.col("_first"))
    found = [F.expr(f"element_at(_cells, cast(_places[{i}] as int))").alias(name) for i, name in enumerate(columns.values())]
    missing = [F.when(F.col("_places")[i] == 0, F.lit(name)) for i, name in enumerate(columns)]
    rejected = headers.where(~complete).select(F.col("_file").alias("file"), F.concat_ws(", ", *missing).alias("missing"))
    return rows.select("row_no", folder, *found), rejected
