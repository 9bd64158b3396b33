"""Landed transaction CSV files, read in batch.

The files carry a header; every cell is read as text under an explicit
schema, and the header is checked against it (a file whose header does not
match fails the read).  Lines are numbered within their file from the
file's block order, without gathering a file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators.numbering import dense_sequence
from cardstream.schemas import CSV_CELLS, CSV_SCHEMA, CSV_TO_FIELD


def read_landed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of the landed files with ``src_file`` and ``line_no`` (the header
    is line 1) and the fifteen cells under lower-case names; empty cells
    read as ``''``."""
    raw = (spark.read.schema(CSV_SCHEMA).option("header", "true").option("enforceSchema", "false")
           .option("escape", '"').csv(paths))
    tagged = raw.select(F.col("_metadata.file_path").alias("src_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_mid"),
                        *[F.coalesce(F.col(f"`{CSV_TO_FIELD[c]}`"), F.lit("")).alias(c)
                          for c in CSV_CELLS])
    n = dense_sequence(spark, tagged, ["src_file", "_block", "_mid"], group="src_file")
    return n.select("src_file", (F.col("group_seq") + 2).alias("line_no"), *CSV_CELLS)
