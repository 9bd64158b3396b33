"""One table of few large files from a folder of many small ones.

A stream appends small files all day.  Each run of :func:`consolidate` takes the
files that it has not taken yet, and rewrites the dates they belong to as few
large files.  What a run did becomes valid with its commit record, a small table
with the files taken so far and the folder that holds each date.  A run that dies
earlier leaves the table as it was, and the next one starts from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardstream.session import write_once

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _committed(spark: SparkSession, table: str) -> tuple[int, set[str], dict[str, str]]:
    """The number of the last commit, the files taken and the folder of each date."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_commits/*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    numbers = [name for status in done or [] if (name := status.getPath().getParent().getName()).isdigit()]
    if not numbers:
        return 0, set(), {}
    rows = spark.read.parquet(f"{table}/_commits/{max(numbers)}").collect()
    return int(max(numbers)), {r.name for r in rows if r.folder is None}, {r.name: r.folder for r in rows if r.folder}


def _read(spark: SparkSession, table: str, schema: StructType, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{table}/{folder}/{name}" for name, folder in sorted(folders.items())]
    return spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.names)


def read_consolidated(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table as of its last commit."""
    return _read(spark, table, schema, _committed(spark, table)[2])


def consolidate(spark: SparkSession, files: list[str], read: Callable[[list[str]], DataFrame], table: str,
                date_col: str) -> int:
    """Add the rows of ``files`` that earlier runs have not taken to ``table``,
    and return how many files those were.

    ``read`` turns file names into rows.  Every row is in the table once, equal
    rows of several files included, however the files are spread over runs; a run
    without new files changes nothing.  Spark sizes the files of each date, so a
    large date is written by several tasks.  One run may be active at a time.
    Folders that a run replaces stay, as readers may still use them.
    """
    number, taken, folders = _committed(spark, table)
    new = sorted(set(files) - taken)
    if not new:
        return 0
    rows = read(new)
    dates = {f"{date_col}={NO_VALUE if r[0] is None else r[0]}" for r in rows.select(date_col).distinct().collect()}
    held = _read(spark, table, rows.schema, {name: folder for name, folder in folders.items() if name in dates})
    folder = f"version={number + 1:09d}-{uuid.uuid4().hex}"
    held.unionByName(rows).hint("rebalance", date_col).write.partitionBy(date_col).parquet(f"{table}/{folder}")
    record = [(name, None) for name in [*taken, *new]] + list((folders | dict.fromkeys(dates, folder)).items())
    write_once(spark.createDataFrame(record, "name string, folder string").coalesce(1), f"{table}/_commits/{number + 1:09d}")
    return len(new)
