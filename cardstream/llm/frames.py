"""Stored intermediate results and row keys shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.session import shared_root


class Scratch:
    """Parquet tables that live as long as one operator call.

    Each ``store`` computes a DataFrame once, cuts its lineage and survives
    lost executors, because the files lie in the cluster's shared folder.
    Leaving the ``with`` block deletes the tables, so what an operator
    returns must come from :meth:`result`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_root(spark)}/llm-{uuid.uuid4().hex}"
        self.tables = 0

    def path(self) -> str:
        """A fresh path below this call's folder."""
        self.tables += 1
        return f"{self.root}/{self.tables}"

    def store(self, df: DataFrame) -> DataFrame:
        return self._written(df, self.path())

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with a unique number for every row in column ``name``.

        It is written once, so that the numbers stay the same however often
        it is read.  The table outlives the call, as checkpoints do, since
        results are joined to it.
        """
        return self._written(df.withColumn(name, F.monotonically_increasing_id()),
                             f"{shared_root(self.spark)}/llm-rows-{uuid.uuid4().hex}")

    def result(self, df: DataFrame) -> DataFrame:
        """``df`` computed to a reliable checkpoint, which outlives the tables."""
        shared_root(self.spark)
        return df.checkpoint()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_key(id_col: str, text_col: str) -> Column:
    """A key of a row's id and text: rows that repeat both share it, and
    rows with a null or repeated id but another text do not."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``rows`` rows, to bound what a task's
    Python side holds at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
