"""Parquet tables in a data folder, read in batch or as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    The path may name a single parquet file; it is given to the stream source
    as a glob so that the source lists it as a file rather than a folder.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    head, _, tail = path.rpartition(".")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{head}[.]{tail}")


def stream_folder(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None, nested: bool = False) -> DataFrame:
    """Read a folder of parquet files as a stream, in file-arrival order; with
    ``nested`` also those of the folders in it."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", nested)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
