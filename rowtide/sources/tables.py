"""Landed tables by name: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.session import list_names


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream, whether it is a file or a folder to which files are added."""
    path = table_path(folder, name)
    file_name = os.path.basename(path)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if list_names(spark, path) == [file_name]:      # a file is read through its folder, since streams watch folders
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
