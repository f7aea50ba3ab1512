"""Cut a long plan at a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.session import new_run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder and read back.

    Whatever reads the result does not repeat the work behind it, and a lost
    executor loses none of it.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
