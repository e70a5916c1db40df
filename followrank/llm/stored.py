"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from followrank.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder below ``spark.checkpoint.dir`` and read from there.

    It is computed once, whatever later reads it, and survives the loss of executors.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
