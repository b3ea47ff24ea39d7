"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from venuelake.session import ensure_checkpoint_dir, new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet in the shared folder and read it back.

    Everything built on the result reads the copy, so several consumers
    compute the frame once and a lost executor costs only its own tasks.
    """
    path = f"{new_run_dir(frame.sparkSession, name)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def cut(frame: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small frame, for plans that grow in a loop."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
