"""A journal of a run's finished steps, from which a stopped run goes on."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from venuelake.sources.snapshots import hadoop_fs


class Journal:
    """One small file per finished step, with what the step returned.

    A step's file appears in one piece after its work is done. A step that stopped
    earlier is done again, so its work must replace its earlier output or go to a new place.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def result(self, step: str) -> dict | None:
        """What a finished step returned; None if it isn't finished."""
        path, fs = hadoop_fs(self.spark, f"{self.folder}/{step}.json")
        if not fs.exists(path):
            return None
        return json.loads(self.spark.read.text(f"{self.folder}/{step}.json", wholetext=True).first()[0])

    def run(self, step: str, action: Callable[[], dict]) -> dict:
        """Do a step unless it is finished; returns its result either way."""
        done = self.result(step)
        if done is None:
            done = action()
            draft, fs = hadoop_fs(self.spark, f"{self.folder}/.{step}-{uuid.uuid4().hex}")
            path, _ = hadoop_fs(self.spark, f"{self.folder}/{step}.json")
            stream = fs.create(draft, False)
            stream.write(bytearray(json.dumps(done), "utf-8"))
            stream.close()
            fs.rename(draft, path)
        return done


def finished_results(spark: SparkSession, root: str, step: str) -> list[dict]:
    """What ``step`` returned in every run whose journal is a folder of ``root``."""
    folder, fs = hadoop_fs(spark, root)
    runs = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
    results = [Journal(spark, f"{root}/{run}").result(step) for run in runs]
    return [result for result in results if result is not None]
