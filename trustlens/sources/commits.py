"""Tables that grow by committed pieces.

Each piece is a folder named after a key (a stage's inputs, a stream's batch)
and a random attempt, and counts once Spark has left its ``_SUCCESS`` marker.
A piece whose writing was cut short is written again beside the unfinished
folder, so repeating a step never doubles, loses or deletes rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of the first committed attempt for each key in ``folder``, by key."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    done = [n for n in names if n.startswith("attempt=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]
    return {n[len("attempt="):].rpartition("-")[0]: f"{folder}/{n}" for n in reversed(done)}


def write_once(spark: SparkSession, build: Callable[[], DataFrame], folder: str, key: str) -> DataFrame:
    """The piece committed for ``key``; built and committed now if there is none."""
    done = committed(spark, folder).get(key)
    if done is None:
        done = f"{folder}/attempt={key}-{uuid.uuid4().hex[:12]}"
        build().write.parquet(done)
    return spark.read.parquet(done)
