"""Table writers and the Parquet hand-off between the cleaning and scoring stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``; ``mode`` as in ``DataFrameWriter``.

    The default refuses to touch an existing folder; pass ``mode="overwrite"``
    to replace earlier contents of a folder the caller owns.
    """
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_table(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def roundtrip(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the rows read back from it.

    Parquet keeps list order, nulls inside lists, doubles bit for bit and
    timestamps as UTC instants at microsecond precision.
    """
    write_table(df, path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)
