"""Published tables that readers see whole: before a change or after it, never a mix.

A table is a list of Parquet pieces. Writers add pieces and then commit a new
version, a small table that lists the pieces of every published table. Readers
open the newest committed version. Nothing is overwritten or deleted, so a reader
keeps its version while the next one appears. One writer at a time may publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trustlens.sources.commits import committed, write_once


def pieces(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Paths of the pieces of each table in the newest version; empty if nothing is published."""
    versions = committed(spark, f"{folder}/versions")
    found: dict[str, list[str]] = {}
    if versions:
        for row in spark.read.parquet(versions[max(versions)]).orderBy("table", "place").collect():
            found.setdefault(row["table"], []).append(row["path"])
    return found


def publish(spark: SparkSession, folder: str, tables: dict[str, list[str]]) -> None:
    """Make ``tables`` (paths of their pieces) what readers see from now on."""
    number = max(map(int, committed(spark, f"{folder}/versions")), default=0) + 1
    rows = [(name, place, path) for name, paths in tables.items() for place, path in enumerate(paths)]
    listed = spark.createDataFrame(rows, "table string, place int, path string").coalesce(1)
    write_once(spark, lambda: listed, f"{folder}/versions", f"{number:012d}")


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``table`` as of the newest version."""
    return spark.read.parquet(*pieces(spark, folder)[table])
