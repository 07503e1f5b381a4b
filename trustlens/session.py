"""Session construction and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "trustlens",
                  extra: dict | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, AQE with skew handling, no UI."""
    b = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new temporary folder, registered as
    its checkpoint folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="trustlens-")
    spark.conf.set("spark.checkpoint.dir", d)
    sc.setCheckpointDir(d)
    return d


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` as Parquet into the shared work folder and continue from the
    written table.

    Used where one result feeds several later steps (for example a
    per-product table feeding global statistics), so its inputs are scanned
    and shuffled once and lineage stays short. Unlike ``Dataset.checkpoint``,
    which computes its input a second time to write it, this computes it
    once, and the columnar copy gives the optimizer real size statistics.
    """
    path = new_output_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def scale_settings(input_bytes: int, shuffled_share: float = 0.1, split_bytes: int = 512 << 20,
                   partition_bytes: int = 1 << 30) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes``.

    Files are read in splits of ``split_bytes``. Shuffles start with one partition
    per ``partition_bytes`` of what they move, which is ``shuffled_share`` of the
    input for jobs that aggregate before they shuffle; each map task writes a
    block per partition, so more would only make more and smaller blocks.
    Adaptive execution joins small partitions and splits skewed ones. Pass the
    result to ``build_session(extra=...)`` or a cluster's configuration.
    """
    partitions = str(max(200, -(-int(input_bytes * shuffled_share) // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 4),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.session.timeZone": "UTC",
    }
