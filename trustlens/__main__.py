"""Command line: ``python -m trustlens run|dashboard --reviews ... --meta ... --out ...``.

Inputs are Parquet tables, or JSON-lines files (gzip allowed) when the path
ends in ``.jsonl``/``.jsonl.gz`` or ``--json`` is given.
"""

from __future__ import annotations

import argparse
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlens.config import Settings
from trustlens.plans import runs
from trustlens.session import build_session
from trustlens.sources import jsonl
from trustlens.sources.sinks import write_table


def _read(spark: SparkSession, path: str, kind: str, as_json: bool, out: str) -> DataFrame:
    """The table at ``path``; lines that can't be read go to a new folder in ``out``/quarantine."""
    if as_json or ".jsonl" in path:
        lines = jsonl.read_json_lines(spark, path)
        rows, bad = jsonl.ingest_lines(lines, kind, keep=("line_id",))
        write_table(bad.select("line_id", "file_name", "line"), f"{out.rstrip('/')}/quarantine/{kind}-{uuid.uuid4().hex[:12]}")
        seq = "review_seq" if kind == "review" else "meta_seq"
        rows = rows.withColumnRenamed("line_id", seq)
        if kind == "review":
            rows = rows.withColumnRenamed("user_rating", "rating").withColumnRenamed("review_text", "text") \
                .withColumnRenamed("images_link", "images").withColumnRenamed("date_reviewed", "timestamp") \
                .withColumnRenamed("verified_purchases", "verified_purchase") \
                .withColumnRenamed("helpful_votes", "helpful_vote")
        return rows
    return spark.read.parquet(path)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="trustlens")
    p.add_argument("command", choices=["run", "dashboard"])
    p.add_argument("--reviews", required=True)
    p.add_argument("--meta", required=True)
    p.add_argument("--aliases")
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", help="reference instant, ISO format, UTC unless it has an offset (default 2023-10-01)")
    p.add_argument("--json", action="store_true", help="inputs are JSON lines")
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)

    spark = build_session(master=a.master) if a.master else SparkSession.builder.getOrCreate()
    settings = Settings()
    if a.as_of:
        as_of = datetime.fromisoformat(a.as_of)
        settings = settings.with_(as_of=as_of.astimezone(timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    reviews = _read(spark, a.reviews, "review", a.json, a.out)
    meta = _read(spark, a.meta, "meta", a.json, a.out)
    aliases = spark.read.parquet(a.aliases) if a.aliases else None
    if a.command == "run":
        out = runs.review_reliability_run(spark, reviews, meta, a.out, aliases, settings)
    else:
        out = runs.dashboard_refresh(spark, reviews, meta, aliases, a.out, settings)
    for name, df in out.items():
        print(name, df.agg(F.count(F.lit(1))).first()[0])


if __name__ == "__main__":
    main()
