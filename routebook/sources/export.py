"""JSON-lines export of result tables.

Every write goes to a new run folder under the export folder, and readers
take the newest complete run, so a rerun replaces what consumers see without
deleting anything. Records keep every field (nulls included) and write text
as Unicode characters.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

JSON_OPTIONS = {"ignoreNullFields": "false"}


def export_json(df: DataFrame, out_dir: str) -> str:
    """Write ``df`` as JSON lines into a new run folder of ``out_dir``; return its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    run = os.path.join(out_dir, f"run={stamp}-{uuid.uuid4().hex[:8]}")
    df.write.options(**JSON_OPTIONS).json(run)
    return run


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """The newest complete run folder of an export folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(conf)
    runs = sorted(str(s.getPath().getName()) for s in fs.listStatus(path)
                  if s.isDirectory() and str(s.getPath().getName()).startswith("run=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not runs:
        raise FileNotFoundError(f"no complete export under {out_dir}")
    return os.path.join(out_dir, runs[-1])


def read_export(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Read back the newest export with an explicit schema."""
    return spark.read.schema(schema).json(latest_run(spark, out_dir))
