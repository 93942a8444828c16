"""Shared pieces of the streaming jobs: typed file-stream sources and an
idempotent per-epoch sink.

Sinks written from ``foreachBatch`` put each micro-batch in its own
``epoch=<n>`` folder. A replayed epoch whose folder is already complete is
skipped, and an incomplete leftover gets a fresh attempt folder, so a restart
from the checkpoint neither loses nor repeats rows, and nothing is deleted.
Readers take, per key, the row of the latest complete epoch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.sources.tables import conform, declared_schema


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def table_stream_path(spark: SparkSession, source: str, name: str) -> str:
    """Path a file stream reads a table from: its folder of files, or the single file."""
    path = os.path.join(source, f"{name}.parquet")
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return os.path.join(source, "{" + f"{name}.parquet" + "}")


def read_table_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A typed stream over a table's files (new files are new rows)."""
    reader = spark.readStream.schema(declared_schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return conform(reader.parquet(table_stream_path(spark, source, name)), name)


def write_epoch(df: DataFrame, root: str, epoch_id: int, partition_by: list[str] | None = None) -> str | None:
    """Write one micro-batch to ``root/epoch=<n>`` unless that epoch is already complete."""
    spark = df.sparkSession
    path = os.path.join(root, f"epoch={epoch_id:012d}")
    if exists(spark, os.path.join(path, "_SUCCESS")):
        return None
    if exists(spark, path):
        path = f"{path}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return path


def complete_epochs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(epoch, folder) of every complete epoch, one folder per epoch."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    found: dict[int, str] = {}
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(p):
        name = str(status.getPath().getName())
        if not (status.isDirectory() and name.startswith("epoch=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        epoch = int(name.split("=", 1)[1].split("-", 1)[0])
        folder = os.path.join(root, name)
        if epoch not in found or folder < found[epoch]:
            found[epoch] = folder
    return sorted(found.items())


def read_epochs(spark: SparkSession, root: str, schema) -> DataFrame:
    """All complete epochs of a sink in one scan, with an ``epoch`` column."""
    epochs = complete_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
    folders = [folder for _, folder in epochs]
    df = spark.read.schema(schema).option("basePath", root).parquet(*folders)
    epoch = F.regexp_extract(F.input_file_name(), r"epoch=([0-9]+)", 1).cast("long")
    return df.withColumn("epoch", epoch)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest epoch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "epoch")


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
