"""Shuffle a table into shards in two passes.

The first pass deals every row to a bucket by seeded hashes; a bucket fits in
memory. The second puts each bucket in random order (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it. A row's shard depends on its id and the
number of shards alone, and one more shard takes rows only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.llm.common import staged, table
from routebook.session import scratch_path

SHARDS = 8
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose hash with the key is highest, so a new shard can only take rows, never move them between others."""
    best = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("h"), F.lit(s).alias("s")) for s in range(shards)]
    return (F.greatest(*best) if shards > 1 else best[0])["s"]


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write rows to shards in random order, a folder for each, and return them as (row, shard, slot).

    ``row`` holds all columns of ``docs``, which needs ``doc_id`` and ``text``;
    ``slot`` counts the rows of a shard from 0 without gaps. Rows with equal
    or null ids share a shard but are spread over its buckets. ``docs`` should
    be a stored table: rows are told apart by their place in it. Shards follow
    from ids alone; the order follows from the seed, the table's files and
    ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(100))).first()[0] or 0
    # More buckets than memory asks for, if there are otherwise too few to keep all tasks busy.
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = math.ceil(max(size / bucket_bytes, tasks) / shards)
    dealt = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")).select(
        "row", "place", shard_of(F.col("row.doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(buckets)).alias("bucket"))
    # Rows are counted before they move, so a bucket knows its first slot when it is written.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(dealt.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")), "shard-starts")
    # Sorted by place first, a bucket's order does not depend on which task's rows arrived first.
    mixed = (dealt.groupBy("shard", "bucket")
             .agg(F.shuffle(F.array_sort(F.collect_list(F.struct("place", "row"))), F.lit(seed)).alias("rows"))
             .join(starts, ["shard", "bucket"]).select("shard", "start", F.posexplode("rows").alias("at", "r"))
             .select("r.row", (F.col("start") + F.col("at")).alias("slot"), "shard"))
    path = scratch_path(spark, "shards")
    mixed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(mixed.schema).parquet(path).select("row", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, and the shard it would have if there were one more."""
    text = F.coalesce("row.text", F.lit(""))
    return shuffled_shards(table(spark, folder, "documents")).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("row.doc_id"), SHARDS + 1).alias("grown_shard"))
