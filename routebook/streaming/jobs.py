"""Streaming forms of the ledger, request-parsing, visit-session and payment jobs.

Each job reads its table as a file stream (new files are new rows), keeps its
progress and operator state in a checkpoint folder, and writes through the
idempotent per-epoch sink of :mod:`routebook.streaming.common`. Once the whole
table has arrived, each job's reconciled output equals its batch form,
whatever the micro-batch boundaries and however often the job restarted:

- stock balances: a streaming aggregation in update mode emits the new
  balance of every (location, product) a batch changed;
- request parsing: every row is parsed however late it arrives, and readers of
  the sink keep one row per request_id;
- visit sessions and payments: order matters across requests, and rows may be
  logged days late. Each batch appends its raw requests to an event store and
  recomputes the affected keys (the reps, or the connected payment groups, the
  batch touched) from the whole store in (ts, request_id) order, so a late row
  is reconciled by rerunning only its own keys. Open visits never time out
  and idempotency keys never expire.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routebook.operators import field, inventory, payments
from routebook.operators.rules import materialize
from routebook.sources import requests as rq
from routebook.sources.tables import Snapshot, conform, declared_schema
from routebook.streaming.common import (latest_per_key, read_epochs, read_table_stream, run_available,
                                        write_epoch)

BALANCE_SCHEMA = "location_id bigint, product_id bigint, qty decimal(25,3)"


def stream_stock_balances(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep per-location stock balances current from the movement ledger stream."""
    moves = read_table_stream(spark, source, "stock_movements", max_files)
    balances = (inventory.stock_legs(moves).groupBy("location_id", "product_id")
                .agg(F.sum("qty").cast("decimal(25,3)").alias("qty")))
    writer = (balances.writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch: write_epoch(df, out_root, epoch)))
    run_available(writer, checkpoint)
    return read_stock_balances(spark, out_root)


def read_stock_balances(spark: SparkSession, out_root: str) -> DataFrame:
    """Current balances: the latest emitted value of every (location, product)."""
    return latest_per_key(read_epochs(spark, out_root, BALANCE_SCHEMA), ["location_id", "product_id"])


PARSED_SCHEMA = ("request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, user_id bigint, kind string, "
                 "valid boolean, fields map<string,string>, items array<map<string,string>>, "
                 "numbers array<string>, item_numbers array<array<string>>")
QUARANTINE_SCHEMA = ("request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, user_id bigint, kind string, "
                     "content_type string, payload string")


def _parse_batch(out_root: str):
    def write(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.filter("valid").select(*PARSED_SCHEMA_COLUMNS), os.path.join(out_root, "requests"), epoch)
        write_epoch(batch.filter("not valid").select("request_id", "ts", "logged_at", "user_id", "kind",
                                                     "content_type", "payload"),
                    os.path.join(out_root, "quarantine"), epoch)
    return write


PARSED_SCHEMA_COLUMNS = ["request_id", "ts", "logged_at", "user_id", "kind", "valid", "fields", "items",
                         "numbers", "item_numbers"]


def stream_parse_requests(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Parse the request log continuously; valid requests and a quarantine of
    undecodable bodies go to idempotent sinks keyed by request_id."""
    raw = read_table_stream(spark, source, "field_requests", max_files)
    writer = rq.decode_log(raw).writeStream.foreachBatch(_parse_batch(out_root))
    run_available(writer, checkpoint)
    return read_parsed_stream(spark, out_root)


def _first_copy(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy("epoch", "logged_at")
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "epoch")


def read_parsed_stream(spark: SparkSession, out_root: str) -> DataFrame:
    """The parsed log as written so far: one row per request_id."""
    good = _first_copy(read_epochs(spark, os.path.join(out_root, "requests"), PARSED_SCHEMA)).select(
        *rq.PARSED_COLUMNS)
    bad = _first_copy(read_epochs(spark, os.path.join(out_root, "quarantine"), QUARANTINE_SCHEMA)).select(
        "request_id", "ts", "logged_at", "user_id", "kind", F.lit(False).alias("valid"),
        F.create_map().cast("map<string,string>").alias("fields"),
        F.array().cast("array<map<string,string>>").alias("items"))
    both = good.unionByName(bad).withColumn("epoch", F.lit(0))
    return _first_copy(both).select(*rq.PARSED_COLUMNS)


RAW_COLUMNS = ["request_id", "ts", "logged_at", "user_id", "kind", "content_type", "payload"]


# Event stores are split into this many hash buckets of their fold key, so a
# micro-batch reads back only the buckets of the keys it touched.
STORE_BUCKETS = 64


def _store_and_recompute(out_root: str, recompute, bucket_of=None):
    """foreachBatch body: append the batch to the event store, then recompute
    the keys it touched from the store and write their new results, each to
    the folder that ``recompute`` names.

    With ``bucket_of`` (batch -> the batch with a ``bucket`` column), the
    store is partitioned by bucket and only the touched buckets are read back.
    """
    store = os.path.join(out_root, "events")

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        schema = declared_schema("field_requests")
        if bucket_of is None:
            write_epoch(batch.select(*RAW_COLUMNS), store, epoch)
            history = read_epochs(spark, store, schema)
        else:
            bucketed = bucket_of(batch).select(*RAW_COLUMNS, "bucket")
            write_epoch(bucketed, store, epoch, partition_by=["bucket"])
            # The touched bucket numbers: at most STORE_BUCKETS small integers.
            touched = [r["bucket"] for r in bucketed.select("bucket").distinct().collect()]
            with_bucket = T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])
            history = read_epochs(spark, store, with_bucket).filter(F.col("bucket").isin(touched))
        for name, result in recompute(batch, conform(history.drop("epoch", "bucket"), "field_requests")).items():
            write_epoch(result, os.path.join(out_root, name), epoch)
    return run


def _rep_bucket(t: Snapshot):
    reps = t["staff"].select(F.col("id").alias("user_id"), "sales_id")

    def bucket_of(batch: DataFrame) -> DataFrame:
        rep = batch.join(reps, "user_id", "left")
        return rep.withColumn("bucket", F.coalesce(
            F.pmod(F.xxhash64("sales_id"), F.lit(STORE_BUCKETS)), F.lit(-1)).cast("int"))
    return bucket_of


def _visit_recompute(t: Snapshot):
    reps = t["staff"].select(F.col("id").alias("user_id"), "sales_id")

    def recompute(batch: DataFrame, history: DataFrame) -> dict[str, DataFrame]:
        touched = batch.join(reps, "user_id").select("sales_id").distinct()
        mine = history.join(reps, "user_id").join(touched, "sales_id").select(*RAW_COLUMNS)
        # Users without a rep profile share no visits; their requests only need a verdict.
        others = batch.join(reps.filter("sales_id IS NOT NULL"), "user_id", "left_anti").select(*RAW_COLUMNS)
        parsed = rq.parse_requests(mine.unionByName(others))
        events = field.session_events(parsed, t)
        sessions = field.visit_sessions(parsed, t, events=events)
        return {"sessions": touched.join(sessions, "sales_id", "left")
                .select(F.col("sales_id").alias("rep"), *[F.col(c) for c in SESSION_COLUMNS]),
                "verdicts": events.select(*VISIT_VERDICT_COLUMNS)}
    return recompute


SESSION_COLUMNS = ["visit_id", "sales_id", "outlet_id", "visit_date", "checkin_at", "checkout_at", "status",
                   "distance_meters"]
SESSION_SCHEMA = ("rep bigint, visit_id bigint, sales_id bigint, outlet_id bigint, visit_date date, "
                  "checkin_at timestamp_ntz, checkout_at timestamp_ntz, status string, distance_meters decimal(10,2)")


def _latest_epoch_rows(df: DataFrame, key: str) -> DataFrame:
    """All rows of each key's latest epoch (a recompute replaces a key's rows)."""
    w = Window.partitionBy(key)
    return df.withColumn("_max", F.max("epoch").over(w)).filter(F.col("epoch") == F.col("_max")).drop("_max", "epoch")


def stream_visit_sessions(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep visit sessions current from the check-in and checkout feed."""
    t = Snapshot(spark, source)
    feed = read_table_stream(spark, source, "field_requests", max_files).filter(
        F.col("kind").isin("visit_checkin", "visit_checkout"))
    body = _store_and_recompute(out_root, _visit_recompute(t), bucket_of=_rep_bucket(t))
    run_available(feed.writeStream.foreachBatch(body), checkpoint)
    return read_visit_sessions(spark, out_root)


def read_visit_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    rows = _latest_epoch_rows(read_epochs(spark, os.path.join(out_root, "sessions"), SESSION_SCHEMA), "rep")
    return rows.filter(F.col("visit_id").isNotNull()).select(*SESSION_COLUMNS)


VISIT_VERDICT_COLUMNS = ["request_id", "kind", "accepted", "reason"]


def read_visit_verdicts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current verdict of every check-in and checkout of a rep."""
    rows = read_epochs(spark, os.path.join(out_root, "verdicts"),
                       "request_id bigint, kind string, accepted boolean, reason string")
    return latest_per_key(rows, ["request_id"]).select(*VISIT_VERDICT_COLUMNS)


PAYMENT_COLUMNS = ["request_id", "accepted", "reason", "outcome", "invoice_id", "amount"]
PAYMENT_SCHEMA = ("request_id bigint, accepted boolean, reason string, outcome string, invoice_id bigint, "
                  "amount decimal(15,2)")


def _payment_recompute(t: Snapshot):
    def recompute(batch: DataFrame, history: DataFrame) -> dict[str, DataFrame]:
        parsed = rq.parse_requests(history)
        touched = batch.select("request_id").distinct()
        verdicts = materialize(payments.payment_verdicts(parsed, t, touched=touched).select(*PAYMENT_COLUMNS))
        changed = verdicts.select("invoice_id").distinct()
        return {"verdicts": verdicts,
                "balances": invoice_balances_from_verdicts(t, verdicts).join(changed, "invoice_id", "left_semi")}
    return recompute


def _run_payments(spark: SparkSession, source: str, out_root: str, checkpoint: str, max_files: int | None) -> None:
    feed = read_table_stream(spark, source, "field_requests", max_files).filter(F.col("kind") == "payment")
    body = _store_and_recompute(out_root, _payment_recompute(Snapshot(spark, source)))
    run_available(feed.writeStream.foreachBatch(body), checkpoint)


def stream_payments(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Apply the live payment feed: verdicts of the connected payment groups a
    batch touches are recomputed from the whole feed in (ts, request_id) order."""
    _run_payments(spark, source, out_root, checkpoint, max_files)
    return read_payment_verdicts(spark, out_root)


def read_payment_verdicts(spark: SparkSession, out_root: str) -> DataFrame:
    rows = read_epochs(spark, os.path.join(out_root, "verdicts"), PAYMENT_SCHEMA)
    return latest_per_key(rows, ["request_id"]).select(*PAYMENT_COLUMNS)


BALANCE_COLUMNS = ["invoice_id", "grand_total", "paid_total", "remaining", "status"]
INVOICE_BALANCE_SCHEMA = ("invoice_id bigint, grand_total decimal(15,2), paid_total decimal(25,2), "
                          "remaining decimal(26,2), status string")


def invoice_balances_from_verdicts(t: Snapshot, verdicts: DataFrame) -> DataFrame:
    """Every invoice's balance: its stored paid total plus the newly accepted payments."""
    added = (verdicts.filter(F.col("accepted") & (F.col("outcome") == "NEW"))
             .groupBy("invoice_id").agg(F.sum("amount").alias("added")))
    paid = (F.col("paid_total") + F.coalesce("added", F.lit(0))).cast("decimal(25,2)")
    status = (F.when(F.col("added").isNull(), F.col("status"))
              .when(F.col("paid_total") >= F.col("grand_total"), "PAID").otherwise("PARTIAL"))
    return (t["invoices"].select(F.col("id").alias("invoice_id"), "grand_total", "paid_total", "status")
            .join(added, "invoice_id", "left").withColumn("paid_total", paid)
            .withColumn("remaining", (F.col("grand_total") - F.col("paid_total")).cast("decimal(26,2)"))
            .withColumn("status", status).select(*BALANCE_COLUMNS))


def stream_invoice_balances(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Keep invoice balances current from the live payment feed.

    Each batch writes the new balance of every invoice in the payment groups
    that it touched, also where a late row took an acceptance back.
    """
    _run_payments(spark, source, out_root, checkpoint, max_files)
    return read_invoice_balances(Snapshot(spark, source), out_root)


def read_invoice_balances(t: Snapshot, out_root: str) -> DataFrame:
    """Every invoice: its latest written balance, or the stored one before any payment."""
    written = latest_per_key(read_epochs(t.spark, os.path.join(out_root, "balances"), INVOICE_BALANCE_SCHEMA),
                             ["invoice_id"])
    stored = invoice_balances_from_verdicts(t, t.spark.createDataFrame([], PAYMENT_SCHEMA))
    return written.unionByName(stored.join(written, "invoice_id", "left_anti"))
