"""The data-quality scorecard for every day that brought an extract of changes.

No day's snapshot is built. A row counts from the day it appears until the day
it is replaced or removed, so each change adds its new row's values to the
counts behind a check and takes back the old row's. Running sums per key then
tell on which days a violation came or went.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routebook.functions.text import text_key
from routebook.operators import checks, fulfilment, inventory
from routebook.schemas import SNAPSHOT_TABLES

# Stands for the starting snapshot, before any extract.
START = dt.date(1900, 1, 1)
TIMED = ["day", "sign"]


def _timed(day: str | Column, until: str) -> Column:
    day = F.col(day) if isinstance(day, str) else day
    steps = F.array(F.struct(day.alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col(until).alias("day"), F.lit(-1).alias("sign")))
    return F.filter(steps, lambda s: s["day"].isNotNull())


def timed_rows(t, table: str) -> DataFrame:
    """All versions of a table's rows: each with sign 1 on its first day and -1 on the day it ends."""
    changes = t["daily_changes"].filter(F.col("table_name") == table)
    later = Window.partitionBy("row_id").orderBy("extract_day", "id")
    versions = (changes.select(F.col("row_id").alias("id"), "extract_day", F.col(table).alias("row"),
                               F.lead("extract_day").over(later).alias("until"))
                .filter("row IS NOT NULL AND (until IS NULL OR until > extract_day)")
                .select("id", "row.*", F.inline(_timed("extract_day", "until"))))
    replaced = changes.groupBy(F.col("row_id").alias("id")).agg(F.min("extract_day").alias("until"))
    stored = t[table].join(replaced, "id", "left")
    return stored.select(*t[table].columns, F.inline(_timed(F.lit(START), "until"))).unionByName(versions)


def _signed(*columns: str) -> list[Column]:
    return [F.sum(F.col(c) * F.col("sign")).alias(c) for c in columns]


def _by_day(sums: DataFrame, keys: list[str], violations: Column) -> DataFrame:
    """Per day, how many more violations there are than the day before.

    ``sums`` holds what each day adds to a key's counts; ``violations`` is
    worked out from the counts so far.
    """
    counts = [c for c in sums.columns if c not in (*keys, "day")]
    days = Window.partitionBy(*keys).orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sums.select(*keys, "day", *[F.sum(c).over(so_far).alias(c) for c in counts])
    running = running.withColumn("violations", violations.cast("bigint"))
    return (running.select("day", (F.col("violations") - F.lag("violations", 1, 0).over(days)).alias("more"))
            .groupBy("day").agg(F.sum("more").alias("more")))


def _negative_stock(rows) -> DataFrame:
    keys = ["location_id", "product_id"]
    moves = rows("stock_movements").withColumn("qty", F.col("qty") * F.col("sign"))
    legs = inventory.stock_legs(moves, "day")
    return _by_day(legs.groupBy(*keys, "day").agg(F.sum("qty").alias("qty")), keys, F.col("qty") < 0)


def _unrecorded_commits(rows) -> DataFrame:
    keys = ["order_id", "product_id"]
    committed = (rows("order_headers").select(F.col("id").alias("order_id"), *TIMED, F.explode("reservations").alias("r"))
                 .filter("r.status = 'COMMITTED'")
                 .select("order_id", "r.product_id", *TIMED, F.lit(1).alias("committed"), F.lit(0).alias("sales")))
    sales = (rows("stock_movements").filter("movement_type = 'SALE' AND reference_type = 'ORDER'")
             .select(F.col("reference_id").alias("order_id"), "product_id", *TIMED, F.lit(0).alias("committed"),
                     F.lit(1).alias("sales")))
    sums = committed.unionByName(sales).groupBy(*keys, "day").agg(*_signed("committed", "sales"))
    return _by_day(sums, keys, F.when(F.col("sales") == 0, F.col("committed")).otherwise(0))


def _overpaid_invoices(rows) -> DataFrame:
    return (rows("invoices").filter("status <> 'VOID' AND paid_total > grand_total")
            .groupBy("day").agg(F.sum("sign").alias("more")))


def _excess_returns(rows) -> DataFrame:
    keys = ["delivery_id", "product_id"]
    lines = fulfilment.delivered_and_returned(rows("deliveries"), *TIMED).fillna(0, ["delivered", "returned"])
    return _by_day(lines.groupBy(*keys, "day").agg(*_signed("delivered", "returned")), keys,
                   F.col("returned") > F.col("delivered"))


def _repeated_keys(rows) -> DataFrame:
    def repeated(tables: tuple[str, ...], *text: str) -> DataFrame:
        values = reduce(DataFrame.unionByName, [checks.key_values(rows(name), name, *TIMED) for name in tables])
        keys = ["key", *checks.NUMBERS, *text]
        sums = values.withColumn("text", text_key("text")).groupBy(*keys, "day").agg(F.sum("sign").alias("held"))
        return _by_day(sums, keys, F.col("held") > 1)
    return repeated(checks.NUMBER_KEYED).unionByName(repeated(checks.TEXT_KEYED, "text"))


def _dangling_references(rows) -> DataFrame:
    keys = ["parent", "value"]
    values = reduce(DataFrame.unionByName, [checks.reference_values(rows(name), name, *TIMED)
                                            for name in SNAPSHOT_TABLES])
    used = reduce(lambda a, b: a + b, [(F.col(c) > 0).cast("int") for c in checks.COUNTERS])
    return _by_day(values.groupBy(*keys, "day").agg(*checks.reference_counts(F.col("sign"))), keys,
                   F.when(F.col("known") == 0, used).otherwise(0))


DAILY_CHECKS = {
    "check_negative_stock": _negative_stock,
    "check_unrecorded_commits": _unrecorded_commits,
    "check_overpaid_invoices": _overpaid_invoices,
    "check_excess_returns": _excess_returns,
    "check_unique_keys": _repeated_keys,
    "check_foreign_keys": _dangling_references,
}


def data_quality_summary_by_day(t) -> DataFrame:
    """Each check's violations on every day with an extract, and the change since the last such day."""
    def rows(table: str) -> DataFrame:
        return timed_rows(t, table)

    more = reduce(DataFrame.unionByName, [
        build(rows).select(F.lit(name).alias("check_name"), "day", "more", F.lit(False).alias("extract"))
        for name, build in DAILY_CHECKS.items()])
    days = t["daily_changes"].select(F.col("extract_day").alias("day")).distinct().select(
        F.explode(F.array(*[F.lit(name) for name in DAILY_CHECKS])).alias("check_name"), "day",
        F.lit(0).cast("bigint").alias("more"), F.lit(True).alias("extract"))
    by_day = more.unionByName(days).groupBy("check_name", "day").agg(
        F.sum("more").alias("more"), F.max("extract").alias("extract"))
    order = Window.partitionBy("check_name").orderBy("day")
    totals = by_day.withColumn("violations", F.sum("more").over(order)).filter("extract")
    return totals.select(F.col("day").alias("extract_day"), "check_name", "violations",
                         (F.col("violations") == 0).alias("passed"),
                         (F.col("violations") - F.lag("violations").over(order)).alias("change"))
