"""Replays of the request log against a snapshot.

``order_to_cash_replay`` runs every kind of request (attendance, call plans,
visits, orders, approvals, stock, deliveries, returns, invoices, payments,
settlements, master data) over one parse of the log. Requests about orders and
stock see what earlier ones of every kind did. It writes the next snapshot, with
the rows that accepted requests add or change, and returns all verdicts in one
table. ``order_book`` and ``stock_ledger`` show where the same replay leaves
every order, and the stock movements that it posts.

``apply_snapshot_changes`` shows the merge modes on the snapshot itself:
repair SALE movements for committed reservations are appended, invoice paid
totals and statuses are updated from their posted payments, and the ledger's
balances take the appended movements as an additive upsert.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.operators import (checks, field, finance, inventory, master, orders, payments,
                                 records, shared_state)
from routebook.operators.merge import merge_changes
from routebook.operators.rules import materialize
from routebook.sources import requests as rq
from routebook.session import scratch_path
from routebook.sources.tables import Snapshot, conform


def judge_requests(parsed: DataFrame, t: Snapshot) -> tuple[dict[str, DataFrame], Snapshot]:
    """The full result of every kind of request, each worked out once, and the snapshot with what the requests add to it so far.

    Check-ins and checkouts of visits share the result ``visits``; ``orders``
    holds the orders that admitted requests make and ``movements`` the stock
    movements posted. The snapshot has the new orders, deliveries and invoices.
    """
    done: dict[str, DataFrame] = {}

    def keep(name: str, result: DataFrame) -> DataFrame:
        done[name] = materialize(result)
        return done[name]

    checkins = keep("attendance_checkin", field.attendance_checkin(parsed, t))
    keep("attendance_checkout", field.attendance_checkout(parsed, t, checkins))
    keep("plan_call", field.admit_plan_calls(parsed, t))
    done["visits"] = field.session_events(parsed, t)
    admitted = keep("order_create", orders.admit_orders(parsed, t, done["visits"]))
    taken = keep("orders", orders.take_orders(parsed, t, admitted))
    approved = keep("order_approve", orders.approve_orders(parsed, t, taken))

    priced = orders.price_order_lines(parsed, t, admitted)
    then = _with_rows(t, "order_headers", records.orders(taken, parsed))
    then = _with_rows(then, "order_items", records.order_lines(priced, taken))
    named = shared_state.named_orders(parsed, then)
    shared, done["movements"] = shared_state.judge_together(parsed, then, approved, named)
    done |= shared
    delivered = materialize(records.deliveries(done["delivery"], parsed, named))
    billed = named.override("deliveries", named["deliveries"].unionByName(delivered))
    then = then.override("deliveries", then["deliveries"].unionByName(delivered))
    then = _with_rows(then, "invoices", records.invoices(done["invoice"], parsed, billed))

    paid = keep("payment", payments.payment_verdicts(_payable(parsed, done["invoice"]), then))
    settled = keep("settlement", payments.settle_cash(parsed, t, paid))
    keep("settlement_decision", payments.decide_settlements(parsed, t, settled))
    for kind, job in {
        "area_create": master.ingest_areas, "product_create": master.ingest_products, "rep_create": master.ingest_reps,
        "outlet_create": master.ingest_outlets, "master_deactivate": master.deactivate_master,
    }.items():
        keep(kind, job(parsed, t))
    return done, then


def _with_rows(t: Snapshot, name: str, rows: DataFrame) -> Snapshot:
    return t.override(name, t[name].unionByName(materialize(rows)))


def _payable(parsed: DataFrame, invoiced: DataFrame) -> DataFrame:
    """The log, in which payments that come before their invoice name none."""
    made = invoiced.filter("accepted").select("request_id").join(rq.of_kind(parsed, "invoice").select("request_id", "ts"), "request_id").select(
        F.col("request_id").alias("made_id"), F.col("ts").alias("made_ts"))
    early = (rq.of_kind(parsed, "payment").select("request_id", "ts", rq.integer("invoice_id").alias("made_id")).join(made, "made_id")
             .filter(F.struct("made_ts", "made_id") > F.struct("ts", "request_id")).select("request_id", F.lit(True).alias("early")))
    rest = F.map_filter("fields", lambda key, _: key != "invoice_id")
    return parsed.join(early, "request_id", "left").withColumn("fields", F.when(F.col("early"), rest).otherwise(F.col("fields"))).drop("early")


def verdicts(judged: dict[str, DataFrame]) -> DataFrame:
    """One row per request: its kind, whether it was accepted and the first rule that it failed."""
    parts = [judged["visits"].select("request_id", F.concat(F.lit("visit_"), "kind").alias("kind"), "accepted", "reason")]
    parts += [result.select("request_id", F.lit(kind).alias("kind"), "accepted", "reason")
              for kind, result in judged.items() if kind not in ("visits", "orders", "movements")]
    return reduce(DataFrame.unionByName, parts)


def orders_after(judged: dict[str, DataFrame], parsed: DataFrame, then: Snapshot) -> DataFrame:
    """All order headers with their approvals, reservations and commits."""
    approved = merge_changes(then["order_headers"], records.order_approvals(judged["order_approve"]), ["id"], "update")
    commits = records.accepted(judged["stock_commit"], rq.of_kind(parsed, "stock_commit")).select(
        F.col("order_id").alias("id"), F.col("ts").alias("committed_at"))
    return records.with_stock_changes(approved, records.reservations(judged["stock_reserve"], parsed, then), commits)


def next_snapshot(judged: dict[str, DataFrame], parsed: DataFrame, t: Snapshot, then: Snapshot) -> dict[str, DataFrame]:
    """All snapshot tables with the rows that accepted requests add or change."""
    events, closed = judged["visits"], judged["master_deactivate"]

    def master_table(name: str, kind: str) -> DataFrame:
        return merge_changes(t[name].unionByName(records.master_rows(judged[kind], name)), records.deactivated(closed, name),
                             ["id"], "update")

    staff = merge_changes(t["staff"], records.rep_profiles(judged["rep_create"]), ["id"], "update")
    visits = t["visits"].unionByName(records.visits(field.visit_sessions(parsed, t, events=events), parsed))
    moved = conform(records.posted_movements(judged["movements"], judged, parsed), "stock_movements")
    return {
        "areas": master_table("areas", "area_create"),
        "products": master_table("products", "product_create"),
        "outlets": master_table("outlets", "outlet_create"),
        "staff": merge_changes(staff, records.deactivated(closed, "sales", "sales_id", "rep_active"), ["sales_id"],
                               "update"),
        "stock_locations": t["stock_locations"],
        "visits": merge_changes(visits, records.visit_checkouts(events, parsed), ["id"], "update"),
        "order_headers": orders_after(judged, parsed, then),
        "order_items": then["order_items"],
        "stock_movements": t["stock_movements"].unionByName(moved),
        "deliveries": records.with_returns(then["deliveries"], records.returns(judged["return"], parsed)),
        "invoices": records.with_payments(then["invoices"], records.payments(judged["payment"])),
    }


def order_to_cash_replay(parsed: DataFrame, t: Snapshot, out_dir: str) -> DataFrame:
    """Judge the whole log, write the next snapshot's tables to a new folder and return all verdicts."""
    judged, then = judge_requests(parsed, t)
    for name, table in next_snapshot(judged, parsed, t, then).items():
        table.write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return verdicts(judged)


def order_book(t: Snapshot) -> DataFrame:
    """Where every order of a snapshot stands: reserved, committed, delivered, returned, invoiced and paid."""
    qty, money = "decimal(25,3)", "decimal(25,2)"
    total = lambda items, kind: F.aggregate(items, F.lit(0).cast(kind), lambda n, x: (n + x).cast(kind))
    held = lambda status: total(F.transform(F.filter("reservations", lambda r: r["status"] == status), lambda r: r["qty"]), qty)
    posted = F.flatten(F.transform(F.filter("returns", lambda r: (r["status"] == "POSTED") & r["lines"].isNotNull()), lambda r: r["lines"]))
    delivered = t["deliveries"].filter("status = 'DELIVERED'").select(
        F.col("order_id"), total(F.transform("lines", lambda x: x["qty"]), qty).alias("delivered"),
        total(F.transform(posted, lambda x: x["qty"]), qty).alias("returned"))
    billed = t["invoices"].filter("status != 'VOID'").join(t["deliveries"].select(F.col("id").alias("delivery_id"), "order_id"), "delivery_id")
    sums = delivered.groupBy("order_id").agg(F.sum("delivered").alias("delivered"), F.sum("returned").alias("returned"))
    bills = billed.groupBy("order_id").agg(F.sum("grand_total").alias("invoiced"), F.sum("paid_total").alias("paid"))
    or_none = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind)
    return (t["order_headers"].select(F.col("id").alias("order_id"), "status", "grand_total", held("RESERVED").alias("reserved_qty"),
                                      held("COMMITTED").alias("committed_qty"))
            .join(sums, "order_id", "left").join(bills, "order_id", "left")
            .select("order_id", "status", "grand_total", "reserved_qty", "committed_qty", or_none("delivered", qty).alias("delivered_qty"),
                    or_none("returned", qty).alias("returned_qty"), or_none("invoiced", money).alias("invoiced"), or_none("paid", money).alias("paid")))


def stock_ledger(parsed: DataFrame, t: Snapshot) -> DataFrame:
    """The stock movements that the log's accepted requests post."""
    judged, _ = judge_requests(parsed, t)
    return records.posted_movements(judged["movements"], judged, parsed).select(
        "request_id", "movement_type", "product_id", "from_location_id", "to_location_id", "reference_type", "reference_id", "qty", "created_at")


def apply_snapshot_changes(t: Snapshot) -> DataFrame:
    """Apply repairs to the snapshot with the merge modes and report, per
    table and mode, the rows before and after and the rows changed."""
    missing = checks.check_unrecorded_commits(t)
    repair = missing.select(
        (F.lit(-1) * F.col("reservation_id")).alias("id"),
        F.concat(F.lit("MOV-REPAIR-"), F.col("reservation_id").cast("string")).alias("movement_number"),
        "product_id", F.col("stock_location_id").alias("from_location_id"),
        F.lit(None).cast("long").alias("to_location_id"), F.lit("SALE").alias("movement_type"),
        F.lit("ORDER").alias("reference_type"), F.col("order_id").alias("reference_id"), "qty")
    movements = merge_changes(t["stock_movements"], repair, ["id"], "append")

    balances = finance.invoice_balances(t).select(F.col("invoice_id").alias("id"), "paid_total", "status")
    stored = t["invoices"].select("id", "paid_total", "status")
    drift = (balances.join(stored.withColumnRenamed("paid_total", "old_paid").withColumnRenamed("status", "old_st"),
                           "id")
             .filter((F.col("paid_total") != F.col("old_paid")) | (F.col("status") != F.col("old_st")))
             .select("id", F.col("paid_total").cast("decimal(15,2)").alias("paid_total"), "status"))
    invoices = merge_changes(t["invoices"], drift, ["id"], "update")

    on_hand = inventory.stock_balances(t["stock_movements"])
    legs = inventory.stock_legs(repair).groupBy("location_id", "product_id").agg(
        F.sum("qty").cast("decimal(25,3)").alias("qty"))
    new_balances = merge_changes(on_hand, legs, ["location_id", "product_id"], "add", measures=["qty"])

    def summary(name: str, mode: str, before: DataFrame, changes: DataFrame, after: DataFrame) -> DataFrame:
        tagged = (before.select(F.lit("before").alias("side"))
                  .unionByName(changes.select(F.lit("changed").alias("side")))
                  .unionByName(after.select(F.lit("after").alias("side"))))
        return tagged.agg(F.count_if(F.col("side") == "before").alias("rows_before"),
                          F.count_if(F.col("side") == "changed").alias("rows_changed"),
                          F.count_if(F.col("side") == "after").alias("rows_after")).select(
            F.lit(name).alias("table_name"), F.lit(mode).alias("mode"), "rows_before", "rows_changed", "rows_after")

    return reduce(DataFrame.unionByName, [
        summary("stock_movements", "append", t["stock_movements"], repair, movements),
        summary("invoices", "update", t["invoices"], drift, invoices),
        summary("stock_balances", "add", on_hand, legs, new_balances),
    ])


def parsed_log(t: Snapshot) -> DataFrame:
    """One parse of the whole log, written to a new folder under the shared
    checkpoint folder, partitioned by kind."""
    return rq.stage_by_kind(rq.parse_requests(t["field_requests"]), scratch_path(t.spark, "replay-requests"))
