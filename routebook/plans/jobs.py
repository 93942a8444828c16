"""Runnable jobs over one snapshot folder.

Each job takes ``(spark, source)``, where ``source`` is a folder holding one
``<table>.parquet`` per table, reads what it needs through the typed scan and
returns the result DataFrame without collecting it. Parameters have job
defaults: period reports cover the snapshot's business year, boards and call
plans a fixed day of the request-log month; callers override them by keyword.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.periods import Period
from routebook.operators import (access, approx, checks, daily_checks, documents, field, finance, fulfilment,
                                 fulfilment_requests, inventory, kpis, master, orders, payments, planning,
                                 reconcile, reports, stock_requests)
from routebook.operators.rules import materialize
from routebook.plans import replay
from routebook.session import checkpoint_root, scratch_path
from routebook.sources import export, requests, tables
from routebook.sources.tables import Snapshot
from routebook.streaming import jobs as streams

# The snapshot covers the calendar year 2025.
REPORT_YEAR = 2025
REPORT_PERIOD = Period(dt.date(REPORT_YEAR, 1, 1), dt.date(REPORT_YEAR, 12, 31))
# The first month without a call plan yet.
PLAN_PERIOD = Period.month(2026, 2)


def _snap(spark: SparkSession, source: str) -> Snapshot:
    return Snapshot(spark, source)


# --- reports ---------------------------------------------------------------

def report_by_salesman(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return reports.report_by_salesman(_snap(spark, source), period)


def report_by_area(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return reports.report_by_area(_snap(spark, source), period)


def report_by_channel(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return reports.report_by_channel(_snap(spark, source), period)


def report_by_sku(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return reports.report_by_sku(_snap(spark, source), period)


def monthly_rep_scorecard(spark: SparkSession, source: str, year: int = REPORT_YEAR) -> DataFrame:
    return reports.monthly_rep_scorecard(_snap(spark, source), year)


# --- KPIs ------------------------------------------------------------------

def kpi_calls(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return kpis.kpi_calls(_snap(spark, source), period)


def kpi_orders(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return kpis.kpi_orders(_snap(spark, source), period)


def kpi_receivables(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return kpis.kpi_receivables(_snap(spark, source), period)


def kpi_returns(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return kpis.kpi_returns(_snap(spark, source), period)


def kpi_coverage(spark: SparkSession, source: str) -> DataFrame:
    return kpis.kpi_coverage(_snap(spark, source))


def kpi_summary(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return kpis.kpi_summary(_snap(spark, source), period)


# --- ledger, fulfilment, finance --------------------------------------------

def stock_balances(spark: SparkSession, source: str) -> DataFrame:
    return inventory.stock_balances(_snap(spark, source)["stock_movements"])


def available_to_reserve(spark: SparkSession, source: str) -> DataFrame:
    return inventory.available_to_reserve(_snap(spark, source))


def location_stock(spark: SparkSession, source: str, location_id: int | None = None) -> DataFrame:
    return inventory.location_stock(_snap(spark, source), location_id)


def location_inventory(spark: SparkSession, source: str) -> DataFrame:
    return inventory.location_inventory(_snap(spark, source))


def returnable_quantity(spark: SparkSession, source: str) -> DataFrame:
    return fulfilment.returnable_quantity(_snap(spark, source))


def match_delivery_to_order(spark: SparkSession, source: str) -> DataFrame:
    return fulfilment.match_delivery_to_order(_snap(spark, source))


def order_fulfilment_funnel(spark: SparkSession, source: str) -> DataFrame:
    return fulfilment.order_fulfilment_funnel(_snap(spark, source))


def invoice_balances(spark: SparkSession, source: str) -> DataFrame:
    return finance.invoice_balances(_snap(spark, source))


def daily_expected_cash(spark: SparkSession, source: str) -> DataFrame:
    return finance.daily_expected_cash(_snap(spark, source))


def receivables_aging(spark: SparkSession, source: str, as_of: dt.date = REPORT_PERIOD.date_to) -> DataFrame:
    return finance.receivables_aging(_snap(spark, source), as_of)


# --- planning -------------------------------------------------------------------

def generate_route_plan(spark: SparkSession, source: str, period: Period = PLAN_PERIOD,
                        out_dir: str | None = None) -> DataFrame:
    """Write the period's planned calls to a new folder and read them back."""
    out_dir = out_dir or scratch_path(spark, "route-plan")
    plan = planning.route_plan(_snap(spark, source), period)
    plan.write.parquet(out_dir)
    return spark.read.schema(plan.schema).parquet(out_dir)


def forecast_product_demand(spark: SparkSession, source: str, year: int = REPORT_YEAR) -> DataFrame:
    """Forecast the month after the year, and the year's last month as a test."""
    return planning.forecast_demand(_snap(spark, source), dt.date(year, 1, 1), dt.date(year, 12, 1),
                                    dt.date(year + 1, 1, 1))


def impossible_travel(spark: SparkSession, source: str, max_speed_kmh: float = 120) -> DataFrame:
    return field.impossible_travel(_snap(spark, source), max_speed_kmh)


# --- data-quality checks -------------------------------------------------------

def check_negative_stock(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_negative_stock(_snap(spark, source))


def check_unrecorded_commits(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_unrecorded_commits(_snap(spark, source))


def check_overpaid_invoices(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_overpaid_invoices(_snap(spark, source))


def check_excess_returns(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_excess_returns(_snap(spark, source))


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_unique_keys(_snap(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_foreign_keys(_snap(spark, source))


def check_column_domains(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_column_domains(_snap(spark, source))


def reconcile_stored_totals(spark: SparkSession, source: str) -> DataFrame:
    return reconcile.reconcile_stored_totals(_snap(spark, source))


def data_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    return checks.data_quality_summary(_snap(spark, source))


def data_quality_summary_by_day(spark: SparkSession, source: str) -> DataFrame:
    return daily_checks.data_quality_summary_by_day(_snap(spark, source))


# --- request log -------------------------------------------------------------------

# The request-log month's board day used by the attendance board and call plan.
BOARD_DAY = dt.date(2026, 1, 15)

VISIT_KINDS = ("visit_checkin", "visit_checkout")


def _requests(t: Snapshot, *kinds: str) -> DataFrame:
    """Parsed requests of some kinds, written once to the checkpoint folder
    so the jobs that read them several times decode each body once."""
    return materialize(requests.parse_kinds(t["field_requests"], kinds))


def parse_field_requests(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Parse the request log, write valid requests partitioned by kind and a
    quarantine of undecodable bodies into a new folder, and read them back."""
    out_dir = out_dir or scratch_path(spark, "parsed-requests")
    paths = requests.write_parsed_requests(requests.parse_requests(_snap(spark, source)["field_requests"]), out_dir)
    return requests.read_parsed_requests(spark, paths)


def scan_domain_tables(spark: SparkSession, source: str) -> DataFrame:
    return tables.scan_domain_tables(spark, source)


def number_documents(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return documents.number_documents(t["field_requests"])


def attendance_checkin(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return field.attendance_checkin(_requests(t, "attendance_checkin"), t)


def attendance_checkout(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return field.attendance_checkout(_requests(t, "attendance_checkin", "attendance_checkout"), t)


def attendance_status(spark: SparkSession, source: str, day: dt.date = BOARD_DAY) -> DataFrame:
    t = _snap(spark, source)
    log = t["field_requests"].filter(Period(day, day).stamps("ts"))
    return field.attendance_status(materialize(requests.parse_kinds(
        log, ("attendance_checkin", "attendance_checkout"))), t, day)


def admit_plan_calls(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return field.admit_plan_calls(_requests(t, "plan_call"), t)


def daily_call_plan(spark: SparkSession, source: str, day: dt.date = BOARD_DAY,
                    sales_id: int | None = None) -> DataFrame:
    t = _snap(spark, source)
    return field.daily_call_plan(_requests(t, "plan_call"), t, day, sales_id)


def geofence_checkins(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return field.geofence_checkins(_requests(t, "visit_checkin"), t)


def validate_checkins(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return field.validate_checkins(_requests(t, "visit_checkin"), t)


def validate_checkouts(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return field.validate_checkouts(_requests(t, *VISIT_KINDS), t)


def visit_sessions(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return field.visit_sessions(_requests(t, *VISIT_KINDS), t)


def visit_trail(spark: SparkSession, source: str) -> DataFrame:
    return field.visit_trail(_snap(spark, source))


def active_visits(spark: SparkSession, source: str) -> DataFrame:
    return field.active_visits(_snap(spark, source))


# --- orders ---------------------------------------------------------------------------

ORDER_KINDS = VISIT_KINDS + ("order_create",)


def admit_orders(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return orders.admit_orders(_requests(t, *ORDER_KINDS), t).select("request_id", "accepted", "reason")


def price_order_lines(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return orders.price_order_lines(_requests(t, *ORDER_KINDS), t)


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return orders.order_totals(orders.take_orders(_requests(t, *ORDER_KINDS), t))


def take_orders(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return orders.take_orders(_requests(t, *ORDER_KINDS), t)


def approve_orders(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    parsed = _requests(t, *ORDER_KINDS, "order_approve")
    return orders.approve_orders(parsed, t, orders.take_orders(parsed, t))


def order_history(spark: SparkSession, source: str) -> DataFrame:
    return orders.order_history(_snap(spark, source))


def order_detail(spark: SparkSession, source: str) -> DataFrame:
    return orders.order_detail(_snap(spark, source))


def scope_to_owner(spark: SparkSession, source: str) -> DataFrame:
    return orders.scope_to_owner(_snap(spark, source))


# --- stock, delivery, finance requests -----------------------------------------------------

def post_stock_movements(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return stock_requests.post_stock_movements(_requests(t, "stock_movement"), t)


def post_loadings(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return stock_requests.post_loadings(_requests(t, "loading"), t)


def reserve_stock(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return stock_requests.reserve_stock(_requests(t, "stock_reserve"), t)


def commit_stock(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return stock_requests.commit_stock(_requests(t, "stock_commit"), t)


def order_location_groups(spark: SparkSession, source: str) -> DataFrame:
    return stock_requests.order_location_groups(_snap(spark, source))


def create_deliveries(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return fulfilment_requests.create_deliveries(_requests(t, "delivery"), t)


def post_returns(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return fulfilment_requests.post_returns(_requests(t, "return"), t)


def create_invoices(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return fulfilment_requests.create_invoices(_requests(t, "invoice"), t)


def classify_payment_retries(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return payments.classify_payment_retries(_requests(t, "payment"), t)


def apply_payments(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return payments.apply_payments(_requests(t, "payment"), t)


def payment_key_groups(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return payments.payment_key_groups(_requests(t, "payment"), t)


def settle_cash(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    out = payments.settle_cash(_requests(t, "payment", "settlement"), t)
    return out.drop("ts", "user_id")


def decide_settlements(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return payments.decide_settlements(_requests(t, "payment", "settlement", "settlement_decision"), t)


# --- master data and access ----------------------------------------------------------------

def list_active_master(spark: SparkSession, source: str, resource: str = "outlets") -> DataFrame:
    return master.list_active_master(_snap(spark, source), resource)


def ingest_areas(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return master.ingest_areas(_requests(t, "area_create"), t).select(
        "request_id", "accepted", "reason", "code", "name")


def ingest_products(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return master.ingest_products(_requests(t, "product_create"), t).select(
        "request_id", "accepted", "reason", "sku", "name", "category", "unit", "sell_price", "cost_price")


def ingest_reps(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return master.ingest_reps(_requests(t, "rep_create"), t).select(
        "request_id", "accepted", "reason", "rep_user_id", "employee_code", "name")


def ingest_outlets(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return master.ingest_outlets(_requests(t, "outlet_create"), t).select(
        "request_id", "accepted", "reason", "code", "name", "visit_route")


def deactivate_master(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return master.deactivate_master(_requests(t, "master_deactivate"), t).select(
        "request_id", "accepted", "reason", "resource", "target_id")


MASTER_KINDS = ("area_create", "product_create", "rep_create", "outlet_create", "master_deactivate")


def audit_entries(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return master.audit_entries(_requests(t, *MASTER_KINDS), t)


def recent_audit_log(spark: SparkSession, source: str, entity_type: str | None = None,
                     limit: int = 100) -> DataFrame:
    t = _snap(spark, source)
    return master.recent_audit_log(master.audit_entries(_requests(t, *MASTER_KINDS), t), t["staff"],
                                   entity_type, limit)


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    return access.user_profiles(_snap(spark, source))


def effective_permissions(spark: SparkSession, source: str) -> DataFrame:
    return access.effective_permissions(_snap(spark, source))


def authorize_requests(spark: SparkSession, source: str) -> DataFrame:
    t = _snap(spark, source)
    return access.authorize_requests(requests.parse_requests(t["field_requests"]), t)


# --- approximate dashboards and export ---------------------------------------------------------

def approx_productive_outlets(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return approx.approx_productive_outlets(_snap(spark, source), period)


def approx_outlet_reach_by_sku(spark: SparkSession, source: str, period: Period = REPORT_PERIOD) -> DataFrame:
    return approx.approx_outlet_reach_by_sku(_snap(spark, source), period)


def export_report_json(spark: SparkSession, source: str, out_dir: str | None = None,
                       period: Period = REPORT_PERIOD) -> DataFrame:
    """Write the salesman report as JSON lines and return the records read back."""
    out_dir = out_dir or os.path.join(checkpoint_root(spark), "exports", "report_by_salesman")
    report = reports.report_by_salesman(_snap(spark, source), period)
    export.export_json(report, out_dir)
    return export.read_export(spark, out_dir, report.schema).orderBy(
        F.desc("order_value"), F.asc("name"), F.asc("id"))


# --- streaming forms -------------------------------------------------------------------------

def _stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_stock_balances(spark: SparkSession, source: str) -> DataFrame:
    out, ck = _stream_folders(spark, "stream-stock-balances")
    return streams.stream_stock_balances(spark, source, out, ck)


def stream_parse_requests(spark: SparkSession, source: str) -> DataFrame:
    out, ck = _stream_folders(spark, "stream-parse-requests")
    return streams.stream_parse_requests(spark, source, out, ck)


def stream_visit_sessions(spark: SparkSession, source: str) -> DataFrame:
    out, ck = _stream_folders(spark, "stream-visit-sessions")
    return streams.stream_visit_sessions(spark, source, out, ck)


def stream_payments(spark: SparkSession, source: str) -> DataFrame:
    out, ck = _stream_folders(spark, "stream-payments")
    return streams.stream_payments(spark, source, out, ck)


def stream_invoice_balances(spark: SparkSession, source: str) -> DataFrame:
    out, ck = _stream_folders(spark, "stream-invoice-balances")
    return streams.stream_invoice_balances(spark, source, out, ck)


# --- replays and merges -------------------------------------------------------------------------

def order_to_cash_replay(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole request log against the snapshot: write the next snapshot, return every verdict."""
    out_dir = out_dir or scratch_path(spark, "next-snapshot")
    t = _snap(spark, source)
    return replay.order_to_cash_replay(replay.parsed_log(t), t, out_dir)


def replay_order_book(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole request log, write the next snapshot and show where every order then stands."""
    out_dir = out_dir or scratch_path(spark, "next-snapshot")
    order_to_cash_replay(spark, source, out_dir)
    return replay.order_book(Snapshot(spark, out_dir))


def replay_stock_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Every stock movement that the request log posts when all kinds of requests draw on one stock."""
    t = _snap(spark, source)
    return replay.stock_ledger(replay.parsed_log(t), t)


def merge_changes(spark: SparkSession, source: str) -> DataFrame:
    """Apply snapshot repairs through the merge modes and report the row counts."""
    return replay.apply_snapshot_changes(_snap(spark, source))


def plan_call_adherence(spark: SparkSession, source: str) -> DataFrame:
    """Accepted planned calls with whether (and when) the rep visited the outlet that day."""
    t = _snap(spark, source)
    return field.plan_call_adherence(_requests(t, "plan_call", *VISIT_KINDS), t)


def unplanned_visits(spark: SparkSession, source: str) -> DataFrame:
    """Visits on planned days whose outlet was not a planned stop of that rep that day."""
    t = _snap(spark, source)
    return field.unplanned_visits(_requests(t, "plan_call", *VISIT_KINDS), t)
