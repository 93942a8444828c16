"""Dashboard KPIs for a period, each a one-row global aggregate.

Every KPI group is written as *facts* (narrow rows with columns private to
the group) plus *measures* (aggregate expressions over those columns). A
single group is one global aggregate over its facts; the full dashboard row
unions the facts of all groups and evaluates every measure in one pass, so it
always yields exactly one row (zeros for an empty period) without joining
one-row results together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.functions.periods import Period

RATE = "decimal(10,2)"


def _rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100, rounded half away from zero to 2 places; 0 when dividing by 0."""
    ratio = F.try_divide(numerator.cast("decimal(20,0)") * F.lit(100), denominator.cast("decimal(20,0)"))
    return F.coalesce(F.round(ratio, 2), F.lit(0)).cast(RATE)


def _call_facts(t, period: Period) -> DataFrame:
    visits = t["visits"].filter(period.days("visit_date")).select(F.col("id").alias("v_id"),
                                                                  F.col("status").alias("v_status"))
    live_visits = (t["order_headers"].filter(F.col("status") != "CANCELLED")
                   .select(F.col("visit_id").alias("v_id")).distinct()
                   .withColumn("v_effective", F.lit(True)))
    return (visits.join(live_visits, "v_id", "left")
            .select("v_id", "v_status", F.coalesce("v_effective", F.lit(False)).alias("v_effective")))


def _call_measures() -> list[Column]:
    actual = F.count("v_id")
    completed = F.count_if(F.col("v_status") == "COMPLETED")
    effective = F.count_if(F.col("v_effective"))
    return [actual.cast("bigint").alias("actual_calls"), actual.cast("bigint").alias("total_visits"),
            completed.alias("completed_visits"), effective.alias("effective_calls"),
            _rate(effective, actual).alias("strike_rate"),
            _rate(completed, actual).alias("visit_completion_rate")]


def _order_facts(t, period: Period) -> DataFrame:
    visits = t["visits"].filter(period.days("visit_date")).select(F.col("id").alias("visit_id"))
    return (t["order_headers"].select("id", "visit_id", "status", "grand_total", "outlet_id")
            .join(visits, "visit_id")
            .select(F.col("id").alias("o_id"), F.col("status").alias("o_status"),
                    F.col("grand_total").alias("o_total"), F.col("outlet_id").alias("o_outlet")))


def _order_measures() -> list[Column]:
    live = F.col("o_status") != "CANCELLED"
    return [F.count("o_id").cast("bigint").alias("total_orders"),
            F.coalesce(F.sum(F.when(live, F.col("o_total"))), F.lit(0)).cast("decimal(25,2)").alias("order_value"),
            F.count_distinct(F.when(live, F.col("o_outlet"))).cast("bigint").alias("productive_outlets")]


def _receivable_facts(t, period: Period) -> DataFrame:
    return (t["invoices"].filter(period.days("invoice_date") & (F.col("status") != "VOID"))
            .select(F.col("grand_total").alias("i_total"), F.col("paid_total").alias("i_paid")))


def _receivable_measures() -> list[Column]:
    invoiced = F.coalesce(F.sum("i_total"), F.lit(0)).cast("decimal(25,2)")
    collected = F.coalesce(F.sum("i_paid"), F.lit(0)).cast("decimal(25,2)")
    return [invoiced.alias("invoice_value"), collected.alias("collected_value"),
            (invoiced - collected).cast("decimal(26,2)").alias("outstanding")]


def _return_facts(t, period: Period) -> DataFrame:
    start = dt.datetime.combine(period.date_from, dt.time())
    end = dt.datetime.combine(period.date_to, dt.time(23, 59, 59))
    returns = (t["deliveries"].select(F.explode("returns").alias("r"))
               .filter((F.col("r.status") == "POSTED")
                       & (F.col("r.created_at") >= F.lit(start).cast("timestamp_ntz"))
                       & (F.col("r.created_at") <= F.lit(end).cast("timestamp_ntz"))))
    return returns.select(F.explode("r.lines").alias("l")).select(F.col("l.qty").alias("r_qty"))


def _return_measures() -> list[Column]:
    return [F.coalesce(F.sum("r_qty"), F.lit(0)).cast("decimal(25,3)").alias("return_qty")]


def _coverage_facts(t) -> DataFrame:
    return (t["outlets"].filter(F.col("is_active"))
            .select(F.exists("assignments", lambda a: F.coalesce(a["is_active"], F.lit(False))).alias("c_assigned"),
                    F.exists("listings", lambda li: F.coalesce(li["is_active"], F.lit(False))).alias("c_covered")))


def _coverage_measures() -> list[Column]:
    assigned = F.count_if(F.col("c_assigned"))
    covered = F.count_if(F.col("c_covered"))
    return [assigned.alias("assigned_outlets"), covered.alias("product_covered_outlets"),
            _rate(covered, assigned).alias("product_coverage_rate")]


def kpi_calls(t, period: Period) -> DataFrame:
    """Visits in the period (actual = total), completed ones, effective calls
    (visits with a live order), strike rate and completion rate."""
    return _call_facts(t, period).agg(*_call_measures())


def kpi_orders(t, period: Period) -> DataFrame:
    """Orders dated by their visit: count in every status, live value, and
    distinct outlets with a live order."""
    return _order_facts(t, period).agg(*_order_measures())


def kpi_receivables(t, period: Period) -> DataFrame:
    """Live invoices dated in the period: invoiced, paid to date, outstanding."""
    return _receivable_facts(t, period).agg(*_receivable_measures())


def kpi_returns(t, period: Period) -> DataFrame:
    """Quantity on POSTED returns created within the period (to the whole second)."""
    return _return_facts(t, period).agg(*_return_measures())


def kpi_coverage(t) -> DataFrame:
    """Active outlets with an active assignment, with an active listing, and their ratio."""
    return _coverage_facts(t).agg(*_coverage_measures())


SUMMARY_COLUMNS = ("actual_calls", "total_visits", "completed_visits", "effective_calls", "total_orders",
                   "order_value", "productive_outlets", "invoice_value", "collected_value", "outstanding",
                   "return_qty", "strike_rate", "visit_completion_rate", "assigned_outlets",
                   "product_covered_outlets", "product_coverage_rate")


def kpi_summary(t, period: Period) -> DataFrame:
    """All sixteen dashboard figures in one row, from one aggregate over the
    union of every KPI group's facts (one row even when everything is empty)."""
    facts = (_call_facts(t, period)
             .unionByName(_order_facts(t, period), allowMissingColumns=True)
             .unionByName(_receivable_facts(t, period), allowMissingColumns=True)
             .unionByName(_return_facts(t, period), allowMissingColumns=True)
             .unionByName(_coverage_facts(t), allowMissingColumns=True))
    measures = (_call_measures() + _order_measures() + _receivable_measures()
                + _return_measures() + _coverage_measures())
    return facts.agg(*measures).select(*SUMMARY_COLUMNS)


# Reference SQL (DuckDB); {date_from}/{date_to} are ISO dates.
KPI_SUMMARY_SQL = """
WITH pv AS (
  SELECT * FROM visits WHERE visit_date BETWEEN DATE '{date_from}' AND DATE '{date_to}'
), calls AS (
  SELECT count(*) AS actual_calls,
         count(*) FILTER (WHERE status = 'COMPLETED') AS completed_visits,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_headers o
                                       WHERE o.visit_id = pv.id AND o.status <> 'CANCELLED')) AS effective_calls
  FROM pv
), ords AS (
  SELECT count(*) AS total_orders,
         coalesce(sum(o.grand_total) FILTER (WHERE o.status <> 'CANCELLED'), 0) AS order_value,
         count(DISTINCT o.outlet_id) FILTER (WHERE o.status <> 'CANCELLED') AS productive_outlets
  FROM order_headers o WHERE o.visit_id IN (SELECT id FROM pv)
), recv AS (
  SELECT coalesce(sum(grand_total), 0) AS invoice_value, coalesce(sum(paid_total), 0) AS collected_value
  FROM invoices WHERE status <> 'VOID' AND invoice_date BETWEEN DATE '{date_from}' AND DATE '{date_to}'
), rets AS (
  SELECT coalesce(sum(l.qty), 0) AS return_qty
  FROM (SELECT unnest(returns) AS r FROM deliveries) x, unnest(x.r.lines) AS u(l)
  WHERE x.r.status = 'POSTED'
    AND x.r.created_at >= TIMESTAMP '{date_from} 00:00:00'
    AND x.r.created_at <= TIMESTAMP '{date_to} 23:59:59'
), cov AS (
  SELECT count(*) FILTER (WHERE len(list_filter(assignments, lambda a: a.is_active)) > 0) AS assigned_outlets,
         count(*) FILTER (WHERE len(list_filter(listings, lambda l: l.is_active)) > 0) AS product_covered_outlets
  FROM outlets WHERE is_active
)
SELECT calls.actual_calls::BIGINT AS actual_calls, calls.actual_calls::BIGINT AS total_visits,
       calls.completed_visits::BIGINT AS completed_visits, calls.effective_calls::BIGINT AS effective_calls,
       ords.total_orders::BIGINT AS total_orders, ords.order_value::DECIMAL(25,2) AS order_value,
       ords.productive_outlets::BIGINT AS productive_outlets,
       recv.invoice_value::DECIMAL(25,2) AS invoice_value, recv.collected_value::DECIMAL(25,2) AS collected_value,
       (recv.invoice_value - recv.collected_value)::DECIMAL(26,2) AS outstanding,
       rets.return_qty::DECIMAL(25,3) AS return_qty,
       CASE WHEN calls.actual_calls = 0 THEN 0
            ELSE round(calls.effective_calls::DECIMAL(20,0) * 100 / calls.actual_calls::DECIMAL(20,0), 2)
       END::DECIMAL(10,2) AS strike_rate,
       CASE WHEN calls.actual_calls = 0 THEN 0
            ELSE round(calls.completed_visits::DECIMAL(20,0) * 100 / calls.actual_calls::DECIMAL(20,0), 2)
       END::DECIMAL(10,2) AS visit_completion_rate,
       cov.assigned_outlets::BIGINT AS assigned_outlets,
       cov.product_covered_outlets::BIGINT AS product_covered_outlets,
       CASE WHEN cov.assigned_outlets = 0 THEN 0
            ELSE round(cov.product_covered_outlets::DECIMAL(20,0) * 100 / cov.assigned_outlets::DECIMAL(20,0), 2)
       END::DECIMAL(10,2) AS product_coverage_rate
FROM calls, ords, recv, rets, cov
"""

KPI_CALLS_SQL = ("SELECT actual_calls, total_visits, completed_visits, effective_calls, strike_rate, "
                 "visit_completion_rate FROM (" + KPI_SUMMARY_SQL + ")")
KPI_ORDERS_SQL = "SELECT total_orders, order_value, productive_outlets FROM (" + KPI_SUMMARY_SQL + ")"
KPI_RECEIVABLES_SQL = "SELECT invoice_value, collected_value, outstanding FROM (" + KPI_SUMMARY_SQL + ")"
KPI_RETURNS_SQL = "SELECT return_qty FROM (" + KPI_SUMMARY_SQL + ")"
KPI_COVERAGE_SQL = ("SELECT assigned_outlets, product_covered_outlets, product_coverage_rate FROM ("
                    + KPI_SUMMARY_SQL + ")")
