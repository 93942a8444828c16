"""Receivables: invoice balances, overpayment checks and expected cash.

Payments are nested inside their invoice, so an invoice's paid total is a
row-local fold over its own payments (no shuffle); only regrouping payments by
another key (rep and day) shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
MONEY_SUM = "decimal(25,2)"


def payment_rows(invoices: DataFrame) -> DataFrame:
    """One row per payment with its invoice's id and rep."""
    return (invoices.select(F.col("id").alias("invoice_id"), "sales_id", "outlet_id",
                            F.explode("payments").alias("p"))
            .select("invoice_id", "sales_id", "outlet_id", F.col("p.id").alias("payment_id"),
                    F.col("p.payment_number").alias("payment_number"), F.col("p.amount").alias("amount"),
                    F.col("p.payment_method").alias("payment_method"),
                    F.col("p.idempotency_key").alias("idempotency_key"),
                    F.col("p.payment_date").alias("payment_date"), F.col("p.status").alias("status"),
                    F.col("p.created_by").alias("created_by"), F.col("p.created_at").alias("created_at")))


def posted_paid_total(until: dt.date | None = None):
    """Sum of an invoice's POSTED payments, those dated up to ``until`` if given (0 when none)."""
    def counts(p):
        posted = p["status"] == "POSTED"
        return posted if until is None else posted & (p["payment_date"] <= F.lit(until))

    return F.aggregate(F.filter("payments", counts), F.lit(0).cast(MONEY_SUM),
                       lambda acc, p: (acc + F.coalesce(p["amount"], F.lit(0))).cast(MONEY_SUM))


def invoice_status(grand_total, paid_total, stored_status):
    """VOID stays VOID; OPEN when nothing is paid or the total is not positive;
    PAID once paid reaches the total; PARTIAL otherwise."""
    return (F.when(stored_status == "VOID", "VOID")
            .when((paid_total == 0) | (grand_total <= 0), "OPEN")
            .when(paid_total >= grand_total, "PAID")
            .otherwise("PARTIAL"))


def invoice_balances(t) -> DataFrame:
    """Every invoice's paid total from its POSTED payments, the remaining
    amount and the resulting status (the stored paid total is ignored)."""
    inv = t["invoices"].select(F.col("id").alias("invoice_id"), "grand_total", "status",
                               posted_paid_total().alias("paid_total"))
    return inv.select("invoice_id", "grand_total", "paid_total",
                      (F.col("grand_total") - F.col("paid_total")).cast("decimal(26,2)").alias("remaining"),
                      invoice_status(F.col("grand_total"), F.col("paid_total"), F.col("status")).alias("status"))


def check_overpaid_invoices(t) -> DataFrame:
    """Live invoices whose stored paid total exceeds the grand total."""
    return (t["invoices"].filter((F.col("status") != "VOID") & (F.col("paid_total") > F.col("grand_total")))
            .select(F.col("id").alias("invoice_id"), "invoice_number", "status", "grand_total", "paid_total"))


def daily_expected_cash(t) -> DataFrame:
    """POSTED cash payments per rep and payment date: their sum and count."""
    return (payment_rows(t["invoices"])
            .filter((F.col("status") == "POSTED") & (F.col("payment_method") == "CASH"))
            .groupBy("sales_id", "payment_date")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("expected_cash"),
                 F.count(F.lit(1)).alias("payments")))


# Columns of the aging report with the most days overdue that each holds.
AGING_COLUMNS = {"not_due": 0, "overdue_1_30": 30, "overdue_31_60": 60, "overdue_61_90": 90, "overdue_over_90": None}


def receivables_aging(t, as_of: dt.date) -> DataFrame:
    """What each outlet owed on a day, by how long it was overdue.

    Payments and invoices dated later are left out. An invoice without a due
    date is due when issued; an overpaid one doesn't reduce the others.
    """
    day = F.lit(as_of)
    owed = (t["invoices"].filter((F.col("status") != "VOID") & (F.col("invoice_date") <= day))
            .select("outlet_id", F.date_diff(day, F.coalesce("due_date", "invoice_date")).alias("days"),
                    (F.col("grand_total") - posted_paid_total(as_of)).alias("remaining"))
            .filter(F.col("remaining") > 0))
    sums, above = [], None
    for name, most in AGING_COLUMNS.items():
        held = F.lit(True) if above is None else F.col("days") > above
        if most is not None:
            held = held & (F.col("days") <= most)
        sums.append(F.sum(F.when(held, F.col("remaining")).otherwise(0)).cast(MONEY_SUM).alias(name))
        above = most
    return owed.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("invoices"), *sums,
                                         F.sum("remaining").cast(MONEY_SUM).alias("total"))


# Reference SQL (DuckDB).
RECEIVABLES_AGING_SQL = """
WITH owed AS (
  SELECT outlet_id, DATE '{as_of}' - coalesce(due_date, invoice_date) AS days,
         grand_total - coalesce((SELECT sum(p.amount) FROM unnest(payments) AS u(p)
                                 WHERE p.status = 'POSTED' AND p.payment_date <= DATE '{as_of}'), 0) AS remaining
  FROM invoices WHERE status <> 'VOID' AND invoice_date <= DATE '{as_of}'
)
SELECT outlet_id, count(*) AS invoices,
       coalesce(sum(remaining) FILTER (days <= 0), 0)::DECIMAL(25,2) AS not_due,
       coalesce(sum(remaining) FILTER (days BETWEEN 1 AND 30), 0)::DECIMAL(25,2) AS overdue_1_30,
       coalesce(sum(remaining) FILTER (days BETWEEN 31 AND 60), 0)::DECIMAL(25,2) AS overdue_31_60,
       coalesce(sum(remaining) FILTER (days BETWEEN 61 AND 90), 0)::DECIMAL(25,2) AS overdue_61_90,
       coalesce(sum(remaining) FILTER (days > 90), 0)::DECIMAL(25,2) AS overdue_over_90,
       sum(remaining)::DECIMAL(25,2) AS total
FROM owed WHERE remaining > 0 GROUP BY outlet_id
"""

INVOICE_BALANCES_SQL = """
SELECT i.id AS invoice_id, i.grand_total,
       coalesce((SELECT sum(p.amount) FROM unnest(i.payments) AS u(p) WHERE p.status = 'POSTED'), 0)::DECIMAL(25,2)
         AS paid_total,
       (i.grand_total - coalesce((SELECT sum(p.amount) FROM unnest(i.payments) AS u(p)
                                  WHERE p.status = 'POSTED'), 0))::DECIMAL(26,2) AS remaining,
       CASE WHEN i.status = 'VOID' THEN 'VOID'
            WHEN coalesce((SELECT sum(p.amount) FROM unnest(i.payments) AS u(p) WHERE p.status = 'POSTED'), 0) = 0
                 OR i.grand_total <= 0 THEN 'OPEN'
            WHEN coalesce((SELECT sum(p.amount) FROM unnest(i.payments) AS u(p) WHERE p.status = 'POSTED'), 0)
                 >= i.grand_total THEN 'PAID'
            ELSE 'PARTIAL' END AS status
FROM invoices i
"""

OVERPAID_INVOICES_SQL = """
SELECT id AS invoice_id, invoice_number, status, grand_total, paid_total
FROM invoices WHERE status <> 'VOID' AND paid_total > grand_total
"""

DAILY_EXPECTED_CASH_SQL = """
SELECT i.sales_id, p.payment_date, sum(p.amount)::DECIMAL(25,2) AS expected_cash, count(*)::BIGINT AS payments
FROM invoices i, unnest(i.payments) AS u(p)
WHERE p.status = 'POSTED' AND p.payment_method = 'CASH'
GROUP BY 1, 2
"""
