"""Stored totals against the rows that they summarise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.operators.finance import posted_paid_total

FIGURE = "decimal(26,2)"


def _figure(column: str, computed: Column) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.col(column).cast("decimal(15,2)").alias("stored"),
                    computed.cast(FIGURE).alias("computed"))


def _differing(rows: DataFrame, table: str, figures: list[Column]) -> DataFrame:
    return (rows.select(F.lit(table).alias("table_name"), "id", F.inline(F.array(*figures)))
            .filter(F.col("stored") != F.col("computed"))
            .withColumn("difference", (F.col("stored") - F.col("computed")).cast("decimal(27,2)")))


def reconcile_stored_totals(t) -> DataFrame:
    """Every stored figure of an order or invoice that differs from its source.

    Orders are held against the sums of their lines. Invoices are held against
    the totals of the order that their delivery belongs to, unless either is
    missing, and their paid total against their posted payments.
    """
    zero = F.lit(0).cast("decimal(15,2)")
    lines = t["order_items"].select(F.col("order_id").alias("id"), F.coalesce("line_total", zero).alias("net"),
                                    F.coalesce("discount_amount", zero).alias("discount"))
    sums = lines.groupBy("id").agg(F.sum("net").alias("net"), F.sum("discount").alias("discount"))
    net, discount = F.coalesce("net", zero), F.coalesce("discount", zero)
    totals = ["subtotal", "discount_total", "grand_total"]
    orders = t["order_headers"].select("id", *totals)
    order_rows = _differing(orders.join(sums, "id", "left"), "order_headers", [
        _figure("subtotal", net + discount), _figure("discount_total", discount), _figure("grand_total", net)])

    ordered = (t["deliveries"].select(F.col("id").alias("delivery_id"), "order_id")
               .join(orders.select(F.col("id").alias("order_id"), *[F.col(c).alias(f"order_{c}") for c in totals]),
                     "order_id").drop("order_id"))
    invoices = t["invoices"].select("id", "delivery_id", *totals, "paid_total", posted_paid_total().alias("posted"))
    invoice_rows = _differing(invoices.join(ordered, "delivery_id", "left"), "invoices", [
        *[_figure(c, F.col(f"order_{c}")) for c in totals], _figure("paid_total", F.col("posted"))])
    return order_rows.unionByName(invoice_rows)


# Reference SQL (DuckDB).
STORED_TOTALS_SQL = """
WITH line_sums AS (
  SELECT order_id, sum(coalesce(line_total, 0)) AS net, sum(coalesce(discount_amount, 0)) AS discount
  FROM order_items GROUP BY order_id
), expected AS (
  SELECT 'order_headers' AS table_name, o.id, f.column_name, f.stored, f.computed
  FROM order_headers o LEFT JOIN line_sums s ON s.order_id = o.id,
    LATERAL (VALUES ('subtotal', o.subtotal, coalesce(s.net + s.discount, 0)),
                    ('discount_total', o.discount_total, coalesce(s.discount, 0)),
                    ('grand_total', o.grand_total, coalesce(s.net, 0))) f(column_name, stored, computed)
  UNION ALL
  SELECT 'invoices', i.id, f.column_name, f.stored, f.computed
  FROM invoices i LEFT JOIN deliveries d ON d.id = i.delivery_id LEFT JOIN order_headers o ON o.id = d.order_id,
    LATERAL (VALUES ('subtotal', i.subtotal, o.subtotal), ('discount_total', i.discount_total, o.discount_total),
                    ('grand_total', i.grand_total, o.grand_total)) f(column_name, stored, computed)
  UNION ALL
  SELECT 'invoices', id, 'paid_total', paid_total,
         coalesce((SELECT sum(p.amount) FROM unnest(payments) AS u(p) WHERE p.status = 'POSTED'), 0)
  FROM invoices
)
SELECT table_name, id, column_name, stored, computed::DECIMAL(26,2) AS computed,
       (stored - computed)::DECIMAL(27,2) AS difference
FROM expected WHERE stored <> computed
"""
