"""Approximate distinct counts for dashboards at scale.

A HyperLogLog sketch (``hll_sketch_agg``) has a bounded size per group, so
distinct outlets per rep or per product need no shuffle of the distinct values
themselves: partial sketches are merged after a map-side combine. With 2^14
registers estimates stay well inside a 5% tolerance, and small counts are held
as a list of values, which is exact but for hash collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.functions.periods import Period
from routebook.operators.reports import active_reps, live_order_lines

LOG_REGISTERS = 14


def estimated_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, LOG_REGISTERS))


def approx_productive_outlets(t, period: Period) -> DataFrame:
    """Per active rep: estimated distinct outlets with a live order submitted in the period."""
    orders = (t["order_headers"].filter(period.stamps("submitted_at") & (F.col("status") != "CANCELLED"))
              .groupBy("sales_id").agg(estimated_distinct("outlet_id").alias("est")))
    reps = active_reps(t["staff"]).select("sales_id").distinct()
    return (reps.join(orders, "sales_id", "left")
            .select("sales_id", F.coalesce(F.col("est"), F.lit(0)).cast("double").alias("outlets_estimate")))


def approx_outlet_reach_by_sku(t, period: Period) -> DataFrame:
    """Per active product: estimated distinct outlets of live orders in the period with a line of it."""
    reach = (live_order_lines(t, period).groupBy("product_id")
             .agg(estimated_distinct("outlet_id").alias("est")))
    products = t["products"].filter(F.col("is_active")).select(F.col("id").alias("product_id"))
    return (products.join(reach, "product_id", "left")
            .select("product_id", F.coalesce(F.col("est"), F.lit(0)).cast("double").alias("outlets_estimate")))


# Exact counts the estimates approximate (DuckDB); {date_from}/{date_to} are ISO dates.
EXACT_PRODUCTIVE_OUTLETS_SQL = """
SELECT s.sales_id, (SELECT count(DISTINCT o.outlet_id) FROM order_headers o
                    WHERE o.sales_id = s.sales_id AND o.status <> 'CANCELLED'
                      AND CAST(o.submitted_at AS DATE) BETWEEN DATE '{date_from}' AND DATE '{date_to}')::DOUBLE
       AS outlets_estimate
FROM (SELECT DISTINCT sales_id FROM staff WHERE sales_id IS NOT NULL AND rep_active) s
"""
