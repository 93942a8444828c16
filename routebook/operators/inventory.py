"""Stock ledger: balances, availability and stock lists.

The ledger is append-only movements; a balance is inflow minus outflow per
(location, product). Each movement becomes two signed legs (``to`` gets +qty,
``from`` gets -qty) and one aggregation sums the legs, with map-side partial
sums so a busy warehouse costs one partial row per task, not one per movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QTY_SUM = "decimal(25,3)"


def stock_legs(movements: DataFrame, *keep: str) -> DataFrame:
    """Signed legs (location_id, product_id, qty) of movements; NULL ends are outside the system."""
    legs = movements.select(
        "product_id", *keep,
        F.array(
            F.struct(F.col("to_location_id").alias("location_id"), F.col("qty").alias("qty")),
            F.struct(F.col("from_location_id").alias("location_id"), (-F.col("qty")).alias("qty")),
        ).alias("legs"))
    return (legs.select("product_id", *keep, F.inline("legs"))
            .filter(F.col("location_id").isNotNull())
            .select("location_id", "product_id", "qty", *keep))


def stock_balances(movements: DataFrame) -> DataFrame:
    """On-hand quantity per (location, product) that appears as a movement end.

    A movement with the same location at both ends nets to zero but keeps
    its row; zero and negative balances stay.
    """
    return (stock_legs(movements).groupBy("location_id", "product_id")
            .agg(F.sum("qty").cast(QTY_SUM).alias("qty")))


def reservation_rows(orders: DataFrame) -> DataFrame:
    """One row per reservation element of each order."""
    return (orders.select(F.col("id").alias("order_id"), F.explode("reservations").alias("r"))
            .select("order_id", F.col("r.id").alias("reservation_id"),
                    F.col("r.stock_location_id").alias("stock_location_id"),
                    F.col("r.product_id").alias("product_id"), F.col("r.qty").alias("qty"),
                    F.col("r.status").alias("status"), F.col("r.created_at").alias("created_at"),
                    F.col("r.updated_at").alias("updated_at")))


def available_to_reserve(t) -> DataFrame:
    """on_hand, RESERVED quantity and their difference per (location, product).

    Pairs present on either side appear; a missing side counts as 0, and the
    available quantity may be negative.
    """
    on_hand = stock_balances(t["stock_movements"]).withColumnRenamed("qty", "on_hand")
    reserved = (reservation_rows(t["order_headers"]).filter(F.col("status") == "RESERVED")
                .groupBy(F.col("stock_location_id").alias("location_id"), "product_id")
                .agg(F.sum("qty").cast(QTY_SUM).alias("reserved")))
    both = on_hand.join(reserved, ["location_id", "product_id"], "full_outer")
    zero = F.lit(0).cast(QTY_SUM)
    return both.select("location_id", "product_id",
                       F.coalesce("on_hand", zero).alias("on_hand"),
                       F.coalesce("reserved", zero).alias("reserved"),
                       (F.coalesce("on_hand", zero) - F.coalesce("reserved", zero)).cast(QTY_SUM).alias("available"))


def location_stock(t, location_id: int | None = None) -> DataFrame:
    """Balances of known products with SKU, name and unit, per location by
    product name then id; inactive locations and zero balances included."""
    balances = stock_balances(t["stock_movements"])
    if location_id is not None:
        balances = balances.filter(F.col("location_id") == F.lit(location_id))
    products = t["products"].select(F.col("id").alias("product_id"), "sku", "name", "unit")
    return (balances.join(products, "product_id")
            .select("location_id", "product_id", "sku", "name", "unit", "qty")
            .orderBy("location_id", "name", "product_id"))


def location_inventory(t) -> DataFrame:
    """Each active location with its stock as a list sorted by product name then id.

    The list holds one element per balance of a known product; a location
    without any has an empty list. A list is bounded by the product catalogue.
    """
    products = t["products"].select(F.col("id").alias("product_id"), "sku", "name")
    stock = (stock_balances(t["stock_movements"]).join(products, "product_id")
             .groupBy("location_id")
             .agg(F.array_sort(F.collect_list(F.struct("name", "product_id", "sku", "qty"))).alias("items")))
    locations = (t["stock_locations"].filter(F.col("is_active"))
                 .select(F.col("id").alias("location_id"), "code", "name", "location_type"))
    element = "struct<product_id:bigint,sku:string,name:string,qty:decimal(25,3)>"
    listed = F.transform(F.col("items"), lambda e: F.struct(
        e["product_id"].alias("product_id"), e["sku"].alias("sku"), e["name"].alias("name"), e["qty"].alias("qty")))
    return (locations.join(stock, "location_id", "left")
            .select("location_id", "code", "name", "location_type",
                    F.coalesce(listed, F.array().cast(f"array<{element}>")).alias("stock"))
            .orderBy("location_id"))


# Reference SQL (DuckDB).
STOCK_BALANCES_SQL = """
SELECT location_id, product_id, sum(qty)::DECIMAL(25,3) AS qty FROM (
  SELECT to_location_id AS location_id, product_id, qty FROM stock_movements WHERE to_location_id IS NOT NULL
  UNION ALL
  SELECT from_location_id, product_id, -qty FROM stock_movements WHERE from_location_id IS NOT NULL
) legs GROUP BY location_id, product_id
"""

AVAILABLE_TO_RESERVE_SQL = """
WITH bal AS (""" + STOCK_BALANCES_SQL + """),
res AS (
  SELECT r.stock_location_id AS location_id, r.product_id, sum(r.qty) AS reserved
  FROM (SELECT unnest(reservations) AS r FROM order_headers) x
  WHERE r.status = 'RESERVED' GROUP BY 1, 2
)
SELECT coalesce(b.location_id, r.location_id) AS location_id, coalesce(b.product_id, r.product_id) AS product_id,
       coalesce(b.qty, 0)::DECIMAL(25,3) AS on_hand, coalesce(r.reserved, 0)::DECIMAL(25,3) AS reserved,
       (coalesce(b.qty, 0) - coalesce(r.reserved, 0))::DECIMAL(25,3) AS available
FROM bal b FULL OUTER JOIN res r ON b.location_id = r.location_id AND b.product_id = r.product_id
"""

LOCATION_STOCK_SQL = """
WITH bal AS (""" + STOCK_BALANCES_SQL + """)
SELECT b.location_id, b.product_id, p.sku, p.name, p.unit, b.qty
FROM bal b JOIN products p ON p.id = b.product_id
ORDER BY b.location_id, p.name, b.product_id
"""

NEGATIVE_STOCK_SQL = "SELECT * FROM (" + STOCK_BALANCES_SQL + ") WHERE qty < 0"
