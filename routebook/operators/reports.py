"""Dimensional period reports: by rep, area, outlet channel and product.

Each report gathers its facts (visits, live orders, live invoices) into one
narrow, tagged DataFrame and aggregates it with a single shuffle on the
dimension key, instead of one correlated subquery per measure. The dimension
rows are then attached with a left join so empty measures come out as 0.

A *live* order is any order not CANCELLED; a live invoice any invoice not VOID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.functions.periods import Period
from routebook.functions.text import text_key

MONEY = "decimal(15,2)"
MONEY_SUM = "decimal(25,2)"

REP_MEASURES = ("visits", "completed_visits", "orders", "order_value", "invoice_value", "collected_value")


def active_reps(staff: DataFrame) -> DataFrame:
    """Rep profiles that are active (the user's own flag is ignored)."""
    return staff.filter(F.col("sales_id").isNotNull() & F.col("rep_active"))


def rep_facts(t, period: Period, by_month: bool = False) -> DataFrame:
    """One narrow row per visit, live order and live invoice in the period.

    Columns: sales_id, [month], visits, completed_visits, orders,
    order_value, invoice_value, collected_value.
    """
    zero_m = F.lit(0).cast(MONEY)

    def month_of(c):
        return [F.trunc(c, "month").alias("month")] if by_month else []

    visits = (t["visits"].filter(period.days("visit_date"))
              .select("sales_id", *month_of(F.col("visit_date")),
                      F.lit(1).alias("visits"),
                      F.when(F.col("status") == "COMPLETED", 1).otherwise(0).alias("completed_visits"),
                      F.lit(0).alias("orders"), zero_m.alias("order_value"),
                      zero_m.alias("invoice_value"), zero_m.alias("collected_value")))
    orders = (t["order_headers"]
              .filter(period.stamps("submitted_at") & (F.col("status") != "CANCELLED"))
              .select("sales_id", *month_of(F.to_date("submitted_at")),
                      F.lit(0).alias("visits"), F.lit(0).alias("completed_visits"),
                      F.lit(1).alias("orders"), F.col("grand_total").alias("order_value"),
                      zero_m.alias("invoice_value"), zero_m.alias("collected_value")))
    invoices = (t["invoices"]
                .filter(period.days("invoice_date") & (F.col("status") != "VOID"))
                .select("sales_id", *month_of(F.col("invoice_date")),
                        F.lit(0).alias("visits"), F.lit(0).alias("completed_visits"),
                        F.lit(0).alias("orders"), zero_m.alias("order_value"),
                        F.col("grand_total").alias("invoice_value"),
                        F.col("paid_total").alias("collected_value")))
    return visits.unionByName(orders).unionByName(invoices)


def _sum_measures(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.sum("visits").cast("bigint").alias("visits"),
        F.sum("completed_visits").cast("bigint").alias("completed_visits"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("order_value").alias("order_value"),
        F.sum("invoice_value").alias("invoice_value"),
        F.sum("collected_value").alias("collected_value"),
    )


def _zero_fill(df: DataFrame, measures=REP_MEASURES) -> DataFrame:
    fills = {
        "visits": F.lit(0).cast("bigint"), "completed_visits": F.lit(0).cast("bigint"),
        "orders": F.lit(0).cast("bigint"),
        "order_value": F.lit(0).cast(MONEY_SUM), "invoice_value": F.lit(0).cast(MONEY_SUM),
        "collected_value": F.lit(0).cast(MONEY_SUM),
    }
    for m in measures:
        df = df.withColumn(m, F.coalesce(F.col(m), fills[m]))
    return df


def report_by_salesman(t, period: Period) -> DataFrame:
    """Every active rep with visits, completed visits, live orders and their
    value (by submission day), and live invoices' value and paid-to-date
    (by invoice date). Sorted by order value descending, then name, then id."""
    totals = _sum_measures(rep_facts(t, period), ["sales_id"])
    reps = active_reps(t["staff"]).select(
        F.col("sales_id").alias("id"), "employee_code", F.col("rep_name").alias("name"))
    out = reps.join(totals, reps.id == totals.sales_id, "left").drop("sales_id")
    return (_zero_fill(out)
            .select("id", "employee_code", "name", *REP_MEASURES)
            .orderBy(F.desc("order_value"), F.asc("name"), F.asc("id")))


def monthly_rep_scorecard(t, year: int) -> DataFrame:
    """The salesman report for every month of ``year`` at once.

    One row per active rep and month (the month's first day), with the same
    measures as :func:`report_by_salesman` over that month; months without
    activity are zero. Facts are aggregated once by (rep, month); the rep x
    month frame comes from exploding a 12-element month sequence per rep.
    """
    period = Period(dt.date(year, 1, 1), dt.date(year, 12, 31))
    totals = _sum_measures(rep_facts(t, period, by_month=True), ["sales_id", "month"])
    months = F.sequence(F.lit(period.date_from), F.lit(dt.date(year, 12, 1)), F.expr("interval 1 month"))
    frame = (active_reps(t["staff"]).select(F.col("sales_id").alias("id"))
             .withColumn("month", F.explode(months)))
    out = frame.join(totals, (frame.id == totals.sales_id) & (frame.month == totals.month), "left") \
        .drop(totals.month).drop("sales_id")
    return _zero_fill(out).select("month", "id", *REP_MEASURES).orderBy("month", "id")


def _area_channel_facts(t, period: Period, key: str) -> DataFrame:
    """Visits and live orders in the period, tagged by ``key`` (sales_id or outlet_id)."""
    zero_m = F.lit(0).cast(MONEY)
    visits = (t["visits"].filter(period.days("visit_date"))
              .select(key, F.lit(1).alias("visits"), F.lit(0).alias("orders"), zero_m.alias("order_value")))
    orders = (t["order_headers"]
              .filter(period.stamps("submitted_at") & (F.col("status") != "CANCELLED"))
              .select(key, F.lit(0).alias("visits"), F.lit(1).alias("orders"),
                      F.col("grand_total").alias("order_value")))
    return (visits.unionByName(orders).groupBy(key)
            .agg(F.sum("visits").cast("bigint").alias("visits"),
                 F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("order_value").alias("order_value")))


def report_by_area(t, period: Period) -> DataFrame:
    """Every active area with the visits and live orders of the reps assigned
    to it. A rep in two areas counts fully in both; the rep's own active flag
    does not matter. Sorted by order value descending, then name."""
    per_rep = _area_channel_facts(t, period, "sales_id")
    rep_areas = (t["staff"].filter(F.col("sales_id").isNotNull())
                 .select("sales_id", F.explode("area_ids").alias("area_id"))
                 .filter(F.col("area_id").isNotNull()).distinct())
    per_area = (per_rep.join(rep_areas, "sales_id")
                .groupBy("area_id")
                .agg(F.sum("visits").cast("bigint").alias("visits"),
                     F.sum("orders").cast("bigint").alias("orders"),
                     F.sum("order_value").alias("order_value")))
    areas = t["areas"].filter(F.col("is_active")).select("id", "code", "name")
    out = areas.join(per_area, areas.id == per_area.area_id, "left").drop("area_id")
    return (_zero_fill(out, ("visits", "orders", "order_value"))
            .select("id", "code", "name", "visits", "orders", "order_value")
            .orderBy(F.desc("order_value"), F.asc("name"), F.asc("id")))


def report_by_channel(t, period: Period) -> DataFrame:
    """One row per outlet channel that has an active outlet.

    A missing channel reads as UNKNOWN; channels compare ignoring case,
    accents and trailing spaces, and each group shows its smallest spelling
    (binary order) among active outlets. Measures cover outlets in any state.
    """
    per_outlet = _area_channel_facts(t, period, "outlet_id")
    label = F.coalesce(F.col("channel"), F.lit("UNKNOWN"))
    outlets = t["outlets"].select(F.col("id").alias("outlet_id"), label.alias("label"), "is_active")
    joined = outlets.join(per_outlet, "outlet_id", "left")
    grouped = (joined.groupBy(text_key(F.col("label")).alias("label_key"))
               .agg(F.min(F.when(F.col("is_active"), F.col("label"))).alias("channel"),
                    F.coalesce(F.sum("visits"), F.lit(0)).cast("bigint").alias("visits"),
                    F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY_SUM).alias("order_value")))
    return (grouped.filter(F.col("channel").isNotNull())
            .select("channel", "visits", "orders", "order_value")
            .orderBy(F.desc("order_value"), F.asc("channel")))


def live_order_lines(t, period: Period) -> DataFrame:
    """order_items of live orders submitted in the period, with the order's outlet."""
    orders = (t["order_headers"]
              .filter(period.stamps("submitted_at") & (F.col("status") != "CANCELLED"))
              .select(F.col("id").alias("order_id"), "outlet_id"))
    return t["order_items"].select("order_id", "product_id", "qty", "line_total").join(orders, "order_id")


def report_by_sku(t, period: Period) -> DataFrame:
    """Every active product with quantity, line value and distinct live orders
    submitted in the period. Sorted by value descending, then name, then id."""
    per_product = (live_order_lines(t, period).groupBy("product_id")
                   .agg(F.sum("qty").alias("qty_ordered"),
                        F.sum("line_total").alias("sales_value"),
                        F.count_distinct("order_id").alias("order_count")))
    products = t["products"].filter(F.col("is_active")).select("id", "sku", "name", "category")
    out = products.join(per_product, products.id == per_product.product_id, "left")
    return (out.select("id", "sku", "name", "category",
                       F.coalesce("qty_ordered", F.lit(0).cast("decimal(22,3)")).alias("qty_ordered"),
                       F.coalesce("sales_value", F.lit(0).cast(MONEY_SUM)).alias("sales_value"),
                       F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
            .orderBy(F.desc("sales_value"), F.asc("name"), F.asc("id")))


# DuckDB SQL for the tests. One list of dated facts serves every report that counts
# visits, live orders and live invoices; {date_from}/{date_to} are ISO dates.
_FACTS = """
WITH fact AS (
  SELECT visit_date AS day, sales_id, outlet_id, 'visit' AS kind, status = 'COMPLETED' AS done,
         NULL::DECIMAL(15,2) AS amount, NULL::DECIMAL(15,2) AS paid FROM visits
  UNION ALL SELECT submitted_at::DATE, sales_id, outlet_id, 'order', NULL, grand_total, NULL
    FROM order_headers WHERE status != 'CANCELLED'
  UNION ALL SELECT invoice_date, sales_id, outlet_id, 'invoice', NULL, grand_total, paid_total
    FROM invoices WHERE status != 'VOID'
), dated AS (FROM fact WHERE day >= '{date_from}' AND day <= '{date_to}')
"""
_VISITS = "count(*) FILTER (kind = 'visit')::BIGINT"
_ORDERS = "count(*) FILTER (kind = 'order')::BIGINT, coalesce(sum(amount) FILTER (kind = 'order'), 0)::DECIMAL(25,2)"
_REP = f"""{_VISITS}, count(*) FILTER (kind = 'visit' AND done)::BIGINT, {_ORDERS},
  coalesce(sum(amount) FILTER (kind = 'invoice'), 0)::DECIMAL(25,2), coalesce(sum(paid), 0)::DECIMAL(25,2)"""

SALESMAN_REPORT_SQL = _FACTS + f"""
SELECT r.sales_id, r.employee_code, r.rep_name, {_REP}
FROM staff r LEFT JOIN dated USING (sales_id) WHERE r.rep_active AND r.sales_id IS NOT NULL
GROUP BY r.id, r.sales_id, r.employee_code, r.rep_name
"""

AREA_REPORT_SQL = _FACTS + f""", member AS (SELECT DISTINCT unnest(area_ids) AS area, sales_id FROM staff WHERE sales_id IS NOT NULL)
SELECT z.id, z.code, z.name, {_VISITS}, {_ORDERS}
FROM areas z LEFT JOIN member ON area = z.id LEFT JOIN dated USING (sales_id) WHERE z.is_active
GROUP BY z.id, z.code, z.name
"""

CHANNEL_REPORT_SQL = _FACTS + f""", shop AS (
  SELECT id AS outlet_id, ifnull(channel, 'UNKNOWN') AS label, is_active, lower(strip_accents(rtrim(label))) AS same FROM outlets
), name AS (SELECT same, min(label) AS label FROM shop WHERE is_active GROUP BY same)
SELECT name.label, {_VISITS}, {_ORDERS}
FROM name JOIN shop USING (same) LEFT JOIN dated USING (outlet_id) GROUP BY name.same, name.label
"""

SKU_REPORT_SQL = """
WITH sold AS (
  SELECT product_id, sum(qty) AS qty, sum(line_total) AS worth, count(DISTINCT order_id) AS n
  FROM order_items SEMI JOIN (
    SELECT id AS order_id FROM order_headers
    WHERE status != 'CANCELLED' AND submitted_at::DATE >= '{date_from}' AND submitted_at::DATE <= '{date_to}') USING (order_id)
  GROUP BY product_id
)
SELECT id, sku, name, category, ifnull(qty, 0)::DECIMAL(22,3), ifnull(worth, 0)::DECIMAL(25,2), ifnull(n, 0)::BIGINT
FROM products LEFT JOIN sold ON product_id = id WHERE is_active
"""

MONTHLY_SCORECARD_SQL = _FACTS.format(date_from="{year}-01-01", date_to="{year}-12-31") + f""", month AS (
  SELECT make_date({{year}}, m::INT, 1) AS first FROM range(1, 13) t(m))
SELECT first, r.sales_id, {_REP}
FROM month CROSS JOIN staff r LEFT JOIN dated d ON d.sales_id = r.sales_id AND date_trunc('month', day) = first
WHERE r.rep_active AND r.sales_id IS NOT NULL GROUP BY first, r.id, r.sales_id
"""
