"""Plans for the coming weeks: each rep's calls and each product's demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routebook.functions.periods import Period

# Months whose average gives the level of demand that products share in.
RECENT_MONTHS = 3


def route_plan(t, period: Period) -> DataFrame:
    """Planned calls of every active rep on each day of the period.

    DAILY outlets are called on every date, ODD and EVEN ones on odd and even
    days of the month, others never. A rep's stops are the same on all odd days
    and on all even days, so they are numbered once for each of the two, by
    assignment priority and outlet id, and then laid out over the dates.
    """
    reps = t["staff"].filter("rep_active AND sales_id IS NOT NULL").select("sales_id").distinct()
    parities = (F.when(F.col("visit_route") == "DAILY", F.array(F.lit(0), F.lit(1)))
                .when(F.col("visit_route") == "ODD", F.array(F.lit(1)))
                .when(F.col("visit_route") == "EVEN", F.array(F.lit(0))))
    stops = (t["outlets"].filter("is_active")
             .select(F.col("id").alias("outlet_id"), parities.alias("parities"), F.explode("assignments").alias("a"))
             .filter("a.is_active")
             .groupBy("outlet_id", F.col("a.sales_id").alias("sales_id"), "parities")
             .agg(F.min("a.priority").alias("priority"))
             .join(reps, "sales_id")
             .select("sales_id", "outlet_id", "priority", F.explode("parities").alias("parity")))
    order = Window.partitionBy("sales_id", "parity").orderBy(F.asc_nulls_last("priority"), "outlet_id")
    dates = F.filter(F.sequence(F.lit(period.date_from), F.lit(period.date_to)),
                     lambda d: F.dayofmonth(d) % 2 == F.col("parity"))
    return (stops.withColumn("sequence_no", F.row_number().over(order))
            .select(F.explode(dates).alias("plan_date"), "sales_id", "outlet_id", "sequence_no",
                    F.lit("PLANNED").alias("status")))


def product_demand(t) -> DataFrame:
    """Quantity ordered per product and month, cancelled orders left out."""
    orders = t["order_headers"].filter(F.col("status") != "CANCELLED").select(
        F.col("id").alias("order_id"), F.trunc("submitted_at", "month").alias("month"))
    return (t["order_items"].join(orders, "order_id").groupBy("month", "product_id")
            .agg(F.sum("qty").cast("decimal(22,3)").alias("qty")))


def forecast_demand(t, since: dt.date, test_month: dt.date, plan_month: dt.date) -> DataFrame:
    """Demand expected per product in the month to plan and in a past one to test the method.

    A product gets its share of all demand from ``since`` up to the month, times
    the monthly average of the last three months. One month of a single product
    is mostly chance; its share over a longer time is steadier. Each forecast
    sees only earlier months. ``actual`` is the test month's demand.
    """
    months = F.array(F.lit(test_month), F.lit(plan_month))
    demand = product_demand(t)
    known = (demand.filter(F.col("month") >= F.lit(since)).withColumnRenamed("month", "past")
             .withColumn("month", F.explode(months)).filter(F.col("past") < F.col("month")))
    recent = F.col("past") >= F.add_months("month", -RECENT_MONTHS)
    products = known.groupBy("month", "product_id").agg(F.sum("qty").cast("double").alias("own"))
    totals = known.groupBy("month").agg(
        F.sum("qty").cast("double").alias("total"),
        (F.coalesce(F.sum(F.when(recent, F.col("qty"))), F.lit(0)).cast("double") / RECENT_MONTHS).alias("level"))
    actual = demand.filter(F.col("month") == F.lit(test_month)).withColumnRenamed("qty", "sold")
    share = F.coalesce(F.try_divide("own", "total"), F.lit(0.0))
    return (products.join(totals, "month").join(actual, ["month", "product_id"], "left")
            .select("month", "product_id", (share * F.col("level")).alias("forecast"),
                    F.when(F.col("month") == F.lit(test_month), F.coalesce("sold", F.lit(0)))
                    .cast("decimal(22,3)").alias("actual")))
