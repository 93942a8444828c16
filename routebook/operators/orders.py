"""Orders: admission during open visits, pricing, totals, approval and views.

Admission needs no fold: once visit sessions are known, "the visit was open
at that moment" is an interval condition on a join of each request to its
visit, and every other rule looks at the request or the catalogue only.
Lines are priced with exact decimal arithmetic, rounded half away from zero
to the stored scale at every step, as the back office stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.functions.text import trimmed
from routebook.operators import field
from routebook.operators.rules import first_failed, first_wins, materialize, with_requester
from routebook.sources import requests as rq

MONEY = "decimal(15,2)"


def _order_lines(parsed: DataFrame) -> DataFrame:
    """One row per item of each order request, with readable values."""
    lines = rq.document_lines(rq.of_kind(parsed, "order_create"))
    # An unreadable discount counts as absent, and an absent discount is 0.
    disc = rq.item_number(F.col("line"), F.col("line_numbers"), "discount_percent")
    return lines.select(
        "request_id", "line_no",
        rq.item_integer(F.col("line"), F.col("line_numbers"), "product_id").alias("product_id"),
        rq.item_number(F.col("line"), F.col("line_numbers"), "qty").alias("qty_raw"),
        F.coalesce(disc, F.lit(0).cast(rq.NUMBER)).alias("disc_raw"))


def admit_orders(parsed: DataFrame, t, events: DataFrame | None = None) -> DataFrame:
    """Admit order requests: readable visit id, type EC or OC, at least one
    item, the requester's own visit open at that moment, then every line
    valid (qty > 0, discount 0–100, active product) and no repeated product.

    Returns request_id, accepted, reason plus the admitted header fields
    (visit_id, sales_id, outlet_id, order_type, ts).
    """
    req = rq.of_kind(parsed, "order_create")
    intervals = field.visit_intervals(parsed, t, events=events)
    # (rep, user) pairs; staff ids are unique, so matching on both keys finds
    # at most one row even when two staff rows share a rep profile.
    reps = t["staff"].filter(F.col("sales_id").isNotNull()).select(
        F.col("sales_id").alias("v_sales_id"), F.col("id").alias("user_id"), F.lit(True).alias("own_visit"))
    visits = intervals.select("visit_id", F.col("sales_id").alias("v_sales_id"), F.col("outlet_id").alias("v_outlet"),
                              "open_ts", "open_id", "close_ts", "close_id")
    head = req.select("request_id", "ts", "user_id", rq.integer("visit_id").alias("visit_id"),
                      F.upper(trimmed(rq.text("order_type"))).alias("order_type"),
                      F.size("items").alias("n_items"))
    head = head.join(visits, "visit_id", "left").join(reps, ["v_sales_id", "user_id"], "left")

    lines = _order_lines(parsed)
    products = t["products"].select(F.col("id").alias("product_id"), F.col("is_active").alias("p_active"), "sell_price")
    # A quantity must fit its column, and so must the line's value.
    qty = F.round("qty_raw", 3).try_cast("decimal(12,3)")
    storable = qty.isNotNull() & (F.col("sell_price").isNull() | F.round(qty * F.col("sell_price"), 2).try_cast(MONEY).isNotNull())
    line_reason = first_failed([
        ("invalid_qty", ~((F.col("qty_raw") > 0) & storable)),
        ("invalid_discount", ~F.col("disc_raw").between(0, 100)),
        ("product_not_active", ~F.coalesce(F.col("p_active"), F.lit(False))),
    ])
    checked = lines.join(products, "product_id", "left").withColumn("line_reason", line_reason)
    per_request = checked.groupBy("request_id").agg(
        F.min(F.when(F.col("line_reason").isNotNull(),
                     F.struct(F.col("line_no"), F.col("line_reason")))).alias("bad"),
        (F.count(F.lit(1)) != F.count_distinct(F.col("product_id"))).alias("dup_ids"),
        F.count_if(F.col("product_id").isNull()).alias("n_null_products"))
    head = head.join(per_request, "request_id", "left")

    me = F.struct(F.col("ts"), F.col("request_id"))
    opened = F.when(F.col("open_id").isNull(), F.col("open_ts") <= F.col("ts")).otherwise(
        F.struct(F.col("open_ts"), F.col("open_id")) < me)
    not_closed = F.col("close_ts").isNull() | F.when(
        F.col("close_id").isNull(), F.col("close_ts") > F.col("ts")).otherwise(
        F.struct(F.col("close_ts"), F.col("close_id")) > me)
    reason = first_failed([
        ("invalid_visit_id", ~(F.col("visit_id") > 0)),
        ("invalid_order_type", ~F.col("order_type").isin("EC", "OC")),
        ("no_items", ~(F.col("n_items") >= 1)),
        ("visit_not_found", F.col("open_ts").isNull()),
        ("not_your_visit", ~F.coalesce(F.col("own_visit"), F.lit(False))),
        ("visit_not_active", ~(opened & not_closed)),
        ("invalid_line", F.col("bad.line_reason").isNotNull()),
        ("duplicate_product", F.coalesce(F.col("dup_ids"), F.lit(False))),
    ])
    reason = F.when(reason == "invalid_line",
                    F.concat(F.lit("line "), F.col("bad.line_no").cast("string"), F.lit(": "),
                             F.col("bad.line_reason"))).otherwise(reason)
    return head.select("request_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                       "visit_id", F.col("v_sales_id").alias("sales_id"), F.col("v_outlet").alias("outlet_id"),
                       "order_type", "ts", "user_id", "n_items")


def price_order_lines(parsed: DataFrame, t, admitted: DataFrame | None = None) -> DataFrame:
    """Price every line of each admitted order at the product's sell price.

    qty and discount are rounded to 3 places first; gross = round(qty ×
    price, 2); discount_amount = round(gross × pct / 100, 2); line_total =
    gross − discount_amount (all half away from zero).
    """
    admitted = admitted if admitted is not None else admit_orders(parsed, t)
    ok = admitted.filter("accepted").select(F.col("request_id"))
    prices = t["products"].select(F.col("id").alias("product_id"), F.col("sell_price").alias("unit_price"))
    lines = _order_lines(parsed).join(ok, "request_id").join(prices, "product_id")
    qty = F.round(F.col("qty_raw"), 3).try_cast("decimal(12,3)")
    pct = F.round(F.col("disc_raw"), 3).try_cast("decimal(7,3)")
    gross = F.round(qty * F.col("unit_price"), 2).try_cast(MONEY)
    discount = F.round(gross * pct / F.lit(100), 2).cast(MONEY)
    return lines.select(F.col("request_id").alias("order_id"), F.col("line_no").cast("int").alias("line_no"),
                        "product_id", qty.alias("qty"), "unit_price", pct.alias("discount_percent"),
                        gross.alias("gross"), discount.alias("discount_amount"),
                        (gross - discount).cast(MONEY).alias("line_total"))


def take_orders(parsed: DataFrame, t, admitted: DataFrame | None = None) -> DataFrame:
    """The order-taking job: admitted requests become SUBMITTED orders with
    totals summed from their already rounded lines (no tax)."""
    admitted = admitted if admitted is not None else materialize(admit_orders(parsed, t))
    lines = price_order_lines(parsed, t, admitted)
    totals = lines.groupBy("order_id").agg(F.sum("gross").alias("subtotal"),
                                           F.sum("discount_amount").alias("discount_total"))
    heads = admitted.filter("accepted").select(F.col("request_id").alias("order_id"), "visit_id", "sales_id",
                                               "outlet_id", "order_type", F.col("ts").alias("submitted_at"),
                                               F.col("n_items").cast("int").alias("line_count"))
    out = heads.join(totals, "order_id", "left")
    sub = F.coalesce(F.col("subtotal"), F.lit(0)).try_cast(MONEY)
    disc = F.coalesce(F.col("discount_total"), F.lit(0)).try_cast(MONEY)
    return out.select("order_id", "visit_id", "sales_id", "outlet_id", "order_type",
                      F.lit("SUBMITTED").alias("status"), "submitted_at", "line_count",
                      sub.alias("subtotal"), disc.alias("discount_total"), (sub - disc).cast(MONEY).alias("grand_total"))


def order_totals(taken: DataFrame) -> DataFrame:
    return taken.select("order_id", "visit_id", "sales_id", "outlet_id", "status", "submitted_at",
                        "subtotal", "discount_total", "grand_total")


def approve_orders(parsed: DataFrame, t, taken: DataFrame | None = None) -> DataFrame:
    """Approve SUBMITTED orders (snapshot orders, and orders created by
    earlier accepted requests); the first valid approval of an order wins."""
    orders = t["order_headers"].select(F.col("id").alias("order_id"), F.col("status").alias("o_status"),
                                       F.lit(None).cast("timestamp_ntz").alias("o_ts"),
                                       F.lit(None).cast("long").alias("o_rid"))
    if taken is not None:
        orders = orders.unionByName(taken.select("order_id", F.col("status").alias("o_status"),
                                                 F.col("submitted_at").alias("o_ts"),
                                                 F.col("order_id").alias("o_rid")))
    req = rq.of_kind(parsed, "order_approve").select("request_id", "ts", "user_id",
                                                     rq.integer("order_id").alias("order_id"))
    df = req.join(orders, "order_id", "left")
    exists_now = F.col("o_status").isNotNull() & (
        F.col("o_rid").isNull() | (F.struct(F.col("o_ts"), F.col("o_rid")) < F.struct(F.col("ts"), F.col("request_id"))))
    before = first_failed([
        ("order_not_found", ~exists_now),
        ("not_submitted", F.col("o_status") != "SUBMITTED"),
    ])
    decided = first_wins(df, ["order_id"], before, None, None, "already_approved")
    acc = F.col("accepted")
    return decided.select("request_id", "accepted", "reason", "order_id",
                          F.when(acc, F.col("user_id")).alias("approved_by"),
                          F.when(acc, F.col("ts")).alias("approved_at"))


def order_history(t) -> DataFrame:
    """Status history of snapshot orders: creation, approval and stock commit."""
    o = t["order_headers"]
    created = o.select(F.col("id").alias("order_id"), F.lit(None).cast("string").alias("from_status"),
                       F.lit("SUBMITTED").alias("to_status"), F.col("submitted_at").alias("changed_at"),
                       F.lit(None).cast("long").alias("changed_by"))
    approved = o.filter(F.col("approved_at").isNotNull()).select(
        F.col("id").alias("order_id"), F.lit("SUBMITTED").alias("from_status"), F.lit("APPROVED").alias("to_status"),
        F.col("approved_at").alias("changed_at"), F.col("approved_by").alias("changed_by"))
    committed_at = F.array_min(F.transform(F.filter("reservations", lambda r: r["status"] == "COMMITTED"),
                                           lambda r: r["updated_at"]))
    committed = (o.select(F.col("id").alias("order_id"), committed_at.alias("changed_at"),
                          F.exists("reservations", lambda r: r["status"] == "COMMITTED").alias("has"))
                 .filter("has")
                 .select("order_id", F.lit("APPROVED").alias("from_status"), F.lit("APPROVED").alias("to_status"),
                         "changed_at", F.lit(None).cast("long").alias("changed_by")))
    return created.unionByName(approved).unionByName(committed)


def order_detail(t, ids: list[int] | None = None) -> DataFrame:
    """Order documents whose visit and rep exist: header with visit date and
    rep name, and lines (of known products) with SKU and name by line id."""
    o = t["order_headers"]
    if ids is not None:
        o = o.filter(F.col("id").isin(list(ids)))
    visits = t["visits"].select(F.col("id").alias("visit_id"), "visit_date")
    reps = (t["staff"].filter(F.col("sales_id").isNotNull())
            .groupBy("sales_id").agg(F.min("rep_name").alias("rep_name")))
    products = t["products"].select(F.col("id").alias("product_id"), "sku", F.col("name").alias("p_name"))
    # Lines go to their order before they get SKU and name, so that these texts aren't moved with every line.
    # The product list is short however many orders there are; unless it is broadcast, lines would move twice more.
    items = (t["order_items"].repartition("order_id").join(F.broadcast(products), "product_id")
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("id"), F.col("product_id"), F.col("sku"), F.col("p_name").alias("name"), F.col("qty"),
                 F.col("unit_price"), F.col("discount_percent"), F.col("line_total")))).alias("items")))
    element = ("struct<id:bigint,product_id:bigint,sku:string,name:string,qty:decimal(12,3),"
               "unit_price:decimal(15,2),discount_percent:decimal(7,3),line_total:decimal(15,2)>")
    return (o.select(F.col("id").alias("order_id"), "order_number", "status", "visit_id", "sales_id", "grand_total")
            .join(visits, "visit_id").join(reps, "sales_id").join(items, "order_id", "left")
            .select("order_id", "order_number", "status", "visit_date", "rep_name", "grand_total",
                    F.coalesce("items", F.array().cast(f"array<{element}>")).alias("items")))


def scope_rows(rows: DataFrame, staff: DataFrame, row_key: str, owner_col: str = "sales_id") -> DataFrame:
    """Row-level scoping: (viewer_user_id, row key) for every active SALES-role
    user and every row of ``rows`` whose ``owner_col`` is the viewer's rep.

    Works for any table carrying a rep column (orders, stock locations, plan
    calls, deliveries, invoices, settlements). Other roles see every row and
    are not listed; a SALES user without a rep profile sees nothing.
    """
    viewers = (staff.filter(F.col("is_active") & (F.col("role_code") == "SALES") & F.col("sales_id").isNotNull())
               .select(F.col("id").alias("viewer_user_id"), F.col("sales_id").alias("_owner")))
    owned = rows.select(F.col(row_key), F.col(owner_col).alias("_owner"))
    return viewers.join(owned, "_owner").select("viewer_user_id", row_key)


def scope_to_owner(t) -> DataFrame:
    """Each active SALES-role user's visible orders: those of their own rep profile."""
    orders = t["order_headers"].select(F.col("id").alias("order_id"), "sales_id")
    return scope_rows(orders, t["staff"], "order_id")


def with_owner_check(df: DataFrame, staff: DataFrame, owner_col: str) -> DataFrame:
    """Attach the requester and whether a SALES-role requester owns ``owner_col``."""
    out = with_requester(df, staff)
    sales = F.coalesce(F.col("req_role") == "SALES", F.lit(False))
    owns = F.coalesce(F.col("req_sales_id") == F.col(owner_col), F.lit(False))
    return out.withColumn("owner_ok", ~sales | owns)


# Reference SQL (DuckDB).
ORDER_HISTORY_SQL = """
SELECT id AS order_id, NULL AS from_status, 'SUBMITTED' AS to_status, submitted_at AS changed_at,
       NULL::BIGINT AS changed_by FROM order_headers
UNION ALL
SELECT id, 'SUBMITTED', 'APPROVED', approved_at, approved_by FROM order_headers WHERE approved_at IS NOT NULL
UNION ALL
SELECT id, 'APPROVED', 'APPROVED',
       list_min(list_transform(list_filter(reservations, lambda r: r.status = 'COMMITTED'), lambda r: r.updated_at)),
       NULL::BIGINT
FROM order_headers WHERE len(list_filter(reservations, lambda r: r.status = 'COMMITTED')) > 0
"""

SCOPE_TO_OWNER_SQL = """
SELECT s.id AS viewer_user_id, o.id AS order_id
FROM staff s JOIN order_headers o ON o.sales_id = s.sales_id
WHERE s.is_active AND s.role_code = 'SALES'
"""
