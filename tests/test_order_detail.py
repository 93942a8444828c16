"""Order documents: headers with their lines, on small made-up tables."""

import datetime as dt
import re
from decimal import Decimal

from routebook.operators import orders
from routebook.plans import jobs
from tests.builders import snapshot, staff_row

DAY = dt.date(2026, 1, 5)


def header(order_id, visit_id=1, sales_id=5):
    return {"id": order_id, "order_number": f"ORD-{order_id}", "status": "SUBMITTED", "visit_id": visit_id,
            "sales_id": sales_id, "grand_total": Decimal("10.00")}


def line(line_id, order_id, product_id):
    return {"id": line_id, "order_id": order_id, "product_id": product_id, "qty": Decimal("1.000")}


def test_odd_orders_and_lines(spark):
    headers = [header(1), header(2), header(2), header(3), header(4, visit_id=9), header(5, sales_id=9), header(6, visit_id=None),
               header(None)]
    lines = [line(12, 1, 7), line(11, 1, 8), line(13, 1, 99), line(14, 1, None), line(21, 2, 7), line(21, 2, 7),
             line(31, 3, 99), line(41, 4, 7), line(51, None, 7), line(None, 1, 7)]
    products = [{"id": 7, "sku": "A", "name": "Tea"}, {"id": 8, "sku": None, "name": None}, {"id": None, "sku": "N", "name": "None"}]
    t = snapshot(spark, order_headers=headers, order_items=lines, products=products, staff=[staff_row(1, sales_id=5)],
                 visits=[{"id": 1, "visit_date": DAY}, {"id": None, "visit_date": DAY}])
    rows = orders.order_detail(t).collect()
    assert {(r["visit_date"], r["rep_name"]) for r in rows} == {(DAY, "Rep 5")}
    found = sorted(((r["order_id"] or 0, [(i["id"], i["sku"], i["name"]) for i in r["items"]]) for r in rows), key=repr)
    tea = (21, "A", "Tea")
    assert found == [(0, []), (1, [(None, "A", "Tea"), (11, None, None), (12, "A", "Tea")]), (2, [tea, tea]), (2, [tea, tea]), (3, [])]


def test_no_lines_and_no_orders(spark):
    known = {"staff": [staff_row(1, sales_id=5)], "visits": [{"id": 1, "visit_date": DAY}]}
    assert [r["items"] for r in orders.order_detail(snapshot(spark, order_headers=[header(1)], **known)).collect()] == [[]]
    assert orders.order_detail(snapshot(spark, order_items=[line(1, 1, 7)], **known)).collect() == []


def test_lines_move_once_and_without_the_texts_of_their_products(spark, small_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    usual = spark.conf.get(limit)
    try:
        for most in (usual, "-1"):
            spark.conf.set(limit, most)
            plan = jobs.order_detail(spark, small_dir)._jdf.queryExecution().explainString(formatted)
            moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.M)
            lines = [columns for columns in moved if "line_total" in columns]
            assert len(lines) == 1 and "sku" not in lines[0]
    finally:
        spark.conf.set(limit, usual)
