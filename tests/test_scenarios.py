"""Boundary scenarios of the request rules on small hand-built snapshots."""

import datetime as dt
from decimal import Decimal

from routebook.functions.periods import Period
from routebook.operators import (field, inventory, kpis, orders)
from routebook.sources import requests as rq
from tests.builders import T0, at, outlet_row, request, snapshot, staff_row


def verdicts(df):
    return {r["request_id"]: (r["accepted"], r["reason"]) for r in df.collect()}


def test_plan_call_sequence_and_outlet_taken(spark):
    outlets = [outlet_row(1, "-6.8", "107.1", reps=[500]), outlet_row(2, "-6.8", "107.2", reps=[500])]
    log = [request(101, "plan_call", 1, at(1), {"sales_id": 500, "date": "2026-01-06", "outlet_id": 1,
                                                "sequence_no": 1}, form=True),
           request(102, "plan_call", 1, at(2), {"sales_id": 500, "date": "2026-01-06", "outlet_id": 2,
                                                "sequence_no": 1}, form=True),
           request(103, "plan_call", 1, at(3), {"sales_id": 500, "date": "2026-01-06", "outlet_id": 2,
                                                "sequence_no": 2}, form=True),
           request(104, "plan_call", 1, at(4), {"sales_id": 500, "date": "2026-02-30", "outlet_id": 2,
                                                "sequence_no": 3}, form=True)]
    t = snapshot(spark, outlets=outlets, field_requests=log)
    v = verdicts(field.admit_plan_calls(rq.parse_requests(t["field_requests"]), t))
    assert v == {101: (True, None), 102: (False, "sequence_taken"), 103: (True, None), 104: (False, "invalid_date")}


def test_geofence_radius_boundary(spark):
    outlets = [outlet_row(1, "-6.8200000", "107.1400000")]
    log = [request(101, "visit_checkin", 1, at(1), {"outlet_id": 1, "latitude": "-6.8191007",
                                                    "longitude": "107.14"}, form=True),
           request(102, "visit_checkin", 1, at(2), {"outlet_id": 1, "latitude": "-6.8191006",
                                                    "longitude": "107.14"}, form=True)]
    t = snapshot(spark, outlets=outlets, field_requests=log)
    rows = {r["request_id"]: r for r in field.geofence_checkins(rq.parse_requests(t["field_requests"]), t).collect()}
    assert rows[101]["within_radius"] and not rows[102]["within_radius"]
    assert abs(rows[101]["distance_meters"] - 99.9976) < 0.001
    assert abs(rows[102]["distance_meters"] - 100.0087) < 0.001


def test_attendance_hours_are_inclusive(spark):
    staff = [staff_row(u, sales_id=500 + u) for u in range(1, 5)]
    day = dt.datetime(2026, 1, 6)
    times = {1: (7, 59, 59), 2: (8, 0, 0), 3: (21, 0, 0), 4: (21, 0, 1)}
    log = [request(100 + u, "attendance_checkin", u, day.replace(hour=h, minute=m, second=s),
                   {"latitude": "-6.8", "longitude": "107.1", "accuracy": "NaN"}, form=True)
           for u, (h, m, s) in times.items()]
    log.append(request(105, "attendance_checkin", 2, day.replace(hour=9),
                       {"latitude": "-6.8", "longitude": "107.1"}, form=True))
    t = snapshot(spark, staff=staff, field_requests=log)
    out = field.attendance_checkin(rq.parse_requests(t["field_requests"]), t)
    v = verdicts(out)
    assert v == {101: (False, "outside_hours"), 102: (True, None), 103: (True, None),
                 104: (False, "outside_hours"), 105: (False, "already_checked_in")}
    assert out.filter("request_id = 102").first()["accuracy"] is None


def test_checkout_needs_five_whole_minutes(spark):
    staff = [staff_row(1, sales_id=500)]
    outlets = [outlet_row(1, "-6.82", "107.14", reps=[500])]
    checkin = {"outlet_id": 1, "latitude": "-6.82", "longitude": "107.14", "accuracy_meters": "5",
               "mock_location_detected": "0", "photo_path": "visits/a.jpg"}
    log = [request(101, "visit_checkin", 1, at(0), checkin, form=True),
           request(102, "visit_checkout", 1, at(299), {"latitude": "-6.82", "longitude": "107.14"}, form=True),
           request(103, "visit_checkout", 1, at(300), {"latitude": "-6.82", "longitude": "107.14"}, form=True),
           request(104, "visit_checkout", 1, at(400), {"latitude": "-6.82", "longitude": "107.14"}, form=True)]
    t = snapshot(spark, staff=staff, outlets=outlets, field_requests=log)
    parsed = rq.parse_requests(t["field_requests"])
    out = {r["request_id"]: r for r in field.validate_checkouts(parsed, t).collect()}
    assert (out[102]["accepted"], out[102]["remaining_seconds"]) == (False, 1)
    assert (out[103]["accepted"], out[103]["duration_seconds"], out[103]["visit_id"]) == (True, 300, 101)
    assert (out[104]["accepted"], out[104]["reason"]) == (False, "no_open_visit")
    visit = field.visit_sessions(parsed, t).collect()
    assert [(v["visit_id"], v["status"], v["checkout_at"]) for v in visit] == [(101, "COMPLETED", at(300))]


def test_unsafe_photo_paths_are_refused(spark):
    staff = [staff_row(1, sales_id=500)]
    outlets = [outlet_row(1, "-6.82", "107.14", reps=[500])]
    paths = {101: "a..b.jpg", 102: "/a.jpg", 103: "C:/a.jpg", 104: "up/a.jpg"}
    log = [request(rid, "visit_checkin", 1, at(rid), {"outlet_id": 1, "latitude": "-6.82", "longitude": "107.14",
                                                      "photo_path": p}, form=True) for rid, p in paths.items()]
    t = snapshot(spark, staff=staff, outlets=outlets, field_requests=log)
    v = verdicts(field.validate_checkins(rq.parse_requests(t["field_requests"]), t))
    assert v == {101: (False, "unsafe_photo_path"), 102: (False, "unsafe_photo_path"),
                 103: (False, "unsafe_photo_path"), 104: (True, None)}


def test_line_pricing_rounds_half_away_from_zero(spark):
    staff = [staff_row(1, sales_id=500)]
    visit = {"id": 9, "sales_id": 500, "outlet_id": 1, "visit_date": dt.date(2026, 1, 5), "status": "ACTIVE",
             "checkin_at": T0, "checkin_latitude": Decimal("0"), "checkin_longitude": Decimal("0"),
             "distance_meters": Decimal("0"), "checkin_photo_path": "p.jpg", "mock_location_detected": False,
             "created_at": T0, "updated_at": T0}
    product = {"id": 7, "sku": "SKU-7", "name": "Made-up product", "unit": "KG", "sell_price": Decimal("2.01"),
               "cost_price": Decimal("1"), "is_active": True, "created_at": T0, "updated_at": T0}
    log = [request(101, "order_create", 1, at(10), {"visit_id": 9, "order_type": " ec ",
                                                    "items": [{"product_id": 7, "qty": 0.5, "discount_percent": 50}]}),
           request(102, "order_create", 1, at(11), {"visit_id": 9, "order_type": "OC",
                                                    "items": [{"product_id": 7, "qty": 1},
                                                              {"product_id": 7, "qty": 2}]})]
    t = snapshot(spark, staff=staff, visits=[visit], products=[product], field_requests=log)
    parsed = rq.parse_requests(t["field_requests"])
    line = orders.price_order_lines(parsed, t).first()
    assert (line["gross"], line["discount_amount"], line["line_total"]) == (
        Decimal("1.01"), Decimal("0.51"), Decimal("0.50"))
    assert verdicts(orders.admit_orders(parsed, t).select("request_id", "accepted", "reason")) == {
        101: (True, None), 102: (False, "duplicate_product")}
    taken = orders.take_orders(parsed, t).first()
    assert (taken["order_type"], taken["grand_total"], taken["sales_id"]) == ("EC", Decimal("0.50"), 500)


def _location(loc_id, kind, sales_id=None):
    return {"id": loc_id, "code": f"L{loc_id}", "name": f"Location {loc_id}", "location_type": kind,
            "warehouse_id": 1 if kind == "WAREHOUSE" else None, "sales_id": sales_id, "is_active": True,
            "created_at": T0}


def _movement(mid, product, to_loc, qty):
    return {"id": mid, "movement_number": f"MOV-{mid}", "product_id": product, "to_location_id": to_loc,
            "movement_type": "OPENING", "qty": Decimal(qty), "created_at": T0}


def test_coverage_can_exceed_one_hundred_percent(spark):
    outlets = [outlet_row(1, "0", "0", reps=[500], listings=[7]), outlet_row(2, "0", "0", listings=[7])]
    t = snapshot(spark, outlets=outlets)
    row = kpis.kpi_coverage(t).first()
    assert (row["assigned_outlets"], row["product_covered_outlets"], row["product_coverage_rate"]) == (
        1, 2, Decimal("200.00"))


def test_kpi_summary_of_empty_tables_is_one_row_of_zeros(spark):
    t = snapshot(spark)
    rows = kpis.kpi_summary(t, Period.of("2026-01-01", "2026-01-31")).collect()
    assert len(rows) == 1
    assert all(v == 0 for v in rows[0].asDict().values())


def test_negative_and_zero_balances_stay(spark):
    moves = [_movement(1, 7, 1, "5"),
             {"id": 2, "movement_number": "MOV-2", "product_id": 7, "from_location_id": 1, "to_location_id": 2,
              "movement_type": "TRANSFER", "qty": Decimal("8"), "created_at": T0},
             {"id": 3, "movement_number": "MOV-3", "product_id": 8, "from_location_id": 3, "to_location_id": 3,
              "movement_type": "ADJUSTMENT", "qty": Decimal("4"), "created_at": T0}]
    t = snapshot(spark, stock_movements=moves)
    got = {(r["location_id"], r["product_id"]): r["qty"] for r in inventory.stock_balances(t["stock_movements"]).collect()}
    assert got == {(1, 7): Decimal("-3.000"), (2, 7): Decimal("8.000"), (3, 8): Decimal("0.000")}


def test_plan_call_adherence_marks_visited_calls(spark):
    staff = [staff_row(1, sales_id=500)]
    outlets = [outlet_row(1, "-6.82", "107.14", reps=[500]), outlet_row(2, "-6.83", "107.15", reps=[500])]
    day = "2026-01-05"
    checkin = {"outlet_id": 1, "latitude": "-6.82", "longitude": "107.14", "photo_path": "visits/a.jpg"}
    log = [request(101, "plan_call", 9, at(-3600), {"sales_id": 500, "date": day, "outlet_id": 1,
                                                    "sequence_no": 1}, form=True),
           request(102, "plan_call", 9, at(-3500), {"sales_id": 500, "date": day, "outlet_id": 2,
                                                    "sequence_no": 2}, form=True),
           request(103, "visit_checkin", 1, at(0), checkin, form=True)]
    t = snapshot(spark, staff=staff, outlets=outlets, field_requests=log)
    rows = field.plan_call_adherence(rq.parse_requests(t["field_requests"]), t).collect()
    assert [(r["outlet_id"], r["visited"], r["first_checkin_at"]) for r in rows] == [(1, True, at(0)),
                                                                                    (2, False, None)]


def test_unplanned_visits_are_those_off_the_plan(spark):
    staff = [staff_row(1, sales_id=500)]
    outlets = [outlet_row(1, "-6.82", "107.14", reps=[500]), outlet_row(2, "-6.83", "107.15", reps=[500])]
    day = "2026-01-05"
    checkin = {"latitude": "-6.82", "longitude": "107.14", "photo_path": "visits/a.jpg"}
    log = [request(101, "plan_call", 9, at(-3600), {"sales_id": 500, "date": day, "outlet_id": 1,
                                                    "sequence_no": 1}, form=True),
           request(102, "visit_checkin", 1, at(0), dict(checkin, outlet_id=1), form=True),
           request(103, "visit_checkout", 1, at(400), {"latitude": "-6.82", "longitude": "107.14"}, form=True),
           request(104, "visit_checkin", 1, at(500), dict(checkin, outlet_id=2, latitude="-6.83",
                                                          longitude="107.15"), form=True)]
    t = snapshot(spark, staff=staff, outlets=outlets, field_requests=log)
    rows = field.unplanned_visits(rq.parse_requests(t["field_requests"]), t).collect()
    assert [(r["visit_id"], r["outlet_id"]) for r in rows] == [(104, 2)]


def test_permissions_and_request_authorisation(spark):
    from routebook.operators import access
    staff = [staff_row(1, "OWNER"), staff_row(2, "SALES", sales_id=500), staff_row(3, "ADMIN", is_active=False)]
    log = [request(101, "area_create", 2, at(1), {"code": "A1", "name": "Area one"}),
           request(102, "area_create", 1, at(2), {"code": "A2", "name": "Area two"}),
           request(103, "attendance_checkin", 1, at(3), {"latitude": 0, "longitude": 0}),
           request(104, "visit_checkin", 2, at(4), {"outlet_id": 1}),
           request(105, "payment", 3, at(5), {"invoice_id": 1}),
           request(106, "payment", None, at(6), {"invoice_id": 1})]
    t = snapshot(spark, staff=staff, field_requests=log)
    perms = access.effective_permissions(t).collect()
    owner = [p for p in perms if p["user_id"] == 1]
    assert len(owner) == 18 and all(p["role"] == "OWNER" for p in owner)
    assert {p["code"] for p in perms if p["user_id"] == 2} == {
        "dashboard.view", "outlets.view", "visits.create", "visits.checkout", "orders.create", "orders.view",
        "inventory.view", "finance.manage"}
    assert not [p for p in perms if p["user_id"] == 3]
    verdicts = {r["request_id"]: (r["authorized"], r["reason"])
                for r in access.authorize_requests(rq.parse_requests(t["field_requests"]), t).collect()}
    assert verdicts == {101: (False, "missing_permission"), 102: (True, None), 103: (False, "role_not_allowed"),
                        104: (True, None), 105: (False, "user_not_active"), 106: (False, "anonymous")}


def test_orders_created_in_the_log_can_be_approved_only_afterwards(spark):
    staff = [staff_row(1, sales_id=500), staff_row(2, "SUPERVISOR")]
    visit = {"id": 9, "sales_id": 500, "outlet_id": 1, "visit_date": dt.date(2026, 1, 5), "status": "ACTIVE",
             "checkin_at": T0, "checkin_latitude": Decimal("0"), "checkin_longitude": Decimal("0"),
             "distance_meters": Decimal("0"), "checkin_photo_path": "p.jpg", "mock_location_detected": False,
             "created_at": T0, "updated_at": T0}
    product = {"id": 7, "sku": "SKU-7", "name": "Made-up product", "unit": "PCS", "sell_price": Decimal("3"),
               "cost_price": Decimal("1"), "is_active": True, "created_at": T0, "updated_at": T0}
    snapshot_order = {"id": 50, "order_number": "ORD-50", "visit_id": 9, "sales_id": 500, "outlet_id": 1,
                      "order_type": "EC", "status": "REJECTED", "submitted_at": T0, "created_at": T0,
                      "updated_at": T0, "reservations": []}
    log = [request(100, "order_approve", 2, at(5), {"order_id": 101}),
           request(101, "order_create", 1, at(10), {"visit_id": 9, "order_type": "EC",
                                                    "items": [{"product_id": 7, "qty": 2}]}),
           request(102, "order_approve", 2, at(20), {"order_id": 101}),
           request(103, "order_approve", 2, at(30), {"order_id": 101}),
           request(104, "order_approve", 2, at(40), {"order_id": 50})]
    t = snapshot(spark, staff=staff, visits=[visit], products=[product], order_headers=[snapshot_order],
                 field_requests=log)
    parsed = rq.parse_requests(t["field_requests"])
    taken = orders.take_orders(parsed, t)
    assert [(r["order_id"], r["grand_total"]) for r in taken.collect()] == [(101, Decimal("6.00"))]
    out = {r["request_id"]: r for r in orders.approve_orders(parsed, t, taken).collect()}
    assert {k: (r["accepted"], r["reason"]) for k, r in out.items()} == {
        100: (False, "order_not_found"), 102: (True, None), 103: (False, "already_approved"),
        104: (False, "not_submitted")}
    assert (out[102]["approved_by"], out[102]["approved_at"]) == (2, at(20))


def test_attendance_checkout_needs_an_earlier_checkin_the_same_day(spark):
    day = dt.datetime(2026, 1, 6)
    coords = {"latitude": "-6.8", "longitude": "107.1"}
    log = [request(100, "attendance_checkout", 1, day.replace(hour=7), coords, form=True),
           request(101, "attendance_checkin", 1, day.replace(hour=8), coords, form=True),
           request(102, "attendance_checkout", 1, day.replace(hour=17), coords, form=True),
           request(103, "attendance_checkout", 1, day.replace(hour=18), coords, form=True)]
    t = snapshot(spark, staff=[staff_row(1, sales_id=500)], field_requests=log)
    parsed = rq.parse_requests(t["field_requests"])
    out = {r["request_id"]: r for r in field.attendance_checkout(parsed, t).collect()}
    assert {k: (r["accepted"], r["reason"]) for k, r in out.items()} == {
        100: (False, "no_checkin"), 102: (True, None), 103: (False, "already_checked_out")}
    assert out[102]["checkout_at"] == day.replace(hour=17)
    board = field.attendance_status(parsed, t, dt.date(2026, 1, 6)).collect()
    assert [(r["sales_id"], r["status"], r["checkin_at"], r["checkout_at"]) for r in board] == [
        (500, "PRESENT", day.replace(hour=8), day.replace(hour=17))]


def test_orders_are_dated_by_visit_in_kpis_and_by_submission_in_reports(spark):
    from routebook.operators import reports
    visit = {"id": 9, "sales_id": 500, "outlet_id": 1, "visit_date": dt.date(2025, 1, 31), "status": "COMPLETED",
             "checkin_at": dt.datetime(2025, 1, 31, 20), "checkin_latitude": Decimal("0"),
             "checkin_longitude": Decimal("0"), "distance_meters": Decimal("0"), "checkin_photo_path": "p.jpg",
             "mock_location_detected": False, "created_at": T0, "updated_at": T0}
    order = {"id": 50, "order_number": "ORD-50", "visit_id": 9, "sales_id": 500, "outlet_id": 1, "order_type": "EC",
             "status": "SUBMITTED", "subtotal": Decimal("100"), "discount_total": Decimal("0"),
             "grand_total": Decimal("100"), "submitted_at": dt.datetime(2025, 2, 1, 8), "created_at": T0,
             "updated_at": T0, "reservations": []}
    staff = [staff_row(1, sales_id=500, area_ids=[1, 2])]
    areas = [{"id": a, "code": f"AR-{a}", "name": f"Area {a}", "is_active": True, "created_at": T0,
              "updated_at": T0} for a in (1, 2)]
    t = snapshot(spark, staff=staff, visits=[visit], order_headers=[order], areas=areas)
    jan, feb = Period.month(2025, 1), Period.month(2025, 2)
    assert kpis.kpi_orders(t, jan).first()["order_value"] == Decimal("100.00")
    assert kpis.kpi_orders(t, feb).first()["order_value"] == Decimal("0.00")
    assert reports.report_by_salesman(t, jan).first()["order_value"] == Decimal("0.00")
    assert reports.report_by_salesman(t, feb).first()["order_value"] == Decimal("100.00")
    by_area = {r["id"]: r["order_value"] for r in reports.report_by_area(t, feb).collect()}
    assert by_area == {1: Decimal("100.00"), 2: Decimal("100.00")}
