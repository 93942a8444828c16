"""Small hand-built snapshots and request logs for scenario tests.

All names, codes, coordinates and keys below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from routebook.sources.tables import declared_schema, from_frames

T0 = dt.datetime(2026, 1, 5, 9, 0, 0)


def table(spark, name: str, rows: list[dict]):
    schema = declared_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def snapshot(spark, **tables: list[dict]):
    """A snapshot whose unnamed tables are empty."""
    names = ("areas", "products", "staff", "outlets", "stock_locations", "visits", "order_headers",
             "order_items", "stock_movements", "deliveries", "invoices", "field_requests")
    return from_frames(spark, {n: table(spark, n, tables.get(n, [])) for n in names})


def staff_row(user_id: int, role: str = "SALES", sales_id: int | None = None, **extra) -> dict:
    row = {"id": user_id, "role_code": role, "username": f"user{user_id}", "full_name": f"User {user_id}",
           "is_active": True, "created_at": T0, "sales_id": sales_id, "rep_name": f"Rep {sales_id}",
           "employee_code": f"E{sales_id}" if sales_id else None, "rep_active": sales_id is not None,
           "area_ids": []}
    row.update(extra)
    return row


def outlet_row(outlet_id: int, lat: str, lon: str, reps=(), listings=(), **extra) -> dict:
    row = {"id": outlet_id, "code": f"OUT-{outlet_id}", "name": f"Outlet {outlet_id}",
           "latitude": Decimal(lat), "longitude": Decimal(lon), "visit_route": "DAILY", "is_active": True,
           "created_at": T0, "updated_at": T0,
           "assignments": [{"sales_id": s, "priority": 0, "is_active": True, "assigned_at": T0} for s in reps],
           "listings": [{"product_id": p, "is_active": True, "created_at": T0} for p in listings]}
    row.update(extra)
    return row


def request(request_id: int, kind: str, user_id: int | None, ts: dt.datetime, body: dict | str,
            form: bool = False) -> dict:
    if isinstance(body, dict) and form:
        from urllib.parse import urlencode
        payload, ctype = urlencode(body), "application/x-www-form-urlencoded"
    else:
        payload = body if isinstance(body, str) else json.dumps(body)
        ctype = "application/json"
    return {"request_id": request_id, "ts": ts, "logged_at": ts, "user_id": user_id, "kind": kind,
            "content_type": ctype, "payload": payload}


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)
