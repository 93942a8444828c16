"""Declared schemas, enums and settings of the snapshot tables.

Each table is a DDL string in storage order. Nested documents (an order's
reservations, a delivery's lines and returns, an invoice's payments, an
outlet's assignments and listings) stay nested, as they are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

RESERVATION = ("struct<id:bigint,stock_location_id:bigint,product_id:bigint,qty:decimal(15,3),"
               "status:string,created_at:timestamp_ntz,updated_at:timestamp_ntz>")
DOC_LINE = "struct<id:bigint,product_id:bigint,qty:decimal(15,3)>"
RETURN_DOC = ("struct<id:bigint,return_number:string,warehouse_location_id:bigint,status:string,"
              "reason:string,notes:string,created_by:bigint,created_at:timestamp_ntz,"
              f"posted_at:timestamp_ntz,lines:array<{DOC_LINE}>>")
PAYMENT = ("struct<id:bigint,payment_number:string,amount:decimal(15,2),payment_method:string,"
           "idempotency_key:string,payment_date:date,reference_number:string,notes:string,"
           "status:string,created_by:bigint,created_at:timestamp_ntz>")
ASSIGNMENT = "struct<sales_id:bigint,priority:smallint,is_active:boolean,assigned_at:timestamp_ntz>"
LISTING = "struct<product_id:bigint,is_active:boolean,created_at:timestamp_ntz>"

TABLE_DDL: dict[str, str] = {
    "areas": "id bigint, code string, name string, is_active boolean, created_at timestamp_ntz, "
             "updated_at timestamp_ntz",
    "products": "id bigint, sku string, name string, category string, unit string, "
                "sell_price decimal(15,2), cost_price decimal(15,2), is_active boolean, "
                "created_at timestamp_ntz, updated_at timestamp_ntz",
    "staff": "id bigint, role_code string, username string, full_name string, phone string, "
             "is_active boolean, last_login_at timestamp_ntz, created_at timestamp_ntz, "
             "sales_id bigint, employee_code string, rep_name string, rep_channel string, "
             "rep_active boolean, area_ids array<bigint>",
    "outlets": "id bigint, code string, name string, address string, province string, city string, "
               "district string, village string, latitude decimal(10,7), longitude decimal(10,7), "
               "channel string, visit_route string, is_active boolean, created_at timestamp_ntz, "
               f"updated_at timestamp_ntz, assignments array<{ASSIGNMENT}>, listings array<{LISTING}>",
    "stock_locations": "id bigint, code string, name string, location_type string, warehouse_id bigint, "
                       "warehouse_code string, sales_id bigint, is_active boolean, created_at timestamp_ntz",
    "visits": "id bigint, sales_id bigint, outlet_id bigint, visit_date date, status string, "
              "checkin_at timestamp_ntz, checkout_at timestamp_ntz, checkin_latitude decimal(10,7), "
              "checkin_longitude decimal(10,7), checkin_accuracy_meters decimal(8,2), "
              "distance_meters decimal(10,2), checkin_photo_path string, mock_location_detected boolean, "
              "mock_location_reason string, checkout_latitude decimal(10,7), checkout_longitude decimal(10,7), "
              "notes string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "order_headers": "id bigint, order_number string, visit_id bigint, sales_id bigint, outlet_id bigint, "
                     "order_type string, status string, subtotal decimal(15,2), discount_total decimal(15,2), "
                     "grand_total decimal(15,2), notes string, submitted_at timestamp_ntz, "
                     "approved_at timestamp_ntz, approved_by bigint, created_at timestamp_ntz, "
                     f"updated_at timestamp_ntz, reservations array<{RESERVATION}>",
    "order_items": "id bigint, order_id bigint, product_id bigint, qty decimal(12,3), unit_price decimal(15,2), "
                   "discount_percent decimal(7,3), discount_amount decimal(15,2), line_total decimal(15,2), "
                   "created_at timestamp_ntz",
    "stock_movements": "id bigint, movement_number string, product_id bigint, from_location_id bigint, "
                       "to_location_id bigint, movement_type string, reference_type string, reference_id bigint, "
                       "qty decimal(15,3), notes string, created_by bigint, created_at timestamp_ntz",
    "deliveries": "id bigint, delivery_number string, order_id bigint, sales_id bigint, outlet_id bigint, "
                  "status string, delivered_at timestamp_ntz, recipient_name string, notes string, "
                  f"created_by bigint, created_at timestamp_ntz, lines array<{DOC_LINE}>, "
                  f"returns array<{RETURN_DOC}>",
    "invoices": "id bigint, invoice_number string, delivery_id bigint, outlet_id bigint, sales_id bigint, "
                "status string, invoice_date date, due_date date, subtotal decimal(15,2), "
                "discount_total decimal(15,2), grand_total decimal(15,2), paid_total decimal(15,2), "
                f"created_by bigint, created_at timestamp_ntz, payments array<{PAYMENT}>",
    "field_requests": "request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, user_id bigint, "
                      "kind string, content_type string, payload string",
}

SNAPSHOT_TABLES = ("areas", "products", "staff", "outlets", "stock_locations", "visits",
                   "order_headers", "order_items", "stock_movements", "deliveries", "invoices")

# One changed row per row, in the struct named like its table.
TABLE_DDL["daily_changes"] = "id bigint, extract_day date, table_name string, row_id bigint, " + ", ".join(
    f"{name} struct<{TABLE_DDL[name].removeprefix('id bigint, ')}>" for name in SNAPSHOT_TABLES)

# Column defaults applied when an older extract lacks the column (DDL defaults).
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "areas": {"is_active": True},
    "products": {"unit": "PCS", "sell_price": 0, "cost_price": 0, "is_active": True},
    "staff": {"is_active": True, "area_ids": []},
    "outlets": {"visit_route": "DAILY", "is_active": True, "assignments": [], "listings": []},
    "stock_locations": {"is_active": True},
    "visits": {"status": "ACTIVE", "mock_location_detected": False},
    "order_headers": {"status": "SUBMITTED", "subtotal": 0, "discount_total": 0, "grand_total": 0,
                      "reservations": []},
    "order_items": {"discount_percent": 0, "discount_amount": 0},
    "stock_movements": {},
    "deliveries": {"status": "DRAFT", "lines": [], "returns": []},
    "invoices": {"status": "OPEN", "subtotal": 0, "discount_total": 0, "grand_total": 0, "paid_total": 0,
                 "payments": []},
    "field_requests": {},
}

# Enumerations declared by the back-office schema.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("staff", "role_code"): ("OWNER", "ADMIN", "SUPERVISOR", "SALES", "WAREHOUSE"),
    ("outlets", "visit_route"): ("ODD", "EVEN", "DAILY", "CUSTOM"),
    ("stock_locations", "location_type"): ("WAREHOUSE", "SALES"),
    ("visits", "status"): ("ACTIVE", "COMPLETED", "CANCELLED"),
    ("order_headers", "order_type"): ("EC", "OC"),
    ("order_headers", "status"): ("DRAFT", "SUBMITTED", "APPROVED", "REJECTED", "CANCELLED"),
    ("order_headers", "reservations.status"): ("RESERVED", "RELEASED", "COMMITTED"),
    ("stock_movements", "movement_type"): ("OPENING", "LOADING", "SALE", "RETURN", "ADJUSTMENT", "TRANSFER"),
    ("deliveries", "status"): ("DRAFT", "DELIVERED", "CANCELLED"),
    ("deliveries", "returns.status"): ("DRAFT", "POSTED", "CANCELLED"),
    ("invoices", "status"): ("OPEN", "PARTIAL", "PAID", "VOID"),
    ("invoices", "payments.payment_method"): ("CASH", "TRANSFER", "GIRO", "OTHER"),
    ("invoices", "payments.status"): ("PENDING", "POSTED", "CANCELLED"),
}

# Declared maximum text lengths (characters).
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("areas", "code"): 50, ("areas", "name"): 150,
    ("products", "sku"): 80, ("products", "name"): 180, ("products", "category"): 100,
    ("products", "unit"): 30,
    ("staff", "username"): 80, ("staff", "full_name"): 150, ("staff", "phone"): 30,
    ("staff", "employee_code"): 50, ("staff", "rep_name"): 150, ("staff", "rep_channel"): 100,
    ("outlets", "code"): 50, ("outlets", "name"): 180, ("outlets", "province"): 100,
    ("outlets", "city"): 100, ("outlets", "district"): 100, ("outlets", "village"): 100,
    ("outlets", "channel"): 100,
    ("stock_locations", "code"): 60, ("stock_locations", "name"): 150,
    ("visits", "checkin_photo_path"): 500, ("visits", "mock_location_reason"): 255,
    ("order_headers", "order_number"): 50,
    ("stock_movements", "movement_number"): 60, ("stock_movements", "reference_type"): 50,
    ("stock_movements", "notes"): 500,
    ("deliveries", "delivery_number"): 60, ("deliveries", "recipient_name"): 150,
    ("deliveries", "notes"): 500,
    ("deliveries", "returns.return_number"): 60, ("deliveries", "returns.reason"): 255,
    ("deliveries", "returns.notes"): 500,
    ("invoices", "invoice_number"): 60,
    ("invoices", "payments.payment_number"): 60, ("invoices", "payments.idempotency_key"): 100,
    ("invoices", "payments.reference_number"): 100, ("invoices", "payments.notes"): 500,
}


@dataclass(frozen=True)
class FieldSettings:
    """Company settings that field rules read (a single row in the back office)."""

    timezone: str = "Asia/Jakarta"
    operational_start: str = "08:00:00"
    operational_end: str = "21:00:00"
    checkin_radius_meters: float = 100.0
    minimum_visit_minutes: int = 5
    fake_gps_block_enabled: bool = True


DEFAULT_SETTINGS = FieldSettings()

# Mean earth radius used by the geofence, in metres.
EARTH_RADIUS_METERS = 6371000.0
