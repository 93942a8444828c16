"""Entitlements as data: user profiles, permissions and request authorisation.

Roles grant permissions through a fixed table (18 permissions, 5 roles). It
is a constant of the application, so it is a literal DataFrame whose size is
bounded by the permission list and can safely be broadcast into joins with
users and requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Permission catalogue: (code, name, module).
PERMISSIONS = [
    ("dashboard.view", "View Dashboard", "dashboard"),
    ("users.manage", "Manage Users", "users"),
    ("masters.manage", "Manage Master Data", "masters"),
    ("sales.manage", "Manage Salesmen", "sales"),
    ("outlets.view", "View Outlets", "outlets"),
    ("outlets.manage", "Manage Outlets", "outlets"),
    ("visits.create", "Create Visit", "visits"),
    ("visits.checkout", "Checkout Visit", "visits"),
    ("orders.create", "Create Order", "orders"),
    ("orders.view", "View Orders", "orders"),
    ("orders.approve", "Approve Orders", "orders"),
    ("inventory.view", "View Inventory", "inventory"),
    ("inventory.manage", "Manage Inventory", "inventory"),
    ("finance.manage", "Manage Finance", "finance"),
    ("finance.approve", "Approve Finance Settlement", "finance"),
    ("reports.view", "View Reports", "reports"),
    ("reports.export", "Export Reports", "reports"),
    ("audit.view", "View Audit Log", "audit"),
]

# Roles other than OWNER (which holds every permission) that hold each permission.
GRANTS = {
    "dashboard.view": ("ADMIN", "SUPERVISOR", "SALES", "WAREHOUSE"),
    "users.manage": ("ADMIN",),
    "masters.manage": ("ADMIN",),
    "sales.manage": ("ADMIN", "SUPERVISOR"),
    "outlets.view": ("ADMIN", "SUPERVISOR", "SALES"),
    "outlets.manage": ("ADMIN",),
    "visits.create": ("ADMIN", "SUPERVISOR", "SALES"),
    "visits.checkout": ("ADMIN", "SUPERVISOR", "SALES"),
    "orders.create": ("ADMIN", "SUPERVISOR", "SALES"),
    "orders.view": ("ADMIN", "SUPERVISOR", "SALES"),
    "orders.approve": ("ADMIN", "SUPERVISOR"),
    "inventory.view": ("ADMIN", "SUPERVISOR", "SALES", "WAREHOUSE"),
    "inventory.manage": ("ADMIN", "WAREHOUSE"),
    "finance.manage": ("ADMIN", "SUPERVISOR", "SALES"),
    "finance.approve": ("ADMIN", "SUPERVISOR"),
    "reports.view": (),
    "reports.export": (),
    "audit.view": ("ADMIN",),
}

# What each request kind requires: (permission or None, role that is required or None).
REQUEST_ACCESS = {
    "attendance_checkin": (None, "SALES"),
    "attendance_checkout": (None, "SALES"),
    "plan_call": ("masters.manage", None),
    "visit_checkin": ("visits.create", None),
    "visit_checkout": ("visits.checkout", None),
    "order_create": ("orders.create", None),
    "order_approve": ("orders.approve", None),
    "stock_reserve": ("orders.create", None),
    "stock_commit": ("orders.approve", None),
    "stock_movement": ("inventory.manage", None),
    "loading": ("inventory.manage", None),
    "delivery": ("orders.create", None),
    "return": ("inventory.manage", None),
    "invoice": ("finance.manage", None),
    "payment": ("finance.manage", None),
    "settlement": ("finance.manage", None),
    "settlement_decision": ("finance.approve", None),
    "area_create": ("masters.manage", None),
    "product_create": ("masters.manage", None),
    "rep_create": ("masters.manage", None),
    "outlet_create": ("masters.manage", None),
    "master_deactivate": ("masters.manage", None),
    "report": ("reports.view", "OWNER"),
    "kpi": ("reports.view", "OWNER"),
}

ROLES = ("OWNER", "ADMIN", "SUPERVISOR", "SALES", "WAREHOUSE")


def role_permissions(spark: SparkSession) -> DataFrame:
    """(role, code, name, module) for every grant."""
    rows = []
    for code, name, module in PERMISSIONS:
        for role in ("OWNER",) + GRANTS[code]:
            rows.append((role, code, name, module))
    return spark.createDataFrame(rows, "role string, code string, name string, module string")


def user_profiles(t) -> DataFrame:
    """Every active user with role and, when active, the rep profile's id.
    Credentials are never part of the table."""
    staff = t["staff"].filter(F.col("is_active"))
    return staff.select(F.col("id").alias("user_id"), "username", "full_name", "phone", "role_code",
                        F.when(F.coalesce(F.col("rep_active"), F.lit(False)), F.col("sales_id")).alias("sales_id"))


def effective_permissions(t) -> DataFrame:
    """Permissions each active user holds through their role, by user, module and code."""
    grants = F.broadcast(role_permissions(t.spark))
    users = t["staff"].filter(F.col("is_active")).select(F.col("id").alias("user_id"),
                                                         F.col("role_code").alias("role"))
    return (users.join(grants, "role")
            .select("user_id", "role", "module", "code", "name")
            .orderBy("user_id", "module", "code"))


def authorize_requests(parsed: DataFrame, t) -> DataFrame:
    """Audit the request log: for each request, was the requester an active
    user, holding the permission the action needs, with the role it requires?"""
    spark = t.spark
    needs = spark.createDataFrame([(k, p, r) for k, (p, r) in REQUEST_ACCESS.items()],
                                  "kind string, permission string, required_role string")
    grants = role_permissions(spark).select(F.col("role").alias("role_code"), F.col("code").alias("permission"),
                                            F.lit(True).alias("granted"))
    users = t["staff"].select(F.col("id").alias("user_id"), "role_code", F.col("is_active").alias("user_active"))
    df = (parsed.select("request_id", "ts", "user_id", "kind")
          .join(F.broadcast(needs), "kind", "left")
          .join(users, "user_id", "left")
          .join(F.broadcast(grants), ["role_code", "permission"], "left"))
    reason = (F.when(F.col("user_id").isNull(), "anonymous")
              .when(~F.coalesce(F.col("user_active"), F.lit(False)), "user_not_active")
              .when(F.col("permission").isNotNull() & ~F.coalesce(F.col("granted"), F.lit(False)), "missing_permission")
              .when(F.col("required_role").isNotNull() & (F.col("role_code") != F.col("required_role")),
                    "role_not_allowed"))
    return df.select("request_id", "ts", "user_id", "kind", "role_code", "permission", "required_role",
                     reason.isNull().alias("authorized"), reason.alias("reason"))



# Reference SQL (DuckDB).
USER_PROFILES_SQL = """
SELECT id AS user_id, username, full_name, phone, role_code, CASE WHEN rep_active THEN sales_id END AS sales_id
FROM staff WHERE is_active
"""
