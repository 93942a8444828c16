"""Data-quality checks over one snapshot. Each returns the offending rows;
no rows means the check passes.

Unique-key and foreign-key checks are driven by declarative key lists, so a
new constraint is one more entry. Each reads every table once and finds its
violations with an aggregation by key value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.functions.text import text_key
from routebook.operators import finance, fulfilment, inventory
from routebook.schemas import ENUMS, MAX_LENGTHS, SNAPSHOT_TABLES


def check_negative_stock(t) -> DataFrame:
    """Location and product balances below zero."""
    return inventory.stock_balances(t["stock_movements"]).filter(F.col("qty") < 0)


def check_unrecorded_commits(t) -> DataFrame:
    """COMMITTED reservations with no SALE movement for that order and product."""
    committed = inventory.reservation_rows(t["order_headers"]).filter(F.col("status") == "COMMITTED")
    sales = (t["stock_movements"]
             .filter((F.col("movement_type") == "SALE") & (F.col("reference_type") == "ORDER"))
             .select(F.col("reference_id").alias("order_id"), "product_id"))
    return (committed.join(sales, ["order_id", "product_id"], "left_anti")
            .select("reservation_id", "order_id", "stock_location_id", "product_id", "qty"))


check_overpaid_invoices = finance.check_overpaid_invoices
check_excess_returns = fulfilment.check_excess_returns


# --- unique keys -------------------------------------------------------------

def elements(path: str, build) -> Column:
    """An array of ``build(parent, own)`` for every element that a row holds at ``path``.

    Both arguments look up a field by name: ``own`` in the element and
    ``parent`` in what holds it. The empty path stands for the row itself.
    """
    if not path:
        return F.array(build(None, F.col))
    outer, _, inner = path.partition(".")
    if not inner:
        return F.transform(outer, lambda x: build(F.col, x.__getitem__))
    return joined(F.transform(outer, lambda x: F.transform(
        x[inner], lambda y: build(x.__getitem__, y.__getitem__))))


def joined(arrays: Column) -> Column:
    """The elements of an array's arrays; missing ones count as empty."""
    return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))


# (table, path of the rows in it, name of those rows, key columns). Columns
# that end in _id are numbers, all others text.
UNIQUE_KEYS = [
    ("areas", "", "areas", ["code"]),
    ("products", "", "products", ["sku"]),
    ("staff", "", "staff", ["username"]),
    ("staff", "", "staff", ["sales_id"]),
    ("staff", "", "staff", ["employee_code"]),
    ("outlets", "", "outlets", ["code"]),
    ("stock_locations", "", "stock_locations", ["code"]),
    ("visits", "", "visits", ["active_sales_id"]),
    ("order_headers", "", "order_headers", ["order_number"]),
    ("order_headers", "reservations", "reservations", ["order_id", "stock_location_id", "product_id"]),
    ("order_items", "", "order_items", ["order_id", "product_id"]),
    ("stock_movements", "", "stock_movements", ["movement_number"]),
    ("deliveries", "", "deliveries", ["delivery_number"]),
    ("deliveries", "lines", "delivery_lines", ["delivery_id", "product_id"]),
    ("deliveries", "returns", "returns", ["return_number"]),
    ("deliveries", "returns.lines", "return_lines", ["return_id", "product_id"]),
    ("invoices", "", "invoices", ["invoice_number"]),
    ("invoices", "payments", "payments", ["payment_number"]),
    ("invoices", "payments", "payments", ["idempotency_key"]),
]

# The key column of nested rows that is their parent's id.
PARENT_IDS = {"reservations": "order_id", "delivery_lines": "delivery_id", "return_lines": "return_id"}

# Tables with numeric keys only, which hash aggregation can count.
NUMBER_KEYED = ("visits", "order_items")
TEXT_KEYED = tuple(name for name in SNAPSHOT_TABLES if name not in NUMBER_KEYED)
NUMBERS = ["first", "second", "third"]


def _key_value(key: int):
    _, _, name, columns = UNIQUE_KEYS[key]

    def build(parent, own):
        values = [parent("id") if c == PARENT_IDS.get(name) else own(c) for c in columns]
        is_text = not columns[0].endswith("_id")
        numbers = [] if is_text else values
        numbers = numbers + [F.lit(None)] * (len(NUMBERS) - len(numbers))
        return F.struct(F.lit(key).alias("key"), (values[0] if is_text else F.lit(None)).cast("string").alias("text"),
                        *[v.cast("bigint").alias(n) for v, n in zip(numbers, NUMBERS)],
                        reduce(lambda a, b: a & b, [v.isNotNull() for v in values]).alias("complete"))
    return build


def key_values(rows: DataFrame, table: str, *keep: str) -> DataFrame:
    """Every value of a table's unique keys, from one pass over its rows."""
    if table == "visits":
        rows = rows.withColumn("active_sales_id", F.when(F.col("status") == "ACTIVE", F.col("sales_id")))
    values = [elements(path, _key_value(key)) for key, (source, path, _, _) in enumerate(UNIQUE_KEYS)
              if source == table]
    return rows.select(*keep, F.inline(joined(F.array(*values)))).filter("complete").drop("complete")


def check_unique_keys(t) -> DataFrame:
    """Every key value held by more than one row, per declared unique key.

    Text keys compare ignoring case, accents and trailing spaces and show
    their smallest spelling; a row with any NULL key part never collides.
    Each table is read once, whatever the number of its keys.
    """
    def repeated(tables: tuple[str, ...], *text: Column) -> DataFrame:
        values = reduce(DataFrame.unionByName, [key_values(t[name], name) for name in tables])
        return (values.groupBy("key", *NUMBERS, *text)
                .agg(F.count(F.lit(1)).alias("count"), F.min("text").alias("spelling"))
                .filter(F.col("count") > 1).select("key", *NUMBERS, "spelling", "count"))

    names = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit("+".join(columns)).alias("key_name"))
                      for _, _, name, columns in UNIQUE_KEYS])
    return (repeated(NUMBER_KEYED).unionByName(repeated(TEXT_KEYED, text_key("text").alias("compared")))
            .withColumn("name", names[F.col("key")])
            .select("name.table_name", "name.key_name",
                    F.coalesce("spelling", F.concat_ws("|", *[F.col(n).cast("string") for n in NUMBERS]))
                    .alias("key_value"), "count"))


# --- foreign keys ------------------------------------------------------------

# (child table, column path, parent table, parent column)
FOREIGN_KEYS = [
    ("visits", "sales_id", "staff", "sales_id"),
    ("order_headers", "sales_id", "staff", "sales_id"),
    ("deliveries", "sales_id", "staff", "sales_id"),
    ("invoices", "sales_id", "staff", "sales_id"),
    ("stock_locations", "sales_id", "staff", "sales_id"),
    ("outlets", "assignments.sales_id", "staff", "sales_id"),
    ("visits", "outlet_id", "outlets", "id"),
    ("order_headers", "outlet_id", "outlets", "id"),
    ("deliveries", "outlet_id", "outlets", "id"),
    ("invoices", "outlet_id", "outlets", "id"),
    ("order_items", "product_id", "products", "id"),
    ("stock_movements", "product_id", "products", "id"),
    ("order_headers", "reservations.product_id", "products", "id"),
    ("outlets", "listings.product_id", "products", "id"),
    ("deliveries", "lines.product_id", "products", "id"),
    ("deliveries", "returns.lines.product_id", "products", "id"),
    ("order_headers", "visit_id", "visits", "id"),
    ("order_items", "order_id", "order_headers", "id"),
    ("deliveries", "order_id", "order_headers", "id"),
    ("invoices", "delivery_id", "deliveries", "id"),
    ("stock_movements", "from_location_id", "stock_locations", "id"),
    ("stock_movements", "to_location_id", "stock_locations", "id"),
    ("order_headers", "reservations.stock_location_id", "stock_locations", "id"),
    ("deliveries", "returns.warehouse_location_id", "stock_locations", "id"),
    ("order_headers", "approved_by", "staff", "id"),
    ("stock_movements", "created_by", "staff", "id"),
    ("deliveries", "created_by", "staff", "id"),
    ("deliveries", "returns.created_by", "staff", "id"),
    ("invoices", "created_by", "staff", "id"),
    ("invoices", "payments.created_by", "staff", "id"),
    ("staff", "area_ids", "areas", "id"),
]


PARENTS = sorted({(parent, column) for _, _, parent, column in FOREIGN_KEYS})
# The references to each parent key, in the order of their counters.
REFERENCES = [[(child, path) for child, path, *key in FOREIGN_KEYS if tuple(key) == parent] for parent in PARENTS]
COUNTERS = [f"references_{n}" for n in range(max(map(len, REFERENCES)))]


def reference_values(rows: DataFrame, table: str, *keep: str) -> DataFrame:
    """A table's references and the keys that others refer to, from one pass over its rows.

    ``counter`` tells which reference to the parent key a value is; it is NULL
    for the parent's own keys.
    """
    def tagged(parent: int, counter: int | None, value: Column) -> Column:
        return F.struct(F.lit(parent).alias("parent"), F.lit(counter).cast("int").alias("counter"),
                        value.cast("bigint").alias("value"))

    def references(parent: int, counter: int, path: str) -> Column:
        if path == "area_ids":
            return F.transform(path, lambda v: tagged(parent, counter, v))
        holder, _, column = path.rpartition(".")
        return elements(holder, lambda _, own: tagged(parent, counter, own(column)))

    values = [F.array(tagged(n, None, F.col(column))) for n, (parent, column) in enumerate(PARENTS) if parent == table]
    values += [references(n, counter, path) for n, listed in enumerate(REFERENCES)
               for counter, (child, path) in enumerate(listed) if child == table]
    return rows.select(*keep, F.inline(joined(F.array(*values)))).filter(F.col("value").isNotNull())


def reference_counts(weight: Column) -> list[Column]:
    """How often a value occurs as the parent's key (``known``) and in each reference to it."""
    counted = [F.sum(F.when(F.col("counter") == n, weight).otherwise(0)).alias(c) for n, c in enumerate(COUNTERS)]
    return [F.sum(F.when(F.col("counter").isNull(), weight).otherwise(0)).alias("known"), *counted]


def check_foreign_keys(t) -> DataFrame:
    """Each distinct non-NULL reference value with no parent row.

    Every table is read once for its references and its own keys, and one
    aggregation by parent and value finds the values that no parent has.
    """
    values = reduce(DataFrame.unionByName, [reference_values(t[name], name) for name in SNAPSHOT_TABLES])
    dangling = values.groupBy("parent", "value").agg(*reference_counts(F.lit(1))).filter("known = 0")
    names = F.array(*[F.array(*[F.struct(F.lit(child).alias("table_name"), F.lit(path).alias("column_name"))
                                for child, path in listed]) for listed in REFERENCES])
    used = F.filter(names[F.col("parent")],
                    lambda _, n: F.get(F.array(*COUNTERS), n) > 0)
    return dangling.select(F.inline(used), "value").select("table_name", "column_name", "value")


# --- column domains ----------------------------------------------------------

# Columns each table promises never to leave NULL.
REQUIRED = {
    "areas": ["code", "created_at", "id", "is_active", "name", "updated_at"],
    "products": ["cost_price", "created_at", "id", "is_active", "name", "sell_price", "sku", "unit", "updated_at"],
    "staff": ["area_ids", "created_at", "full_name", "id", "is_active", "role_code", "username"],
    "outlets": ["assignments", "code", "created_at", "id", "is_active", "latitude", "listings", "longitude",
                "name", "updated_at", "visit_route"],
    "stock_locations": ["code", "created_at", "id", "is_active", "location_type", "name"],
    "visits": ["checkin_at", "checkin_latitude", "checkin_longitude", "checkin_photo_path", "created_at",
               "distance_meters", "id", "mock_location_detected", "outlet_id", "sales_id", "status",
               "updated_at", "visit_date"],
    "order_headers": ["created_at", "discount_total", "grand_total", "id", "order_number", "order_type",
                      "outlet_id", "reservations", "sales_id", "status", "submitted_at", "subtotal",
                      "updated_at", "visit_id"],
    "order_items": ["created_at", "discount_amount", "discount_percent", "id", "line_total", "order_id",
                    "product_id", "qty", "unit_price"],
    "stock_movements": ["created_at", "id", "movement_number", "movement_type", "product_id", "qty"],
    "deliveries": ["created_at", "created_by", "delivery_number", "id", "lines", "order_id", "outlet_id",
                   "returns", "sales_id", "status"],
    "invoices": ["created_at", "created_by", "delivery_id", "discount_total", "grand_total", "id",
                 "invoice_date", "invoice_number", "outlet_id", "paid_total", "payments", "sales_id", "status",
                 "subtotal"],
}


def _domain_rules(table: str) -> list:
    """(column label, rule, failing-condition) for the top-level columns of a table."""
    rules = []
    for col in REQUIRED.get(table, []):
        rules.append((col, "required", F.col(col).isNull()))
    for (tab, col), values in ENUMS.items():
        if tab == table and "." not in col:
            rules.append((col, "enum", F.col(col).isNotNull() & ~F.col(col).isin(*values)))
    for (tab, col), limit in MAX_LENGTHS.items():
        if tab == table and "." not in col:
            rules.append((col, "length", F.char_length(F.col(col)) > F.lit(limit)))
    return rules


def _outside_enum(field: str, values: tuple[str, ...]):
    return lambda e: e[field].isNotNull() & ~e[field].isin(*values)


def _too_long(field: str, limit: int):
    return lambda e: F.char_length(e[field]) > F.lit(limit)


def _nested_rules(table: str) -> list:
    """(array, column label, rule, element predicate) for nested enum and length rules."""
    rules = []
    for (tab, col), values in ENUMS.items():
        if tab == table and "." in col:
            arr, field = col.split(".")
            rules.append((arr, col, "enum", _outside_enum(field, values)))
    for (tab, col), limit in MAX_LENGTHS.items():
        if tab == table and "." in col:
            arr, field = col.split(".")
            rules.append((arr, col, "length", _too_long(field, limit)))
    return rules


def check_column_domains(t) -> DataFrame:
    """NULLs in required columns, values outside enums and over-long text.

    One pass per table: every row builds the array of rules it breaks, and
    only the failures are exploded to (table_name, row_id, column_name, rule).
    """
    tables = list(REQUIRED)
    parts = []
    for table in tables:
        checks = [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                  for col, rule, cond in _domain_rules(table)]
        checks += [F.when(F.exists(F.col(arr), pred),
                          F.struct(F.lit(label).alias("column_name"), F.lit(rule).alias("rule")))
                   for arr, label, rule, pred in _nested_rules(table)]
        failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
        parts.append(t[table].select(F.col("id").alias("row_id"), F.explode(failed).alias("f"))
                     .select(F.lit(table).alias("table_name"), "row_id", "f.column_name", "f.rule"))
    return reduce(DataFrame.unionByName, parts)


# --- scorecard ---------------------------------------------------------------

SCORED_CHECKS = ("check_negative_stock", "check_unrecorded_commits", "check_overpaid_invoices",
                 "check_excess_returns", "check_unique_keys", "check_foreign_keys")


def data_quality_summary(t) -> DataFrame:
    """One row per data-quality check: its number of offending rows and whether it passed."""
    checks = {
        "check_negative_stock": check_negative_stock,
        "check_unrecorded_commits": check_unrecorded_commits,
        "check_overpaid_invoices": check_overpaid_invoices,
        "check_excess_returns": check_excess_returns,
        "check_unique_keys": check_unique_keys,
        "check_foreign_keys": check_foreign_keys,
    }
    parts = [checks[name](t).agg(F.count(F.lit(1)).alias("violations"))
             .select(F.lit(name).alias("check_name"), "violations") for name in SCORED_CHECKS]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("check_name", "violations", (F.col("violations") == 0).alias("passed"))


# Reference SQL (DuckDB).
UNRECORDED_COMMITS_SQL = """
SELECT r.id AS reservation_id, o.id AS order_id, r.stock_location_id, r.product_id, r.qty
FROM (SELECT id, unnest(reservations) AS r FROM order_headers) o
WHERE r.status = 'COMMITTED'
  AND NOT EXISTS (SELECT 1 FROM stock_movements m
                  WHERE m.reference_type = 'ORDER' AND m.reference_id = o.id
                    AND m.product_id = r.product_id AND m.movement_type = 'SALE')
"""


def _key_sql(table: str, key_name: str, source: str, cols: list[str], text_cols: set[str]) -> str:
    groups = ", ".join(f"lower(strip_accents(rtrim({c}, ' ')))" if c in text_cols else c for c in cols)
    shown = ", ".join(f"min({c})" if c in text_cols else f"CAST(min({c}) AS VARCHAR)" for c in cols)
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{key_name}' AS key_name, concat_ws('|', {shown}) AS key_value, "
            f"count(*)::BIGINT AS count FROM {source} WHERE {present} GROUP BY {groups} HAVING count(*) > 1")


# Reference SQL (DuckDB): every declared unique key, one SELECT per key.
UNIQUE_KEYS_SQL = "\nUNION ALL\n".join([
    _key_sql("areas", "code", "areas", ["code"], {"code"}),
    _key_sql("products", "sku", "products", ["sku"], {"sku"}),
    _key_sql("staff", "username", "staff", ["username"], {"username"}),
    _key_sql("staff", "sales_id", "staff", ["sales_id"], set()),
    _key_sql("staff", "employee_code", "staff", ["employee_code"], {"employee_code"}),
    _key_sql("outlets", "code", "outlets", ["code"], {"code"}),
    _key_sql("stock_locations", "code", "stock_locations", ["code"], {"code"}),
    _key_sql("visits", "active_sales_id", "(SELECT sales_id AS active_sales_id FROM visits WHERE status = 'ACTIVE')",
             ["active_sales_id"], set()),
    _key_sql("order_headers", "order_number", "order_headers", ["order_number"], {"order_number"}),
    _key_sql("order_items", "order_id+product_id", "order_items", ["order_id", "product_id"], set()),
    _key_sql("reservations", "order_id+stock_location_id+product_id",
             "(SELECT id AS order_id, r.stock_location_id, r.product_id "
             "FROM (SELECT id, unnest(reservations) AS r FROM order_headers))",
             ["order_id", "stock_location_id", "product_id"], set()),
    _key_sql("stock_movements", "movement_number", "stock_movements", ["movement_number"], {"movement_number"}),
    _key_sql("deliveries", "delivery_number", "deliveries", ["delivery_number"], {"delivery_number"}),
    _key_sql("delivery_lines", "delivery_id+product_id",
             "(SELECT id AS delivery_id, l.product_id FROM (SELECT id, unnest(lines) AS l FROM deliveries))",
             ["delivery_id", "product_id"], set()),
    _key_sql("returns", "return_number", "(SELECT r.return_number FROM (SELECT unnest(returns) AS r FROM deliveries))",
             ["return_number"], {"return_number"}),
    _key_sql("return_lines", "return_id+product_id",
             "(SELECT r.id AS return_id, l.product_id FROM (SELECT unnest(returns) AS r FROM deliveries), "
             "unnest(r.lines) AS u(l))", ["return_id", "product_id"], set()),
    _key_sql("invoices", "invoice_number", "invoices", ["invoice_number"], {"invoice_number"}),
    _key_sql("payments", "payment_number",
             "(SELECT p.payment_number FROM (SELECT unnest(payments) AS p FROM invoices))",
             ["payment_number"], {"payment_number"}),
    _key_sql("payments", "idempotency_key",
             "(SELECT p.idempotency_key FROM (SELECT unnest(payments) AS p FROM invoices))",
             ["idempotency_key"], {"idempotency_key"}),
])


def _reference_values_sql(table: str, path: str) -> str:
    steps = path.split(".")
    if path == "area_ids":
        return f"(SELECT unnest(area_ids) AS value FROM {table})"
    if len(steps) == 1:
        return f"(SELECT {path} AS value FROM {table})"
    if len(steps) == 2:
        return f"(SELECT x.{steps[1]} AS value FROM (SELECT unnest({steps[0]}) AS x FROM {table}))"
    return (f"(SELECT y.{steps[2]} AS value FROM (SELECT unnest({steps[0]}) AS x FROM {table}), "
            f"unnest(x.{steps[1]}) AS u(y))")


# Reference SQL (DuckDB): one anti-join per declared reference.
FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{child}' AS table_name, '{path}' AS column_name, CAST(v.value AS BIGINT) AS value "
    f"FROM {_reference_values_sql(child, path)} v WHERE v.value IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{parent_col} = v.value)"
    for child, path, parent, parent_col in FOREIGN_KEYS)

# Reference SQL (DuckDB): the scorecard over the checks' own SQL.
DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*)::BIGINT AS violations, count(*) = 0 AS passed FROM ({sql})"
    for name, sql in [
        ("check_negative_stock", inventory.NEGATIVE_STOCK_SQL),
        ("check_unrecorded_commits", UNRECORDED_COMMITS_SQL),
        ("check_overpaid_invoices", finance.OVERPAID_INVOICES_SQL),
        ("check_excess_returns", fulfilment.EXCESS_RETURNS_SQL),
        ("check_unique_keys", UNIQUE_KEYS_SQL),
        ("check_foreign_keys", FOREIGN_KEYS_SQL),
    ])
