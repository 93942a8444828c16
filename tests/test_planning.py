"""Call plans, demand forecasts, aging, reconciliation and travel checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from routebook.functions.periods import Period
from routebook.operators import field, finance, planning, reconcile
from routebook.sources.tables import Snapshot
from tests.builders import outlet_row, snapshot, staff_row
from tests.conftest import assert_same_rows, data_dir, duck_connect

AS_OF = dt.date(2025, 12, 31)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("build,sql", [
    (lambda t: finance.receivables_aging(t, AS_OF), finance.RECEIVABLES_AGING_SQL.format(as_of=AS_OF)),
    (reconcile.reconcile_stored_totals, reconcile.STORED_TOTALS_SQL),
    (lambda t: field.impossible_travel(t, 120), field.IMPOSSIBLE_TRAVEL_SQL.format(max_speed_kmh=120)),
], ids=["aging", "stored totals", "travel"])
def test_matches_sql(spark, scale, build, sql):
    folder = data_dir(scale)
    result = build(Snapshot(spark, folder))
    assert result.count() > 0
    doubles = [c for c, kind in result.dtypes if kind == "double"]
    shown = ", ".join(f"round({c}, 3) AS {c}" if c in doubles else c for c in result.columns)
    rounded = result.select(*[F.round(c, 3).alias(c) if c in doubles else c for c in result.columns])
    assert_same_rows(rounded, duck_connect(folder), f"SELECT {shown} FROM ({sql})")


def test_route_plan_follows_visit_routes(spark):
    outlets = [outlet_row(1, "1", "1", reps=[7, 7]), outlet_row(2, "1", "1", reps=[7], visit_route="ODD"),
               outlet_row(3, "1", "1", reps=[7, 8], visit_route="EVEN"),
               outlet_row(4, "1", "1", reps=[7], visit_route="CUSTOM"),
               outlet_row(5, "1", "1", reps=[7], is_active=False)]
    t = snapshot(spark, outlets=outlets, staff=[staff_row(1, sales_id=7), staff_row(2, sales_id=8, rep_active=False)])
    plan = planning.route_plan(t, Period.of("2026-01-30", "2026-02-02")).collect()
    got = sorted((r["plan_date"].isoformat(), r["sales_id"], r["sequence_no"], r["outlet_id"]) for r in plan)
    assert got == [("2026-01-30", 7, 1, 1), ("2026-01-30", 7, 2, 3), ("2026-01-31", 7, 1, 1), ("2026-01-31", 7, 2, 2),
                   ("2026-02-01", 7, 1, 1), ("2026-02-01", 7, 2, 2), ("2026-02-02", 7, 1, 1), ("2026-02-02", 7, 2, 3)]


def test_forecast_beats_last_month_and_sees_no_later_orders(spark):
    t = Snapshot(spark, data_dir("sf0.1"))
    months = dt.date(2025, 1, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    december = {r["product_id"]: r for r in planning.forecast_demand(t, *months).filter("actual IS NOT NULL").collect()}
    november = {r["product_id"]: float(r["qty"]) for r in
                planning.product_demand(t).filter(F.col("month") == dt.date(2025, 11, 1)).collect()}
    error = sum(abs(r["forecast"] - float(r["actual"])) for r in december.values())
    naive = sum(abs(november.get(p, 0) - float(r["actual"])) for p, r in december.items())
    assert error <= 0.95 * naive

    earlier = t.override("order_headers", t["order_headers"].filter(F.col("submitted_at") < F.lit(months[1])))
    again = planning.forecast_demand(earlier, *months).filter("actual IS NOT NULL").collect()
    assert {r["product_id"]: pytest.approx(r["forecast"]) for r in again} == {
        p: r["forecast"] for p, r in december.items()}
