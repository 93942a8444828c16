"""Reports and KPIs against independent DuckDB SQL over the same Parquet tables."""

import pytest

from routebook.functions.periods import Period
from routebook.operators import kpis, reports
from routebook.sources.tables import Snapshot
from tests.conftest import assert_same_rows, duck_connect

PERIOD = Period.of("2025-01-01", "2025-12-31")
CASES = [
    ("salesman", reports.report_by_salesman, reports.SALESMAN_REPORT_SQL),
    ("area", reports.report_by_area, reports.AREA_REPORT_SQL),
    ("channel", reports.report_by_channel, reports.CHANNEL_REPORT_SQL),
    ("sku", reports.report_by_sku, reports.SKU_REPORT_SQL),
    ("kpi_summary", kpis.kpi_summary, kpis.KPI_SUMMARY_SQL),
    ("kpi_calls", kpis.kpi_calls, kpis.KPI_CALLS_SQL),
    ("kpi_orders", kpis.kpi_orders, kpis.KPI_ORDERS_SQL),
    ("kpi_receivables", kpis.kpi_receivables, kpis.KPI_RECEIVABLES_SQL),
    ("kpi_returns", kpis.kpi_returns, kpis.KPI_RETURNS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, mid_dir, name, build, sql):
    t = Snapshot(spark, mid_dir)
    con = duck_connect(mid_dir)
    assert_same_rows(build(t, PERIOD), con, sql.format(**PERIOD.sql_params()))


def test_coverage_matches_sql(spark, mid_dir):
    t = Snapshot(spark, mid_dir)
    assert_same_rows(kpis.kpi_coverage(t), duck_connect(mid_dir), kpis.KPI_COVERAGE_SQL.format(**PERIOD.sql_params()))


def test_monthly_scorecard_matches_sql(spark, mid_dir):
    t = Snapshot(spark, mid_dir)
    assert_same_rows(reports.monthly_rep_scorecard(t, 2025), duck_connect(mid_dir),
                     reports.MONTHLY_SCORECARD_SQL.format(year=2025))


def test_monthly_scorecard_equals_monthly_reports(spark, small_dir):
    t = Snapshot(spark, small_dir)
    card = {(r["month"], r["id"]): r for r in reports.monthly_rep_scorecard(t, 2025).collect()}
    for month in (1, 6, 12):
        p = Period.month(2025, month)
        for r in reports.report_by_salesman(t, p).collect():
            c = card[(p.date_from, r["id"])]
            for m in reports.REP_MEASURES:
                assert c[m] == r[m]


def test_summary_of_empty_period_is_one_zero_row(spark, small_dir):
    t = Snapshot(spark, small_dir)
    rows = kpis.kpi_summary(t, Period.of("1990-01-01", "1990-01-31")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["actual_calls"] == 0 and r["order_value"] == 0 and r["strike_rate"] == 0
