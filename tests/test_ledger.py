"""Ledger, fulfilment, finance views and checks against DuckDB SQL."""

import pytest

from routebook.operators import checks, finance, inventory
from routebook.sources.tables import Snapshot
from tests.conftest import assert_same_rows, duck_connect


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_run_and_summary_counts_them(spark, scale):
    from tests.conftest import data_dir
    t = Snapshot(spark, data_dir(scale))
    summary = {r["check_name"]: r["violations"] for r in checks.data_quality_summary(t).collect()}
    assert set(summary) == set(checks.SCORED_CHECKS)
    assert summary["check_unique_keys"] == checks.check_unique_keys(t).count()
    assert summary["check_foreign_keys"] == checks.check_foreign_keys(t).count()
    assert checks.check_column_domains(t).count() >= 0


def test_location_inventory_lists_are_sorted(spark, mid_dir):
    t = Snapshot(spark, mid_dir)
    rows = inventory.location_inventory(t).collect()
    active = t["stock_locations"].filter("is_active").count()
    assert len(rows) == active
    for r in rows:
        names = [(e["name"], e["product_id"]) for e in r["stock"]]
        assert names == sorted(names)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["unique", "foreign", "summary", "profiles"])
def test_checks_match_sql(spark, scale, name):
    from routebook.operators import access
    from tests.conftest import data_dir
    build, sql = {
        "unique": (checks.check_unique_keys, checks.UNIQUE_KEYS_SQL),
        "foreign": (checks.check_foreign_keys, checks.FOREIGN_KEYS_SQL),
        "summary": (checks.data_quality_summary, checks.DATA_QUALITY_SUMMARY_SQL),
        "profiles": (access.user_profiles, access.USER_PROFILES_SQL),
    }[name]
    folder = data_dir(scale)
    assert_same_rows(build(Snapshot(spark, folder)), duck_connect(folder), sql)
