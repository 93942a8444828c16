"""Jobs that read less, or more, than their operators ask for."""

from routebook.operators import field
from routebook.plans import jobs
from routebook.schemas import SNAPSHOT_TABLES
from routebook.sources import requests as rq
from routebook.sources.tables import Snapshot


def test_attendance_board_of_one_day_equals_that_of_the_whole_log(spark, mid_dir):
    t = Snapshot(spark, mid_dir)
    parsed = rq.parse_kinds(t["field_requests"], ["attendance_checkin", "attendance_checkout"])
    board = jobs.attendance_status(spark, mid_dir).collect()
    assert any(r["checkin_at"] for r in board)
    assert board == field.attendance_status(parsed, t, jobs.BOARD_DAY).collect()


def test_table_scan_reads_every_value(spark, small_dir):
    t = Snapshot(spark, small_dir)
    rows = {r["table_name"]: r for r in jobs.scan_domain_tables(spark, small_dir).collect()}
    assert set(rows) == set(SNAPSHOT_TABLES)
    areas = t["areas"].collect()
    assert rows["areas"]["row_count"] == len(areas)
    assert rows["areas"]["filled_values"] == sum(v is not None for r in areas for v in r)
