"""Requests with extreme or broken content get a verdict and leave their neighbours alone. All of them are made up for the test."""

import datetime as dt
from collections import namedtuple

from routebook.functions.body import decode_body
from routebook.operators import field
from routebook.operators.approx import estimated_distinct
from routebook.sources import requests as rq
from routebook.sources.tables import Snapshot
from routebook.streaming import jobs as streams

Event = namedtuple("Event", "kind request_id sec ok reason")


def test_half_a_character_makes_a_body_invalid():
    assert decode_body("application/json", '{"notes": "\\ud800"}', "payment")["valid"] is False
    assert decode_body("application/json", '{"notes": "\\ud83d\\ude00"}', "payment")["valid"] is True


def test_every_open_visit_must_be_closed_before_the_next_check_in():
    rows = [Event("open", 1, 0, True, None), Event("open", 2, 10, True, None), Event("checkin", 5, 400, True, None),
            Event("checkout", 6, 500, True, None), Event("checkin", 7, 600, True, None),
            Event("checkout", 8, 700, True, None), Event("checkin", 9, 800, True, None)]
    got = [(r[0], r[2], r[3], r[6]) for r in field._session_fold(300)(rows)]
    assert got == [(5, False, "visit_already_open", None), (6, True, None, 2), (7, False, "visit_already_open", None),
                   (8, True, None, 1), (9, True, None, None)]


def test_an_empty_log_can_be_staged(spark, small_dir, tmp_path):
    empty = rq.parse_requests(Snapshot(spark, small_dir)["field_requests"].limit(0))
    assert rq.stage_by_kind(empty, str(tmp_path / "log")).count() == 0


def test_rows_logged_weeks_late_are_still_parsed(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/field_requests.parquet")
    rows = log.dropDuplicates(["request_id"]).orderBy("request_id").limit(6).collect()
    late = [r.asDict() | {"logged_at": r["logged_at"] - dt.timedelta(days=40)} for r in rows[3:]]
    source = str(tmp_path / "in" / "field_requests.parquet")
    where = (spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    spark.createDataFrame(rows[:3], log.schema).write.parquet(source)
    streams.stream_parse_requests(*where)
    spark.createDataFrame(late, log.schema).write.mode("append").parquet(source)
    got = {r["request_id"] for r in streams.stream_parse_requests(*where).collect()}
    assert got == {r["request_id"] for r in rows}


def test_small_groups_are_counted_within_five_percent(spark):
    groups = spark.range(20_000).selectExpr("id % 1000 AS g", "id AS v").groupBy("g").agg(estimated_distinct("v").alias("n"))
    assert groups.filter("abs(n - 20) > 1").count() == 0
