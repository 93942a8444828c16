"""Streaming jobs equal their batch forms across micro-batches and a restart.

The table under test is split by arrival time into several files; the first
half is streamed, the job stops, the rest arrives, and the job restarts from
its checkpoint. The final output must equal the batch job over the whole table.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from routebook.operators import field, inventory
from routebook.sources import requests as rq
from routebook.sources.tables import SNAPSHOT_TABLES, Snapshot
from routebook.streaming import jobs as streams
from tests.conftest import data_dir, rows_of_spark


def staged_source(scale: str, table: str, order_col: str, parts: int = 4):
    """A source folder whose ``table`` is a folder of files split by ``order_col``;
    returns (folder, list of chunk tables in arrival order)."""
    src = data_dir(scale)
    folder = tempfile.mkdtemp(prefix="run-stream-")
    for name in SNAPSHOT_TABLES + ("field_requests",):
        if name != table:
            os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by(order_col)
    os.makedirs(os.path.join(folder, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    chunks = [data.slice(i * step, step) for i in range(parts)]
    return folder, chunks


def add_chunk(folder: str, table: str, index: int, chunk) -> None:
    pq.write_table(chunk, os.path.join(folder, f"{table}.parquet", f"part-{index:04d}.parquet"))


def run_in_two_sessions(folder, table, chunks, job):
    out = tempfile.mkdtemp(prefix="run-out-")
    ck = os.path.join(out, "checkpoint")
    half = len(chunks) // 2
    for i, c in enumerate(chunks[:half]):
        add_chunk(folder, table, i, c)
    job(folder, os.path.join(out, "sink"), ck)
    for i, c in enumerate(chunks[half:], start=half):
        add_chunk(folder, table, i, c)
    return job(folder, os.path.join(out, "sink"), ck)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_stock_balances_equals_batch(spark, scale):
    folder, chunks = staged_source(scale, "stock_movements", "created_at")
    got = run_in_two_sessions(folder, "stock_movements", chunks, lambda f, o, c: streams.stream_stock_balances(
        spark, f, o, c, max_files=1))
    want = inventory.stock_balances(Snapshot(spark, data_dir(scale))["stock_movements"])
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_parse_requests_equals_batch(spark, scale):
    folder, chunks = staged_source(scale, "field_requests", "logged_at")
    got = run_in_two_sessions(folder, "field_requests", chunks, lambda f, o, c: streams.stream_parse_requests(
        spark, f, o, c, max_files=1))
    want = rq.parse_field_requests(spark, data_dir(scale))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_visit_sessions_equals_batch(spark):
    scale = "sf0.001"
    folder, chunks = staged_source(scale, "field_requests", "logged_at")
    sinks = []

    def job(source, out, checkpoint):
        sinks.append(out)
        return streams.stream_visit_sessions(spark, source, out, checkpoint, max_files=1)

    got = run_in_two_sessions(folder, "field_requests", chunks, job)
    t = Snapshot(spark, data_dir(scale))
    events = field.session_events(rq.parse_kinds(t["field_requests"], ["visit_checkin", "visit_checkout"]), t)
    want = field.visit_sessions(rq.parse_kinds(t["field_requests"], ["visit_checkin"]), t, events=events)
    assert rows_of_spark(got) == rows_of_spark(want)
    verdicts = streams.read_visit_verdicts(spark, sinks[-1])
    assert rows_of_spark(verdicts) == rows_of_spark(events.select(*verdicts.columns))
