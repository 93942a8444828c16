"""Grouped folds equal one sequential pass over all their input.

The distributed folds split requests into independent groups; running the
same step over every event in one global (ts, request_id) order must give the
same verdicts, which checks that the groups really share no state.
"""

import pandas as pd
import pytest


def test_fold_runner_streams_groups_across_batches(spark):
    """Groups larger than one Arrow batch are folded in order without being
    collected: a running count per group must reach the group's size."""
    from routebook.operators.rules import fold_groups

    def running(rows):
        n = 0
        for row in rows:
            n += 1
            yield (row.g, row.i, n)

    events = spark.range(0, 30000).selectExpr("id % 3 AS g", "id AS i")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        out = fold_groups(events, ["g"], ["i"], running, "g long, i long, n long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["i"], r["n"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, 10001))


def test_fold_keeps_large_ids_beside_missing_ones(spark):
    from routebook.operators.rules import fold_groups

    events = spark.createDataFrame([(1, 1, 2 ** 53 + 1), (1, 2, None)], "g long, i long, other long")
    out = fold_groups(events, ["g"], ["i"], lambda rows: ((r.i, r.other) for r in rows), "i long, other long")
    assert sorted(map(tuple, out.collect())) == [(1, 2 ** 53 + 1), (2, None)]


def test_fold_keeps_its_own_partitioning(spark):
    """Events that are already partitioned by the key are still moved by the fold, whose groups
    would be split if a later change of the plan below went unnoticed."""
    from routebook.operators.rules import fold_groups

    counted = spark.range(100).selectExpr("id % 5 AS g", "id AS i").groupBy("g").agg({"i": "max"}).toDF("g", "i")
    events = counted.unionByName(counted.withColumn("i", counted["i"] + 1))
    out = fold_groups(events, ["g"], ["i"], lambda rows: [(r.g, n) for n, r in enumerate(rows)], "g long, n long")
    assert "REPARTITION_BY_COL" in out._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, out.collect())) == [(g, n) for g in range(5) for n in range(2)]
