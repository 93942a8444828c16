"""The scorecard by day against one scorecard per rebuilt snapshot."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from routebook.operators import checks
from routebook.operators.daily_checks import data_quality_summary_by_day
from routebook.schemas import SNAPSHOT_TABLES
from routebook.sources.tables import Snapshot
from tests.conftest import data_dir


def snapshot_of(t, day):
    """The snapshot with all changes up to a day, rebuilt row by row."""
    latest = Window.partitionBy("table_name", "row_id").orderBy(F.desc("extract_day"), F.desc("id"))
    changes = (t["daily_changes"].filter(F.col("extract_day") <= F.lit(day))
               .withColumn("nth", F.row_number().over(latest)).filter("nth = 1"))
    then = t
    for name in SNAPSHOT_TABLES:
        mine = changes.filter(F.col("table_name") == name).select(F.col("row_id").alias("id"), F.col(name).alias("row"))
        kept = t[name].join(mine, "id", "left_anti")
        then = then.override(name, kept.unionByName(mine.filter("row IS NOT NULL").select("id", "row.*")))
    return then


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_the_scorecard_of_each_day(spark, scale):
    t = Snapshot(spark, data_dir(scale))
    rows = data_quality_summary_by_day(t).collect()
    days = sorted(r[0] for r in t["daily_changes"].select("extract_day").distinct().collect())
    assert len(rows) == len(days) * len(checks.SCORED_CHECKS)
    got = {(r["extract_day"], r["check_name"]): r for r in rows}
    for day in (days[0], days[len(days) // 2], days[-1]):
        for want in checks.data_quality_summary(snapshot_of(t, day)).collect():
            row = got[day, want["check_name"]]
            assert (row["violations"], row["passed"]) == (want["violations"], want["passed"]), (day, want)
    for name in checks.SCORED_CHECKS:
        assert got[days[0], name]["change"] is None
        for before, day in zip(days, days[1:]):
            assert got[day, name]["change"] == got[day, name]["violations"] - got[before, name]["violations"]
