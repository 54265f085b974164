"""What a job costs follows its rows, not how they are compressed or how many runs they come from."""

import datetime as dt
import os

from encore import schemas
from encore.operators import snapshots
from encore.sources.stages import RunStages


def timetable(spark, runs):
    """Made-up fetches of one venue, each with one show."""
    at = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=n) for n in range(runs)]
    fetches = spark.createDataFrame([(n, 1, t, "success") for n, t in enumerate(at)], "run_id long, venue_id long, started_at timestamp_ntz, status string")
    rows = spark.createDataFrame([(n, 1, t, t, f"show {n % 7}") for n, t in enumerate(at)],
                                 "run_id long, venue_id long, fetched_at timestamp_ntz, loaded_at timestamp_ntz, name string")
    texts = [f"concat('{c} of ', name) {c}" for c in schemas.RAW_FIELDS if c != "name"]
    return snapshots.accepted_runs(fetches, rows), rows.selectExpr("*", *texts)


def test_runs_are_broadcast_and_never_their_rows(spark):
    accepted, rows = timetable(spark, 50)
    # One row is smaller than the 50 runs, as well compressed files seem to be.
    plan = snapshots.snapshot_rows(accepted, rows.limit(1))._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan and "leftHint" not in plan


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "ROWS_PER_TASK", 10)
    accepted, rows = timetable(spark, 200)
    found = snapshots.snapshot_rows(accepted, rows, cluster_by=snapshots.SHOW_CLUSTER)
    assert found.rdd.getNumPartitions() == 21 and found.count() == 200


def test_saved_runs_share_files_and_are_replaced_one_by_one(spark, tmp_path):
    stages = RunStages(spark, str(tmp_path))
    rows = spark.range(300).selectExpr("id run_id", "'first' said")
    assert stages.replace("texts", rows, rows).count() == 300
    assert sum(len(files) for _, _, files in os.walk(tmp_path)) < 100
    # Run 1 says something else now, and run 2 nothing.
    again = stages.replace("texts", rows.where("run_id = 1").selectExpr("run_id", "'second' said"), rows.where("run_id in (1, 2)"))
    assert list(map(tuple, again.collect())) == [(1, "second")]
    expected = [(n, "second" if n == 1 else "first") for n in range(300) if n != 2]
    assert sorted(map(tuple, stages.read("texts", rows.schema).collect())) == expected


def test_an_outbox_has_a_folder_for_each_run(spark, tmp_path):
    stages = RunStages(spark, str(tmp_path))
    runs = spark.range(3).selectExpr("id run_id")
    rows = runs.where("run_id > 0").selectExpr("run_id", "'made up' text")
    for batch in (1, 2):
        assert sorted(map(tuple, stages.replace("outbox", rows, runs).collect())) == [(1, "made up"), (2, "made up")]
        assert {f"run_id={n}" for n in range(3)} <= set(os.listdir(tmp_path / "outbox" / f"batch={batch}"))
    assert stages.read("outbox", rows.schema).count() == 2
