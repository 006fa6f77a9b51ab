"""Predictions and feedback that arrive long after newer ones."""

import os

import pyarrow.parquet as pq
import pytest

from reelbandit.streaming import feedback


@pytest.mark.parametrize("job", [feedback.join_delayed_feedback, feedback.log_prediction_trajectories])
def test_older_half_after_the_newer_equals_one_pass(spark, sf0001, tmp_path, job):
    parts = tmp_path / "parts"
    parts.mkdir()
    tables = {name: pq.read_table(os.path.join(sf0001, f"{name}.parquet")).sort_by(time)
              for name, time in (("prediction_events", "publish_ts"), ("feedback", "feedback_ts"))}

    def run(data_dir, out):
        return sorted(map(repr, job(spark, str(data_dir), f"{tmp_path}/{out}").collect()))

    for name, table in tables.items():
        pq.write_table(table.slice(table.num_rows // 2), parts / f"{name}.parquet")
    newer = run(parts, "two_runs")
    for name, table in tables.items():  # some rows of the newer half come again
        pq.write_table(table.slice(0, table.num_rows // 2 + 5), parts / f"{name}.parquet2")
    both = run(parts, "two_runs")
    assert len(newer) < len(both)
    assert both == run(sf0001, "one_run") == run(parts, "two_runs")


def test_many_days_are_stored_in_few_files(spark, tmp_path):
    log = feedback.DayLog(spark, str(tmp_path / "log"), feedback.DECISION, "message_id", "publish_ts")
    rows = spark.range(90).selectExpr("string(id) message_id", "0 position", "timestamp'2020-01-01' + make_dt_interval(int(id)) publish_ts")
    assert log.append(rows, 0).count() == 90
    assert len(list((tmp_path / "log").rglob("*.parquet"))) <= 8
    assert [r.message_id for r in log.read().where("day = '2020-01-31'").collect()] == ["30"]
