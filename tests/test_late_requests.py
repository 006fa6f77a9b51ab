"""Scoring of requests that arrive long after newer ones."""

import os

import pyarrow.parquet as pq

from reelbandit.plans import bandits
from reelbandit.streaming import policy


def test_late_first_deliveries_are_scored_once(spark, sf0001, tmp_path):
    bandits.train_per_action_linear(spark, sf0001, out_dir=f"{tmp_path}/models")
    events = pq.read_table(os.path.join(sf0001, "prediction_events.parquet")).sort_by("publish_ts")
    half = events.num_rows // 2

    def score(data_dir, out):
        rows = policy.stream_predictions(spark, str(data_dir), f"{tmp_path}/models", f"{tmp_path}/{out}").collect()
        return sorted((r.message_id, r.position, r.action) for r in rows)

    parts = tmp_path / "parts"
    parts.mkdir()
    pq.write_table(events.slice(half), parts / "prediction_events.parquet")
    newer = score(parts, "two_runs")
    pq.write_table(events.slice(0, half + 5), parts / "prediction_events.parquet2")
    assert len(newer) < len(score(parts, "two_runs"))
    assert score(parts, "two_runs") == score(sf0001, "one_run")
