"""Batches of the update trigger across files of any age, restarts and idle times."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelbandit.operators import trajectories
from reelbandit.streaming.trigger import fill_batches, update_trigger

MINUTE = 60_000_000


def test_numbers_go_on_after_an_idle_time():
    assert fill_batches([(1, 3)], (0, 0, 0, 0), 0, 10, MINUTE) == [(1, 3, 1, 1)]
    assert fill_batches([(9 * MINUTE, 3)], (0, 0, 0, 0), 1, 10, MINUTE) == [(2, 3, 9 * MINUTE, 9 * MINUTE)]


def test_old_rows_leave_the_open_batch_alone():
    day = 1440 * MINUTE
    got = fill_batches([(day + 5, 2), (7, 8), (9, 8), (11, 1), (day - 5, 1)], (4, 6, day, day), 6, 10, MINUTE)
    assert got == [(7, 16, 7, 9), (8, 1, 11, 11), (4, 9, day - 5, day + 5)]


def test_any_order_gives_whole_batches():
    rng = random.Random(1)
    rows = [(rng.randrange(100 * MINUTE), rng.randint(1, 8)) for _ in range(3000)]
    final, batch, newest = {}, (0, 0, 0, 0), 0
    for at in range(0, len(rows), 100):
        for b in (batches := fill_batches(rows[at:at + 100], batch, newest, 50, 30 * MINUTE)):
            final[b[0]] = b
        newest, batch = max(final), batches[-1]
    assert sum(b[1] for b in final.values()) == sum(r[1] for r in rows) and sorted(final) == list(range(1, newest + 1))
    assert all(b[1] < 58 and 0 <= b[3] - b[2] <= 30 * MINUTE for b in final.values())


@pytest.mark.parametrize("queue_rows", [1_000_000, 3])
def test_an_older_file_in_a_later_run_is_released(spark, sf0001, tmp_path, queue_rows):
    log = pq.read_table(os.path.join(sf0001, "trajectory_log.parquet")).sort_by("logged_ts")
    half = log.num_rows // 2
    parts = tmp_path / "parts"
    parts.mkdir()

    def release():
        out = update_trigger(spark, str(parts), f"{tmp_path}/out", n=20, max_wait_minutes=600, queue_rows=queue_rows)
        return {r.batch_number: tuple(r)[1:] for r in out.collect()}

    def decisions():
        return trajectories.valid_decisions(spark.read.parquet(f"{parts}/*")).agg(F.count("*"), F.min("logged_ts"), F.max("logged_ts")).first()

    previous = {}
    for i, part in enumerate((log.slice(half), log.slice(0, half), log.slice(half - 5, 10))):  # rows come again at last
        pq.write_table(part, parts / f"trajectory_log.parquet{i}")
        got = release()
        assert sorted(got) == list(range(1, len(got) + 1))
        assert (sum(g[0] for g in got.values()), min(g[1] for g in got.values()), max(g[2] for g in got.values())) == tuple(decisions())
        assert all(g[0] < 28 and (g[2] - g[1]).total_seconds() <= 36_000 for g in got.values())
        # Earlier batches keep their numbers; open ones may have grown.
        assert all(got[k][0] >= v[0] and got[k][1] <= v[1] and got[k][2] >= v[2] for k, v in previous.items())
        previous = got
    assert release() == previous
