"""Release training batches from the decision stream by size or by waiting time.

A first stream reduces stored log rows to their time and number of decisions and
deals them out to queues: one for each day of event time, and more for a day with
many rows, so that no task gets the whole log.  It also gives each row a time of
arrival that never goes back, for rows older than the newest ones would otherwise
be dropped as late.

A second stream fills batches from each queue.  ``applyInPandasWithState`` keeps the
sums of the queue's open batch only: its number, decisions, first and last time.  A
batch closes when it has enough decisions, when one arrives that is too far from its
others, or when event time has passed its first decision by the longest wait.  Every
change of an open batch is written as a further row and the newest one counts, so
the end of the input releases it too.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelbandit.operators import trajectories as tr
from reelbandit.operators.ordinal import global_ordinal
from reelbandit.session import ship_package
from reelbandit.sources.sinks import path_exists
from reelbandit.streaming.sources import read_stream, run_available

QUEUE_ROWS = 1_000_000
QUEUED = "logged long, n_decisions long, day int, queue int, arrived timestamp"
RELEASED = "day int, queue int, number long, n_decisions long, first long, last long"
QUEUE_STATE = "newest long, number long, n_decisions long, first long, last long"
Batch = tuple[int, int, int, int]


def fill_batches(rows: list[tuple[int, int]], batch: Batch, newest: int, n: int, wait: int) -> list[Batch]:
    """The batches made of an open one and ``rows`` of time and decisions, of which only the last may still be open.

    A batch is its number, decisions, first and last time.  Rows too old for the
    open one go to batches of their own.  New ones are numbered from ``newest + 1``.
    """
    number, count, first, last = batch
    rows = sorted(rows)
    late = [r for r in rows if count and r[0] < last - wait]
    batches = fill_batches(late, (0, 0, 0, 0), newest, n, wait) if late else []
    newest += len(batches)
    for time, decisions in rows[len(late):]:
        if count and (count >= n or max(last, time) - min(first, time) > wait):
            batches.append((number, count, first, last))
            count = 0
        if not count:
            number = newest = newest + 1
            first = last = time
        count, first, last = count + decisions, min(first, time), max(last, time)
    return [*batches, (number, count, first, last)] if count else batches


def _release(n: int, wait: int):
    """The state function of a queue; all times are in microseconds."""
    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest, *batch = state.get if state.exists else (0, 0, 0, 0, 0)
        # The number of the newest batch stays when none is open, so that the next one doesn't repeat it.
        if state.hasTimedOut:
            state.update((newest, 0, 0, 0, 0))
            return
        rows = [r for chunk in chunks for r in zip(chunk["logged"].tolist(), chunk["n_decisions"].tolist())]
        batches = fill_batches(rows, tuple(batch), newest, n, wait)
        newest, (_, count, first, _) = max(newest, *(b[0] for b in batches)), batches[-1]
        due = (first + wait) // 1000
        if count < n and due > state.getCurrentWatermarkMs():
            state.update((newest, *batches[-1]))
            state.setTimeoutTimestamp(due)
        else:
            state.update((newest, 0, 0, 0, 0))
        yield pd.DataFrame([(*key, *b) for b in batches], columns=["day", "queue", "number", "n_decisions", "first", "last"])

    return run


def _queue_rows(spark: SparkSession, queued: str, queue_rows: int):
    """The sink that deals the valid rows of a micro-batch out to queues; a replayed one replaces itself."""
    def newest_arrival(batch_id: int) -> datetime | None:
        for earlier in range(batch_id - 1, -1, -1):
            newest = spark.read.schema(QUEUED).parquet(f"{queued}/batch={earlier}").agg(F.max("arrived")).first()[0]
            if newest:
                return newest
        return None

    def write(batch: DataFrame, batch_id: int) -> None:
        # Without exploding: a valid row holds as many decisions as actions.
        rows = batch.where(tr.row_is_valid(batch) & (F.size("action") > 0)).select(
            "batch_id", "logged_ts", F.size("action").cast("long").alias("n_decisions"), F.unix_date(F.to_date("logged_ts")).alias("day"))
        # One row for each day, however long the log is.
        queues = rows.groupBy("day").agg(F.ceil(F.count("*") / queue_rows).alias("queues"))
        rows.join(F.broadcast(queues), "day").select(
            F.unix_micros("logged_ts").alias("logged"), "n_decisions", "day", F.pmod(F.xxhash64("batch_id"), "queues").cast("int").alias("queue"),
            F.greatest("logged_ts", F.lit(newest_arrival(batch_id)).cast("timestamp")).alias("arrived")
        ).write.mode("overwrite").parquet(f"{queued}/batch={batch_id}")

    return write


def update_trigger(spark: SparkSession, data_dir: str, out_dir: str, n: int = 500, max_wait_minutes: int = 30,
                   queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """Batches of valid decisions released by count or waiting time, numbered from 1 in order of release.

    A later run on the same ``out_dir`` takes up new files, whatever their age,
    and leaves the numbers of earlier batches as they are.
    """
    ship_package(spark)
    queued, released = f"{out_dir}/queued", f"{out_dir}/released"
    log = read_stream(spark, data_dir, "trajectory_log")
    run_available(log.writeStream.foreachBatch(_queue_rows(spark, queued, queue_rows)), f"{out_dir}/_checkpoint_queued")
    if path_exists(spark, queued):
        # A row as old as the watermark would count as late, hence the second.
        rows = spark.readStream.schema(QUEUED).parquet(f"{queued}/batch=*").withWatermark("arrived", "1 second")
        batches = rows.groupBy("day", "queue").applyInPandasWithState(
            _release(n, max_wait_minutes * 60_000_000), RELEASED, QUEUE_STATE, "append", GroupStateTimeout.EventTimeTimeout)
        run_available(batches.writeStream.foreachBatch(
            lambda rows, i: rows.write.mode("overwrite").parquet(f"{released}/batch={i}")), f"{out_dir}/_checkpoint_released")
    if not path_exists(spark, released):
        return spark.createDataFrame([], "batch_number long, n_decisions long, first_ts timestamp, last_ts timestamp")
    final = spark.read.schema(f"{RELEASED}, batch long").parquet(released).groupBy("day", "queue", "number").agg(
        F.min("batch").alias("opened"), F.max("n_decisions").alias("n_decisions"), F.min("first").alias("first"), F.max("last").alias("last"))
    numbered = global_ordinal(final, ["opened", "day", "queue", "number"], out="batch_number")
    return numbered.select("batch_number", "n_decisions", F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"))
