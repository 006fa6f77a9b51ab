"""Predictions meet their delayed feedback, however late either of them arrives.

Two file streams run one after the other.  Each stores its new rows in an
append-only log, by day of event time, and matches them with the rows that the
other stream stored.  Event time bounds the work of a micro-batch: it reads
only the days that its own rows can match.  So no row waits in memory, and
none is lost because newer ones came first.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.operators import events as ev
from reelbandit.sources.sinks import path_exists
from reelbandit.streaming.sources import read_stream, run_available

DECISION = "message_id string, position int, publish_ts timestamp"
LOGGED_DECISION = DECISION + ", observation array<double>, action bigint"
FEEDBACK = "feedback_id bigint, reward double, feedback_ts timestamp"


class DayLog:
    """Append-only table with one folder per micro-batch, whose files hold ranges of days of the column ``time``.

    Readers of some days skip the rest by the files' statistics, so the number of
    files doesn't grow with the number of days.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, time: str):
        self.spark, self.path, self.schema, self.key, self.time = spark, path, schema, key, time

    def read(self) -> DataFrame:
        schema = f"{self.schema}, batch bigint, day date"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def append(self, rows: DataFrame, batch_id: int, change: Callable[[DataFrame], DataFrame] = lambda new: new) -> DataFrame:
        """Store the rows whose key no earlier batch stored, after ``change``; a replayed batch replaces itself.

        Copies of a row have the same event time, so only its day is searched.
        """
        rows = rows.dropDuplicates([self.key]).withColumn("day", F.coalesce(F.to_date(self.time), F.lit("1970-01-01").cast("date")))
        earlier = self.read().where((F.col("batch") < batch_id) & F.col("day").isin(_days(rows))).select(F.col(self.key).alias("_key"))
        new = rows.join(earlier, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
        change(new).repartitionByRange("day", "message_id").sortWithinPartitions("day").write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        return self.read().where(F.col("batch") == batch_id)


def _days(rows: DataFrame) -> list:
    """The distinct days of ``rows``: as many as the calendar has, however many rows there are."""
    return [r["day"] for r in rows.select("day").distinct().collect()]


def _pairs(decisions: DataFrame, feedback: DataFrame, max_delay_hours: int) -> DataFrame:
    """Each decision with every feedback row that came within the delay."""
    p, f = decisions.drop("batch", "day").alias("p"), feedback.drop("batch", "day").alias("f")
    return p.join(f, F.expr(
        "p.message_id = f.message_id AND p.position = f.position AND f.feedback_ts >= p.publish_ts "
        f"AND f.feedback_ts <= p.publish_ts + INTERVAL {int(max_delay_hours)} HOURS")).select(
        "p.*", "f.feedback_id", "f.reward", "f.feedback_ts")


def match_feedback(spark: SparkSession, data_dir: str, out_dir: str, log: str, decision: str, max_delay_hours: int,
                   choose: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> tuple[DataFrame, DataFrame]:
    """All decisions seen so far (columns of ``decision``) and their matches, of which ``choose`` picks those to append to ``log``.

    Undecodable messages go to ``quarantine``.  A run that fails between
    storing a batch and its checkpoint may log a match twice.
    """
    decisions = DayLog(spark, f"{out_dir}/decisions", decision, "message_id", "publish_ts")
    quarantine = DayLog(spark, f"{out_dir}/quarantine", "message_id string, publish_ts timestamp, data string, reason string",
                        "message_id", "publish_ts")
    feedback = DayLog(spark, f"{out_dir}/feedback", f"{FEEDBACK}, message_id string, position int", "feedback_id", "feedback_ts")
    reach = range(int(max_delay_hours) // 24 + 2)
    columns = [c.split()[0] for c in decision.split(", ")]

    def on_events(batch: DataFrame, batch_id: int) -> None:
        new = decisions.append(batch, batch_id, lambda rows: ev.explode_decisions(
            ev.parse_messages(rows), ["message_id", "publish_ts", "day"]).select(*columns, "day"))
        quarantine.append(ev.undecodable_messages(batch).withColumn("reason", F.lit("undecodable base64 or JSON")), batch_id)
        days = {day + timedelta(days=n) for day in _days(new) for n in reach}
        choose(_pairs(new, feedback.read().where(F.col("day").isin(list(days))), max_delay_hours)) \
            .write.mode("overwrite").parquet(f"{out_dir}/{log}/side=decisions/batch={batch_id}")

    def on_feedback(batch: DataFrame, batch_id: int) -> None:
        new = feedback.append(batch.select("feedback_id", "reward", "feedback_ts", "message_id", "position"), batch_id)
        days = {day - timedelta(days=n) for day in _days(new) for n in reach}
        choose(_pairs(decisions.read().where(F.col("day").isin(list(days))), new, max_delay_hours)) \
            .write.mode("overwrite").parquet(f"{out_dir}/{log}/side=feedback/batch={batch_id}")

    for name, handle in (("prediction_events", on_events), ("feedback", on_feedback)):
        run_available(read_stream(spark, data_dir, name).writeStream.foreachBatch(handle), f"{out_dir}/_checkpoint_{name}")
    schema = f"{decision}, {FEEDBACK}"
    matches = (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{out_dir}/{log}")
               if path_exists(spark, f"{out_dir}/{log}") else spark.createDataFrame([], schema))
    return decisions.read().drop("batch", "day"), matches


def join_delayed_feedback(spark: SparkSession, data_dir: str, out_dir: str, max_delay_hours: int = 24) -> DataFrame:
    """Every distinct decision with each feedback row arriving within the delay, or one row of nulls.

    A prediction without feedback counts as unmatched until some arrives, so a
    later run on the same ``out_dir`` may replace its row of nulls.
    """
    decisions, matches = match_feedback(spark, data_dir, out_dir, "matches", DECISION, max_delay_hours)
    matches = matches.dropDuplicates(["message_id", "position", "feedback_id"])
    return decisions.join(matches.drop("publish_ts"), ["message_id", "position"], "left").select(
        "message_id", "position", "publish_ts", "feedback_id", "reward", "feedback_ts")


def log_prediction_trajectories(spark: SparkSession, data_dir: str, out_dir: str, max_delay_hours: int = 24) -> DataFrame:
    """Single-step trajectories of decisions that received a reward within the delay.

    Of a decision's rewarded feedback the latest counts, then the highest
    feedback id.  The log only grows: later feedback appends a row that
    supersedes the earlier one on reading.
    """
    _, matches = match_feedback(spark, data_dir, out_dir, "trajectories", LOGGED_DECISION, max_delay_hours, _latest_reward)
    return _latest_reward(matches).select(
        "message_id", "position", "publish_ts", "observation", "action", "reward",
        F.lit(0).cast("long").alias("step_type"), F.lit(2).cast("long").alias("next_step_type"), F.lit(0.0).alias("discount"))


class NestedLog:
    """Stored trajectories in the nested format of the training log, one folder for each load.

    Every column but the key is an array with one element for each decision, and
    vectors are wrapped in a struct.
    """

    SCHEMA = ("message_id string, position int, step_type array<bigint>, observation array<struct<observation_batch:array<double>>>, "
              "action array<bigint>, policy_info array<double>, next_step_type array<bigint>, reward array<double>, discount array<double>")

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        schema = f"{self.SCHEMA}, load bigint"
        return self.spark.read.schema(schema).parquet(self.path) if path_exists(self.spark, self.path) else self.spark.createDataFrame([], schema)

    def append(self, trajectories: DataFrame, load: int) -> None:
        """Add the single-step trajectories that no other load holds; a load that comes again replaces itself."""
        stored = self.read().where(F.col("load") != load).select("message_id", "position")
        one = lambda name: F.array(F.col(name)).alias(name)
        trajectories.join(stored, ["message_id", "position"], "left_anti").select(
            "message_id", "position", one("step_type"), F.array(F.struct(F.col("observation").alias("observation_batch"))).alias("observation"),
            one("action"), F.array().cast("array<double>").alias("policy_info"), one("next_step_type"), one("reward"), one("discount"),
        ).write.mode("overwrite").parquet(f"{self.path}/load={load}")


def _latest_reward(pairs: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*[c for c in pairs.columns if c not in ("message_id", "position")]), F.struct("feedback_ts", "feedback_id"))
    return pairs.where(F.col("reward").isNotNull()).groupBy("message_id", "position").agg(best.alias("b")) \
        .select("message_id", "position", "b.*")
