"""Stored bandit trajectories: unpacking, validation, export and packing.

The log keeps one row per batch with seven parallel arrays.  Validity is
checked with array higher-order functions on the stored row, before any
explode, so a bad batch is dropped (or counted) in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbandit.operators.ordinal import global_ordinal

ARRAYS = ["step_type", "observation", "chosen_arm_features", "action", "next_step_type", "reward", "discount"]
CONTEXT_WIDTH = 6
ARM_WIDTH = 4
N_ACTIONS = 20


def _contexts() -> Column:
    return F.transform(F.col("observation"), lambda s: s["observation_batch"])


def _arms() -> Column:
    return F.transform(F.col("chosen_arm_features"), lambda s: s["chosen_arm_features_batch"])


def _sizes() -> list[Column]:
    return [F.coalesce(F.size(F.col(a)), F.lit(0)) for a in ARRAYS]


def _any_bad(arr: Column, bad) -> Column:
    return F.coalesce(F.exists(arr, bad), F.lit(False))


def _count_bad(arr: Column, bad) -> Column:
    return F.coalesce(F.size(F.filter(arr, bad)), F.lit(0))


def _is_nan_or_null(v: Column) -> Column:
    return v.isNull() | F.isnan(v)


def _width_bad(width: int):
    return lambda v: v.isNull() | (F.size(v) != width)


def _vector_has_nan(v: Column) -> Column:
    return v.isNull() | F.exists(v, _is_nan_or_null)


def rule_flags(log: DataFrame) -> DataFrame:
    """Per stored row: which rule each breaks and how many decisions break it."""
    sizes = _sizes()
    longest = F.greatest(*sizes)
    ctx, arm = _contexts(), _arms()
    idx = F.sequence(F.lit(0), F.greatest(longest - 1, F.lit(0)))

    def per_index(pred) -> Column:
        return F.when(longest == 0, F.lit(0)).otherwise(F.size(F.filter(idx, pred)))

    def at(arr: Column, i: Column) -> Column:
        return F.try_element_at(arr, i + 1)

    width_i = per_index(lambda i: ((i < F.size(ctx)) & _width_bad(CONTEXT_WIDTH)(at(ctx, i)))
                        | ((i < F.size(arm)) & _width_bad(ARM_WIDTH)(at(arm, i))))
    nan_i = per_index(lambda i: ((i < F.size(F.col("reward"))) & _is_nan_or_null(at(F.col("reward"), i)))
                      | ((i < F.size(ctx)) & _vector_has_nan(at(ctx, i)))
                      | ((i < F.size(arm)) & _vector_has_nan(at(arm, i))))
    action_i = _count_bad(F.col("action"), lambda a: a.isNull() | (a < 0) | (a >= N_ACTIONS))
    discount_i = _count_bad(F.col("discount"), lambda d: d.isNull() | F.isnan(d) | (d < 0) | (d > 1))
    length_bad = F.greatest(*sizes) != F.least(*sizes)
    return log.select(
        "batch_id",
        F.struct(length_bad.alias("bad"), F.when(length_bad, longest).otherwise(0).alias("n")).alias("length"),
        F.struct((width_i > 0).alias("bad"), width_i.alias("n")).alias("width"),
        F.struct((nan_i > 0).alias("bad"), nan_i.alias("n")).alias("nan"),
        F.struct((action_i > 0).alias("bad"), action_i.alias("n")).alias("action"),
        F.struct((discount_i > 0).alias("bad"), discount_i.alias("n")).alias("discount"),
    )


def validate_trajectories(log: DataFrame) -> DataFrame:
    """Rows and decisions breaking each rule; all five rules are always listed."""
    flags = rule_flags(log)
    rules = ["length", "width", "nan", "action", "discount"]
    agg = flags.agg(*[x for r in rules for x in (
        F.count_if(F.col(f"{r}.bad")).alias(f"{r}_rows"), F.sum(F.col(f"{r}.n")).alias(f"{r}_n"))])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_rows").cast("long").alias("n_rows"),
                 F.coalesce(F.col(f"{r}_n"), F.lit(0)).cast("long").alias("n_elements")) for r in rules])).alias("s"))
    return stacked.select("s.rule", "s.n_rows", "s.n_elements")


def row_is_valid(log: DataFrame) -> Column:
    """Training validity of a stored row: equal lengths, widths 6 and 4, finite rewards,
    actions in 0-19 and discounts in [0, 1]."""
    sizes = _sizes()
    same = F.greatest(*sizes) == F.least(*sizes)
    ctx, arm = _contexts(), _arms()
    return (same
            & ~_any_bad(ctx, _width_bad(CONTEXT_WIDTH)) & ~_any_bad(arm, _width_bad(ARM_WIDTH))
            & ~_any_bad(F.col("reward"), _is_nan_or_null)
            & ~_any_bad(F.col("action"), lambda a: a.isNull() | (a < 0) | (a >= N_ACTIONS))
            & ~_any_bad(F.col("discount"), lambda d: d.isNull() | F.isnan(d) | (d < 0) | (d > 1)))


def drop_reason(log: DataFrame) -> Column:
    sizes = _sizes()
    ctx, arm = _contexts(), _arms()
    return (F.when(F.greatest(*sizes) != F.least(*sizes), F.lit("length"))
            .when(_any_bad(ctx, _width_bad(CONTEXT_WIDTH)) | _any_bad(arm, _width_bad(ARM_WIDTH)), F.lit("width"))
            .when(_any_bad(F.col("reward"), _is_nan_or_null), F.lit("reward"))
            .when(_any_bad(F.col("action"), lambda a: a.isNull() | (a < 0) | (a >= N_ACTIONS)), F.lit("action"))
            .when(_any_bad(F.col("discount"), lambda d: d.isNull() | F.isnan(d) | (d < 0) | (d > 1)),
                  F.lit("discount")))


def _explode_rows(log: DataFrame, extra: list[str]) -> DataFrame:
    n = F.least(*_sizes())
    zipped = F.arrays_zip(*[F.slice(F.col(a), 1, n).alias(a) for a in ARRAYS])
    return log.select(*extra, F.posexplode(zipped).alias("position", "d")).select(
        *extra, F.col("position").cast("int").alias("position"),
        F.col("d.step_type").alias("step_type"),
        F.col("d.observation.observation_batch").alias("context"),
        F.col("d.chosen_arm_features.chosen_arm_features_batch").alias("arm"),
        F.col("d.action").alias("action"), F.col("d.next_step_type").alias("next_step_type"),
        F.col("d.reward").alias("reward"), F.col("d.discount").alias("discount"))


def unpack_trajectories(log: DataFrame) -> DataFrame:
    """Every stored row back to steps, up to the shortest of its arrays."""
    return _explode_rows(log, ["batch_id"]).select(
        "batch_id", "position", "step_type", "context", "arm", "action", "next_step_type", "reward", "discount")


def valid_decisions(log: DataFrame) -> DataFrame:
    """Single-step decisions of rows that pass every training rule (duplicates kept)."""
    return _explode_rows(log.where(row_is_valid(log)), ["batch_id", "logged_ts"]).select(
        "batch_id", "position", "logged_ts", "context", "arm", "action", "reward", "discount")


def dropped_rows(log: DataFrame) -> DataFrame:
    """Count of stored rows dropped from training per first broken rule."""
    return log.select(drop_reason(log).alias("reason")).where(F.col("reason").isNotNull()) \
        .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def export_training_log(log: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Valid decisions, optionally only the first ``max_rows`` by (batch_id, position)."""
    dec = valid_decisions(log)
    if max_rows is None:
        return dec
    ranked = global_ordinal(dec, ["batch_id", "position"], out="_i")
    return ranked.where(F.col("_i") <= max_rows).drop("_i")


def slice_rows(df: DataFrame, order: list[str], skip: int = 0, take: int = 0) -> DataFrame:
    """Skip the first ``skip`` rows by ``order``, then keep ``take`` (0 keeps the rest)."""
    if skip == 0 and take == 0:
        return df
    ranked = global_ordinal(df, order, out="_i")
    keep = F.col("_i") > skip
    if take:
        keep = keep & (F.col("_i") <= skip + take)
    return ranked.where(keep).drop("_i")


def context_arm_features(log: DataFrame) -> DataFrame:
    """Per decision ``x = context ++ [1.0] ++ arm`` for every stored row."""
    steps = unpack_trajectories(log)
    return steps.select("batch_id", "position",
                        F.concat(F.col("context"), F.array(F.lit(1.0)), F.col("arm")).alias("x"))


def pack_trajectories(decisions: DataFrame, batch_size: int = 8) -> DataFrame:
    """Number decisions by (batch_id, position) and pack full batches into the stored format."""
    ranked = global_ordinal(decisions, ["batch_id", "position"], out="_k")
    k = F.col("_k") - 1
    placed = ranked.select(F.floor(k / batch_size).cast("long").alias("batch_number"),
                           (k % batch_size).cast("int").alias("place"), "context", "arm", "action", "reward",
                           "discount")
    grouped = placed.groupBy("batch_number").agg(
        F.array_sort(F.collect_list(F.struct("place", "context", "arm", "action", "reward", "discount"))).alias("_d"))
    full = grouped.where(F.size("_d") == batch_size)
    d = F.col("_d")
    return full.select(
        "batch_number",
        F.array_repeat(F.lit(0).cast("long"), batch_size).alias("step_type"),
        F.transform(d, lambda s: F.struct(s["context"].alias("observation_batch"))).alias("observation"),
        F.transform(d, lambda s: F.struct(s["arm"].alias("chosen_arm_features_batch"))).alias("chosen_arm_features"),
        F.transform(d, lambda s: s["action"]).alias("action"),
        F.array_repeat(F.lit(2).cast("long"), batch_size).alias("next_step_type"),
        F.transform(d, lambda s: s["reward"]).alias("reward"),
        F.transform(d, lambda s: s["discount"]).alias("discount"),
    )
