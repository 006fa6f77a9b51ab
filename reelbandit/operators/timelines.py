"""Per-viewer timelines that stay balanced when one viewer dominates.

A plain ``Window.partitionBy(user)`` sends every row of a viewer to one task,
so a viewer holding a third of all rows would serialise a third of the job.
Here the ordinal is computed the way a distributed sort does it:

1. range-partition on ``(key, order...)`` - Spark samples the data, so a hot
   key is spread over many consecutive partitions;
2. number rows inside each sorted partition (Arrow-batched pandas pass);
3. add, per key, the row count of the lower partitions.  Only keys that
   cross a partition boundary get an offset, at most one per partition, so
   the offset table is bounded by the partition count and is broadcast.

Look-back features ("the previous L rows") then use a bounded window keyed
by ``(key, block)`` with ``block = (position - 1) div B``; the last ``L`` rows
of each block are copied into the next block as read-only context, so every
window partition holds at most ``B + L`` rows whatever the key's size.

Where the keys' sizes are known, :func:`with_history` keeps all of this for
the few long keys and deals out the others just once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbandit.operators.joins import checked_broadcast, is_small
from reelbandit.session import materialize

BLOCK_ROWS = 1_000_000
TASK_ROWS = 250_000


def _number_partition(key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key = None
        last_count = 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_local=pd.Series([], dtype="int64"))
                continue
            local = pdf.groupby(key, sort=False).cumcount().astype("int64") + 1
            if last_key is not None:
                local = local + (pdf[key] == last_key).astype("int64") * last_count
            last_key = pdf[key].iloc[-1]
            last_count = int(local.iloc[-1])
            yield pdf.assign(_local=local)
    return run


def number_timelines(df: DataFrame, key: str, order: list[str], out: str = "position",
                     partitions: int | None = None, out_type: str = "int") -> DataFrame:
    """Add ``out``: the 1-based place of each row within its key, by ``order``.

    ``out_type`` is ``int`` for per-viewer places; ranks over a whole table need ``bigint``.

    Rows equal in ``key`` and every ``order`` column are interchangeable, so
    their relative numbering is arbitrary but consistent.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
              .sortWithinPartitions(key, *order)
              .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType())])
    # Both the per-partition counts and the rows below read this result; it is stored once so they agree.
    numbered = materialize(ranged.mapInPandas(_number_partition(key), schema))
    counts = numbered.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_pid")
    # At most one key per partition continues from the partition before it.  Every use of the result needs these few rows.
    offsets = materialize(counts.withColumn("_off", F.sum("_c").over(before) - F.col("_c"))
                          .where(F.col("_off") > 0).select("_pid", key, "_off").coalesce(1))
    out_df = (numbered.join(F.broadcast(offsets), ["_pid", key], "left")
              .withColumn(out, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast(out_type))
              .drop("_pid", "_local", "_off"))
    return out_df


def deal_blocks(df: DataFrame, key: str, position: str, length: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` dealt out by ``key`` and ``_block``, with the ``length`` rows before each block marked by ``_halo``.

    Join wide attributes to the result, so that only narrow rows are moved.
    """
    if length >= block_rows:
        raise ValueError("look-back length must be shorter than the block size")
    blocked = df.withColumn("_block", F.floor((F.col(position) - 1) / block_rows).cast("long")) \
        .withColumn("_halo", F.lit(False))
    tail = ((F.col(position) - 1) % block_rows) >= (block_rows - length)
    halo = blocked.where(tail).withColumn("_block", F.col("_block") + 1).withColumn("_halo", F.lit(True))
    return blocked.unionByName(halo).repartition(key, "_block")


def lookback_window(key: str, position: str) -> WindowSpec:
    """The order of the rows that :func:`deal_blocks` dealt out."""
    return Window.partitionBy(key, "_block").orderBy(position)


def with_lookback(df: DataFrame, key: str, position: str, length: int, columns: dict[str, str],
                  block_rows: int = BLOCK_ROWS, attributes: DataFrame | None = None, on: str | None = None,
                  of_key: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<name>`` arrays holding up to ``length`` previous values, oldest first.

    ``columns`` maps an output name to a column of ``df`` or of ``attributes``,
    which are joined by ``on`` after the rows are dealt out.  ``of_key``, with
    one row per key at most, adds its columns where it has the row's key; it is
    dealt out like the rows, so these are moved only once.
    """
    both = deal_blocks(df, key, position, length, block_rows)
    if attributes is not None:
        both = both.join(attributes, on)
    if of_key is not None:
        starts = df.where((F.col(position) - 1) % block_rows == 0) \
            .select(key, F.floor((F.col(position) - 1) / block_rows).cast("long").alias("_block"))
        both = both.join(checked_broadcast(starts.join(of_key, key)), [key, "_block"], "left")
    w = lookback_window(key, position).rowsBetween(-length, -1)
    for name, col in columns.items():
        both = both.withColumn(f"prev_{name}", F.collect_list(col).over(w))
    return both.where(~F.col("_halo")).drop("_halo", "_block")


def with_history(df: DataFrame, key: str, order: list[str], length: int, columns: dict[str, str], sizes: DataFrame,
                 attributes: DataFrame, on: str, of_key: DataFrame | None = None, out: str = "position",
                 task_rows: int | None = None) -> DataFrame:
    """Number the rows of each key by ``order`` and look back as :func:`with_lookback` does.

    ``sizes`` has the number of rows ``n`` of each key.  Keys of up to
    ``task_rows`` rows (``TASK_ROWS`` by default) are dealt out once, to tasks
    of about that size: what later steps sort or write is many times wider than
    ``df``.  Longer keys are numbered and cut into blocks.
    """
    task_rows = task_rows or TASK_ROWS
    total = sizes.agg(F.sum("n")).first()[0] or 0
    tasks = max(-(-total // task_rows), df.sparkSession.sparkContext.defaultParallelism)
    small = is_small(attributes)
    attributes = F.broadcast(attributes) if small else attributes
    w = Window.partitionBy(key).orderBy(*order)
    # Only a broadcast join leaves rows that are equal in ``order`` as they were numbered.
    back = (w if small else Window.partitionBy(key).orderBy(out)).rowsBetween(-length, -1)

    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.repartition(tasks, key).withColumn(out, F.row_number().over(w)).join(attributes, on)
        for name, col in columns.items():
            rows = rows.withColumn(f"prev_{name}", F.collect_list(col).over(back))
        return rows if of_key is None else rows.join(of_key.repartition(tasks, key), key, "left")

    long = sizes.where(F.col("n") > task_rows).select(key)
    if long.isEmpty():
        return whole(df)
    long = checked_broadcast(long)
    blocks = with_lookback(number_timelines(df.join(long, key, "left_semi"), key, order, out), key, out, length, columns,
                           task_rows, attributes, on, of_key)
    return whole(df.join(long, key, "left_anti")).unionByName(blocks)


def positions(sizes: DataFrame, n: str, out: str = "position", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The places 1 to ``n`` of every row's key, one row each."""
    first = F.col("_block") * block_rows
    blocks = sizes.repartition(sizes.sparkSession.sparkContext.defaultParallelism) \
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col(n) - 1) / block_rows).cast("int"))))
    return blocks.withColumn(out, F.explode(F.sequence((first + 1).cast("int"), F.least(first + block_rows, F.col(n)).cast("int")))) \
        .drop("_block", n)


def with_lookahead(df: DataFrame, key: str, position: str, length: int, columns: dict[str, str],
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``next_<name>`` arrays holding up to ``length`` following values, nearest first.

    The mirror of :func:`with_lookback`: the first ``length`` rows of each
    block are copied into the block before as read-only context, so every
    window partition holds at most ``B + length`` rows.
    """
    if length >= block_rows:
        raise ValueError("look-ahead length must be shorter than the block size")
    blocked = df.withColumn("_block", F.floor((F.col(position) - 1) / block_rows).cast("long")) \
        .withColumn("_halo", F.lit(False))
    head = ((F.col(position) - 1) % block_rows) < length
    halo = blocked.where(head & (F.col("_block") > 0)).withColumn("_block", F.col("_block") - 1) \
        .withColumn("_halo", F.lit(True))
    both = blocked.unionByName(halo)
    w = Window.partitionBy(key, "_block").orderBy(position).rowsBetween(1, length)
    for name, col in columns.items():
        both = both.withColumn(f"next_{name}", F.collect_list(col).over(w))
    return both.where(~F.col("_halo")).drop("_halo", "_block")


def suffix_sums(df: DataFrame, key: str, position: str, value: str, out: str,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and every later row of its key.

    Sums run inside blocks of ``B`` positions; each block adds the totals of
    the key's later blocks, taken from a per-block table (one row per block,
    so even a key holding a third of all rows spreads over many tasks).
    """
    blocked = df.withColumn("_block", F.floor((F.col(position) - 1) / block_rows).cast("long"))
    totals = blocked.groupBy(key, "_block").agg(F.sum(value).alias("_bt"))
    later = Window.partitionBy(key).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_block", F.coalesce(F.sum("_bt").over(later), F.lit(0.0)).alias("_after"))
    inside = Window.partitionBy(key, "_block").orderBy(F.desc(position)).rowsBetween(Window.unboundedPreceding, 0)
    return (blocked.withColumn("_in", F.sum(value).over(inside))
            .join(offsets, [key, "_block"], "left")
            .withColumn(out, F.col("_in") + F.coalesce(F.col("_after"), F.lit(0.0)))
            .drop("_block", "_in", "_after"))


def _discounted(df: DataFrame, window, gamma: float, out: str, longest: int) -> DataFrame:
    """Add to ``out`` the later values in the window, times ``gamma`` to the power of their distance.

    Each pass doubles the distance that the sums cover, until a further value
    wouldn't change a double or ``longest`` rows are covered.
    """
    reach = 1
    while reach < longest and gamma**reach > 1e-18:
        df = df.withColumn(out, F.col(out) + F.lit(gamma**reach) * F.coalesce(F.lead(out, reach).over(window), F.lit(0.0)))
        reach *= 2
    return df


def discounted_suffix_sums(df: DataFrame, key: str, position: str, value: str, out: str, gamma: float,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out``: ``G`` of each row, where ``G = value + gamma * G`` of the next row of its key, for ``0 < gamma < 1``.

    Positions have no gaps; a null value counts as 0.  Sums run inside blocks of
    ``block_rows`` positions.  The sums at the start of all blocks, one row each,
    are discounted in the same way and carried back into the block before.
    """
    blocked = df.withColumn("_block", F.floor((F.col(position) - 1) / block_rows).cast("long")) \
        .withColumn(out, F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    summed = _discounted(blocked, Window.partitionBy(key, "_block").orderBy(position), gamma, out, block_rows)
    starts = summed.where((F.col(position) - 1) % block_rows == 0).where("_block > 0").select(key, "_block", F.col(out).alias("_carry"))
    carried = _discounted(starts, Window.partitionBy(key).orderBy("_block"), gamma**block_rows, "_carry", 1 << 40)
    # Few keys have a second block, so this side is small.
    return (summed.join(carried.withColumn("_block", F.col("_block") - 1), [key, "_block"], "left")
            .withColumn(out, F.col(out) + F.coalesce(F.pow(F.lit(gamma), (F.col("_block") + 1) * block_rows - F.col(position) + 1) * F.col("_carry"), F.lit(0.0)))
            .drop("_block", "_carry"))
