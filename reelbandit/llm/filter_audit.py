r"""How text filters interact: what each removes in every order, and its fair share of all removals.

Documents are counted by the set of filters that they fail, which gives the number
that any coalition of filters removes.  Differences of these counts say what a
filter removes at its place in an order, whatever the order.  A filter's fair share
(its Shapley value) comes from the additive model that fits all coalitions best,
with the weights for which such a fit is exact.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.session import materialize

FILTERS = "ABCDE"
EVERY = 2 ** len(FILTERS) - 1  # a coalition is a number with one bit for each filter
COPY = 1 << FILTERS.index("E")


def failed_text_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text is empty.

    A: under 200 words; B: under half of the words distinct; C: over 2 % of the
    characters are capitals A-Z; D: a character of ``#$%&*|``.
    """
    content = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(content, r"[\x20\x09-\x0D]+"), "")
    # A filter over one array evaluates the words once, however often the conditions use them.
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    return F.transform(F.array(counts), lambda n: (
        F.when(n["all"] < 200, 1).otherwise(0) + F.when(100 * n["distinct"] < 50 * n["all"], 2).otherwise(0)
        + F.when(100 * F.regexp_count(content, F.lit("[A-Z]")) > 2 * F.char_length(content), 4).otherwise(0)
        + F.when(content.rlike("[#$%&*|]"), 8).otherwise(0)))[0]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents, of good and of toxic ones by ``part`` and ``failed``, the bits of the filters they fail.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which is the part (null:
    empty).  Filter E fails a text that a smaller ``doc_id`` has too; of equal
    texts with one ``doc_id``, one passes, and a null ``doc_id`` counts as the
    smallest.  ``labels`` may repeat a ``doc_id``: it is good or toxic if any row
    says so, and neither without a row.
    """
    flags = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), failed_text_filters(text).alias("failed"),
                        F.unhex(F.sha2(text, 256)).alias("digest")).join(flags, "doc_id", "left")
    facts = materialize(facts)
    one = F.struct("doc_id", "part", "failed", "good", "toxic")
    firsts = facts.groupBy("digest").agg(F.min(one).alias("first")).select("first.*")

    def count(rows: DataFrame, failed: Column, sign: int) -> DataFrame:
        return rows.groupBy("part", failed.alias("failed")).agg(
            *[(sign * F.coalesce(n, F.lit(0))).alias(name) for name, n in (("n", F.count("*")), ("good", F.sum("good")), ("toxic", F.sum("toxic")))])

    # All texts count as copies, but for the first of each.
    counts = count(facts, F.col("failed") + COPY, 1).unionAll(count(firsts, F.col("failed") + COPY, -1)).unionAll(count(firsts, F.col("failed"), 1))
    return counts.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """``matrix ** -1 @ right``, exactly."""
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[len(matrix):] for row in rows]


def shapley_weights(n: int = len(FILTERS)) -> list[list[int]]:
    """For each of ``n`` filters, the weight of every coalition's removals in its Shapley value times ``n!``.

    The values minimise the weighted squared error of their sums over all
    coalitions, and add up to what all filters remove.  This least-squares problem
    is linear in the removals, so it is solved once for all parts, in fractions.
    """
    every = 2**n - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, every)}
    has = lambda s, i: s >> i & 1
    # The last row and column hold the constraint and its multiplier.
    normal = [[sum(w for s, w in kernel.items() if has(s, i) and has(s, j)) for j in range(n)] + [Fraction(1)] for i in range(n)]
    normal.append([Fraction(1)] * n + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) * has(s, i) for s in range(every + 1)] for i in range(n)]
    right.append([Fraction(int(s == every)) for s in range(every + 1)])
    return [[int(w * factorial(n)) for w in row] for row in solve(normal, right)[:n]]


def _order_steps() -> list[dict]:
    """Each filter of each order, with the coalitions before and after it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[j] for j in order), "step": step, "filter": i,
                          "only": 1 << i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    return steps


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step in it, from the result of :func:`count_failures`.

    ``kept`` documents remain after the step and ``removed`` went in it, among them
    ``good_lost`` and ``toxic_lost``; ``redundant`` ones fail its filter but had gone
    before, ``unique_fails`` fail no other filter.  ``shapley`` is the filter's
    removals summed over all orders.
    """
    removals = counts.groupBy("part").agg(F.sum("n").alias("n"), *[
        F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(c)).otherwise(0)) for s in range(EVERY + 1)]).alias(f"{c}_removed")
        for c in ("n", "good", "toxic")])
    shares = F.array(*[sum((w * F.col("n_removed")[s] for s, w in enumerate(weights) if w), F.lit(0)) for weights in shapley_weights()])
    steps = F.from_json(F.lit(json.dumps(_order_steps())), F.lit("array<struct<filter_order:string,step:int,filter:int,only:int,before:int,after:int>>"))
    rows = removals.withColumn("shares", shares).select("*", F.inline(steps))
    of = lambda name, coalition: F.get(F.col(f"{name}_removed"), coalition)
    gone = lambda name: of(name, F.col("after")) - of(name, F.col("before"))
    return rows.select(
        "part", "filter_order", "step", (F.col("n") - of("n", F.col("after"))).alias("kept"), gone("n").alias("removed"),
        (of("n", F.col("only")) - gone("n")).alias("redundant"), (of("n", F.lit(EVERY)) - of("n", EVERY - F.col("only"))).alias("unique_fails"),
        gone("good").alias("good_lost"), gone("toxic").alias("toxic_lost"), F.get("shares", "filter").alias("shapley"))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from every source's documents, at each step of each order."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(count_failures(docs, labels))
