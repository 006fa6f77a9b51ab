"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

A bounded sample is halved again and again into cells of equal size, whose
means are the centroids.  A vector goes to the list of its nearest centroid and,
near a boundary, to the other lists that are almost as near.  The centroids are
linked to their neighbours in a graph small enough for every task, which finds
a vector's nearest ones by best-first search.  A query visits its nearest lists.
Their number is measured: some of the queries are compared with every vector,
and all queries visit as many lists as those needed to find their neighbours.

An added coordinate gives all vectors the same length, so that the nearest
vector by distance is the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbandit.session import materialize, ship_package

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000
MAX_LISTS = 8192
MAX_COPIES = 4
COPY_RATIO = 1.05
RECALL = 0.95
TRIAL_QUERIES = 128
SCORED_PAIRS = 4_000_000
SEED = 7


def list_count(n: int) -> int:
    """Lists for ``n`` vectors: their number and their length both grow with the root of ``n``."""
    return min(MAX_LISTS, 1 + int(n**0.5 / 4))


def balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Means of cells made by halving ``sample`` at the median along its widest direction."""
    rng, cells = np.random.default_rng(SEED), [sample]
    while len(cells) < n_lists and max(map(len, cells)) > 1:
        halves = []
        for cell in cells:
            if len(cell) < 2:
                halves.append(cell)
                continue
            direction = rng.standard_normal(cell.shape[1])
            centred = cell - cell.mean(axis=0)
            for _ in range(8):  # power iteration towards the first principal component
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1.0
            order = np.argsort(centred @ direction, kind="stable")
            halves += [cell[order[:len(cell) // 2]], cell[order[len(cell) // 2:]]]
        cells = halves
    return np.array([c.mean(axis=0) for c in cells])


def centroid_graph(centroids: np.ndarray, degree: int = 24) -> np.ndarray:
    """Nearest centroids of each centroid, and a few random ones that keep the graph connected."""
    n = len(centroids)
    near = np.empty((n, min(degree, n)), np.int64)
    norms = (centroids**2).sum(axis=1)
    for at in range(0, n, 1024):
        distance = norms - 2 * centroids[at:at + 1024] @ centroids.T
        near[at:at + 1024] = np.argsort(distance, axis=1)[:, :near.shape[1]]
    return np.concatenate((near, np.random.default_rng(SEED).integers(0, n, (n, 4))), axis=1)


def search_graph(x: np.ndarray, centroids: np.ndarray, graph: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search: numbers of about the ``width`` nearest centroids of each row of ``x``, and their distances."""
    width, rows = min(width, len(centroids)), np.arange(len(x))[:, None]
    measure = lambda c: np.sqrt(np.maximum(((centroids[c] - x[:, None, :])**2).sum(axis=2), 0))
    beam = np.tile(np.linspace(0, len(centroids) - 1, width).astype(np.int64), (len(x), 1))
    distance, visited = measure(beam), np.zeros(beam.shape, bool)
    while not visited.all():
        open_ = np.where(visited, np.inf, distance)
        best = np.argpartition(open_, min(2, width - 1), axis=1)[:, :2]
        visited[rows, best] = True
        new = np.sort(graph[beam[rows, best]].reshape(len(x), -1), axis=1)
        known = (new[:, :, None] == beam[:, None, :]).any(axis=2)
        known[:, 1:] |= new[:, 1:] == new[:, :-1]
        all_ = np.concatenate((beam, new), axis=1)
        far = np.concatenate((distance, np.where(known, np.inf, measure(new))), axis=1)
        keep = np.argpartition(far, width - 1, axis=1)[:, :width]
        beam, distance = all_[rows, keep], far[rows, keep]
        visited = np.concatenate((visited, known), axis=1)[rows, keep]
    order = np.argsort(distance, axis=1)
    return beam[rows, order], distance[rows, order]


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``id, vector`` of rows whose vector is neither null nor zero and has finite components only."""
    vector = F.col(embedding).cast("array<double>")
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select(F.col(vec_id).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda v: v != 0)).distinct()


def nearest_vectors(candidates: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k`` nearest ``candidates``.

    Both hold ``id, vector``, as :func:`usable_vectors` gives them.  About the
    share ``recall`` of all neighbours is found, whatever the table's size.  A query
    never finds its own id; ties go to the smaller id.  Equal vectors are
    searched and stored once.  Without candidates there is no row.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    # Of equal vectors no more than k + 1 can be among the results, those with the smallest ids.
    copies = Window.partitionBy("vector").orderBy("id")
    stored = materialize(candidates.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                         .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    asked = materialize(queries.groupBy("vector").agg(F.min("id").alias("query")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    n, longest = stored.agg(F.count("*"), F.max(square)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r[0] for r in stored.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).collect()])

    def lengthen(x: np.ndarray) -> np.ndarray:
        return np.concatenate((x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))[:, None]), axis=1)

    centroids = balanced_centroids(lengthen(sample), min(list_count(n), max(1, len(sample) // 8)))
    model = spark.sparkContext.broadcast((centroids, centroid_graph(centroids)))

    def homes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest lists of stored vectors, and which of them hold the vector."""
        found, distance = search_graph(lengthen(x), *model.value, 16)
        return found[:, :MAX_COPIES], distance[:, :MAX_COPIES] <= COPY_RATIO * distance[:, :1] + 1e-9

    def visit_order(x: np.ndarray) -> np.ndarray:
        """All lists for each query, the nearest first."""
        x, lists = x * np.sqrt(longest / (x**2).sum(axis=1))[:, None], model.value[0]
        return np.argsort((lists**2).sum(axis=1) - 2 * x @ lists[:, :-1].T, axis=1)

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                found, kept = homes(np.stack(part["vector"].to_numpy()))
                row, place = np.nonzero(kept)
                yield part.iloc[row].assign(list=found[row, place])

    trial = np.array([r[0] for r in asked.select("vector").orderBy(F.xxhash64("vector")).limit(TRIAL_QUERIES).collect()])
    probes = _lists_needed(stored, trial, k, recall, homes, visit_order) if len(trial) else 1

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                lists = visit_order(np.stack(part["vector"].to_numpy()))[:, :probes]
                yield part.iloc[np.repeat(np.arange(len(part)), lists.shape[1])].assign(list=lists.ravel())

    postings = stored.mapInPandas(post, "vector array<double>, ids array<long>, list long")
    visits = asked.mapInPandas(visit, "vector array<double>, query long, list long")

    def score(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if visitors.empty or members.empty:
            return pd.DataFrame({"query": [], "first": [], "ids": pd.Series([], dtype=object), "score": []})
        stored_here, rows, columns, scores = np.stack(members["vector"].to_numpy()).T, [], [], []
        best, step = min(k + 1, len(members)), max(1, SCORED_PAIRS // len(members))
        for at in range(0, len(visitors), step):
            products = np.stack(visitors["vector"].iloc[at:at + step].to_numpy()) @ stored_here
            row, column = np.nonzero(products >= np.partition(products, -best, axis=1)[:, -best, None])
            rows.append(row + at)
            columns.append(column)
            scores.append(products[row, column])
        ids = members["ids"].to_numpy()[np.concatenate(columns)]
        return pd.DataFrame({"query": visitors["query"].to_numpy()[np.concatenate(rows)], "first": [i[0] for i in ids], "ids": ids,
                             "score": np.concatenate(scores)})

    found = visits.groupBy("list").cogroup(postings.groupBy("list")).applyInPandas(
        score, "query long, first long, ids array<long>, score double")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (found.groupBy("query", "first").agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
            .select("query", "score", F.explode("ids").alias("vec_id"))
            .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best")))
    answers = queries.join(asked, "vector").select(F.col("id").alias("query_id"), "query").join(best, "query")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", "b.score")


def _lists_needed(stored: DataFrame, trial: np.ndarray, k: int, recall: float, homes: Callable, visit_order: Callable) -> int:
    """How many lists the queries ``trial`` must visit to find the share ``recall`` of their true neighbours."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best vectors of a partition for each query, and how many lists it visits before theirs."""
        rows, best, scores = np.arange(len(trial))[:, None], np.empty((len(trial), 0, trial.shape[1])), np.empty((len(trial), 0))
        for frame in frames:
            if frame.empty:
                continue
            x = np.stack(frame["vector"].to_numpy())
            products = trial @ x.T
            top = np.argsort(-products, axis=1)[:, :k + 1]
            best, scores = np.concatenate((best, x[top]), axis=1), np.concatenate((scores, products[rows, top]), axis=1)
            keep = np.argsort(-scores, axis=1)[:, :k + 1]
            best, scores = best[rows, keep], scores[rows, keep]
        if scores.size:
            places = np.argsort(visit_order(trial), axis=1)
            for i, x in enumerate(best):
                found, kept = homes(x)
                before = np.where(kept, places[i][found], places.shape[1]).min(axis=1)
                other = (x != trial[i]).any(axis=1)
                yield pd.DataFrame({"trial": i, "score": scores[i][other], "before": before[other]})

    nearest = Window.partitionBy("trial").orderBy(F.desc("score"))
    before = (stored.select("vector").mapInPandas(compare, "trial long, score double, before long")
              .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k).select("before").collect())
    return 1 + int(np.quantile([r[0] for r in before], recall, method="higher")) if before else 1


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = materialize(usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")))
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"))
