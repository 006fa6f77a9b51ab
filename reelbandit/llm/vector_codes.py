"""Short codes for vectors: every part of a vector is replaced by the nearest entry of a small codebook.

All arithmetic is exact, on integers.  Dot products of parts with entries are
matrix products of floating-point numbers: integers are broken into limbs so small
that no sum of products is rounded, and the products of limbs are put together
again as 64-bit integers.  Each round is one pass over the vectors, from which only
sums by codebook entry reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbandit.session import materialize, ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BATCH_ROWS = 4096


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as sums of floating-point numbers below ``2 ** bits``, the ``i``-th times ``2 ** (i * bits)``."""
    parts = []
    while np.abs(x).max(initial=0) >> bits:
        parts.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*parts, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exactly (modulo ``2 ** 64``)."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the index of its nearest entry (the first of equally near ones) and their squared distance."""
    distances = (parts**2).sum(axis=1)[:, None] - 2 * exact_products(parts, codebook) + (codebook**2).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest]


def to_integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of ``PARTS * width`` integers: the floor of ``SCALE`` times each component, 0 beyond a vector's end."""
    sizes = np.diff(vectors.offsets.to_numpy())
    x = np.zeros((len(vectors), PARTS * width))
    x[np.arange(PARTS * width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    most = int((2**62 / (4 * max(width, 1))) ** 0.5)  # so that squared distances fit in 64 bits
    return np.floor(np.clip(x, -most / SCALE, most / SCALE) * SCALE).astype(np.int64)


def usable_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector isn't null and holds only finite numbers."""
    return df.where(F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def _integer_batches(batches: Iterator[pa.RecordBatch], at: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            yield part, to_integers(part.column(at), width)


def _add_to_entries(df: DataFrame, codebooks: np.ndarray) -> dict[tuple[int, int], list[int]]:
    """For each part position and codebook entry that vectors are nearest to: their number and component sums."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, codebooks.shape[1], 1 + width), np.int64)
        for _, x in _integer_batches(batches, 0, width):
            for p in range(PARTS):
                part = x[:, p * width:(p + 1) * width]
                np.add.at(sums[p], nearest_entries(part, codebooks[p])[0], np.column_stack((np.ones(len(x), np.int64), part)))
        place, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(entry), pa.array(list(sums[place, entry]), pa.list_(pa.int64()))], names=["part", "entry", "sums"])

    sums = df.mapInArrow(run, "part bigint, entry bigint, sums array<bigint>")
    total = sums.groupBy("part", "entry").agg(F.array(*[F.sum(F.get("sums", i)) for i in range(1 + width)]).alias("sums"))
    return {(r["part"], r["entry"]): r["sums"] for r in total.collect()}


def fit_codebooks(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks by part position, entry and component, fitted to all vectors of :func:`usable_vectors`.

    They start as the parts of the vectors with the smallest keys, at most
    ``ENTRIES``.  In each round an entry moves to the floored mean of the parts
    nearest to it, and stays if there are none.  Vectors are cut into ``PARTS``
    equal parts; if lengths differ, zeros fill up the shorter ones.
    """
    ship_package(df.sparkSession)
    longest = df.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-longest // PARTS)
    first = df.select(key, vector).orderBy(key, vector).limit(ENTRIES).select(vector).collect()
    codebooks = to_integers(pa.array([r[0] for r in first], pa.list_(pa.float64())), width).reshape(len(first), PARTS, width).swapaxes(0, 1).copy()
    for _ in range(ROUNDS if first else 0):
        for (part, entry), (n, *sums) in _add_to_entries(df.select(vector), codebooks).items():
            codebooks[part, entry] = [s // n for s in sums]
    return codebooks


def add_codes(df: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``df`` with ``code`` and ``error`` in place of ``vector``.

    A code has two hexadecimal digits for each part, the index of its nearest
    entry.  ``error`` sums the squared distances, in units of ``1 / SCALE``
    squared.  Columns of ``df`` with these names are replaced.
    """
    ship_package(df.sparkSession)
    width = codebooks.shape[2]
    source = df.select(vector, *[c for c in df.columns if c.lower() not in (vector.lower(), "code", "error")])
    schema = T.StructType([*source.schema.fields[1:], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _integer_batches(batches, 0, width):
            found = [nearest_entries(x[:, p * width:(p + 1) * width], codebooks[p]) for p in range(PARTS)]
            codes = [row.tobytes().hex() for row in np.column_stack([n for n, _ in found]).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(codes, pa.string()), pa.array(sum(d for _, d in found))], names=schema.names)

    return source.mapInArrow(run, schema)


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of all with its label, and a digest of the codebooks."""
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    codebooks = fit_codebooks(vectors)
    coded = materialize(add_codes(vectors, codebooks))
    # Stored, so that Spark knows the size of this table when it plans the join.
    by_label = materialize(coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
