"""Near-duplicate documents by SimHash fingerprints and tables of distances to reference fingerprints.

Each text becomes one 64-bit fingerprint of its word shingles.  Two texts are
linked when their fingerprints differ in at most ``max_distance`` bits, and
linked texts form groups.

Finding the links takes three steps:

1. Fingerprints are cut into ``max_distance + 3`` blocks.  Two linked ones
   agree in at least three blocks, so only fingerprints with three equal
   blocks meet.  No link is lost.
2. Where they meet, the distances of each fingerprint to fixed reference
   fingerprints are tabulated once.  By the triangle inequality a pair whose
   table rows differ by more than ``max_distance`` in any column is no link.
3. The exact distance of the remaining pairs is checked.

Equal texts share a fingerprint, which takes part once.  Where many
fingerprints meet, one already linked is not compared with the others of its
group again, so a dense group yields one link for each member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.llm.batches import add_columns
from reelbandit.llm.components import connected_components
from reelbandit.session import materialize, ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
N_REFERENCES = 24
BUCKET_ROWS = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit integer; 0 without words.

    ASCII letters count as lower case, and a text with fewer words than a
    shingle is one shingle.  A bit is set when over half the shingle hashes set it.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:min(n, at + (1 << 16))].tolist(), last[at:])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` plus ``simhash``; a null text counts as empty."""
    return add_columns(docs, text, "simhash bigint", lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def group_near_duplicates(fingerprinted: DataFrame, doc_id: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows of ``fingerprinted`` plus ``fingerprint``, ``component_id`` and ``is_first``.

    ``fingerprint`` is ``simhash`` as 16 hexadecimal digits.  ``component_id``
    is the smallest id of the row's group, null where no member has one.
    ``is_first`` marks one row of each group: one with the smallest id.
    """
    rows = materialize(fingerprinted.withColumn("_row", F.monotonically_increasing_id()))
    # Nulls sort first in a struct, so a flag moves rows without an id behind the others.
    first = F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))
    distinct = materialize(rows.groupBy("simhash").agg(F.min(first).alias("first")))
    groups = connected_components(near_links(distinct.select("simhash"), max_distance))
    labelled = distinct.join(groups, distinct.simhash == groups.node, "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("_group"))
    firsts = labelled.groupBy("_group").agg(F.min("first").alias("_first"))
    by_print = labelled.join(firsts, "_group").select("simhash", "_first")
    return rows.join(by_print, "simhash").select(
        *[rows[c] for c in fingerprinted.columns if c not in ("simhash", "fingerprint", "component_id", "is_first")],
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), F.col("_first.id").alias("component_id"),
        (F.col("_row") == F.col("_first.row")).alias("is_first"))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``simhash`` values within ``max_distance`` bits of each other.

    A bucket of more than ``bucket_rows`` fingerprints is cut into chunks, and
    every two chunks meet in a task of their own.
    """
    ship_package(prints.sparkSession)
    keyed = prints.select("simhash", F.explode(F.array(*_block_keys(F.col("simhash"), max_distance + 3))).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > bucket_rows).select(
        "bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("chunks"))
    own = F.pmod(F.hash("simhash"), F.col("chunks"))
    split = keyed.join(large, "bucket", "left").select("simhash", "bucket", "chunks", F.explode(
        F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(F.expr("sequence(0, chunks - 1)"))).alias("other"))
    cells = split.select("simhash", F.when(F.col("chunks").isNull(), F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least(own, "other"), F.greatest(own, "other"))).alias("bucket"))
    return (cells.repartition("bucket").sortWithinPartitions("bucket", "simhash")
            .mapInArrow(_links_of_buckets(max_distance), "a bigint, b bigint").distinct())


def _block_keys(value: Column, n_blocks: int) -> list[Column]:
    """One key for every three blocks of the fingerprint's bits, with the choice of blocks hashed in."""
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(bounds, bounds[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, 3)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed).cast("bigint"))))
    return keys


def _references() -> np.ndarray:
    return np.random.default_rng(HASH_SEED).integers(0, 2**64, N_REFERENCES, np.uint64)


def _links_of_buckets(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
            several = ends - starts > 1
            found = [link_bucket(prints[a:b], max_distance) for a, b in zip(starts[several], ends[several])]
            a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(1).to_numpy()))
            prints = np.concatenate((prints, batch.column(0).to_numpy()))
            # The last bucket may go on in the next batch.
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if cut:
                yield links(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield links(keys, prints)

    return run


def link_bucket(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from every fingerprint to the first one of its group among ``prints``."""
    values = np.unique(prints).view(np.uint64)
    if len(values) == 2 and np.bitwise_count(values[0] ^ values[1]) > max_distance:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    table = np.bitwise_count(values[:, None] ^ _references()).astype(np.int8)
    left, members, roots = np.arange(len(values)), [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            x = reached.pop()
            close = np.flatnonzero((np.abs(table[left] - table[x]) <= max_distance).all(axis=1))
            close = close[np.bitwise_count(values[left[close]] ^ values[x]) <= max_distance]
            if len(close):
                hits = left[close]
                left = np.delete(left, close)
                reached += hits.tolist()
                members.append(hits)
                roots.append(np.full(len(hits), root))
    if not members:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    signed = values.view(np.int64)
    return signed[np.concatenate(members)], signed[np.concatenate(roots)]


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(add_fingerprints(docs).drop("text")).select("doc_id", "fingerprint", "component_id")
