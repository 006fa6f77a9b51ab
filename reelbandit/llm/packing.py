"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most ``SEQUENCE_TOKENS`` ids.  Only the
histogram of piece lengths reaches the driver, where lengths are placed longest
first into the emptiest pack that still has room, whole counts at a time.  The
resulting packing patterns are joined back to the pieces by their rank within
each length.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from array import array
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbandit.llm.batches import add_columns
from reelbandit.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
RANK_GROUPS = 512
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks, which are also the token ids, of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


_ENCODERS: dict[str, Callable[[str], list[int]]] = {}


def _encoder(path: str) -> Callable[[str], list[int]]:
    """The function from a text to its ids, made once in each process."""
    if path not in _ENCODERS:
        import tiktoken

        _ENCODERS[path] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path),
                                            special_tokens={}).encode_ordinary
    return _ENCODERS[path]


def tokenize(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``pieces``: the ids of each text and a closing ``END_OF_DOCUMENT``, cut to sequence length.

    A piece holds ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and ``ids``.  A null text is empty.
    """
    def compute(texts: list[bytes]) -> list[pa.Array]:
        import numpy as np

        encode = _encoder(ranks_file)
        offsets, starts, lengths, sums, ids, n = [0], [], [], [], [], 0
        for text in texts:
            packed = array("I", encode(text.decode()) + [END_OF_DOCUMENT]).tobytes()
            for at in range(0, len(packed), 4 * SEQUENCE_TOKENS):
                piece = packed[at:at + 4 * SEQUENCE_TOKENS]
                starts.append(at // 4)
                lengths.append(len(piece) // 4)
                sums.append(zlib.crc32(piece))
                ids.append(piece)
            offsets.append(len(starts))
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        cuts = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
        pieces = pa.StructArray.from_arrays(
            [pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(sums, pa.int64()),
             pa.ListArray.from_arrays(cuts, values)], names=["start", "length", "ids_crc32", "ids"])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)]

    schema = "pieces array<struct<start:bigint,length:int,ids_crc32:bigint,ids:array<int>>>"
    return add_columns(docs, text, schema, compute, rows=128)


def plan_packs(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places ``(length, first_rank, last_rank, first_sequence, offset)`` for every piece of a length histogram.

    Lengths go longest first into the shortest packs with room.  Packs with
    the same content are one entry with a count, split when only some receive
    the next length.  Piece ``first_rank + i`` goes to pack ``first_sequence + i``.
    """
    places, next_sequence = [], 0
    packs: list[tuple[int, int, int]] = []  # tokens used, first sequence, count
    for length in sorted(histogram, reverse=True):
        left, rank, filled = histogram[length], 0, []
        while left and packs and packs[0][0] + length <= capacity:
            used, first, count = heapq.heappop(packs)
            taken = min(left, count)
            places.append((length, rank, rank + taken - 1, first, used))
            filled.append((used + length, first, taken))
            if taken < count:
                heapq.heappush(packs, (used, first + taken, count - taken))
            rank, left = rank + taken, left - taken
            if not left or not packs or packs[0][0] + length > capacity:
                # Packs just filled may have room for the same length again.
                for pack in filled:
                    heapq.heappush(packs, pack)
                filled = []
        for pack in filled:
            heapq.heappush(packs, pack)
        per_pack = capacity // length
        if left:
            whole, rest = divmod(left, per_pack)
            for n, count in ((per_pack, whole), (rest, 1)):
                if n and count:
                    for slot in range(n):
                        places.append((length, rank, rank + count - 1, next_sequence, slot * length))
                        rank += count
                    heapq.heappush(packs, (n * length, next_sequence, count))
                    next_sequence += count
    return places


def pack(tokenized: DataFrame) -> DataFrame:
    """One row per piece of ``tokenized``: its columns, the piece's, ``doc_tokens``, ``sequence_id`` and ``offset``.

    Every id lies in exactly one piece and the pieces of a sequence have no
    gaps.  Columns of the input with these names are replaced.
    """
    names = ["start", "length", "ids_crc32", "ids", "doc_tokens", "sequence_id", "offset"]
    kept = [c for c in tokenized.columns if c.lower() not in (*names, "pieces")]
    spark = tokenized.sparkSession
    pieces = materialize(tokenized.select(
        *kept, F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("doc_tokens"),
        F.explode("pieces").alias("_piece")).select("*", "_piece.*").drop("_piece")
        .withColumn("_row", F.monotonically_increasing_id()))
    # A rank within a length is the rank within a hash group of it plus the sizes of the groups before.
    group = F.pmod(F.xxhash64("_row"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("n"))
    before = materialize(sizes.select("length", "_group", (F.sum("n").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("n")).alias("_before"), "n"))
    histogram = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan_packs(histogram), "length int, _first long, _last long, _sequence long, _offset long")
    narrow = grouped.select("_row", "length", "_group", (F.row_number().over(
        Window.partitionBy("length", "_group").orderBy("_row")) - 1).alias("_rank"))
    ranked = narrow.join(before.drop("n"), ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # At most one entry for each two lengths, however many documents there are.
    placed = ranked.join(F.broadcast(places), "length").where("_rank between _first and _last").select(
        "_row", (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), F.col("_offset").alias("offset"))
    return pieces.join(placed, "_row").select(*kept, "start", F.col("length").cast("long").alias("length"),
                                              "ids_crc32", "ids", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack(tokenize(docs, ranks_file).drop("text")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
