"""Byte-pair encoding of texts, and decoding with Spark's higher-order functions.

A fold over the bytes of every distinct word merges the pair of lowest rank
until none is left.  Workers remember the ids of words they have met, and put
them in the order of each text.  Decoding looks up the bytes of every id in a
literal table and concatenates them.
"""

from __future__ import annotations

import json
import os
from array import array
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.llm.batches import add_columns
from reelbandit.llm.packing import SPLIT_PATTERN, read_ranks

REMEMBERED_WORDS = 1 << 19
LONGEST_REMEMBERED = 64


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``word``: merges of adjacent pieces by rank, lowest and leftmost first.

    Every piece is known by its first byte's position.  Pairs wait in a heap,
    so that a very long word takes little more than linear time.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = [ranks.get(word[i:i + 2], -1) for i in range(n - 1)] + [-1]
    waiting = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
    heapify(waiting)
    while waiting:
        rank, left = divmod(heappop(waiting), n)
        if pair[left] != rank:
            continue  # one of its pieces has grown since
        right = end[left]
        stop = end[left] = end[right]
        pair[left] = pair[right] = -1
        changed = [before[left]] if before[left] >= 0 else []
        if stop < n:
            before[stop] = left
            changed.append(left)
        for i in changed:
            pair[i] = ranks.get(word[i:end[end[i]]], -1)
            if pair[i] >= 0:
                heappush(waiting, pair[i] * n + i)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


class _WordIds(dict):
    """Ids of words as 32-bit numbers, computed when first asked for; emptied when full, to bound its memory."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = array("i", merge_pairs(word.encode(), self.ranks)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


_WORD_IDS: dict[str, _WordIds] = {}


def encode(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``token_ids`` in place of ``text``, which :func:`decode` gives back.

    A null text counts as empty and has no ids.  A column of ``docs`` named
    ``token_ids`` is replaced.
    """
    def compute(texts: list[bytes]) -> list[pa.Array]:
        import regex

        if ranks_file not in _WORD_IDS:
            _WORD_IDS[ranks_file] = _WordIds(read_ranks(ranks_file))
        split, ids_of = regex.compile(SPLIT_PATTERN).findall, _WORD_IDS[ranks_file].__getitem__
        ids = [b"".join(map(ids_of, split(t.decode()))) for t in texts]
        cuts = array("i", [0])
        for part in ids:
            cuts.append(cuts[-1] + len(part) // 4)
        values = pa.Array.from_buffers(pa.int32(), cuts[-1], [None, pa.py_buffer(b"".join(ids))])
        return [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)]

    return add_columns(docs, text, "token_ids array<int>", compute, rows=128).drop(text)


def _literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), F.lit(schema))


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that ``ids`` stand for, concatenated; no ids give no bytes."""
    ranks = read_ranks(ranks_file)
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = _literal(pieces, "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def encoded_documents(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and digest of the text decoded from them."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    ids = F.col("token_ids")
    return encode(docs, ranks_file).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(ids, ranks_file), 256).alias("decoded_sha256"))
