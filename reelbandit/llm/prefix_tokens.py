"""Byte-pair encoding by dynamic programming over the prefixes of each word, and decoding.

Every prefix of a word has one encoding, and so one last token.  An automaton
finds all tokens that end at a position.  The last token of the prefix is the one
that starts where a shorter prefix ends and that merging would leave apart from
that prefix's own last token.  Following these tokens back from the end of the
word gives its ids, without any merge.
"""

from __future__ import annotations

import json
import os
from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.llm.batches import add_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters outside these ranges may be letters in one version of Unicode and unassigned in another.
SETTLED_CHARACTERS = r"\x00-՗ -⁯　-鿿가-힣"
REMEMBERED = 1 << 19  # words, and pairs of tokens, that a worker keeps
LONGEST_REMEMBERED = 64
NEVER = 1 << 40


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_pieces(content: dict) -> dict[int, bytes]:
    """The bytes of every token of a byte-level ``tokenizer.json``, added tokens included."""
    byte = byte_characters()
    pieces = {i: bytes(byte[c] for c in token) for token, i in content["model"]["vocab"].items()}
    return pieces | {t["id"]: t["content"].encode() for t in content["added_tokens"]}


class Vocabulary:
    """Tokens and merges of a byte-level ``tokenizer.json``, and what has been found out about them."""

    def __init__(self, path: str):
        import ahocorasick
        import regex
        from tokenizers import pre_tokenizers

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        ids, pieces = content["model"]["vocab"], read_pieces(content)
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ranks, self.made_of = {}, {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left], ids[right]] = rank
            self.made_of.setdefault(ids[left + right], (ids[left], ids[right], rank))
        self.tokens = ahocorasick.Automaton()
        for i in ids.values():
            self.tokens.add_word(pieces[i].decode("latin-1"), (i, len(pieces[i])))
        self.tokens.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.find_words = regex.compile(SPLIT_PATTERN).findall
        self.unsettled = regex.compile(f"[^{SETTLED_CHARACTERS}]").search
        self.split_by_library = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split if self.added else None

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stood at one side of ``token`` while it was merged, and the rank of the merge that took each."""
        if (token, side) not in self.edges:
            pieces, piece, taken = [], token, NEVER
            while piece in self.made_of:
                pieces.append((piece, taken))
                taken, piece = self.made_of[piece][2], self.made_of[piece][side]
            self.edges[token, side] = [*pieces, (piece, taken)]
        return self.edges[token, side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves both tokens as they are when they are neighbours.

        It doesn't if pieces on both sides of the border merge before either is
        taken by its own token.  Equal merges happen from left to right.
        """
        rank_of = self.ranks.get
        for a, a_taken in self.edge(left, 1):
            for b, b_taken in self.edge(right, 0):
                rank = rank_of((a, b))
                if rank is not None and rank < a_taken and rank <= b_taken:
                    return False
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of a word that no merge crosses the ends of."""
        last: list[int | None] = [None] * (len(word) + 1)
        starts = [0] * (len(word) + 1)
        apart = self.apart
        if len(apart) >= REMEMBERED:
            apart.clear()
        for end, (token, length) in self.tokens.iter(word.decode("latin-1")):
            end += 1
            if last[end] is None:
                start = end - length
                if start:
                    pair = last[start], token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stay_apart(*pair)
                    if not fits:
                        continue
                last[end], starts[end] = token, start
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end = starts[end]
        return ids[::-1]

    def word_ids(self, word: str) -> bytes:
        """Ids of a word as 32-bit numbers; short words are remembered."""
        ids = self.words.get(word)
        if ids is None:
            ids = array("i", self.encode_word(word.encode())).tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers; strings of added tokens stand for these tokens."""
        if self.split_added and any(token in text for token in self.added):
            return b"".join(array("i", [self.added[part]]).tobytes() if part in self.added else self._encode(part)
                            for part in self.split_added(text))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if self.unsettled(text):
            words = [text[start:end] for _, (start, end) in self.split_by_library(text)]
        else:
            words = self.find_words(text)
        return b"".join(map(self.word_ids, words))


_VOCABULARIES: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once in each process."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = Vocabulary(path)
    return _VOCABULARIES[path]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``token_ids`` in place of ``text``.

    A null text counts as empty and has no ids.  A column of ``docs`` named
    ``token_ids`` is replaced.
    """
    def compute(texts: list[bytes]) -> list[pa.Array]:
        ids = [vocabulary(tokenizer_file).encode(t.decode()) for t in texts]
        cuts = array("i", [0])
        for part in ids:
            cuts.append(cuts[-1] + len(part) // 4)
        values = pa.Array.from_buffers(pa.int32(), cuts[-1], [None, pa.py_buffer(b"".join(ids))])
        return [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)]

    return add_columns(docs, text, "token_ids array<int>", compute, rows=128).drop(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that ``ids`` stand for; bytes that aren't UTF-8 become replacement characters."""
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = read_pieces(json.load(f))
    table = F.from_json(F.lit(json.dumps([pieces.get(i, b"").hex() for i in range(max(pieces) + 1)])), F.lit("array<string>"))
    return F.make_valid_utf8(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")).cast("string"))


def documents_encoded_by_prefix(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and digest of the text decoded from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    ids = F.col("token_ids")
    return encode(docs, tokenizer_file).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(ids, tokenizer_file), 256).alias("decoded_sha256"))
